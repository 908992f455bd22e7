"""Machine learning models that detect patterns not covered by the fixed fraud rules."""
