"""The four fraud rules and the report that combines them."""
