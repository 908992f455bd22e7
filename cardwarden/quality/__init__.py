"""Data quality reports for deliveries and warehouse tables."""
