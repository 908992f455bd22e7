"""Readers for the bank's data sources: feed files, database tables and Parquet archives."""
