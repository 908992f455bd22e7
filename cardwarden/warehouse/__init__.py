"""Warehouse layers: staging, SCD Type 2 dimensions, fact tables and the reporting mart."""
