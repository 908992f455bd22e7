"""Predefined jobs over a data directory that contains one Parquet table per source table.

Each job takes a SparkSession and the directory and returns a DataFrame. Jobs that write data use a
new warehouse in the cluster's shared directory. `sql/` contains equivalent plain SQL queries, which
the tests use as reference implementations.
"""
