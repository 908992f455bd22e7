"""Precondition checks that fail a job before it writes any output."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cardwarden.errors import EmptyInputError, MissingColumnsError


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `MissingColumnsError` listing any `columns` missing from `df`. Null values are allowed."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(f"Missing from {dataset_name}: {', '.join(missing)}")


def require_non_empty(df: DataFrame, dataset_name: str) -> None:
    """Raise `EmptyInputError` if `df` is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"There are no {dataset_name}")
