"""Helpers for building Spark SQL expressions from Python values."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | date | datetime) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def is_in(value: str, choices: Iterable) -> str:
    """Build an IN predicate, or `false` if `choices` is empty."""
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def struct(fields: Iterable[str]) -> str:
    return f"struct({', '.join(fields)})"


def over(
    partition_by: Iterable[str], order_by: Iterable[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause for a window function."""
    ordering = ", ".join(order_by)
    return f"OVER (PARTITION BY {', '.join(partition_by)} {'ORDER BY ' + ordering if ordering else ''} {frame})"


def total(amount: str, condition: str = "true") -> str:
    """Build an exact decimal sum of the amounts matching `condition`, defaulting to 0."""
    return f"CAST(coalesce(sum(IF({condition}, {amount}, NULL)), 0) AS decimal(22,2))"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for `agg` and `select`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
