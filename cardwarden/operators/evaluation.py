"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import struct


def with_columns_no_pushdown(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them.

    Predicate pushdown inlines a projected expression into the filter once per column reference.
    Emitting the columns from a generator prevents this.
    """
    if not expressions:
        return rows
    struct_expr = struct(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array({struct_expr}))")
