"""Sessionization: split each key's rows into sessions wherever the inactivity gap exceeds a limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import over
from cardwarden.functions.times import to_seconds, add_seconds


def session_slot(time_column: str, gap_seconds: int) -> str:
    """Build an expression for a time slot short enough that a key's rows in it always share a session."""
    return f"{to_seconds(time_column)} div {gap_seconds}"


def assign_session_numbers(
    intervals_df: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-key `session` number to intervals from `first_dt` to `last_dt`. Intervals may overlap.

    Pre-aggregate rows by `session_slot` so the window processes one interval per time slot,
    regardless of the key's row count.
    """
    order_by = ["first_dt", "last_dt"]
    max_previous_end = f"max(last_dt) {over(keys, order_by, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    return (
        intervals_df.selectExpr(
            "*",
            f"coalesce(first_dt > {add_seconds(max_previous_end, gap_seconds)}, true) AS _opens",
        )
        .selectExpr("*", f"sum(int(_opens)) {over(keys, order_by)} AS session")
        .drop("_opens")
    )
