"""Change detection between successive full snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, over, struct
from cardwarden.sources.deliveries import get_batch_dates


def build_change_log(
    snapshots: DataFrame,
    key: str,
    columns: Sequence[str],
    updated_at_col: str = "update_dt",
) -> DataFrame:
    """Return one row per value that differs from the key's previous snapshot, with old and new values as strings.

    `unmarked` is true if the source's `updated_at_col` did not change, so a load relying on that column
    would have missed the change.
    """
    previous_expr = f"lag({struct([*columns, updated_at_col])}) {over([key], ['batch_date'])} AS previous"
    change_structs = ", ".join(
        f"struct('{column}', string(previous.{column}), string({column}))"
        for column in columns
    )
    unpivot_expr = (
        f"inline(array({change_structs})) AS (column_name, old_value, new_value)"
    )
    return (
        snapshots.selectExpr("*", previous_expr)
        .filter("previous IS NOT NULL")
        .filter(
            " OR ".join(f"NOT {column} <=> previous.{column}" for column in columns)
        )
        .selectExpr(
            key,
            "batch_date",
            unpivot_expr,
            f"{updated_at_col} <=> previous.{updated_at_col} AS unmarked",
        )
        .filter("NOT old_value <=> new_value")
    )


def find_snapshot_gaps(snapshots: DataFrame, key: str) -> DataFrame:
    """Return each run of consecutive snapshots that is missing a previously seen key.

    Dimensions keep the current version of such keys open.
    """
    batch_dates = get_batch_dates(snapshots)
    date_array = f"CAST(array({', '.join(map(literal, batch_dates))}) AS array<date>)"
    next_position = (
        f"coalesce(array_position({date_array}, back_on), {len(batch_dates) + 1})"
    )
    return (
        snapshots.filter(f"{key} IS NOT NULL")
        .select(key, "batch_date")
        .distinct()
        .selectExpr(
            key,
            f"array_position({date_array}, batch_date) AS seen",
            f"lead(batch_date) {over([key], ['batch_date'])} AS back_on",
        )
        .selectExpr(
            key,
            f"try_element_at({date_array}, int(seen) + 1) AS absent_from",
            f"{next_position} - seen - 1 AS snapshots_missed",
            "back_on",
        )
        .filter("snapshots_missed > 0")
    )
