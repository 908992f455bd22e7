"""SCD Type 2 history: one row per version of a key, valid over [`effective_from`, `effective_to`).

Snapshots have one row per key and timestamp, so window partitions are bounded by the number of deliveries.
A snapshot takes effect at its `effective_from` if it has one, otherwise at midnight of its `batch_date`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cardwarden.functions.sql import literal, over, struct
from cardwarden.operators.guards import require_columns

# Sentinel `effective_to` for the current version.
OPEN_END_DATE = datetime(2300, 12, 31)


def differs_from_previous(tracked_columns: Sequence[str], window: str) -> str:
    """Build a null-safe predicate for rows that are first in their window or change a tracked column."""
    return (
        f"NOT ({struct(tracked_columns)} <=> lag({struct(tracked_columns)}) {window})"
    )


def validity_exprs(next_effective_from: str) -> list[str]:
    """Build the `effective_to` and `deleted_flg` expressions from the next version's start, which may be null."""
    return [
        f"coalesce({next_effective_from}, {literal(OPEN_END_DATE)}) AS effective_to",
        f"int({next_effective_from} IS NOT NULL) AS deleted_flg",
    ]


def build_versions(
    snapshots_df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the SCD2 history from snapshots. Untracked columns come from the row that opened a version.

    A key that is missing from later snapshots keeps its open version.
    """
    changes_df = _with_successors(
        _prepare_snapshots(snapshots_df, keys, tracked_columns), keys, tracked_columns
    )
    return changes_df.selectExpr("*", *validity_exprs("_successor")).drop("_successor")


def compute_version_changes(
    open_versions_df: DataFrame,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return the versions that the snapshots close or open. Expects at most one open version per key.

    Snapshots no newer than the open version are ignored, which makes replays idempotent.
    """
    timeline_df = (
        open_versions_df.drop("effective_to", "deleted_flg")
        .withColumn("_stored", lit(True))
        .unionByName(
            _prepare_snapshots(snapshots_df, keys, tracked_columns).withColumn(
                "_stored", lit(False)
            ),
            allowMissingColumns=True,
        )
        .selectExpr(
            "*", f"max(IF(_stored, effective_from, NULL)) {over(keys)} AS _stored_from"
        )
        .filter("_stored OR _stored_from IS NULL OR effective_from > _stored_from")
    )
    return (
        _with_successors(timeline_df, keys, tracked_columns)
        .filter("NOT _stored OR _successor IS NOT NULL")
        .selectExpr("*", *validity_exprs("_successor"))
        .drop("_stored", "_stored_from", "_successor")
    )


def compare_histories(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the versions that were 'added', 'removed' or 'redated', with their old and new `effective_to`."""
    join_keys = [*keys, "effective_from"]
    change_type_expr = """CASE WHEN old_effective_to IS NULL THEN 'added'
                     WHEN new_effective_to IS NULL THEN 'removed' ELSE 'redated' END"""
    return (
        old_df.selectExpr(*join_keys, "effective_to AS old_effective_to")
        .join(
            new_df.selectExpr(*join_keys, "effective_to AS new_effective_to"),
            join_keys,
            "full",
        )
        .filter("NOT old_effective_to <=> new_effective_to")
        .selectExpr(
            *join_keys,
            f"{change_type_expr} AS change_type",
            "old_effective_to",
            "new_effective_to",
        )
    )


def _prepare_snapshots(
    snapshots_df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    if "effective_from" not in snapshots_df.columns:
        require_columns(snapshots_df, ["batch_date"], "the snapshots")
        snapshots_df = snapshots_df.selectExpr(
            "*", "CAST(batch_date AS timestamp_ntz) AS effective_from"
        )
    require_columns(snapshots_df, [*keys, *tracked_columns], "the snapshots")
    return snapshots_df


def _with_successors(
    timeline_df: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Drop unchanged rows and add the next version's `effective_from` as `_successor`."""
    window = over(keys, ["effective_from"])
    return (
        timeline_df.selectExpr(
            "*", f"{differs_from_previous(tracked_columns, window)} AS _changes"
        )
        .filter("_changes")
        .selectExpr("*", f"lead(effective_from) {window} AS _successor")
        .drop("_changes")
    )
