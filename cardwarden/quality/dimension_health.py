"""Audit and repair inconsistencies that earlier loads and manual edits leave in an SCD type 2 dimension.

A corrupt table can have any number of versions per key, so window functions run over time buckets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.functions.times import DAY
from cardwarden.operators.dedupe import first_per_key
from cardwarden.operators.history import differs_from_previous, validity_exprs
from cardwarden.operators.labels import explode_labels
from cardwarden.operators.lanes import (
    drop_overlap_rows,
    bucket_window_clause,
    bucket_for_row_window,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill
from cardwarden.warehouse.layout import DimensionSpec
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

_VERSION_ORDER = ["effective_from", "version_id"]


def audit_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per version and `problem` found. The result is empty for a consistent dimension."""

    def find_problems(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
        return explode_labels(df, checks, "problem").select(
            "version_id", *keys, "problem"
        )

    row_checks = {
        "bad_flag": "deleted_flg NOT IN (0, 1)",
        "null_time": "effective_from IS NULL OR effective_to IS NULL",
        "empty_span": "effective_to <= effective_from",
    }
    continuity_checks = {
        "gap": "effective_to < next_from",
        "overlap": "effective_to > next_from",
    }
    key_checks = {
        "several_open": "open_count > 1 AND deleted_flg = 0",
        "none_open": "open_count = 0",
    }

    bucketed = bucket_for_row_window(
        versions.filter(f"NOT ({row_checks['null_time']})"),
        keys,
        _VERSION_ORDER,
        ahead=1,
        slice_seconds=DAY,
    )
    with_next = drop_overlap_rows(
        bucketed.selectExpr(
            "*",
            f"lead(effective_from) {bucket_window_clause(keys, _VERSION_ORDER)} AS next_from",
        )
    )
    open_counts = (
        versions.groupBy(*keys)
        .agg(*aliased_columns(open_count="count_if(deleted_flg = 0)"))
        .filter("open_count <> 1")
    )
    return (
        find_problems(versions, row_checks)
        .union(find_problems(with_next, continuity_checks))
        .union(find_problems(lookup_join(versions, open_counts, keys), key_checks))
    )


def repair_versions(
    versions: DataFrame, keys: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Rebuild end times and flags from `effective_from`, so that versions are contiguous and the last is open.

    A version is dropped if its `effective_from` is null, if a higher `version_id` has the same key and
    `effective_from`, or if it changes no tracked column.
    """
    with_start = versions.filter("effective_from IS NOT NULL").drop(
        "effective_to", "deleted_flg"
    )
    deduplicated = first_per_key(
        with_start, [*keys, "effective_from"], ["version_id DESC"]
    )
    window = bucket_window_clause(keys, _VERSION_ORDER)

    bucketed_for_lag = bucket_for_row_window(
        deduplicated, keys, _VERSION_ORDER, back=1, slice_seconds=DAY
    )
    with_change_flag = bucketed_for_lag.selectExpr(
        "*", f"{differs_from_previous(tracked_columns, window)} AS changes"
    )
    changes = drop_overlap_rows(with_change_flag).filter("changes").drop("changes")

    bucketed_for_lead = bucket_for_row_window(
        changes, keys, _VERSION_ORDER, ahead=1, slice_seconds=DAY
    )
    return drop_overlap_rows(
        bucketed_for_lead.selectExpr(
            "*", *validity_exprs(f"lead(effective_from) {window}")
        )
    )


def removed_versions_table(spec: DimensionSpec) -> TableSpec:
    """Return the spec of the archive table for versions removed by repairs."""
    return replace(spec.table, name=f"{spec.name}_removed", partition_by=())


def repair_dimension(warehouse: Warehouse, spec: DimensionSpec) -> None:
    """Repair a stored dimension in place, first saving the removed versions to an archive table."""
    dimension = warehouse.dimension(spec)
    archive_table = warehouse.table(removed_versions_table(spec))
    existing = dimension.versions()
    repaired = spill(repair_versions(existing, spec.keys, spec.tracked))
    retained_or_archived_ids = repaired.select("version_id").union(
        archive_table.read().select("version_id")
    )
    archive_table.append_unchecked(
        existing.join(retained_or_archived_ids, "version_id", "left_anti")
    )
    dimension.table.replace(repaired)
