"""Data quality checks for source deliveries and the legacy terminal dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.quality.checks import (
    find_orphan_keys,
    check_delivery_status,
    find_invalid_values,
    find_missing_values,
    find_duplicate_keys,
)
from cardwarden.quality.dimension_health import audit_versions
from cardwarden.quality.reconciliation import (
    find_conflicting_resends,
    compute_arrival_delays,
    reconcile_load,
)
from cardwarden.queries.common import (
    LANDED_DATES,
    read_archived_objects,
    read_legacy_terminal_versions,
)
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.feeds import FeedNaming


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required values in the six source tables."""
    return find_missing_values(Deliveries.from_parquet(spark, data_dir))


def check_types_and_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that violate type, precision or length constraints."""
    return find_invalid_values(Deliveries.from_parquet(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and passport numbers within each batch."""
    return find_duplicate_keys(Deliveries.from_parquet(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account, client, card and terminal foreign keys with no match in any batch."""
    return find_orphan_keys(Deliveries.from_parquet(spark, data_dir))


def check_feed_deliveries(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = LANDED_DATES,
    naming: FeedNaming | None = None,
) -> DataFrame:
    """Classify landing zone files as present, empty, missing or unexpected."""
    inventory_df = read_archived_objects(spark, data_dir).selectExpr(
        "object_key", "bigint(octet_length(file_bytes)) AS size_bytes", "uploaded_at"
    )
    return check_delivery_status(inventory_df, days, naming)


def audit_stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the legacy dimension for invalid flags and date ranges, gaps, overlaps and incorrect open versions."""
    return audit_versions(
        read_legacy_terminal_versions(spark, data_dir), ["terminal_id"]
    )


def reconcile_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all source transaction rows by batch date."""
    return reconcile_load(Deliveries.from_parquet(spark, data_dir))


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent transactions whose values differ from their first delivery."""
    return find_conflicting_resends(Deliveries.from_parquet(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each day's transactions after each subsequent batch."""
    return compute_arrival_delays(Deliveries.from_parquet(spark, data_dir).operations)
