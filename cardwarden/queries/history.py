"""Jobs that build, repair and query SCD Type 2 history for terminals, clients, accounts and cards."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics.enrichment import get_ownership_periods
from cardwarden.concurrency import map_concurrently
from cardwarden.functions.sql import literal
from cardwarden.functions.times import format_date, format_timestamp
from cardwarden.quality.dimension_health import repair_dimension
from cardwarden.quality.snapshots import find_snapshot_gaps, build_change_log
from cardwarden.queries.common import (
    EFFECTIVE_DATE_EXPRS,
    read_legacy_terminal_versions,
    create_scratch_warehouse,
)
from cardwarden.schemas import ACCOUNTS, CLIENTS, TERMINALS, DeliverySpec
from cardwarden.scratch import materialize
from cardwarden.sources.deliveries import Deliveries, get_batch_dates
from cardwarden.warehouse.layout import DIMENSIONS, DimensionSpec

_TERMINAL_VERSION_COLUMNS = (
    *TERMINALS.columns,
    f"{format_timestamp('effective_from')} AS effective_from",
    f"{format_timestamp('effective_to')} AS effective_to",
    "deleted_flg",
)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four dimensions from every delivered snapshot and return their stored versions."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)

    def load_dimension(spec: DeliverySpec) -> DataFrame:
        dimension = warehouse.dimension(DIMENSIONS[spec])
        dimension.merge(deliveries.kept(spec))
        return dimension.versions().selectExpr(
            f"'{DIMENSIONS[spec].name.removeprefix('dim_')}' AS dimension",
            f"{spec.key} AS natural_key",
            "source_row_id",
            *EFFECTIVE_DATE_EXPRS,
            "deleted_flg",
            "version_id",
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, DIMENSIONS, load_dimension).values()
    )


def load_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the client dimension incrementally, one extract per run, then replay the oldest extract (a no-op)."""
    deliveries = Deliveries.from_parquet(spark, data_dir)
    dimension = create_scratch_warehouse(spark).dimension(DIMENSIONS[CLIENTS])
    batch_dates = get_batch_dates(deliveries.raw(CLIENTS))
    for batch_date in batch_dates + batch_dates[:1]:
        dimension.merge(deliveries.on([batch_date]).kept(CLIENTS))
    return dimension.versions().selectExpr(
        *dimension.keys, *dimension.tracked, *EFFECTIVE_DATE_EXPRS, "deleted_flg"
    )


def load_history_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track `valid_to` history by (client, account) composite key. An ownership change creates a new key."""
    spec = DimensionSpec.of(
        "dim_client_accounts",
        ACCOUNTS,
        keys=["client_id", "account_id"],
        tracked=["valid_to"],
    )
    dimension = create_scratch_warehouse(spark).dimension(spec)
    dimension.merge(Deliveries.from_parquet(spark, data_dir).kept(ACCOUNTS, spec.keys))
    return dimension.versions().selectExpr(
        *spec.keys, *spec.tracked, *EFFECTIVE_DATE_EXPRS, "deleted_flg"
    )


def merge_stored_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots into the legacy terminal dimension without repairing its existing defects."""
    dimension = create_scratch_warehouse(spark).dimension(DIMENSIONS[TERMINALS])
    dimension.table.create(read_legacy_terminal_versions(spark, data_dir))
    dimension.merge(Deliveries.from_parquet(spark, data_dir).kept(TERMINALS))
    legacy_id_expr = "IF(source_row_id IS NULL, version_id, NULL) AS stored_version_id"
    return dimension.versions().selectExpr(legacy_id_expr, *_TERMINAL_VERSION_COLUMNS)


def repair_stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the legacy terminal dimension so versions are contiguous and each terminal has one open version."""
    warehouse = create_scratch_warehouse(spark)
    spec = DIMENSIONS[TERMINALS]
    warehouse.table(spec.table).create(read_legacy_terminal_versions(spark, data_dir))
    repair_dimension(warehouse, spec)
    return (
        warehouse.dimension(spec)
        .versions()
        .selectExpr("version_id", *_TERMINAL_VERSION_COLUMNS)
    )


def restate_late_snapshot(
    spark: SparkSession, data_dir: str, late_date: date = date(2021, 2, 20)
) -> DataFrame:
    """Load a late-arriving terminal snapshot after all the others and return the changed versions."""
    snapshots_df = materialize(Deliveries.from_parquet(spark, data_dir).kept(TERMINALS))
    late_df, archive_df = (
        snapshots_df.filter(f"batch_date {op} {literal(late_date)}")
        for op in ("=", "<>")
    )
    dimension = create_scratch_warehouse(spark).dimension(DIMENSIONS[TERMINALS])
    dimension.merge(archive_df)
    return dimension.restate(late_df, archive_df).selectExpr(
        "terminal_id",
        f"{format_date('effective_from')} AS effective_from",
        "change_type",
        f"{format_date('old_effective_to')} AS old_effective_to",
        f"{format_date('new_effective_to')} AS new_effective_to",
    )


def detect_client_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level change log for each client across consecutive extracts."""
    return build_change_log(
        Deliveries.from_parquet(spark, data_dir).kept(CLIENTS),
        CLIENTS.key,
        DIMENSIONS[CLIENTS].tracked,
    )


def terminal_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when terminals went missing from the daily snapshots and when they reappeared."""
    return find_snapshot_gaps(
        Deliveries.from_parquet(spark, data_dir).raw(TERMINALS), TERMINALS.key
    )


def card_owner_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership periods for each card and client."""
    return get_ownership_periods(Deliveries.from_parquet(spark, data_dir)).selectExpr(
        "card_num", "client_id", *EFFECTIVE_DATE_EXPRS
    )
