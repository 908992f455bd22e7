"""Default dates, input helpers and output columns shared by the built-in jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.times import format_date
from cardwarden.records import Records
from cardwarden.rules.definitions import ReportSettings
from cardwarden.rules.report import flag_operations
from cardwarden.scratch import new_scratch_path
from cardwarden.sources.deliveries import Deliveries, read_verdicts
from cardwarden.sources.landing import LandingZone, restore_objects, read_object_archive
from cardwarden.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Input for jobs that only need records: an archive directory or a warehouse.
Source = str | Warehouse

# Default business date for loads and reports.
BUSINESS_DATE = date(2021, 3, 1)

# Batch dates of the files in the landing zone.
LANDED_DATES = (date(2021, 3, 1), date(2021, 3, 2), date(2021, 3, 3))

# Inclusive batch date cutoff for the first run of jobs that load in two runs.
FIRST_RUN_END = date(2021, 2, 21)

FACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "terminal_id",
    "oper_type",
    "oper_result",
)

EFFECTIVE_DATE_EXPRS = (
    f"{format_date('effective_from')} AS effective_from",
    f"{format_date('effective_to')} AS effective_to",
)


def get_records(spark: SparkSession, source: Source) -> Records:
    return (
        source.records()
        if isinstance(source, Warehouse)
        else Deliveries.from_parquet(spark, source)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    log.info("This job stores its tables in %s", warehouse.location)
    return warehouse


def read_archived_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_object_archive(spark, f"{data_dir}/landing_files.parquet")


def restore_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Restore the archived objects as files in a new shared scratch directory."""
    root = new_scratch_path(spark, "landing")
    restore_objects(read_archived_objects(spark, data_dir), root)
    return LandingZone(spark, root)


def read_legacy_terminal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy terminal dimension produced by earlier loads and manual edits."""
    return spark.read.schema(
        "version_id string, terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int"
    ).parquet(f"{data_dir}/stored_terminal_dim.parquet")


def read_analyst_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst verdict for each labeled transaction."""
    return read_verdicts(spark, f"{data_dir}/fraud_labels.parquet")


def compute_rule_flags(
    spark: SparkSession, source: Source, report_date: date
) -> DataFrame:
    """Return all transactions with a flag for each of the four fraud rules."""
    return flag_operations(get_records(spark, source), ReportSettings(report_date))
