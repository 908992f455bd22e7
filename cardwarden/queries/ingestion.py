"""Jobs that read and stage branch feeds and bank extracts."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwarden.operators.constraints import conform
from cardwarden.quality.checks import profile_columns
from cardwarden.queries.common import (
    BUSINESS_DATE,
    FACT_COLUMNS,
    create_scratch_warehouse,
    restore_landing_zone,
)
from cardwarden.schemas import TRANSACTIONS
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.feeds import FEEDS, apply_transforms
from cardwarden.warehouse.quarantine import quarantine_invalid, record_file_faults
from cardwarden.warehouse.staging import StagingLoader
from cardwarden.warehouse.whole_files import append_valid_files


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from readable transaction files, cast and validated. Invalid rows are also quarantined."""
    raw_df = restore_landing_zone(spark, data_dir).read("transactions").rows
    quarantine_invalid(create_scratch_warehouse(spark), raw_df, TRANSACTIONS)
    return conform(raw_df, TRANSACTIONS).selectExpr(
        "object_key", "batch_date", *FACT_COLUMNS, "is_valid"
    )


def read_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from readable terminal workbooks, including invalid rows."""
    return _read_workbook_rows(spark, data_dir, "terminals")


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from readable blacklist workbooks, including invalid rows, with Excel serial dates converted."""
    return _read_workbook_rows(spark, data_dir, "passport_blacklist")


def stage_daily_feeds(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Stage one date's feed files and return staged, invalid and duplicate row counts for each."""
    return StagingLoader(create_scratch_warehouse(spark), [business_date]).stage_feeds(
        restore_landing_zone(spark, data_dir)
    )


def stage_bank_tables(
    spark: SparkSession, data_dir: str, extract_date: date = BUSINESS_DATE
) -> DataFrame:
    """Stage one extract of clients, accounts and cards, and return each row's status."""
    return StagingLoader(
        create_scratch_warehouse(spark), [extract_date]
    ).stage_bank_extract(Deliveries.from_parquet(spark, data_dir))


def append_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each readable transaction file atomically to a new table and return each file's load result."""
    return append_valid_files(
        create_scratch_warehouse(spark),
        restore_landing_zone(spark, data_dir).read("transactions"),
    )


def transform_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the transaction and blacklist feeds, skip the terminal feed, and profile the results."""
    deliveries = Deliveries.from_parquet(spark, data_dir)
    transforms = {
        "transactions": lambda df: df.select(*TRANSACTIONS.source_columns),
        "passport_blacklist": lambda df: df.selectExpr(
            "entry_date AS date", "passport"
        ),
    }
    feeds = apply_transforms(
        {feed: deliveries.raw(spec) for feed, spec in FEEDS.items()}, transforms
    )
    profiles = (
        profile_columns(df).selectExpr(f"'{feed}' AS feed", "*")
        for feed, df in feeds.items()
    )
    return reduce(DataFrame.union, profiles)


def _read_workbook_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    landing_zone = restore_landing_zone(spark, data_dir)
    content = landing_zone.read(feed)
    record_file_faults(
        create_scratch_warehouse(spark), landing_zone.unreadable(feed, content)
    )
    return content.rows.selectExpr(
        "object_key",
        "batch_date",
        "int(row_id) AS sheet_row",
        *FEEDS[feed].source_columns,
    )
