"""End-to-end pipeline runs, from source deliveries to stored reports."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwarden.plans.loads import (
    LoadOptions,
    backfill_archive,
    backfill_files,
    load_day,
)
from cardwarden.plans.withdrawal import roll_back_delivery
from cardwarden.queries.common import (
    BUSINESS_DATE,
    LANDED_DATES,
    create_scratch_warehouse,
    restore_landing_zone,
)
from cardwarden.rules.definitions import ReportSettings
from cardwarden.schemas import DELIVERED_TABLES
from cardwarden.sources.deliveries import Deliveries, get_batch_dates
from cardwarden.warehouse.mart import read_reports
from cardwarden.warehouse.store import Warehouse


def run_daily(
    spark: SparkSession, data_dir: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Load one date's files and bank extract into an empty warehouse, and return the stored report."""
    landing_zone = restore_landing_zone(spark, data_dir)
    bank_extracts = Deliveries.from_parquet(spark, data_dir)
    return load_day(
        create_scratch_warehouse(spark), landing_zone, bank_extracts, business_date
    )


def run_backfill(
    spark: SparkSession, data_dir: str, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Backfill every batch of all six tables in one run and return the stored report."""
    deliveries = Deliveries.from_parquet(spark, data_dir)
    return backfill_archive(
        create_scratch_warehouse(spark),
        deliveries,
        _get_delivery_dates(deliveries),
        report_date,
    )


def run_backfill_files(
    spark: SparkSession, data_dir: str, days: Sequence[date] = LANDED_DATES
) -> DataFrame:
    """Backfill several dates' files in one run with the first date's bank extract, and report as of the last date."""
    landing_zone = restore_landing_zone(spark, data_dir)
    bank_extracts = Deliveries.from_parquet(spark, data_dir)
    return backfill_files(
        create_scratch_warehouse(spark),
        landing_zone,
        bank_extracts,
        days,
        extract_date=min(days),
    )


def run_resume_after_stop(
    spark: SparkSession, data_dir: str, days: Sequence[date] = LANDED_DATES
) -> DataFrame:
    """Simulate a restart: load dates sequentially, stopping the second run between its two fact loads and resuming it.

    All runs use the first date's bank extract. Returns the stored reports for all dates.
    """
    location = create_scratch_warehouse(spark).location
    landing_zone = restore_landing_zone(spark, data_dir)
    bank_extracts = Deliveries.from_parquet(spark, data_dir)

    def run_load(day: date, options: LoadOptions) -> None:
        load_day(
            Warehouse(spark, location),
            landing_zone,
            bank_extracts,
            day,
            extract_date=days[0],
            options=options,
        )

    for index, day in enumerate(days):
        if index == 1:
            run_load(day, LoadOptions(stop_after="transaction_facts"))
        run_load(day, LoadOptions())
    return read_reports(Warehouse(spark, location))


def run_daily_incremental_report(
    spark: SparkSession, data_dir: str, days: Sequence[date] = LANDED_DATES
) -> DataFrame:
    """Backfill history before the given dates, load each date incrementally, and return each load's new hits.

    All daily loads use the first date's bank extract.
    """
    warehouse = create_scratch_warehouse(spark)
    options = LoadOptions(incremental=True)
    landing_zone = restore_landing_zone(spark, data_dir)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    backfill_end = days[0] - timedelta(1)
    backfill_archive(
        warehouse,
        deliveries,
        _get_delivery_dates(deliveries.until(backfill_end)),
        backfill_end,
        options,
    )
    return reduce(
        DataFrame.union,
        [
            load_day(warehouse, landing_zone, deliveries, day, days[0], options)
            for day in days
        ],
    )


def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    withdrawn_date: date = date(2021, 2, 22),
    report_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Load all batches, roll back one batch date, and return the affected rows."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    backfill_archive(
        warehouse, deliveries, _get_delivery_dates(deliveries), report_date
    )
    return roll_back_delivery(
        warehouse, deliveries, withdrawn_date, ReportSettings(report_date)
    )


def _get_delivery_dates(deliveries: Deliveries) -> list[date]:
    batch_date_dfs = (
        deliveries.raw(spec).select("batch_date") for spec in DELIVERED_TABLES
    )
    return get_batch_dates(reduce(DataFrame.union, batch_date_dfs))
