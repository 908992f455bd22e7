"""Jobs that run the fraud rules and their variants and write fraud reports."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.sql import literal
from cardwarden.plans.timed_hits import add_delivery, rebuild_timed_hits
from cardwarden.queries.common import (
    BUSINESS_DATE,
    FIRST_RUN_END,
    Source,
    create_scratch_warehouse,
    get_records,
)
from cardwarden.rules.cities import find_city_hits, find_point_in_time_city_pairs
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.rules.documents import (
    find_point_in_time_document_hits,
    find_document_hits,
    find_legacy_passport_hits,
)
from cardwarden.rules.guessing import (
    find_decreasing_amounts,
    find_guessing_episodes,
    find_guessing_hits,
)
from cardwarden.rules.report import compute_report_hits
from cardwarden.sources.deliveries import Deliveries
from cardwarden.warehouse.layout import FRAUD_REPORT
from cardwarden.warehouse.mart import REPORT_COLUMNS, read_reports, write_report

STANDARD_RULES = (Rule.PASSPORT, Rule.CONTRACT, Rule.AMOUNT_GUESSING)


def fraud_report(
    spark: SparkSession,
    source: Source,
    report_date: date = BUSINESS_DATE,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Write and return the fraud report for the given date and rules."""
    warehouse = create_scratch_warehouse(spark)
    records = get_records(spark, source).prepared()
    write_report(
        warehouse,
        compute_report_hits(records, ReportSettings(report_date, tuple(rules))),
        report_date,
    )
    return read_reports(warehouse, report_date)


def fraud_passport(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find transactions by clients with a blacklisted or expired passport."""
    return find_document_hits(get_records(spark, source), report_date, [Rule.PASSPORT])


def fraud_contract(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find transactions on accounts with an expired contract."""
    return find_document_hits(get_records(spark, source), report_date, [Rule.CONTRACT])


def fraud_different_cities(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find pairs of transactions by the same client in different cities within an hour."""
    return find_city_hits(get_records(spark, source), ReportSettings(report_date))


def fraud_amount_guessing(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find three failures with decreasing amounts followed by a success, on one card within 20 minutes."""
    return find_guessing_hits(get_records(spark, source), ReportSettings(report_date))


def fraud_passport_legacy_audit(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return hits from the overly broad legacy passport rule, marking those the current rule confirms."""
    return find_legacy_passport_hits(get_records(spark, source), report_date)


def falling_amounts_before_success(spark: SparkSession, source: Source) -> DataFrame:
    """Find three transactions with decreasing amounts before a success, regardless of result or elapsed time."""
    return find_decreasing_amounts(get_records(spark, source).operations)


def amount_guessing_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find complete amount-guessing episodes of any length, with the final successful amount."""
    return find_guessing_episodes(get_records(spark, source).operations)


def fraud_documents_at_event_date(spark: SparkSession, source: Source) -> DataFrame:
    """Find transactions whose passport or contract was invalid as of the transaction date."""
    return find_point_in_time_document_hits(get_records(spark, source))


def fraud_cities_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Find cross-city transaction pairs using point-in-time cardholders and terminal locations."""
    return find_point_in_time_city_pairs(get_records(spark, source))


def fraud_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    report_dates: Sequence[date] = (
        date(2021, 2, 20),
        date(2021, 2, 25),
        BUSINESS_DATE,
    ),
) -> DataFrame:
    """Write expired-contract reports for several dates, then restate the last and clear the first.

    The initial reports cover transactions delivered before the first date; the restated report covers all transactions.
    """
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir).prepared()
    initial_records = deliveries.with_operations(
        deliveries.operations.filter(f"batch_date < {literal(report_dates[0])}")
    )
    for report_date in report_dates:
        write_report(
            warehouse,
            find_document_hits(initial_records, report_date, [Rule.CONTRACT]),
            report_date,
        )
    restated_df = find_document_hits(deliveries, report_dates[-1], [Rule.CONTRACT])
    write_report(warehouse, restated_df, report_dates[-1])
    write_report(warehouse, restated_df.filter("false"), report_dates[0])
    return warehouse.table(FRAUD_REPORT).read().selectExpr("report_id", *REPORT_COLUMNS)


def refresh_timed_hits(
    spark: SparkSession, data_dir: str, new_date: date = FIRST_RUN_END + timedelta(1)
) -> DataFrame:
    """Store time-window rule hits for earlier batches, apply a new batch, and return the changed hits."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    records = deliveries.with_operations(
        deliveries.until(new_date).operations
    ).prepared()
    rebuild_timed_hits(
        warehouse,
        records,
        records.operations.filter(f"batch_date < {literal(new_date)}"),
    )
    return add_delivery(
        warehouse,
        records,
        records.operations.filter(f"batch_date = {literal(new_date)}"),
    )
