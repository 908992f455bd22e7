"""Analytics jobs built on transactions and fraud rule flags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.analytics import (
    casework,
    contagion,
    enrichment,
    exposure,
    identities,
    patterns,
    rule_tuning,
    summaries,
)
from cardwarden.analytics.velocity import with_velocity_features
from cardwarden.concurrency import map_concurrently
from cardwarden.queries.common import (
    BUSINESS_DATE,
    Source,
    compute_rule_flags,
    create_scratch_warehouse,
    get_records,
    read_analyst_verdicts,
)
from cardwarden.rules.definitions import ReportSettings
from cardwarden.rules.report import flag_operations
from cardwarden.schemas import BLACKLIST, CLIENTS, TRANSACTIONS
from cardwarden.scratch import materialize
from cardwarden.sources.deliveries import Deliveries


def enrich_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each transaction with its current account, client, terminal and blacklist entry."""
    return enrichment.enrich_with_current_dimensions(get_records(spark, source))


def enrich_point_in_time(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each transaction with account, client and terminal attributes as of the transaction date."""
    return enrichment.with_records_of_the_day(get_records(spark, source))


def fraud_report_delta(
    spark: SparkSession,
    data_dir: str,
    earlier: date = date(2021, 2, 22),
    later: date = BUSINESS_DATE,
) -> DataFrame:
    """Return alerts added or removed between two reports, each built from the data delivered by its date."""
    deliveries = Deliveries.from_parquet(spark, data_dir)
    flags_by_date = map_concurrently(
        spark,
        (earlier, later),
        lambda day: flag_operations(deliveries.until(day), ReportSettings(day)),
    )
    return casework.diff_alerts(flags_by_date[earlier], flags_by_date[later])


def fraud_cases(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Group each client's flagged transactions into cases."""
    return casework.build_cases(compute_rule_flags(spark, source, report_date))


def fraud_summary_totals(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Aggregate flagged transactions by day, rule and city, with all subtotals."""
    return casework.aggregate_alert_totals(
        compute_rule_flags(spark, source, report_date)
    )


def top_risk_clients(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the ten highest-risk clients for each day."""
    return casework.rank_riskiest_clients(
        compute_rule_flags(spark, source, report_date)
    )


def sample_hits_for_review(
    spark: SparkSession, source: Source, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Draw a reproducible weighted sample of flagged transactions per rule and day for auditing."""
    return casework.sample_alerts_for_audit(
        compute_rule_flags(spark, source, report_date)
    )


def rule_precision_recall(
    spark: SparkSession, data_dir: str, report_date: date = BUSINESS_DATE
) -> DataFrame:
    """Compute per-rule and overall precision and recall against analyst verdicts."""
    return rule_tuning.compute_precision_recall(
        compute_rule_flags(spark, data_dir, report_date),
        read_analyst_verdicts(spark, data_dir),
    )


def rule_time_limit_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count the hits the two time-window rules would produce with different time limits."""
    return rule_tuning.count_hits_by_time_limit(get_records(spark, source))


def card_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute card velocity features for each transaction: recent transaction count, failures and spending."""
    transactions_df = get_records(spark, source).operations
    transactions_df = transactions_df.select(
        "transaction_id", "card_num", "transaction_date", "amount", "oper_result"
    )
    return with_velocity_features(materialize(transactions_df)).select(
        "transaction_id",
        "card_num",
        "count_1h",
        "failures_20m",
        "spent_24h",
        "seconds_since_previous",
    )


def blacklist_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each client's transaction volume since their passport was blacklisted."""
    return exposure.compute_blacklist_exposure(get_records(spark, source))


def expiry_watchlist(
    spark: SparkSession, source: Source, first_day: date = BUSINESS_DATE
) -> DataFrame:
    """List passports and contracts expiring within 30 days, with their transaction activity."""
    return exposure.find_expiring_documents(get_records(spark, source), first_day)


def common_point_of_compromise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by unusually many cards in the week before each card's first confirmed fraud."""
    transactions_df = Deliveries.from_parquet(spark, data_dir).operations
    return contagion.find_compromised_terminals(
        transactions_df, read_analyst_verdicts(spark, data_dir)
    )


def spread_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud to connected cards and terminals."""
    return contagion.propagate_risk(
        Deliveries.from_parquet(spark, data_dir).operations,
        read_analyst_verdicts(spark, data_dir),
    )


def lookalike_blacklisted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match client names to find blacklisted people who may be using a new passport."""
    return identities.find_fuzzy_blacklist_matches(
        Deliveries.from_parquet(spark, data_dir)
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked by shared passports, phone numbers or accounts."""
    return identities.group_linked_clients(Deliveries.from_parquet(spark, data_dir))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of hops from each client to a client with a blacklisted passport."""
    return identities.compute_blacklist_distance(
        Deliveries.from_parquet(spark, data_dir)
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct card counts per city from stored daily sketches."""
    warehouse = create_scratch_warehouse(spark)
    summaries.store_card_sketches(warehouse, Deliveries.from_parquet(spark, data_dir))
    return summaries.estimate_active_cards(warehouse)


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate amount quantiles by transaction type and result."""
    return summaries.estimate_amount_quantiles(get_records(spark, source).operations)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and terminals that account for over 0.2% of failed transaction rows, including resends."""
    return summaries.find_failure_heavy_hitters(
        Deliveries.from_parquet(spark, data_dir).valid(TRANSACTIONS)
    )


def approx_blacklist_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly blacklisted clients with a stored Bloom filter that branches can use instead of the full list."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    summaries.store_blacklist_bloom_filter(warehouse, deliveries.valid(BLACKLIST))
    return summaries.screen_against_bloom_filter(warehouse, deliveries.current(CLIENTS))


def rapid_cash_withdrawals(spark: SparkSession, source: Source) -> DataFrame:
    """Find sequences of three successful withdrawals on one card within 30 minutes."""
    return patterns.find_rapid_withdrawals(get_records(spark, source).operations)


def refunds_above_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find cards whose refunds exceed their payments at the same terminal."""
    return patterns.find_excess_refunds(get_records(spark, source).operations)


def unlisted_terminal_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily activity at terminals missing from that day's snapshot."""
    return patterns.find_unlisted_terminal_usage(
        Deliveries.from_parquet(spark, data_dir)
    )


def spending_after_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's spending in the week before and the week after a phone or passport change."""
    return patterns.compare_spending_around_changes(
        Deliveries.from_parquet(spark, data_dir)
    )
