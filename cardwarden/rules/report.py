"""Combine the fraud rules into report rows or per-operation flags."""

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal
from cardwarden.functions.times import DAY, day_of
from cardwarden.operators.labels import explode_labels
from cardwarden.operators.lookup import lookup_join
from cardwarden.records import Records
from cardwarden.rules.cities import (
    VISIT_KEY,
    find_city_hits,
    find_leading_visits,
    with_city,
)
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.rules.documents import (
    DOCUMENT_RULES,
    find_document_hits,
    evaluate_document_rules,
)
from cardwarden.rules.guessing import find_guessing_hits, mark_last_attempts
from cardwarden.scratch import spill_unless_scan, spill

ANY_FLAG = f"({' OR '.join(rule.flag for rule in Rule)})"


def compute_report_hits(records: Records, settings: ReportSettings) -> DataFrame:
    """Return one row per hit of each enabled rule, without deduplication."""
    records = _prune_input_records(settings, records)
    hit_dfs = []
    if document_rules := [rule for rule in DOCUMENT_RULES if rule in settings.rules]:
        hit_dfs.append(
            find_document_hits(records, settings.report_date, document_rules)
        )
    if Rule.DIFFERENT_CITIES in settings.rules:
        city_hits = find_city_hits(records, settings)
        hit_dfs.append(
            city_hits.drop("source_terminal_address", "destination_terminal_address")
        )
    if Rule.AMOUNT_GUESSING in settings.rules:
        hit_dfs.append(find_guessing_hits(records, settings))
    hits = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), hit_dfs
    )
    return _filter_to_report_period(settings, hits, "event_dt")


def flag_operations(records: Records, settings: ReportSettings) -> DataFrame:
    """Return every operation with one boolean column per rule, named by `Rule.flag`.

    A rule flags the operation that its hit refers to, so only the first of a city pair is flagged. Also adds
    `is_success`, plus `client_id` and `terminal_city`, which are null when unknown. Operations without a
    holder are never flagged.
    """
    records = _prune_input_records(settings, records)
    operations = records.operations.selectExpr(
        "transaction_id",
        "transaction_date",
        "transaction_day",
        "amount",
        "card_num",
        "terminal_id",
        "oper_result",
    )
    with_document_flags = lookup_join(
        operations,
        evaluate_document_rules(records, settings.report_date),
        ["card_num"],
        "left",
        records.traffic,
    )
    visits = spill_unless_scan(
        with_city(with_document_flags, records, "left", records.traffic)
    )
    marked = mark_last_attempts(
        visits, settings.guessing_limit_seconds, settings.require_failed
    )
    leading_visits = spill(
        find_leading_visits(records, settings.city_limit_seconds, visits)
    )
    evaluated = lookup_join(
        marked,
        leading_visits.selectExpr("*", "true AS leads_pair"),
        VISIT_KEY,
        "left",
        visits,
        sparse=True,
    )
    predicates = {
        **{rule: rule.flag for rule in DOCUMENT_RULES},
        Rule.DIFFERENT_CITIES: "leads_pair IS NOT NULL",
        Rule.AMOUNT_GUESSING: "guessing_seconds IS NOT NULL",
    }
    return _filter_to_report_period(settings, evaluated, "transaction_date").selectExpr(
        *(column for column in operations.columns if column != "oper_result"),
        "is_success",
        "client_id",
        "terminal_city",
        *(
            f"{rule in settings.rules} AND client_id IS NOT NULL AND {predicates[rule]} AS {rule.flag}"
            for rule in Rule
        ),
    )


def explode_alerts(flags: DataFrame) -> DataFrame:
    """Return one row per operation and triggered rule, with that rule's `event_type`."""
    return explode_labels(flags, {rule.value: rule.flag for rule in Rule}, "event_type")


def _prune_input_records(settings: ReportSettings, records: Records) -> Records:
    """Drop operations before `first_day`, keeping a lookback for guessing patterns that start earlier."""
    if settings.first_day is None:
        return records
    lookback_start = settings.first_day - timedelta(
        math.ceil(settings.guessing_limit_seconds / DAY)
    )
    return records.with_operations(
        records.operations.filter(f"transaction_day >= {literal(lookback_start)}")
    )


def _filter_to_report_period(
    settings: ReportSettings, df: DataFrame, time_column: str
) -> DataFrame:
    return (
        df.filter(f"{day_of(time_column)} >= {literal(settings.first_day)}")
        if settings.first_day
        else df
    )
