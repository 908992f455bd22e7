"""Document rules: a blacklisted or expired passport, and an expired account contract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal
from cardwarden.operators.labels import explode_labels
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.timelines import point_in_time_join
from cardwarden.records import Records
from cardwarden.rules.definitions import Rule, to_report_rows

DOCUMENT_RULES = (Rule.PASSPORT, Rule.CONTRACT)


def is_expired_expr(valid_to: str, as_of: str) -> str:
    """Build a SQL predicate for document expiry. `valid_to` is inclusive, and null means no expiry."""
    return f"coalesce({valid_to} < {as_of}, false)"


def violates_rule_expr(rule: Rule, report_date: date) -> str:
    """Build a never-null SQL predicate for a document rule violation. The passport rule needs `blacklist_date`."""
    if rule is Rule.PASSPORT:
        return f"(blacklist_date IS NOT NULL OR {is_expired_expr('passport_valid_to', literal(report_date))})"
    return is_expired_expr("valid_to", literal(report_date))


def with_blacklist_date(
    df: DataFrame, blacklist: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `blacklist_date` by joining on `passport_num`. An inner join keeps only blacklisted passports."""
    return lookup_join(
        df,
        blacklist.selectExpr("passport AS passport_num", "blacklist_date"),
        ["passport_num"],
        how,
    )


def evaluate_document_rules(records: Records, report_date: date) -> DataFrame:
    """Return each card with its `client_id` and one boolean column per document rule, named by `Rule.flag`."""
    flags = (
        f"{violates_rule_expr(rule, report_date)} AS {rule.flag}"
        for rule in DOCUMENT_RULES
    )
    return with_blacklist_date(records.holders, records.blacklist).selectExpr(
        "card_num", "client_id", *flags
    )


def find_flagged_cards(
    records: Records, report_date: date, rules: Sequence[Rule] = DOCUMENT_RULES
) -> DataFrame:
    """Return one row per card and violated document rule, with the holder and the rule's `event_type`."""
    holders = (
        with_blacklist_date(records.holders, records.blacklist)
        if Rule.PASSPORT in rules
        else records.holders
    )
    return explode_labels(
        holders,
        {rule.value: violates_rule_expr(rule, report_date) for rule in rules},
        "event_type",
    )


def find_document_hits(
    records: Records, report_date: date, rules: Sequence[Rule] = DOCUMENT_RULES
) -> DataFrame:
    """Return hits for all operations, of any date, by holders whose documents are invalid on the report date.

    Rules are evaluated per card, so both share a single selective join against the operations.
    """
    operations = records.operations.selectExpr(
        "transaction_id", "transaction_date", "card_num"
    )
    flagged_cards = find_flagged_cards(records, report_date, rules)
    hits = lookup_join(
        operations, flagged_cards, ["card_num"], like=records.traffic, sparse=True
    )
    return to_report_rows(hits, "event_type", report_date)


def find_legacy_passport_hits(records: Records, report_date: date) -> DataFrame:
    """Return the hits of the legacy passport check, which treated any non-null passport as blacklisted.

    `confirmed` marks hits that the current rule also raises, so old reports can be reassessed.
    """
    flagged_cards = (
        with_blacklist_date(records.holders, records.blacklist)
        .filter(
            f"passport_num IS NOT NULL OR {is_expired_expr('passport_valid_to', literal(report_date))}"
        )
        .selectExpr(
            "card_num",
            "passport_num AS passport",
            f"{violates_rule_expr(Rule.PASSPORT, report_date)} AS confirmed",
        )
    )
    operations = records.operations.selectExpr(
        "transaction_id", "transaction_date AS event_dt", "card_num"
    )
    return lookup_join(
        operations, flagged_cards, ["card_num"], like=records.traffic
    ).drop("card_num")


def find_point_in_time_document_hits(records: Records) -> DataFrame:
    """Return operations whose holder's documents were invalid as of the transaction day.

    Unlike `find_document_hits`, results are unaffected by a later expiry, renewal or change of owner.
    """
    document_history = records.holder_timeline(
        ["valid_to"], ["passport_num", "passport_valid_to"]
    ).filter("has_holder")
    operations = records.operations.selectExpr(
        "transaction_id", "transaction_date", "transaction_day", "card_num"
    )
    return (
        point_in_time_join(
            operations,
            with_blacklist_date(document_history, records.blacklist),
            "card_num",
            "transaction_day",
            "inner",
        )
        .selectExpr(
            "transaction_id",
            "transaction_date AS event_dt",
            "client_id",
            "coalesce(blacklist_date <= transaction_day, false) AS passport_listed",
            f"{is_expired_expr('passport_valid_to', 'transaction_day')} AS passport_expired",
            f"{is_expired_expr('valid_to', 'transaction_day')} AS contract_expired",
        )
        .filter("passport_listed OR passport_expired OR contract_expired")
    )
