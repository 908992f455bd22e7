"""Denormalized views that enrich operations with dimension attributes."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal
from cardwarden.functions.text import full_name
from cardwarden.operators.history import OPEN_END_DATE
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.timelines import merge_equal_periods, point_in_time_join
from cardwarden.records import Records
from cardwarden.rules.documents import with_blacklist_date
from cardwarden.schemas import TERMINALS

_LOCATION_COLUMNS = ("terminal_city", "terminal_address")


def enrich_with_current_dimensions(records: Records) -> DataFrame:
    """Join operations to current cardholder and terminal attributes, dropping those that lack either match."""
    operation_cols = ("transaction_id", "transaction_date", "amount", "card_num")
    holder_cols = ("account_id", "valid_to", "client_id", "passport_num")
    holders_df = with_blacklist_date(records.holders, records.blacklist).selectExpr(
        "card_num", *holder_cols, f"{full_name()} AS fio", "blacklist_date"
    )
    with_holders_df = lookup_join(
        records.operations.selectExpr(*operation_cols, "terminal_id"),
        holders_df,
        ["card_num"],
        like=records.traffic,
    )
    return lookup_join(
        with_holders_df, records.terminals, ["terminal_id"], like=records.traffic
    ).selectExpr(
        *operation_cols,
        *holder_cols,
        "fio",
        "terminal_id",
        *_LOCATION_COLUMNS,
        "blacklist_date",
    )


def with_records_of_the_day(records: Records) -> DataFrame:
    """Add dimension attributes as of each operation's day, or nulls where none had been delivered."""
    operation_cols = ("transaction_id", "transaction_date")
    operations_df = records.operations.selectExpr(
        *operation_cols, "transaction_day", "card_num", "terminal_id"
    )
    holder_history_df = records.holder_timeline(["valid_to"], ["passport_num", "phone"])
    with_holders_df = point_in_time_join(
        operations_df, holder_history_df, "card_num", "transaction_day"
    )
    terminal_history_df = records.timeline(TERMINALS, _LOCATION_COLUMNS)
    return point_in_time_join(
        with_holders_df,
        terminal_history_df,
        "terminal_id",
        "transaction_day",
        like=operations_df,
    ).selectExpr(
        *operation_cols,
        "account_id",
        "valid_to",
        "client_id",
        "passport_num",
        "phone",
        *_LOCATION_COLUMNS,
    )


def get_ownership_periods(records: Records) -> DataFrame:
    """Return the maximal contiguous periods in which a card belonged to one client, regardless of account."""
    periods_df = merge_equal_periods(
        records.account_timeline(), "card_num", ["client_id"]
    )
    return periods_df.filter("client_id IS NOT NULL").selectExpr(
        "card_num",
        "client_id",
        "since AS effective_from",
        f"coalesce(until, {literal(OPEN_END_DATE.date())}) AS effective_to",
    )
