"""Activity of clients with blacklisted passports or expiring documents."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, aliased_columns, total
from cardwarden.operators.lookup import lookup_join
from cardwarden.records import Records
from cardwarden.rules.documents import with_blacklist_date
from cardwarden.schemas import ACCOUNTS, CLIENTS, IS_SUCCESS


def compute_blacklist_exposure(records: Records) -> DataFrame:
    """Summarize each blacklisted client's cards, and their successful operations on or after the blacklist date."""
    blacklist_df = records.blacklist
    clients_df = with_blacklist_date(
        records.current(CLIENTS).select("client_id", "passport_num"),
        blacklist_df,
        "inner",
    )
    cards_df = with_blacklist_date(records.holders, blacklist_df, "inner").select(
        "card_num", "client_id", "blacklist_date"
    )
    successful_df = records.operations.filter(IS_SUCCESS).select(
        "card_num", "transaction_date", "transaction_day", "amount"
    )
    activity_df = (
        lookup_join(successful_df, cards_df, ["card_num"])
        .filter("transaction_day >= blacklist_date")
        .groupBy("client_id")
        .agg(
            *aliased_columns(
                operations="count(*)",
                amount=total("amount"),
                last_dt="max(transaction_date)",
            )
        )
    )
    return (
        clients_df.join(
            cards_df.groupBy("client_id").agg(*aliased_columns(cards="count(*)")),
            "client_id",
            "left",
        )
        .join(activity_df, "client_id", "left")
        .selectExpr(
            "client_id",
            "passport_num AS passport",
            "blacklist_date",
            "coalesce(cards, 0) AS card_count",
            "coalesce(operations, 0) AS operation_count",
            "coalesce(amount, 0) AS total_amount",
            "last_dt",
        )
    )


def find_expiring_documents(
    records: Records, start_date: date, days: int = 30
) -> DataFrame:
    """Find passports and account contracts expiring in the `days` days from `start_date`, with their activity."""
    in_expiry_window = f"last_valid_day BETWEEN {literal(start_date)} AND {literal(start_date + timedelta(days - 1))}"
    passport_exprs = (
        "'passport' AS document",
        "client_id AS document_key",
        "passport_valid_to AS last_valid_day",
    )
    contract_exprs = (
        "'contract' AS document",
        "account_id AS document_key",
        "valid_to AS last_valid_day",
    )

    def select_expiring(
        passports_df: DataFrame, contracts_df: DataFrame, extra_col: str
    ) -> DataFrame:
        return (
            passports_df.selectExpr(*passport_exprs, extra_col)
            .union(contracts_df.selectExpr(*contract_exprs, extra_col))
            .filter(in_expiry_window)
        )

    cards_df = select_expiring(records.holders, records.holders, "card_num")
    activity_df = (
        lookup_join(
            records.operations.select("card_num", "transaction_date"),
            cards_df,
            ["card_num"],
        )
        .groupBy("document", "document_key")
        .agg(*aliased_columns(operations="count(*)", last_dt="max(transaction_date)"))
    )
    documents_df = select_expiring(
        records.current(CLIENTS), records.current(ACCOUNTS), "client_id"
    )
    return documents_df.join(
        activity_df, ["document", "document_key"], "left"
    ).selectExpr(
        "document",
        "document_key",
        "client_id",
        "last_valid_day",
        "coalesce(operations, 0) AS operation_count",
        "last_dt",
    )
