"""Late-arriving card handling: hold transactions that precede their card and would otherwise be quarantined."""

from pyspark.sql import DataFrame

from cardwarden.concurrency import run_concurrently
from cardwarden.functions.sql import aliased_columns
from cardwarden.operators.dedupe import first_per_key
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import Field
from cardwarden.scratch import spill
from cardwarden.warehouse.facts import get_fact_tables, filter_new_transactions
from cardwarden.warehouse.layout import BATCH_DATE, FACT_TRANSACTIONS, OPERATION_FIELDS
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

HELD_TRANSACTIONS = TableSpec(
    "held_transactions", OPERATION_FIELDS, partition_by=("batch_date",)
)
RELEASED_TRANSACTIONS = TableSpec(
    "released_transactions",
    (
        Field("transaction_id", "bigint"),
        Field("card_num"),
        BATCH_DATE,
        Field("released_on", "date"),
    ),
)


def hold_and_release_transactions(
    warehouse: Warehouse, transactions: DataFrame, cards: DataFrame
) -> None:
    """Hold transactions whose card was unknown on their batch date, and release those whose card has since arrived.

    `cards` must contain all valid card rows received so far. Released rows are written before they are removed
    from the holding table, so retrying an interrupted run neither loses nor duplicates rows.
    """
    hold_table, fact_table, release_table = map(
        warehouse.table, (HELD_TRANSACTIONS, FACT_TRANSACTIONS, RELEASED_TRANSACTIONS)
    )
    card_first_seen = cards.groupBy("card_num").agg(
        *aliased_columns(released_on="min(batch_date)")
    )
    candidates = transactions.selectExpr(*HELD_TRANSACTIONS.columns).unionByName(
        hold_table.read()
    )
    early_arrivals = lookup_join(
        candidates, card_first_seen, ["card_num"], "left"
    ).filter("released_on IS NULL OR released_on > batch_date")
    held = spill(first_per_key(early_arrivals, ["transaction_id"], ["batch_date"]))
    released = held.filter("released_on IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        lambda: fact_table.append(
            filter_new_transactions(released, *get_fact_tables(warehouse))
        ),
        lambda: release_table.append(filter_new_transactions(released, release_table)),
    )
    hold_table.replace(held.filter("released_on IS NULL"))


def read_hold_log(warehouse: Warehouse) -> DataFrame:
    """Return every transaction ever held, with its wait time in days (null if it is still on hold)."""
    hold_history = (
        warehouse.table(RELEASED_TRANSACTIONS)
        .read()
        .unionByName(
            warehouse.table(HELD_TRANSACTIONS).read(), allowMissingColumns=True
        )
    )
    return hold_history.selectExpr(
        "transaction_id",
        "card_num",
        "batch_date AS parked_on",
        "released_on",
        "datediff(released_on, batch_date) AS days_waited",
    )
