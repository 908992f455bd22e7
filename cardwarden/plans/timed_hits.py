"""Incrementally maintain the hits of the two time-window rules without rescanning the full history."""

from pyspark.sql import DataFrame

from cardwarden.concurrency import run_concurrently
from cardwarden.operators.labels import symmetric_diff
from cardwarden.records import Records
from cardwarden.rules.cities import find_city_pairs, with_city, with_client
from cardwarden.rules.definitions import (
    CITY_LIMIT_SECONDS,
    GUESSING_LIMIT_SECONDS,
    Rule,
)
from cardwarden.rules.guessing import find_last_attempts
from cardwarden.schemas import CARDS, Field
from cardwarden.scratch import materialize, spill_unless_scan
from cardwarden.warehouse.facts import load_transactions
from cardwarden.warehouse.partial_refresh import EVENT_DAY, RefreshScope
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

# A time-window hit depends only on the same client's operations within this many seconds of it.
MAX_WINDOW_SECONDS = max(CITY_LIMIT_SECONDS, GUESSING_LIMIT_SECONDS)

TIMED_HITS = TableSpec(
    "timed_hits",
    (
        Field("event_type", required=True),
        Field("transaction_id", "bigint", required=True),
        Field("later_transaction_id", "bigint"),
        Field("event_dt", "timestamp_ntz", required=True),
        Field("client_id", required=True),
        EVENT_DAY,
    ),
    partition_by=(EVENT_DAY.name,),
)


def rebuild_timed_hits(
    warehouse: Warehouse, records: Records, operations: DataFrame
) -> None:
    """Load all operations to date as facts and rebuild their hits. Rerun when cardholders or terminals change."""
    table = warehouse.table(TIMED_HITS)
    run_concurrently(
        warehouse.spark,
        lambda: load_transactions(
            warehouse, operations, records.known(CARDS), allow_empty=True
        ),
        lambda: table.replace(
            materialize(find_timed_hits(with_client(operations, records), records))
        ),
    )


def add_delivery(
    warehouse: Warehouse, records: Records, delivery: DataFrame
) -> DataFrame:
    """Load one delivery, which may contain arbitrarily late data, and return the 'added' and 'withdrawn' hits.

    Only the clients in the delivery are reevaluated, on the days within an hour of their new operations.
    """
    new_operations = with_client(
        delivery.select("card_num", "transaction_date"), records
    )
    scope, _ = run_concurrently(
        warehouse.spark,
        lambda: RefreshScope(new_operations, "client_id", MAX_WINDOW_SECONDS),
        lambda: load_transactions(
            warehouse, delivery, records.known(CARDS), allow_empty=True
        ),
    )
    table = warehouse.table(TIMED_HITS)
    hits = materialize(
        find_timed_hits(
            scope.held_context(warehouse.records().operations, records.holders), records
        )
    )
    key_columns = ("event_type", "transaction_id", "later_transaction_id", "event_dt")
    old_hits, new_hits = (
        scope.inside(df).select(*key_columns) for df in (scope.stored(table), hits)
    )
    changes = materialize(
        symmetric_diff(old_hits, new_hits, came="added", went="withdrawn")
    )
    scope.replace(table, hits)
    return changes


def find_timed_hits(client_operations: DataFrame, records: Records) -> DataFrame:
    """Find different-city and amount-guessing hits among operations that have a `client_id`.

    Only cardholders and terminals are read from `records`.
    """
    base_columns = ("transaction_id", "transaction_date", "client_id", "terminal_id")
    operations = spill_unless_scan(
        client_operations.select(*base_columns, "card_num", "amount", "oper_result")
    )
    city_pairs = find_city_pairs(
        with_city(operations.select(*base_columns), records).drop("terminal_id")
    )
    last_attempts = with_client(
        find_last_attempts(operations), records, like=operations
    )
    hit_columns = ("transaction_id", "transaction_date AS event_dt", "client_id")
    return city_pairs.selectExpr(
        f"{Rule.DIFFERENT_CITIES.label} AS event_type",
        *hit_columns,
        "later_transaction_id",
    ).union(
        last_attempts.selectExpr(
            Rule.AMOUNT_GUESSING.label, *hit_columns, "bigint(NULL)"
        )
    )
