"""Incremental report of the hits that a load adds. Its cost scales with the changes, not the full history.

Each report saves the state its rules were evaluated against: every card's holder and document status,
and every terminal's city. The next report diffs against that state. An operation is evaluated only if it
is new, if its state changed, or if it is close in time to such an operation of the same client.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwarden.concurrency import run_concurrently
from cardwarden.functions.sql import literal, is_in
from cardwarden.operators.labels import explode_labels
from cardwarden.operators.lookup import lookup_join
from cardwarden.plans.timed_hits import MAX_WINDOW_SECONDS, find_timed_hits
from cardwarden.records import CLIENT_DETAILS
from cardwarden.rules.cities import with_client
from cardwarden.rules.definitions import Rule, to_report_rows
from cardwarden.rules.documents import DOCUMENT_RULES, evaluate_document_rules
from cardwarden.schemas import CLIENTS, Field
from cardwarden.scratch import spill
from cardwarden.warehouse.layout import ADDED_FRAUD_HITS
from cardwarden.warehouse.partial_refresh import RefreshScope
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

_REPORT_DATE = Field("report_dt", "date", required=True)

CARD_RULE_STATE = TableSpec(
    "judged_cards",
    (
        Field("card_num"),
        Field("client_id"),
        *(Field(rule.flag, "boolean") for rule in DOCUMENT_RULES),
        _REPORT_DATE,
    ),
    partition_by=(_REPORT_DATE.name,),
)
TERMINAL_RULE_STATE = TableSpec(
    "judged_terminals",
    (Field("terminal_id"), Field("terminal_city"), _REPORT_DATE),
    partition_by=(_REPORT_DATE.name,),
)


class _RuleContext(NamedTuple):
    """The cardholder and terminal state that one report's rules are evaluated against."""

    holders: DataFrame
    terminals: DataFrame


def publish_added_hits(
    warehouse: Warehouse, report_date: date, rules: tuple[Rule, ...] = tuple(Rule)
) -> None:
    """Write the hits added since the latest earlier incremental report to the `report_date` partition.

    Operations count as new if they were delivered after that report's date. The first report includes all hits.
    """
    records, (card_state, terminal_state) = warehouse.records(), map(
        warehouse.table, (CARD_RULE_STATE, TERMINAL_RULE_STATE)
    )
    previous_date_df = (
        card_state.read()
        .filter(f"report_dt < {literal(report_date)}")
        .selectExpr("max(report_dt)")
    )
    previous_date = previous_date_df.first()[0]
    watermark = literal(previous_date or date.min)
    previous = _RuleContext(
        *(
            table.read().filter(f"report_dt = {watermark}")
            for table in (card_state, terminal_state)
        )
    )
    terminal_cities = records.terminals.select("terminal_id", "terminal_city")
    current = _RuleContext(
        spill(evaluate_document_rules(records, report_date)), spill(terminal_cities)
    )
    operations = records.operations.selectExpr(
        "*", f"batch_date > {watermark} AS is_new"
    )

    timed_hits = (
        _added_timed_hits(operations, previous, current)
        if previous_date
        else find_timed_hits(with_client(operations, current), current)
    )
    hits = _added_document_hits(operations, previous, current).unionByName(
        timed_hits, True
    )
    hits = hits.filter(is_in("event_type", (rule.value for rule in rules)))
    enriched_hits = lookup_join(
        spill(hits),
        records.current(CLIENTS).select("client_id", *CLIENT_DETAILS),
        ["client_id"],
    )
    report = to_report_rows(
        enriched_hits.withColumnRenamed("event_dt", "transaction_date"),
        "event_type",
        report_date,
    )

    def write_partition(spec: TableSpec, df: DataFrame) -> None:
        partition_df = df.drop("report_dt").selectExpr(
            "*", f"{literal(report_date)} AS report_dt"
        )
        warehouse.table(spec).replace_partitions(partition_df, [report_date])

    run_concurrently(
        warehouse.spark,
        lambda: write_partition(ADDED_FRAUD_HITS, report),
        lambda: write_partition(TERMINAL_RULE_STATE, current.terminals),
    )
    # Write the card state last, because the next run reads its watermark from this table.
    write_partition(CARD_RULE_STATE, current.holders)


def read_added_hits(warehouse: Warehouse) -> DataFrame:
    """Read the added hits for all report dates."""
    return warehouse.table(ADDED_FRAUD_HITS).read().drop("report_id")


def _added_document_hits(
    operations: DataFrame, previous: _RuleContext, current: _RuleContext
) -> DataFrame:
    """Return document rule hits for new operations on flagged cards and all operations on newly flagged cards."""

    def get_flagged_cards(context: _RuleContext) -> DataFrame:
        return explode_labels(
            context.holders,
            {rule.value: rule.flag for rule in DOCUMENT_RULES},
            "event_type",
        )

    newly_flagged = get_flagged_cards(current).join(
        get_flagged_cards(previous), ["card_num", "event_type"], "left_anti"
    )
    hit_columns = (
        "event_type",
        "transaction_id",
        "transaction_date AS event_dt",
        "client_id",
    )
    projected = operations.select(
        "transaction_id", "transaction_date", "card_num", "is_new"
    )
    new_hits = lookup_join(
        projected.filter("is_new"),
        get_flagged_cards(current),
        ["card_num"],
        sparse=True,
    )
    retroactive_hits = lookup_join(
        projected.filter("NOT is_new"), newly_flagged, ["card_num"], sparse=True
    )
    return new_hits.selectExpr(*hit_columns).union(
        retroactive_hits.selectExpr(*hit_columns)
    )


def _added_timed_hits(
    operations: DataFrame, previous: _RuleContext, current: _RuleContext
) -> DataFrame:
    """Return time-window hits around each change, excluding those the old operations had under the previous state."""
    holder_columns = ["card_num", "client_id"]
    terminal_columns = ["terminal_id", "terminal_city"]
    projected = operations.select(
        "transaction_date", "card_num", "terminal_id", "is_new"
    )
    changed_cards = current.holders.join(
        previous.holders, holder_columns, "left_anti"
    ).select("card_num")
    changed_terminals = current.terminals.join(
        previous.terminals, terminal_columns, "left_anti"
    ).select("terminal_id")
    affected = projected.filter("is_new")
    for changed_keys in (changed_cards, changed_terminals):
        affected = affected.unionByName(
            lookup_join(
                projected, changed_keys, changed_keys.columns, "left_semi", sparse=True
            )
        )
    scope = RefreshScope(
        with_client(affected, current, like=projected), "client_id", MAX_WINDOW_SECONDS
    )
    window_operations = spill(
        scope.held_context(operations, current.holders).drop(
            "oper_type", "batch_date", "transaction_day"
        )
    )
    current_hits, previous_hits = run_concurrently(
        operations.sparkSession,
        lambda: find_timed_hits(window_operations, current),
        lambda: find_timed_hits(
            with_client(
                window_operations.filter("NOT is_new").drop("client_id"), previous
            ),
            previous,
        ),
    )
    hit_key = "struct(event_type, transaction_id, later_transaction_id) AS hit"
    added_hits = current_hits.selectExpr("*", hit_key).join(
        previous_hits.selectExpr(hit_key), "hit", "left_anti"
    )
    return scope.inside(spill(added_hits.drop("hit")))
