"""Reprocessing of quarantined transactions: repair common formatting errors and load the rows that are now valid."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import is_in, struct
from cardwarden.operators.constraints import conform
from cardwarden.operators.dedupe import flag_duplicates
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import TRANSACTIONS
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import get_batch_dates
from cardwarden.warehouse.facts import (
    get_fact_tables,
    mark_known_cards,
    read_candidate_ids,
)
from cardwarden.warehouse.layout import FACT_TRANSACTIONS, OPERATION_FIELDS, QUARANTINE
from cardwarden.warehouse.screening import INVALID, UNKNOWN_CARD
from cardwarden.warehouse.store import Warehouse

RECOVERED = "recovered"

_CARD_WITHOUT_SPACES = "replace(card_num, ' ', '')"
_FORMATTED_CARD = f"regexp_replace({_CARD_WITHOUT_SPACES}, '(....)(?=.)', '$1 ')"
_DOTTED_TIMESTAMP_PATTERN = r"r'\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)\z'"

# Per-column SQL that normalizes dd.MM.yyyy HH:mm timestamps, amounts with spaces, and card number spacing.
_REPAIR_EXPRESSIONS = {
    "transaction_date": f"regexp_replace(transaction_date, {_DOTTED_TIMESTAMP_PATTERN}, '$3-$2-$1 $4:00')",
    "amount": "replace(amount, ' ', '')",
    "card_num": rf"IF({_CARD_WITHOUT_SPACES} RLIKE r'\A\d{{16}}\z', {_FORMATTED_CARD}, card_num)",
}

_ORDER_COLUMNS = ("batch_date", "object_key", "row_id")
_RECOVERABLE_REASONS = (INVALID, UNKNOWN_CARD)


def reprocess_transactions(warehouse: Warehouse, cards: DataFrame) -> DataFrame:
    """Repair and revalidate invalid and unknown-card transactions, returning each with its `status`.

    Rows marked 'recovered' are appended to the fact table. They are removed from quarantine, along with any
    'duplicate' of an existing fact or an earlier recovered row. The rest stay quarantined with their original
    values. Facts are written first, so retrying an interrupted run neither loses nor duplicates rows.
    """
    quarantine = warehouse.table(QUARANTINE)
    quarantined = quarantine.read().filter(f"source_table = '{TRANSACTIONS.name}'")
    repaired = spill(
        mark_known_cards(
            conform(
                _repair_quarantined_rows(
                    quarantined.filter(is_in("reason", _RECOVERABLE_REASONS))
                ),
                TRANSACTIONS,
            ),
            cards,
        )
    )
    existing_ids = (
        read_candidate_ids(repaired, *get_fact_tables(warehouse))
        .selectExpr("*", "true AS is_fact")
        .distinct()
    )
    is_loadable = "is_valid AND is_known"
    flagged = flag_duplicates(
        lookup_join(repaired, existing_ids, [TRANSACTIONS.key], "left"),
        [TRANSACTIONS.key],
        _ORDER_COLUMNS,
        is_loadable,
    )
    status_expr = f"""CASE WHEN NOT is_valid THEN '{INVALID}' WHEN NOT is_known THEN '{UNKNOWN_CARD}'
                      WHEN is_fact OR is_repeat THEN 'duplicate' ELSE '{RECOVERED}' END"""
    revalidated = spill(flagged.selectExpr("*", f"{status_expr} AS status"))

    is_still_rejected = is_in("status", _RECOVERABLE_REASONS)
    if batch_dates := get_batch_dates(revalidated.filter(f"NOT {is_still_rejected}")):
        warehouse.table(FACT_TRANSACTIONS).append(
            revalidated.filter(f"status = '{RECOVERED}'")
        )
        remaining = quarantined.filter(
            f"NOT {is_in('reason', _RECOVERABLE_REASONS)}"
        ).union(revalidated.filter(is_still_rejected).select("entry.*"))
        partitions = [(TRANSACTIONS.name, batch_date) for batch_date in batch_dates]
        quarantine.replace_partitions(
            remaining.filter(is_in("batch_date", batch_dates)), partitions
        )
    cast_exprs = (
        f"CAST({field.name} AS {field.type}) AS {field.name}"
        for field in OPERATION_FIELDS
    )
    return revalidated.selectExpr(*cast_exprs, "object_key", "row_id", "status")


def _repair_quarantined_rows(quarantined: DataFrame) -> DataFrame:
    """Parse quarantined rows back into source columns and repair them, keeping each original row in `entry`."""
    string_schema = ", ".join(
        f"{column} string" for column in TRANSACTIONS.source_columns
    )
    parse_expr = f"from_json(raw_values, '{string_schema}') AS raw"
    parsed = quarantined.selectExpr(
        *_ORDER_COLUMNS, f"{struct(quarantined.columns)} AS entry", parse_expr
    )
    repair_exprs = (
        f"{_REPAIR_EXPRESSIONS.get(column, column)} AS {column}"
        for column in TRANSACTIONS.source_columns
    )
    return parsed.select(*_ORDER_COLUMNS, "entry", "raw.*").selectExpr(
        *_ORDER_COLUMNS, "entry", *repair_exprs
    )
