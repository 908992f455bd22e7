"""Load reconciliation and arrival delay reports for the transaction feed."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, over, total
from cardwarden.operators.constraints import conform
from cardwarden.operators.dedupe import first_per_key
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import CARDS, TRANSACTIONS
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import DELIVERY_ORDER, Deliveries


def reconcile_load(deliveries: Deliveries) -> DataFrame:
    """Count invalid, duplicate, unknown-card and loaded rows per batch date, with amounts for the last three.

    Duplicates are derived as valid rows minus deduplicated operations, which avoids joining each row to
    its first delivery.
    """
    conformed = conform(deliveries.raw(TRANSACTIONS), TRANSACTIONS)
    received_totals = conformed.groupBy("batch_date").agg(
        *aliased_columns(
            rows_received="count(*)",
            rows_valid="count_if(is_valid)",
            amount_valid=total("amount", "is_valid"),
        )
    )
    known_cards = (
        deliveries.known(CARDS).distinct().selectExpr("card_num", "true AS is_known")
    )
    operations = deliveries.operations.select(
        "transaction_id", "batch_date", "card_num", "amount"
    )
    operations = lookup_join(operations, known_cards, ["card_num"], "left")
    operation_totals = operations.groupBy("batch_date").agg(
        *aliased_columns(
            rows_unknown_card="count_if(is_known IS NULL)",
            rows_loaded="count(is_known)",
            amount_unknown_card=total("amount", "is_known IS NULL"),
            amount_loaded=total("amount", "is_known"),
        )
    )
    zero_fill_exprs = (
        f"coalesce({column}, 0) AS {column}" for column in operation_totals.columns[1:]
    )
    return (
        received_totals.join(operation_totals, "batch_date", "left")
        .selectExpr(*received_totals.columns, *zero_fill_exprs)
        .selectExpr(
            "batch_date",
            "rows_received",
            "rows_received - rows_valid AS rows_invalid",
            "rows_valid - rows_unknown_card - rows_loaded AS rows_duplicate",
            "rows_unknown_card",
            "rows_loaded",
            "CAST(amount_valid - amount_unknown_card - amount_loaded AS decimal(22,2)) AS amount_duplicate",
            "amount_unknown_card",
            "amount_loaded",
        )
    )


def find_conflicting_resends(deliveries: Deliveries) -> DataFrame:
    """Return valid resends that differ from the first delivery. A load drops these silently.

    The few duplicate ids are found by counting first, so only their rows are parsed and shuffled.
    """
    raw = deliveries.raw(TRANSACTIONS)
    keys = [TRANSACTIONS.key]
    duplicate_ids = spill(raw.groupBy(*keys).count().filter("count > 1").select(*keys))
    valid_rows = spill(
        conform(
            lookup_join(raw, duplicate_ids, keys, "left_semi"), TRANSACTIONS
        ).filter("is_valid")
    )
    originals = first_per_key(valid_rows, keys, DELIVERY_ORDER).selectExpr(
        *keys, "struct(*) AS original"
    )
    changed_column_exprs = (
        f"IF({field.name} <> original.{field.name}, '{field.source}', NULL)"
        for field in TRANSACTIONS.fields
    )
    return (
        lookup_join(valid_rows, originals, keys)
        .selectExpr(
            "row_id",
            "batch_date",
            "transaction_id",
            "original.row_id AS first_row_id",
            f"concat_ws(',', {', '.join(changed_column_exprs)}) AS changed_columns",
            "CAST(amount - original.amount AS decimal(12,2)) AS amount_difference",
        )
        .filter("changed_columns <> ''")
    )


def compute_arrival_delays(operations: DataFrame) -> DataFrame:
    """Return the operation count, total amount and cumulative share arrived per transaction day and delay in days."""
    partition_columns = ["transaction_day"]
    return (
        operations.selectExpr(
            *partition_columns,
            "datediff(batch_date, transaction_day) AS delay_days",
            "amount",
        )
        .groupBy(*partition_columns, "delay_days")
        .agg(*aliased_columns(operation_count="count(*)", total_amount=total("amount")))
        .selectExpr(
            "*",
            f"sum(operation_count) {over(partition_columns, ['delay_days'])} / sum(operation_count) {over(partition_columns)} AS share_arrived",
        )
    )
