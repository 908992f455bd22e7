"""All-or-nothing loading of transaction files: a single bad row rejects the entire file."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, is_in, total
from cardwarden.operators.constraints import conform
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import TRANSACTIONS
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import get_batch_dates
from cardwarden.sources.feeds import FeedContent
from cardwarden.warehouse.layout import LINEAGE_FIELDS
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

FILE_TRANSACTIONS = TableSpec(
    "file_transactions",
    LINEAGE_FIELDS + TRANSACTIONS.fields,
    partition_by=("batch_date",),
)


def append_valid_files(warehouse: Warehouse, content: FeedContent) -> DataFrame:
    """Append the files whose rows are all valid and have unique ids, skipping rows already loaded.

    Returns one summary row per readable file: its error counts, whether it was accepted, and its row
    count and total amount in the table after the load.
    """
    table = warehouse.table(FILE_TRANSACTIONS)
    df = conform(content.rows.drop("raw_text", "problem"), TRANSACTIONS)
    file_status_df = spill(_validate_files(df, content.files.filter("problem IS NULL")))
    date_filter = is_in("batch_date", get_batch_dates(content.files))
    accepted_df = lookup_join(
        df, file_status_df.filter("accepted"), ["object_key"], "left_semi"
    )
    table.append(
        accepted_df.join(
            table.read().filter(date_filter), ["object_key", "row_id"], "left_anti"
        )
    )

    stored_by_file = table.read().filter(date_filter).groupBy("object_key")
    totals_df = stored_by_file.agg(
        *aliased_columns(row_count="count(*)", amount=total("amount"))
    )
    return file_status_df.join(totals_df, "object_key", "left").selectExpr(
        *file_status_df.columns,
        "coalesce(row_count, 0) AS rows_stored",
        "coalesce(amount, 0) AS amount_stored"
    )


def _validate_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    error_counts_df = df.groupBy("object_key").agg(
        *aliased_columns(
            invalid="count_if(NOT is_valid)",
            repeated="count_if(is_valid) - count(DISTINCT IF(is_valid, transaction_id, NULL))",
        )
    )
    return files_df.join(error_counts_df, "object_key", "left").selectExpr(
        "object_key",
        "coalesce(invalid, 0) AS invalid_rows",
        "coalesce(repeated, 0) AS repeated_rows",
        "coalesce(invalid + repeated, 0) = 0 AS accepted",
    )
