"""Jobs that create, append to, upsert into and maintain warehouse tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwarden.concurrency import run_concurrently
from cardwarden.errors import ConstraintError
from cardwarden.functions.sql import literal, is_in
from cardwarden.operators.upsert import collapse_updates
from cardwarden.queries.common import (
    BUSINESS_DATE,
    FACT_COLUMNS,
    FIRST_RUN_END,
    read_legacy_terminal_versions,
    create_scratch_warehouse,
)
from cardwarden.schemas import BLACKLIST, CARDS, CLIENTS, TERMINALS, TRANSACTIONS, Field
from cardwarden.scratch import materialize
from cardwarden.sources.deliveries import DELIVERY_ORDER, Deliveries, get_batch_dates
from cardwarden.streaming.replay import even_groups
from cardwarden.warehouse.facts import (
    get_fact_tables,
    load_and_reconcile,
    load_blacklist,
    load_transactions,
)
from cardwarden.warehouse.keyed_tables import BucketedTable
from cardwarden.warehouse.layout import (
    DIMENSIONS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    STAGING,
)
from cardwarden.warehouse.mending import RECOVERED, reprocess_transactions
from cardwarden.warehouse.parking import hold_and_release_transactions, read_hold_log
from cardwarden.warehouse.quarantine import append_or_quarantine, quarantine_invalid
from cardwarden.warehouse.table_constraints import NOT_ALLOWED
from cardwarden.warehouse.tables import TableSpec
from cardwarden.warehouse.upkeep import TARGET_FILE_BYTES, run_maintenance


def create_and_clear_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the tables, rerun creation, and return row counts before and after truncating staging."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    terminals_table = warehouse.table(DIMENSIONS[TERMINALS].table)
    warehouse.create_tables()
    run_concurrently(
        spark,
        *(
            partial(warehouse.table(table).replace, deliveries.kept(spec))
            for spec, table in STAGING.items()
        ),
        partial(
            terminals_table.append_unchecked,
            read_legacy_terminal_versions(spark, data_dir),
        ),
    )
    warehouse.create_tables()
    counts_before_df = materialize(warehouse.row_counts()).toDF(
        "table_name", "rows_before"
    )
    warehouse.clear_staging()
    return counts_before_df.join(
        warehouse.row_counts().toDF("table_name", "rows_after"), "table_name"
    )


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earliest terminal snapshot, then publish the rest under the same table name (a no-op)."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    batch_dates = get_batch_dates(deliveries.raw(TERMINALS))
    warehouse.publish(
        "published_terminals", deliveries.on(batch_dates[:1]).raw(TERMINALS)
    )
    return warehouse.publish(
        "published_terminals", deliveries.on(batch_dates[1:]).raw(TERMINALS)
    )


def load_fact_transactions(
    spark: SparkSession, data_dir: str, first_run_end: date = FIRST_RUN_END
) -> DataFrame:
    """Load the transaction facts in two overlapping runs, and return the stored table."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    transactions_df = materialize(deliveries.operations)
    cards_df = deliveries.known(CARDS)
    load_transactions(
        warehouse,
        transactions_df.filter(f"batch_date <= {literal(first_run_end)}"),
        cards_df,
    )
    load_transactions(warehouse, transactions_df, cards_df)
    return (
        warehouse.table(FACT_TRANSACTIONS).read().selectExpr("fact_id", *FACT_COLUMNS)
    )


def load_fact_blacklist(
    spark: SparkSession, data_dir: str, first_run_end: date = FIRST_RUN_END
) -> DataFrame:
    """Load the blacklist facts in two overlapping runs, and return the stored table."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    quarantine_invalid(warehouse, deliveries.raw(BLACKLIST), BLACKLIST)
    for run_deliveries in (deliveries.until(first_run_end), deliveries):
        load_blacklist(warehouse, run_deliveries.valid(BLACKLIST))
    return warehouse.table(FACT_BLACKLIST).read()


def retry_unknown_cards(
    spark: SparkSession, data_dir: str, first_run_end: date = FIRST_RUN_END
) -> DataFrame:
    """Hold and release transactions with unknown cards over two runs, and return how long each was held."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    transactions_df = materialize(deliveries.operations)
    first_run_filter = f"batch_date <= {literal(first_run_end)}"
    hold_and_release_transactions(
        warehouse,
        transactions_df.filter(first_run_filter),
        deliveries.valid(CARDS).filter(first_run_filter),
    )
    hold_and_release_transactions(
        warehouse,
        transactions_df.filter(f"NOT {first_run_filter}"),
        deliveries.valid(CARDS),
    )
    return read_hold_log(warehouse)


def upsert_blacklist_dates(
    spark: SparkSession, data_dir: str, first_run_end: date = FIRST_RUN_END
) -> DataFrame:
    """Upsert the daily blacklists in two runs and replay the second. Only `entry_date` is updated on a match."""
    fields = (
        BLACKLIST.field("passport"),
        BLACKLIST.field("entry_date"),
        Field("first_batch_date", "date"),
    )
    table = BucketedTable(
        create_scratch_warehouse(spark), "blacklist_dates", fields, ["passport"]
    )
    blacklist_df = (
        Deliveries.from_parquet(spark, data_dir)
        .kept(BLACKLIST)
        .selectExpr("*", "batch_date AS first_batch_date")
    )
    first_run_filter = f"first_batch_date <= {literal(first_run_end)}"
    for run_filter in (
        first_run_filter,
        f"NOT {first_run_filter}",
        f"NOT {first_run_filter}",
    ):
        updates_df = collapse_updates(
            blacklist_df.filter(run_filter),
            table.keys,
            ["entry_date"],
            order=["batch_date"],
        )
        table.upsert(updates_df, ["entry_date"])
    return table.read()


def upsert_client_documents(
    spark: SparkSession,
    data_dir: str,
    stored_extract: date = date(2021, 2, 15),
    new_extract: date = BUSINESS_DATE,
) -> DataFrame:
    """Load one client extract, upsert passport and phone details from a newer one, and return each row's outcome."""
    deliveries = Deliveries.from_parquet(spark, data_dir)
    client_spec = DIMENSIONS[CLIENTS]
    fields = client_spec.key_fields + client_spec.tracked_fields
    table = BucketedTable(
        create_scratch_warehouse(spark), "client_documents", fields, client_spec.keys
    )
    update_columns = ["passport_num", "passport_valid_to", "phone"]
    table.upsert(deliveries.on([stored_extract]).kept(CLIENTS), update_columns)
    outcomes_df = table.upsert(
        deliveries.on([new_extract]).kept(CLIENTS), update_columns
    )
    return table.read().join(outcomes_df, table.keys)


def append_with_constraints(
    spark: SparkSession,
    data_dir: str,
    versions_from: date = date(2020, 9, 1),
    lists_after: date = date(2021, 2, 15),
) -> DataFrame:
    """Append newer terminal versions and blacklist entries to tables seeded with older rows, and return each row's status.

    Each batch is first appended atomically. On a constraint violation, valid rows are stored and the rest are quarantined.
    """
    warehouse = create_scratch_warehouse(spark)

    def seed_and_append(
        spec: TableSpec, df: DataFrame, incoming_filter: str, order_by: Sequence[str]
    ) -> DataFrame:
        existing_df = df.filter(f"({incoming_filter}) IS NOT TRUE")
        incoming_df = df.filter(incoming_filter)
        warehouse.table(spec).create(existing_df)
        try:
            warehouse.table(spec).append(incoming_df)
            rejected, status_expr = False, "'stored'"
        except ConstraintError:
            incoming_df = append_or_quarantine(warehouse, spec, incoming_df, order_by)
            rejected, status_expr = (
                True,
                f"coalesce(replace(violation.kind, '{NOT_ALLOWED}', 'bad_flag'), 'stored')",
            )
        common_exprs = (
            f"'{spec.name}' AS table_name",
            f"string({order_by[-1]}) AS row_key",
            f"{rejected} AS batch_refused",
        )
        return existing_df.selectExpr(*common_exprs, "'inherited' AS status").union(
            incoming_df.selectExpr(*common_exprs, status_expr)
        )

    versions_df, entries = read_legacy_terminal_versions(
        spark, data_dir
    ), Deliveries.from_parquet(spark, data_dir)
    entries = entries.valid(BLACKLIST).withColumnRenamed("entry_date", "blacklist_date")
    new_version_filter = f"effective_from >= {literal(versions_from)}"
    new_entry_filter = f"batch_date > {literal(lists_after)}"
    version_status_df, entry_status_df = run_concurrently(
        spark,
        lambda: seed_and_append(
            DIMENSIONS[TERMINALS].table, versions_df, new_version_filter, ["version_id"]
        ),
        lambda: seed_and_append(
            FACT_BLACKLIST, entries, new_entry_filter, DELIVERY_ORDER
        ),
    )
    return version_status_df.union(entry_status_df)


def archive_and_compact_facts(
    spark: SparkSession,
    data_dir: str,
    first_live_day: date = date(2021, 2, 22),
    upkeep_date: date = date(2021, 2, 24),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load facts in three runs, archive old days, compact files, reload all dates, and return live and archived rows."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    transactions_df = materialize(deliveries.operations)
    cards_df = deliveries.known(CARDS)
    for batch_dates in even_groups(
        get_batch_dates(deliveries.until(upkeep_date).raw(TRANSACTIONS)), 3
    ):
        load_transactions(
            warehouse,
            transactions_df.filter(is_in("batch_date", batch_dates)),
            cards_df,
            allow_empty=True,
        )
    run_maintenance(warehouse, first_live_day, target_file_bytes)
    load_transactions(warehouse, transactions_df, cards_df)
    live_df, archive_df = (
        table.read().select(*FACT_COLUMNS) for table in get_fact_tables(warehouse)
    )
    return live_df.selectExpr("*", "'live' AS stored_in").union(
        archive_df.selectExpr("*", "'archive'")
    )


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts, repair and reprocess quarantined transactions, and return each one's recovery status."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = Deliveries.from_parquet(spark, data_dir)
    quarantine_invalid(warehouse, deliveries.raw(TRANSACTIONS), TRANSACTIONS)
    load_and_reconcile(
        warehouse, deliveries.first(TRANSACTIONS), deliveries.known(CARDS)
    )
    recovered_exprs = (
        f"IF(status = '{RECOVERED}', {column}, NULL) AS {column}"
        for column in FACT_COLUMNS[1:4]
    )
    reprocessed_df = reprocess_transactions(warehouse, deliveries.known(CARDS))
    return reprocessed_df.selectExpr(
        "row_id", "transaction_id", "status", *recovered_exprs
    )
