"""Roll back one date's faulty delivery after it has been loaded into the warehouse."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from cardwarden.concurrency import run_concurrently
from cardwarden.dates import DateLike
from cardwarden.functions.sql import is_in, struct
from cardwarden.functions.times import format_date
from cardwarden.operators.lookup import lookup_join
from cardwarden.plans.loads import publish_report
from cardwarden.rules.definitions import ReportSettings
from cardwarden.schemas import BLACKLIST, CARDS, TRANSACTIONS, DeliverySpec
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import Deliveries
from cardwarden.warehouse.facts import get_fact_tables, filter_known_cards
from cardwarden.warehouse.layout import DIMENSIONS, FACT_BLACKLIST, FACT_TRANSACTIONS
from cardwarden.warehouse.store import Warehouse

_STORED_FACT_COLUMNS = (*TRANSACTIONS.columns, "batch_date", "transaction_day")


def roll_back_delivery(
    warehouse: Warehouse,
    deliveries: Deliveries,
    batch_date: DateLike,
    settings: ReportSettings,
) -> DataFrame:
    """Recompute dimensions, facts and one report as if the rows of `batch_date` had never been delivered.

    `deliveries` must contain everything the warehouse was loaded from. Only the keys of the withdrawn rows
    are recomputed, and only changed partitions are rewritten. The rollback is idempotent.
    Returns `table_name`, `natural_key`, `effective_from` and `change_type` of each row that was
    'removed', 'added' or 'changed'.
    """
    withdrawn = deliveries.on([batch_date])
    remaining = deliveries.without(batch_date)
    corrections = [
        *(partial(_correct_dimension, spec) for spec in DIMENSIONS),
        _correct_facts,
        _correct_blacklist,
    ]
    changes = run_concurrently(
        warehouse.spark,
        *(partial(correct, warehouse, withdrawn, remaining) for correct in corrections),
    )
    publish_report(warehouse, settings)
    return reduce(DataFrame.union, changes)


def _correct_dimension(
    spec: DeliverySpec,
    warehouse: Warehouse,
    withdrawn: Deliveries,
    remaining: Deliveries,
) -> DataFrame:
    changes = warehouse.dimension(DIMENSIONS[spec]).rebuild(
        withdrawn.valid(spec), remaining.kept(spec)
    )
    return changes.selectExpr(
        f"'{DIMENSIONS[spec].name}' AS table_name",
        f"{spec.key} AS natural_key",
        f"{format_date('effective_from')} AS effective_from",
        "IF(change_type = 'redated', 'changed', change_type) AS change_type",
    )


def _correct_facts(
    warehouse: Warehouse, withdrawn: Deliveries, remaining: Deliveries
) -> DataFrame:
    """Roll back the transaction facts and return the changes.

    A resend may replace a withdrawn row. If a card appears in no other delivery, all its facts are deleted.
    """
    keys = [TRANSACTIONS.key]
    tables = get_fact_tables(warehouse)
    remaining_cards = remaining.known(CARDS)
    fact_dfs = [table.read().select(*_STORED_FACT_COLUMNS) for table in tables]
    facts = reduce(DataFrame.union, fact_dfs)
    removed_cards = withdrawn.known(CARDS).subtract(remaining_cards)
    orphans = lookup_join(
        facts.select(*keys, "card_num"),
        removed_cards,
        ["card_num"],
        "left_semi",
        sparse=True,
    )
    affected_ids = spill(
        withdrawn.known(TRANSACTIONS).union(orphans.select(*keys)).distinct()
    )
    candidates = Deliveries.of(
        {
            TRANSACTIONS: lookup_join(
                remaining.raw(TRANSACTIONS),
                affected_ids,
                keys,
                "left_semi",
                sparse=True,
            )
        }
    )
    recomputed = filter_known_cards(
        spill(candidates.operations), remaining_cards
    ).select(*_STORED_FACT_COLUMNS)
    changes = _diff_by_key(
        lookup_join(facts, affected_ids, keys, "left_semi", sparse=True),
        recomputed,
        TRANSACTIONS.key,
    )

    affected_partitions = changes.selectExpr(
        "explode(array_compact(array(old.transaction_day, new.transaction_day)))"
    ).distinct()
    partition_dates = [row[0] for row in affected_partitions.collect()]
    upserts = changes.filter("new IS NOT NULL").select("new.*")
    for table, fact_df, incoming in zip(tables, fact_dfs, (upserts, upserts.limit(0))):
        if partition_dates and table.exists():
            partition_rows = fact_df.filter(is_in("transaction_day", partition_dates))
            unchanged = lookup_join(
                partition_rows, changes.select(*keys), keys, "left_anti", sparse=True
            )
            table.replace_partitions(
                unchanged.unionByName(incoming), partition_dates, regroup=True
            )
    return _format_changes(changes, FACT_TRANSACTIONS.name, TRANSACTIONS.columns)


def _correct_blacklist(
    warehouse: Warehouse, withdrawn: Deliveries, remaining: Deliveries
) -> DataFrame:
    table = warehouse.table(FACT_BLACKLIST)
    keys = [BLACKLIST.key]
    existing = warehouse.records().blacklist
    affected_passports = withdrawn.known(BLACKLIST).distinct()
    old_df, new_df = (
        lookup_join(entries, affected_passports, keys, "left_semi")
        for entries in (existing, remaining.blacklist)
    )
    changes = _diff_by_key(old_df, new_df, BLACKLIST.key)
    if not changes.isEmpty():
        upserts = changes.filter("new IS NOT NULL").select("new.*")
        table.replace(
            spill(existing.join(changes, keys, "left_anti").unionByName(upserts))
        )
    return _format_changes(changes, FACT_BLACKLIST.name, existing.columns)


def _diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return `old` and `new` row structs for each key whose rows differ, with null for a missing side."""
    row_struct = struct(old_df.columns)
    joined = old_df.selectExpr(key, f"{row_struct} AS old").join(
        new_df.selectExpr(key, f"{row_struct} AS new"), key, "full"
    )
    return spill(joined.filter("NOT old <=> new"))


def _format_changes(
    changes: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Format the rows that differ in `columns` as change records. The first column must be the key."""
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changed_rows = changes.filter(
        " OR ".join(f"NOT old.{column} <=> new.{column}" for column in columns)
    )
    return changed_rows.selectExpr(
        f"'{table_name}'", f"string({columns[0]})", "string(NULL)", change_type
    )
