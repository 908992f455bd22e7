"""Append-only fact tables. Loads are idempotent because only the first write of each key is kept."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwarden.concurrency import run_concurrently
from cardwarden.functions.sql import literal, aliased_columns
from cardwarden.functions.times import day_of
from cardwarden.operators.dedupe import first_per_key
from cardwarden.operators.guards import require_non_empty
from cardwarden.operators.lookup import is_broadcastable, lookup_join
from cardwarden.operators.sieve import split_by_key_filter
from cardwarden.schemas import TRANSACTIONS
from cardwarden.scratch import is_scan, materialize, spill
from cardwarden.sources.deliveries import DELIVERY_ORDER
from cardwarden.warehouse.layout import (
    FACT_ARCHIVE,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    QUARANTINE,
)
from cardwarden.warehouse.quarantine import to_quarantine_rows
from cardwarden.warehouse.screening import UNKNOWN_CARD
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import Table

# Maximum number of range predicates pushed down to Parquet when looking up existing IDs.
MAX_ID_RANGES = 48

# IDs closer than this share a range, since a Parquet page holds far more values than that.
_MIN_ID_GAP = 1000

# To avoid a shuffle, a large load may write up to this many times as many files as it would after repartitioning.
MAX_FILE_AMPLIFICATION = 8


class LoadCounts(NamedTuple):
    """Reconciliation counts for a load, where `staged = repeated + unknown_card + loaded`."""

    staged: int
    repeated: int
    unknown_card: int
    loaded: int


def load_transactions(
    warehouse: Warehouse,
    transactions: DataFrame,
    cards: DataFrame,
    allow_empty: bool = False,
) -> None:
    """Append transactions whose card is in `cards` and whose ID is not stored yet. Expects one row per ID.

    Empty input usually indicates an upstream failure, so it raises an error unless `allow_empty` is set.
    """
    if not allow_empty:
        require_input(transactions, cards)
    to_validate, prevalidated = split_for_validation(
        transactions, *get_fact_tables(warehouse), cards=cards
    )
    new_rows = filter_new_transactions(
        to_validate, *get_fact_tables(warehouse), like=transactions
    )
    _append_facts(
        warehouse, filter_known_cards(new_rows, cards, like=transactions), prevalidated
    )


def load_and_reconcile(
    warehouse: Warehouse,
    staged: DataFrame,
    cards: DataFrame,
    order_by: Sequence[str] = (),
) -> LoadCounts:
    """Append new transactions with known cards, quarantine the other new ones, and return reconciliation counts.

    If `staged` can contain duplicate IDs, `order_by` determines which row is kept. It may reference the `is_known` card flag.
    """
    to_validate, prevalidated = split_for_validation(
        staged, *get_fact_tables(warehouse), cards=cards
    )
    new_rows = mark_known_cards(
        filter_new_transactions(to_validate, *get_fact_tables(warehouse), like=staged),
        cards,
        like=staged,
    )
    new_rows = spill(
        first_per_key(new_rows, [TRANSACTIONS.key], order_by) if order_by else new_rows
    )
    unknown_card_rows = to_quarantine_rows(
        new_rows.filter("NOT is_known"), TRANSACTIONS, literal(UNKNOWN_CARD)
    )
    staged_count, prevalidated_count, (unknown_count, validated_count), *_ = (
        run_concurrently(
            warehouse.spark,
            staged.count,
            prevalidated.count,
            new_rows.selectExpr("count_if(NOT is_known)", "count_if(is_known)").first,
            lambda: _append_facts(
                warehouse, new_rows.filter("is_known").drop("is_known"), prevalidated
            ),
            lambda: warehouse.table(QUARANTINE).append(unknown_card_rows),
        )
    )
    loaded_count = prevalidated_count + validated_count
    return LoadCounts(
        staged_count,
        staged_count - unknown_count - loaded_count,
        unknown_count,
        loaded_count,
    )


def _append_facts(
    warehouse: Warehouse, validated: DataFrame, prevalidated: DataFrame
) -> None:
    """Append both inputs in one write. Skip repartitioning `prevalidated` if it is large and already clustered by day."""
    table = warehouse.table(FACT_TRANSACTIONS)
    if is_broadcastable(prevalidated) or not _is_clustered_by_day(prevalidated):
        table.append(validated.unionByName(prevalidated))
    else:
        table.append(
            table.regrouped(validated).unionByName(prevalidated), regroup=False
        )


def _is_clustered_by_day(transactions: DataFrame) -> bool:
    """Return whether writing without repartitioning stays within `MAX_FILE_AMPLIFICATION`.

    Each task writes one file per day it holds, whereas repartitioning yields roughly (tasks + days) files.
    """
    output_files = transactions.selectExpr(
        "spark_partition_id() AS task", f"{day_of('transaction_date')} AS day"
    ).distinct()
    return output_files.selectExpr(
        f"count(*) <= {MAX_FILE_AMPLIFICATION} * (count(DISTINCT task) + count(DISTINCT day))"
    ).first()[0]


def split_for_validation(
    transactions: DataFrame, *tables: Table, cards: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into rows that need validation and prevalidated rows that can skip its shuffle.

    A row is prevalidated if its ID is unique in the input and absent from `tables`, and its card is in
    `cards` (when given). Only IDs and card numbers are shuffled to determine this. If the input is small
    or expensive to rescan, all rows are returned as needing validation.
    """
    if not is_scan(transactions) or is_broadcastable(transactions):
        return transactions, transactions.limit(0)
    key = TRANSACTIONS.key
    combined_ids = transactions.select(key).union(
        read_candidate_ids(transactions, *tables)
    )
    flagged_ids = combined_ids.groupBy(key).count().filter("count > 1").select(key)
    if cards is not None:
        flagged_ids = flagged_ids.union(
            filter_unknown_cards(transactions.select(key, "card_num"), cards).select(
                key
            )
        )
    return split_by_key_filter(transactions, spill(flagged_ids), [key])


def require_input(transactions: DataFrame, cards: DataFrame) -> None:
    """Raise an error if either `transactions` or `cards` is empty."""
    require_non_empty(transactions, "staged transactions")
    require_non_empty(cards, "cards")


def load_blacklist(warehouse: Warehouse, entries: DataFrame) -> None:
    """Append the first entry for each passport that is not stored yet. Skip the write if there are none."""
    table = warehouse.table(FACT_BLACKLIST)
    deduplicated = first_per_key(entries, ["passport"], DELIVERY_ORDER).selectExpr(
        "passport", "entry_date AS blacklist_date"
    )
    new_entries = materialize(deduplicated.join(table.read(), "passport", "left_anti"))
    if not new_entries.isEmpty():
        table.append_unchecked(new_entries)


def get_fact_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the live and archived transaction fact tables."""
    return warehouse.table(FACT_TRANSACTIONS), warehouse.table(FACT_ARCHIVE)


def filter_known_cards(
    transactions: DataFrame, cards: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return transactions whose card is in `cards`. Duplicate card rows do not cause join fan-out."""
    return lookup_join(
        transactions,
        cards.select("card_num").distinct(),
        ["card_num"],
        "left_semi",
        like,
    )


def filter_unknown_cards(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return transactions whose card is not in `cards`. Avoids shuffling the rest, but scans the input several times."""
    unknown_cards = (
        transactions.select("card_num")
        .distinct()
        .join(cards.select("card_num"), "card_num", "left_anti")
    )
    unknown_card_rows = lookup_join(
        transactions, unknown_cards, ["card_num"], "left_semi", sparse=True
    )
    return unknown_card_rows.unionByName(transactions.filter("card_num IS NULL"))


def mark_known_cards(
    transactions: DataFrame, cards: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add an `is_known` column indicating whether the card is in `cards`."""
    known_cards = cards.selectExpr("card_num", "true AS is_known").distinct()
    return lookup_join(transactions, known_cards, ["card_num"], "left", like).fillna(
        False, ["is_known"]
    )


def filter_new_transactions(
    transactions: DataFrame, *tables: Table, like: DataFrame | None = None
) -> DataFrame:
    """Return transactions whose ID is not in any of `tables`.

    `like` is an optional DataFrame that is cheaper to scan and contains every ID in `transactions`.
    """
    existing_ids = read_candidate_ids(transactions if like is None else like, *tables)
    return transactions.join(existing_ids, "transaction_id", "left_anti")


def read_candidate_ids(transactions: DataFrame, *tables: Table) -> DataFrame:
    """Return every stored `transaction_id` that occurs in `transactions`, plus a few false positives.

    A resent transaction may have a different timestamp, so all day partitions are searched. However, IDs
    roughly increase over time and files are sorted by ID, so a few narrow range predicates around the
    incoming IDs let Parquet skip the other row groups and pages. An old outlier ID then costs one page
    rather than a scan of all later history.
    """
    id_dfs = [
        table.read().select("transaction_id") for table in tables if table.exists()
    ]
    existing_ids = reduce(
        DataFrame.union, id_dfs, transactions.select("transaction_id").limit(0)
    )
    if not id_dfs or existing_ids.isEmpty():
        return existing_ids.limit(0)
    predicates = (
        f"transaction_id BETWEEN {min_id}L AND {max_id}L"
        for min_id, max_id in _compute_id_ranges(transactions)
    )
    return existing_ids.filter(" OR ".join(predicates) or "false")


def _compute_id_ranges(transactions: DataFrame) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover all IDs, split at the widest gaps.

    IDs are grouped into log-scale buckets by distance from the median. This limits the number of buckets
    to a few thousand and keeps an extreme outlier from reducing the resolution for other IDs.
    """
    ids = transactions.select("transaction_id").filter("transaction_id IS NOT NULL")
    median = ids.selectExpr("percentile_approx(transaction_id, 0.5, 100)").first()[0]
    if median is None:
        return []
    distance_expr = f"(transaction_id - {median}BD)"
    buckets = ids.groupBy(
        *aliased_columns(
            band=f"sign({distance_expr}) * floor(32 * log2(abs({distance_expr}) + 1))"
        )
    )
    buckets = buckets.agg(
        *aliased_columns(lowest="min(transaction_id)", highest="max(transaction_id)")
    ).collect()
    bounds = sorted((bucket.lowest, bucket.highest) for bucket in buckets)
    gaps = sorted(
        (bounds[index][0] - bounds[index - 1][1], index)
        for index in range(1, len(bounds))
    )
    split_points = [
        0,
        *sorted(index for gap, index in gaps[1 - MAX_ID_RANGES :] if gap > _MIN_ID_GAP),
        len(bounds),
    ]
    return [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in zip(split_points, split_points[1:])
    ]
