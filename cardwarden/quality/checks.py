"""Data quality checks that report violations of the constraints a relational database would enforce."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardwarden.dates import DateLike, as_dates
from cardwarden.functions.sql import literal, aliased_columns, struct
from cardwarden.functions.text import strip_or_null
from cardwarden.operators.constraints import MISSING, find_violations
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DELIVERED_TABLES,
    TERMINALS,
    TRANSACTIONS,
    DeliverySpec,
)
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.feeds import FeedNaming


class ForeignKey(NamedTuple):
    """A foreign key whose child column has the same name as the parent's key.

    If `same_date` is set, the child and parent rows must be in the same extract.
    """

    name: str
    child: DeliverySpec
    parent: DeliverySpec
    same_date: bool


FOREIGN_KEYS = (
    ForeignKey("card_account", CARDS, ACCOUNTS, same_date=True),
    ForeignKey("account_client", ACCOUNTS, CLIENTS, same_date=True),
    ForeignKey("transaction_card", TRANSACTIONS, CARDS, same_date=False),
    ForeignKey("transaction_terminal", TRANSACTIONS, TERMINALS, same_date=False),
)


def find_missing_values(
    deliveries: Deliveries, specs: Sequence[DeliverySpec] = DELIVERED_TABLES
) -> DataFrame:
    """Return one row per missing required value."""
    return (
        _find_all_violations(deliveries, specs)
        .filter(f"reason = '{MISSING}'")
        .drop("raw_value", "reason")
    )


def find_invalid_values(
    deliveries: Deliveries, specs: Sequence[DeliverySpec] = DELIVERED_TABLES
) -> DataFrame:
    """Return one row per value that is too long, malformed for its type or out of range."""
    return _find_all_violations(deliveries, specs).filter(f"reason <> '{MISSING}'")


def find_duplicate_keys(
    deliveries: Deliveries, specs: Sequence[DeliverySpec] = DELIVERED_TABLES
) -> DataFrame:
    """Return values of unique columns that are duplicated within a batch date, including in invalid rows."""

    def select_key_values(spec: DeliverySpec, column: str) -> DataFrame:
        field = spec.field(column)
        return deliveries.raw(spec).selectExpr(
            f"'{spec.name}' AS source_table",
            f"'{field.source}' AS column_name",
            "batch_date",
            f"string({strip_or_null(field.source) if field.stripped else field.source}) AS key_value",
            "row_id",
        )

    return (
        _union_all(
            select_key_values(spec, column)
            for spec in specs
            for column in (spec.key, *spec.unique)
        )
        .filter("key_value IS NOT NULL")
        .groupBy("source_table", "column_name", "batch_date", "key_value")
        .agg(*aliased_columns(row_count="count(*)", first_row_id="min(row_id)"))
        .filter("row_count > 1")
    )


def find_orphan_keys(
    deliveries: Deliveries, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return foreign key values in valid rows that have no valid parent, with row count and first batch date.

    Child and parent rows are unioned and aggregated, so a skewed card or terminal reduces to one row per task,
    and no task has to hold the other side of a join or its sort buffers.
    """

    def select_keys(foreign_key: ForeignKey, is_child: bool) -> DataFrame:
        return deliveries.valid(
            foreign_key.child if is_child else foreign_key.parent
        ).selectExpr(
            f"{foreign_key.parent.key} AS missing_key",
            "batch_date",
            f"{is_child} AS is_child",
        )

    def find_orphans(foreign_key: ForeignKey) -> DataFrame:
        keys = (
            ["missing_key", "batch_date"] if foreign_key.same_date else ["missing_key"]
        )
        aggregations = aliased_columns(
            uses="count(*)", since="min(batch_date)", is_orphan="min(is_child)"
        )
        key_stats = (
            select_keys(foreign_key, True)
            .union(select_keys(foreign_key, False))
            .groupBy(*keys)
            .agg(*aggregations)
        )
        return key_stats.filter("is_orphan").selectExpr(
            f"'{foreign_key.name}' AS relation", "missing_key", "uses", "since"
        )

    by_key = _union_all(map(find_orphans, foreign_keys)).groupBy(
        "relation", "missing_key"
    )
    return by_key.agg(
        *aliased_columns(row_count="sum(uses)", first_batch_date="min(since)")
    )


def check_delivery_status(
    inventory: DataFrame, dates: Sequence[DateLike], naming: FeedNaming | None = None
) -> DataFrame:
    """Compare a landing zone's `inventory` with the files expected in each of its folders for `dates`.

    Each object key gets the status 'present', 'empty', 'missing' or 'unexpected'.
    """
    expected = (naming or FeedNaming()).expected_files(inventory, as_dates(dates))
    status = """CASE WHEN feed IS NULL THEN 'unexpected' WHEN size_bytes IS NULL THEN 'missing'
                     WHEN size_bytes = 0 THEN 'empty' ELSE 'present' END"""
    return expected.join(inventory, "object_key", "full").selectExpr(
        "object_key",
        "feed",
        "batch_date",
        f"{status} AS status",
        "size_bytes",
        "uploaded_at",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, row count and null count, computed in a single scan."""
    column_stats = ", ".join(
        struct(
            [literal(name), str(position), "count(*)", f"count_if(`{name}` IS NULL)"]
        )
        for position, name in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
        "inline(columns) AS (column_name, column_position, row_count, null_count)"
    )


def _find_all_violations(
    deliveries: Deliveries, specs: Sequence[DeliverySpec]
) -> DataFrame:
    return _union_all(
        find_violations(deliveries.raw(spec), spec).selectExpr(
            f"'{spec.name}' AS source_table", "*"
        )
        for spec in specs
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
