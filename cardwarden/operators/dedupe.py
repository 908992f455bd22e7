"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, over, struct
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.sieve import split_by_key_filter
from cardwarden.scratch import materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_column`.

    Spark applies the window group limit both before and after the shuffle, so each key shuffles at
    most `n` rows per input partition, regardless of skew.
    """
    return df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS {rank_column}"
    ).filter(f"{rank_column} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows with a unique key. Only the keys are shuffled."""
    duplicate_keys_df = (
        df.groupBy(*keys)
        .agg(*aliased_columns(_rivals="count(*)"))
        .filter("_rivals > 1")
        .drop("_rivals")
    )
    return split_by_key_filter(df, materialize(duplicate_keys_df), keys)


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], among: str = "true"
) -> DataFrame:
    """Add `is_repeat`, true if an earlier row has the same key. Null keys are never duplicates.

    Only rows matching the `among` predicate are considered. Only duplicated keys are joined back, so
    the full rows are not shuffled when duplicates are rare.
    """
    is_eligible = " AND ".join([f"({among})", *(f"{key} IS NOT NULL" for key in keys)])
    # A plain numeric column allows hash aggregation; a struct forces sort aggregation.
    sort_key = struct(order_by) if len(order_by) > 1 else order_by[0]
    duplicate_keys_df = (
        df.filter(is_eligible)
        .groupBy(*keys)
        .agg(*aliased_columns(_winner=f"min({sort_key})", _rivals="count(*)"))
        .filter("_rivals > 1")
        .drop("_rivals")
    )
    is_duplicate = (
        f"coalesce({is_eligible} AND {sort_key} > _winner, false) AS is_repeat"
    )
    return lookup_join(df, duplicate_keys_df, keys, "left", sparse=True).selectExpr(
        *df.columns, is_duplicate
    )
