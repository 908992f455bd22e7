"""Skew-resistant joins between a large fact table and a dimension with few rows per key."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col

from cardwarden.operators.sieve import split_by_key_filter
from cardwarden.scratch import spill_unless_scan, spill
from cardwarden.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.1

# Shards are hash-partitioned, so they must be much smaller than a shuffle partition to balance the load.
SHARDS_PER_PARTITION = 16

# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLED_ROWS = 10

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    sparse: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Return the same rows as `fact_df.join(dim_df, keys, how)` without sending a hot key to a single task.

    A dimension within `spark.sql.autoBroadcastJoinThreshold` is broadcast, so the facts are not
    shuffled. One estimated to be larger is materialized and measured first, because estimates after
    joins and filters are far too high and an unnecessary shuffle of the facts costs much more. If it
    still exceeds the threshold, the join is salted; see `salted_join` for `like`. The facts are
    materialized only if `costly` is set; use it when recomputing them for the salted join's sample is
    more expensive than writing them out.

    Set `sparse` when few facts have a match. Rows ruled out by a key filter then bypass the shuffle,
    at the cost of reading the facts twice for 'left' and 'left_anti' joins.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup is one of {', '.join(_JOIN_TYPES)}, not {how!r}")
    threshold = _get_broadcast_threshold(fact_df.sparkSession)
    dim_bytes = _estimate_size_in_bytes(dim_df)
    if (
        (sparse or threshold >= 0)
        and threshold < dim_bytes
        and not _is_table_projection(dim_df)
    ):
        dim_df = spill(dim_df)
        dim_bytes = _estimate_size_in_bytes(dim_df)
    if dim_bytes <= threshold:
        return fact_df.join(broadcast(dim_df), list(keys), how)
    if costly:
        fact_df = spill_unless_scan(fact_df)
    if not sparse:
        return salted_join(fact_df, dim_df, keys, how, like)
    candidates_df, unmatched_df = split_by_key_filter(fact_df, dim_df, keys)
    joined_df = salted_join(
        candidates_df, dim_df, keys, how, fact_df if like is None else like
    )
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, in which case avoiding its shuffle isn't worth extra jobs."""
    return _estimate_size_in_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Run a shuffle join that salts each hot key's facts into shards and replicates its dimension rows to each.

    The shard count is estimated from a sample of the join keys. Sampling affects only partitioning;
    every fact is still joined. Null keys are salted like any other. If the facts are expensive to
    compute, pass the source table of their keys as `like` to sample it instead. Prune the fact
    columns beforehand, because salting reads all of them.
    """
    key_hash_expr = f"xxhash64({', '.join(keys)}) AS _key_hash"
    hot_keys_df = _find_hot_keys(
        (fact_df if like is None else like)
        .selectExpr(key_hash_expr)
        .sample(fraction, seed=0)
    )
    if hot_keys_df is None:
        return fact_df.join(dim_df, list(keys), how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_shards_df = df.selectExpr("*", key_hash_expr).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return with_shards_df.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_key_hash", "_shards"
        )

    # Derive the salt from the row's content so partitioning is deterministic across task retries.
    salted_fact_df = add_salt(
        fact_df, "IF(_shards IS NULL, 0, pmod(xxhash64(*), _shards))"
    )
    replicated_dim_df = add_salt(
        dim_df, "explode(sequence(0, coalesce(_shards, 1) - 1))"
    )
    return salted_fact_df.join(replicated_dim_df, [*keys, "_salt"], how).drop("_salt")


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Use a sample to split `df` into hot-key rows and rows whose key fills at most a small part of a partition."""
    hashed_df = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _key_hash")
    hot_keys_df = _find_hot_keys(
        hashed_df.select("_key_hash").sample(SAMPLE_FRACTION, seed=0)
    )
    if hot_keys_df is None:
        return df.limit(0), df
    hot_df, remaining_df = (
        hashed_df.join(broadcast(hot_keys_df), "_key_hash", how)
        for how in ("left_semi", "left_anti")
    )
    return hot_df.drop("_key_hash"), remaining_df.drop("_key_hash")


def _find_hot_keys(sample_df: DataFrame) -> DataFrame | None:
    """Return the shard count (`_shards`) of each key larger than one shard, or None if there are none.

    A shard is a fixed fraction of all rows, so there are at most `SHARDS_PER_PARTITION` hot keys per
    shuffle partition, regardless of data volume. The result is therefore safe to broadcast.
    """
    key_counts_df = sample_df.groupBy("_key_hash").count()
    num_shards = get_shuffle_partitions(sample_df.sparkSession) * SHARDS_PER_PARTITION
    rows_per_shard = key_counts_df.selectExpr(
        f"greatest(sum(count) / {num_shards}, {MIN_SAMPLED_ROWS})"
    ).scalar()
    shard_counts_df = key_counts_df.select(
        "_key_hash", ceil(col("count") / rows_per_shard).alias("_shards")
    )
    hot_keys_df = spill(shard_counts_df.filter("_shards > 1"))
    return None if hot_keys_df.isEmpty() else hot_keys_df


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions, derived from input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_table_projection(df: DataFrame) -> bool:
    """Return whether `df` is only a projection of a table, so its size is known without materializing it."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"
