"""A Bloom filter stored as a regular table, so both building and probing it are distributed.

Uses Parquet's split-block layout: each value hashes to one block of eight words and sets one bit in
each word. A probe is therefore a single equi-join on the block index.
"""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.operators.lookup import lookup_join

WORDS_PER_BLOCK = 8

# 2.5 bytes per value, for about 3 false positives in 10,000.
BITS_PER_VALUE = 20


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over a string column, returned as rows of `block` and `words`."""
    values_df = df.select(column).filter(f"{column} IS NOT NULL")
    num_blocks = (
        values_df.distinct().count() * BITS_PER_VALUE // (64 * WORDS_PER_BLOCK) + 1
    )
    # Always store the last block, even if empty, because readers derive the block count from it.
    last_block_df = df.sparkSession.sql(
        f"SELECT bigint({num_blocks - 1}), array_repeat(0L, {WORDS_PER_BLOCK})"
    )
    masks_df = values_df.selectExpr(
        f"{_block_index_expr(column, num_blocks)} AS block",
        f"array({', '.join(_bit_mask_exprs(column))}) AS bits",
    )
    words_sql = ", ".join(f"bit_or(bits[{i}])" for i in range(WORDS_PER_BLOCK))
    return (
        masks_df.union(last_block_df)
        .groupBy("block")
        .agg(*aliased_columns(words=f"array({words_sql})"))
    )


def apply_bloom_filter(
    df: DataFrame, column: str, bloom_filter_df: DataFrame
) -> DataFrame:
    """Return the rows whose value is in the filter, plus a few false positives. Nulls never match."""
    num_blocks = bloom_filter_df.selectExpr("max(block) + 1").first()[0]
    probe_df = df.filter(f"{column} IS NOT NULL").selectExpr(
        "*", f"{_block_index_expr(column, num_blocks)} AS block"
    )
    all_bits_set = " AND ".join(
        f"(words[{i}] & {mask}) <> 0" for i, mask in enumerate(_bit_mask_exprs(column))
    )
    return (
        lookup_join(probe_df, bloom_filter_df, ["block"])
        .filter(all_bits_set)
        .select(*df.columns)
    )


def _block_index_expr(column: str, num_blocks: int) -> str:
    return f"pmod(xxhash64({column}), {num_blocks})"


def _bit_mask_exprs(column: str) -> list[str]:
    """Build a single-bit mask expression per word, each from a different six bits of a second hash."""
    positions = (
        f"int(shiftright(xxhash64({column}, 1), {6 * i}) & 63)"
        for i in range(WORDS_PER_BLOCK)
    )
    return [f"shiftleft(1L, {position})" for position in positions]
