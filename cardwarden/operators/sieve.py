"""Identify rows that definitely have no match in another table, without shuffling them.

Uses a Bloom filter of bounded size, so it can be broadcast regardless of that table's size. This is only
an optimization: beyond its capacity the false positive rate grows, but there are never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cardwarden.functions.sql import aliased_columns

# Each key sets four bits of one 64-bit word, giving a false positive rate of about 3%.
KEYS_PER_WORD = 8
MAX_WORDS = 1 << 20


def split_by_key_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup_df` and rows whose keys definitely are not.

    Rows with equal keys, including nulls, end up in the same output. `lookup_df` is read twice, so it
    should be a stored table.
    """
    num_words = min(lookup_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 24) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    lookup_keys = lookup_df.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = lookup_keys.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    joined = df.join(broadcast(bloom_filter), expr(f"_word = {word_index}"), "left")
    may_match = f"(~coalesce(_bits, 0) & ({bitmask})) = 0"
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        f"NOT {may_match}"
    ).drop(*bloom_filter.columns)
