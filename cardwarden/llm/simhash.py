"""Near-duplicate detection using SimHash (Charikar, 2002) with pigeonhole blocking (Manku et al., 2007)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.sql import aliased_columns
from cardwarden.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    get_component_minimums,
    build_spanning_stars,
)
from cardwarden.llm.corpus import DOCUMENT_KEY_EXPR, attach_findings
from cardwarden.llm.sieve import unique_column_name
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import map_buckets, chunked_text_udf
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for linking fingerprints of `shingle_words`-word shingles within Hamming distance `max_distance`.

    `key_blocks` and `bucket_size` only affect performance. Each fingerprint is split into
    `max_distance + key_blocks` blocks, so linked fingerprints share at least `key_blocks` of them. More
    key blocks give more, smaller buckets. Buckets with over `bucket_size` fingerprints are split further.
    """

    shingle_words: int = 3
    max_distance: int = 2
    key_blocks: int = 2
    bucket_size: int = 1024


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased, words are split on ASCII whitespace, and every occurrence of a shingle
    counts. A text shorter than `shingle_words` is a single shingle. Null texts and texts with no words give 0.
    """
    return chunked_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(
        text
    )


@stored
def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `is_first` and the `document` key for each input row.

    `component_id` is the smallest id in the row's connected component, and `is_first` flags the row with
    that id. All texts with no words form one group. Rows that share an id are grouped by their own text.
    Null ids sort last, and ties are broken by the smaller text hash. A group has multiple `is_first` rows
    only if they have the same id and text.
    """
    node_col = fingerprint("text", settings.shingle_words).alias("node")
    fingerprints_df = spill(
        docs.select(expr(f"{DOCUMENT_KEY_EXPR} AS document"), node_col)
    )
    first_expr = (
        "min(named_struct('is_late', document.doc_id IS NULL, 'document', document))"
    )
    nodes_df = spill(
        fingerprints_df.groupBy("node").agg(
            *aliased_columns(first=first_expr, copies="count(*)")
        )
    )
    components_df = connected_components(
        link_similar_fingerprints(nodes_df.select("node"), settings)
    )
    linked_df = nodes_df.join(
        get_component_minimums(nodes_df, components_df, "first"), "node", "left"
    )
    canonical_df = linked_df.filter("copies > 1 OR smallest IS NOT NULL").selectExpr(
        "node", "coalesce(smallest, first) AS first"
    )
    return lookup_join(fingerprints_df, canonical_df, ["node"], "left").selectExpr(
        "document.doc_id",
        "node AS fingerprint",
        "coalesce(first.document, document).doc_id AS component_id",
        "coalesce(first.document, document) = document AS is_first",
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate the corpus, keeping exactly one `is_first` row from each near-duplicate group."""
    groups_df = (
        near_duplicate_groups(docs, settings).groupBy("document", "is_first").count()
    )
    is_first_col = unique_column_name(docs, "is_first")
    duplicates_df = spill(
        groups_df.filter("NOT is_first OR count > 1").selectExpr(
            "document", f"is_first AS {is_first_col}"
        )
    )
    deduplicated_df = attach_findings(docs, duplicates_df).filter(
        f"{is_first_col} IS NULL"
    )
    repeated_first_df = duplicates_df.filter(is_first_col)
    if not repeated_first_df.isEmpty():
        deduplicated_df = deduplicated_df.union(
            attach_findings(docs, repeated_first_df)
            .filter(is_first_col)
            .dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.drop(is_first_col)


def link_similar_fingerprints(
    nodes_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges spanning the connected components of the similarity graph of distinct fingerprints (`node`).

    Fingerprints that match on a combination of blocks share a bucket. Oversized buckets are split again
    in the same way on their varying bits, which bounds bucket size without losing any pair. Hamming
    distances are then verified within each bucket, and only a spanning forest is emitted.
    """
    masks = ", ".join(f"{mask}L" for mask in _build_key_masks(settings))
    bucketed_df = _assign_buckets(
        nodes_df.selectExpr("node", "0L AS bucket", f"array({masks}) AS masks")
    )
    bounded_dfs = []
    while not (
        oversized_df := _find_oversized_buckets(bucketed_df, settings)
    ).isEmpty():
        bounded_dfs.append(
            lookup_join(bucketed_df, oversized_df, ["bucket"], "left_anti")
        )
        bucketed_df = spill(
            _assign_buckets(lookup_join(bucketed_df, oversized_df, ["bucket"]))
        )
    bucketed_df = reduce(DataFrame.unionByName, bounded_dfs, bucketed_df)
    return map_buckets(
        bucketed_df, partial(_verify_links, settings.max_distance), EDGE_SCHEMA
    ).distinct()


def _build_key_masks(settings: SimHashSettings) -> list[int]:
    bits = np.left_shift(np.int64(1), np.arange(64))
    block_masks = map(
        np.bitwise_or.reduce,
        np.array_split(bits, settings.max_distance + settings.key_blocks),
    )
    return [
        int(np.bitwise_or.reduce(combination))
        for combination in combinations(block_masks, settings.key_blocks)
    ]


def _assign_buckets(nodes_df: DataFrame) -> DataFrame:
    exploded_df = nodes_df.selectExpr("node", "bucket", "explode(masks) AS key_mask")
    return exploded_df.selectExpr(
        "node", "xxhash64(bucket, key_mask, node & key_mask) AS bucket"
    )


def _find_oversized_buckets(
    bucketed_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return oversized buckets with `masks` that split their varying bits into `max_distance + 1` blocks."""
    num_blocks = settings.max_distance + 1
    stats_df = bucketed_df.groupBy("bucket").agg(
        *aliased_columns(size="count(*)", varying="bit_or(node) ^ bit_and(node)")
    )
    bits_expr = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (varying & bit) <> 0)"
    mask_expr = f"aggregate(filter({bits_expr}, (bit, rank) -> rank % {num_blocks} = block), 0L, (seen, bit) -> seen | bit)"
    # With over 2^max_distance fingerprints, enough bits vary to fill every block, so each split makes progress.
    oversized_df = stats_df.filter(
        f"size > {max(settings.bucket_size, 2**settings.max_distance)}"
    )
    return spill(
        oversized_df.selectExpr(
            "bucket",
            f"transform(sequence(0, {num_blocks - 1}), block -> {mask_expr}) AS masks",
        )
    )


def _verify_links(
    max_distance: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    nodes = batch["node"].to_numpy()
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    left = [nodes[:0]]
    right = [nodes[:0]]
    rows = np.arange(len(nodes))
    for offset in range(1, np.diff(bounds).max()):
        rows = rows[rows + offset < bucket_end[rows]]
        matched_rows = rows[
            np.bitwise_count((nodes[rows] ^ nodes[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        left.append(nodes[matched_rows])
        right.append(nodes[matched_rows + offset])
    yield build_spanning_stars(np.concatenate(left), np.concatenate(right))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    is_set = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(width)))
        )
        bit_counts = np.zeros(64, np.int64)
        for hashes in batched(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            _SHINGLE_BATCH_SIZE,
        ):
            bit_counts += (
                np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        is_set[row] = 2 * bit_counts > len(words) - width + 1
    return pa.array(np.packbits(is_set).view(np.int64))
