"""MinHash signatures (Broder, 1997) and near-duplicate clustering with LSH banding."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from cardwarden.functions.sql import aliased_columns
from cardwarden.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    get_component_minimums,
)
from cardwarden.llm.corpus import DOCUMENT_KEY_EXPR, select_docs_with_findings
from cardwarden.llm.sieve import build_bloom_filter, split_by_bloom_filter
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import (
    to_binary_array,
    map_buckets,
    chunked_text_udf,
    iter_text_chunks,
)
from cardwarden.llm.tiles import replicate_to_tiles, adjacency_to_stars, iter_tiles
from cardwarden.llm.words import (
    HASH_BASES,
    TokenizedTexts,
    group_offsets,
    enumerate_within_groups,
    mix64,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for MinHash near-duplicate detection.

    Two texts match when their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `threshold`. A signature has `bands` * `band_rows` hash values. With the defaults, two texts exactly at
    the threshold share a band with probability 0.998, rising to 0.9999 at a similarity of 0.85. Large
    buckets are compared in blocks of about `block_texts` texts or `block_bytes` bytes; the block size
    affects performance only.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 21
    band_rows: int = 6
    block_texts: int = 2048
    block_bytes: int = 1 << 22


def minhash_signature(
    text: Column | str, settings: MinHashSettings = MinHashSettings()
) -> Column:
    """Return the minimum shingle hash per permutation, packed into binary as little-endian 32-bit integers.

    Words are split on ASCII whitespace and are not normalized. A text shorter than the shingle size is a
    single shingle, so null, empty and blank texts all have the same signature.
    """
    return chunked_text_udf(partial(_compute_signatures, settings), "binary")(text)


def estimate_jaccard(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hash values in two signature columns."""
    positions = f"sequence(1, length({left}), 4)"
    matches = f"filter({positions}, place -> substring({left}, place, 4) = substring({right}, place, 4))"
    return expr(f"size({matches}) / size({positions})")


@stored
def similarity_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id` and the `document` key for each input row.

    `class_id` is the smallest id in the row's connected component, and is null only if all those ids are.
    Exact duplicates are collapsed first, and all texts without words form one class. Rows with the same id
    are each classified by their own text. Texts that share a band are linked if their exact similarity
    meets the threshold, regardless of bucket size.
    """
    band_bytes = 4 * settings.band_rows
    bucket_expr = (
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes}))"
    )
    hashed_docs = docs.select(
        "doc_id", "text", minhash_signature("text", settings).alias("signature")
    ).selectExpr(
        f"{DOCUMENT_KEY_EXPR} AS document",
        "struct(xxhash64(text), xxhash64(1, text)) AS digest",
        "coalesce(octet_length(text), 0) AS bytes",
        f"transform(sequence(0, {settings.bands - 1}), band -> {bucket_expr}) AS buckets",
    )
    rows = spill(hashed_docs)
    dedup_aggs = aliased_columns(
        first_id="min(document.doc_id)",
        document="min(document)",
        copies="count(*)",
        bytes="first(bytes)",
        buckets="first(buckets)",
    )
    texts = spill(
        rows.groupBy("digest")
        .agg(*dedup_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    clustered = texts.join(
        get_component_minimums(
            texts, _cluster_texts(texts, docs, settings), "first_id"
        ),
        "node",
        "left",
    )
    duplicates = clustered.filter("copies > 1 OR smallest IS NOT NULL")
    classes = duplicates.selectExpr(
        "digest", "coalesce(smallest, first_id) AS class_id"
    )
    classified = lookup_join(
        rows.select("document", "digest"), classes, ["digest"], "left"
    )
    return classified.selectExpr(
        "document.doc_id", "coalesce(class_id, document.doc_id) AS class_id", "document"
    )


@stored
def _cluster_texts(
    texts: DataFrame, docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected components of the distinct texts.

    Most buckets are resolved by comparing each member only with the bucket's pivot.
    """
    banded = texts.selectExpr("node", "bytes", "first_id", "explode(buckets) AS bucket")
    pivot_expr = "min_by(node, coalesce(first_id, node))"
    shared_buckets = spill(
        banded.groupBy("bucket")
        .agg(*aliased_columns(pivot=pivot_expr, size="count(*)"))
        .filter("size > 1")
        .drop("size")
    )
    # Most buckets are singletons, so filter them out before the join. Adaptive execution splits skewed buckets.
    candidates, _ = split_by_bloom_filter(
        banded.drop("first_id"), "bucket", build_bloom_filter(shared_buckets, "bucket")
    )
    members = spill(candidates.join(shared_buckets, "bucket").filter("node <> pivot"))
    pairs = spill(members.select("node", "pivot").distinct())
    candidate_nodes = pairs.selectExpr("explode(array(node, pivot)) AS node").distinct()
    candidate_keys = spill(
        texts.select("document", "node").join(candidate_nodes, "node")
    )
    node_texts = spill(
        select_docs_with_findings(docs, candidate_keys).dropDuplicates(["node"])
    )

    pivot_texts = node_texts.selectExpr("node AS pivot", "text AS other")
    text_pairs = lookup_join(
        pairs.join(node_texts, "node"), pivot_texts, ["pivot"], like=pairs
    )
    similarity = chunked_text_udf(
        partial(_compute_pair_similarities, settings.shingle_words), "double"
    )("text", "other")
    verified_pairs = text_pairs.filter(similarity >= settings.threshold)
    components = connected_components(
        verified_pairs.selectExpr("node AS a", "pivot AS b")
    )

    unresolved = _get_unresolved_members(members, components, settings)
    if unresolved.isEmpty():
        return components
    tiles = replicate_to_tiles(unresolved, "with_pivot", "passive_blocks").select(
        "node", "bucket", "is_row", "is_column"
    )
    tile_edges = map_buckets(
        lookup_join(tiles, node_texts, ["node"]),
        partial(_find_tile_links, settings),
        EDGE_SCHEMA,
    )
    return connected_components(tile_edges.union(components).distinct())


def _get_unresolved_members(
    members: DataFrame, components: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members of buckets that still span multiple components, deduplicating buckets by membership."""
    labelled = members.join(components, "node", "left")
    labelled = lookup_join(
        labelled,
        components.toDF("pivot", "pivot_component"),
        ["pivot"],
        "left",
        like=members,
    ).selectExpr(
        "bucket AS crowd",
        "node",
        "bytes",
        "coalesce(component, node) AS component",
        "coalesce(component = pivot_component, false) AS with_pivot",
    )
    labelled = spill(labelled)
    block_fraction = f"least(1, greatest(1 / {settings.block_texts}, bytes / {settings.block_bytes}))"
    buckets = labelled.groupBy("crowd").agg(
        *aliased_columns(
            is_settled="min(component) = max(component)",
            roster="bit_xor(xxhash64(node))",
            blocks=f"ceil(sum(IF(with_pivot, 0, {block_fraction})))",
            passive_blocks=f"ceil(sum(IF(with_pivot, {block_fraction}, 0)))",
        )
    )
    buckets = (
        buckets.filter("NOT is_settled")
        .dropDuplicates(["roster"])
        .select("crowd", "blocks", "passive_blocks")
    )
    return spill(
        lookup_join(
            labelled.select("crowd", "node", "with_pivot"), spill(buckets), ["crowd"]
        )
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles and the per-text offsets. Every text has at least one shingle."""
    words = TokenizedTexts(texts)
    widths = np.minimum(words.counts, shingle_words)
    counts = words.counts - widths + 1
    text_idx, position = enumerate_within_groups(counts)
    return words.run_hashes(
        words.bounds[text_idx] + position, widths[text_idx]
    ), group_offsets(counts)


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(texts):
        hashes, bounds = _hash_shingles(texts[chunk], shingle_words)
        for shingles in map(np.sort, np.split(hashes, bounds[1:-1])):
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _compute_signatures(settings: MinHashSettings, texts: pa.Array) -> pa.Array:
    """Compute the MinHash signature of each text.

    Each permutation is a multiply-add hash modulo 2^32 with an odd multiplier (Dietzfelbinger, 1996).
    """
    num_permutations = settings.bands * settings.band_rows
    seeds = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * np.uint64(HASH_BASES[0])
    )
    multipliers = seeds.astype(np.uint32) | 1
    offsets = (seeds >> np.uint64(32)).astype(np.uint32)
    hashes, bounds = _hash_shingles(texts, settings.shingle_words)
    shingles = mix64(hashes).astype(np.uint32)
    min_hashes = np.empty((len(texts), num_permutations), "<u4")
    permuted = np.empty_like(shingles)
    for i, (multiplier, offset) in enumerate(zip(multipliers, offsets)):
        np.add(np.multiply(shingles, multiplier, out=permuted), offset, out=permuted)
        min_hashes[:, i] = np.minimum.reduceat(permuted, bounds[:-1])
    return to_binary_array(min_hashes, np.arange(len(texts) + 1) * num_permutations)


def _compute_pair_similarities(
    shingle_words: int, texts: pa.Array, others: pa.Array
) -> pa.Array:
    similarities = []
    for left, right in zip(
        _iter_shingle_sets(texts, shingle_words),
        _iter_shingle_sets(others, shingle_words),
    ):
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        similarities.append(
            intersection_size / (len(left) + len(right) - intersection_size)
        )
    return pa.array(similarities, pa.float64())


def _find_tile_links(
    settings: MinHashSettings, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    links = []
    for tile, rows, columns in iter_tiles(batch, bounds):
        shingle_sets = list(_iter_shingle_sets(tile["text"], settings.shingle_words))
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int32)
        nodes = tile["node"].to_numpy()
        intersection_sizes = _count_common_shingles(shingle_sets, rows, columns)
        is_linked = (
            intersection_sizes
            / (sizes[rows, None] + sizes[columns] - intersection_sizes)
            >= settings.threshold
        )
        links.append(adjacency_to_stars(is_linked, nodes[rows], nodes[columns]))
    if links:
        yield pa.concat_batches(links)


def _count_common_shingles(
    shingle_sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shingles found in multiple texts."""
    text_idx = np.repeat(
        np.arange(len(shingle_sets), dtype=np.int32),
        [len(shingles) for shingles in shingle_sets],
    )
    _, shingle_idx, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_idx] > 1
    text_idx = text_idx[is_shared]
    shingle_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_idx[is_shared]]
    order = np.argsort(shingle_idx)
    splits = np.searchsorted(
        shingle_idx[order],
        np.arange(_SHINGLE_BATCH_SIZE, (doc_freq > 1).sum(), _SHINGLE_BATCH_SIZE),
    )
    intersection_sizes = np.zeros((len(rows), len(columns)), np.int32)
    for entries in np.split(order, splits):
        incidence = np.zeros((len(shingle_sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[text_idx[entries], shingle_idx[entries] % _SHINGLE_BATCH_SIZE] = 1
        np.add(
            intersection_sizes,
            incidence[rows] @ incidence[columns].T,
            out=intersection_sizes,
            casting="unsafe",
        )
    return intersection_sizes
