"""Deduplicate passages across documents by hashing every sliding window of words.

Windows are shuffled as packed (hash, document id, tag) records, thousands per row. Each window has two
Rabin-Karp hashes: one selects its bucket and the other is compared within it. The bucket count scales
with the corpus, so the collision probability stays at about 1 in 10^13 per window.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwarden.llm.corpus import attach_findings
from cardwarden.llm.sieve import unique_column_name
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import (
    to_binary_array,
    coalesce_batches,
    chunked_text_udf,
    iter_text_chunks,
)
from cardwarden.llm.words import HASH_BASES, TokenizedTexts, run_offsets, mix64

WINDOW_WORDS = 13

# Bytes of text (about 600,000 windows) compared at a time, both before the shuffle and within each bucket.
BLOCK_BYTES = 1 << 22

_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("tag", "<u2")])

# Salt for distinct texts that share an id, so their repeated windows are not all aggregated into one row.
_TAG_EXPR = "int(xxhash64(text) & 65535)"

_PACKED_SCHEMA = "bucket bigint, is_repeat boolean, windows binary"

_RESULT_FIELDS = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": "array<struct<start:int,end:int>>",
}


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from each `text` the words covered by a window that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed` and `removed`, the maximal half-open intervals of removed word positions.
    Words are split on ASCII whitespace and removed with their trailing whitespace; all other text is
    preserved. Windows are matched against the original input, and repeats within one document are kept.

    Returns one row per input row. A null text has no words and stays null. Rows that share an id,
    including duplicate rows, are not deduplicated against each other. Rows with a null id are never matched.
    """
    hashes_col = unique_column_name(docs, "repeats")
    result_col = unique_column_name(docs, "result")
    repeats_df = _find_repeated_windows(docs, window_words, block_bytes).toDF(
        "document", hashes_col
    )
    joined_df = attach_findings(
        docs, repeats_df, f"named_struct('doc_id', bigint(doc_id), 'tag', {_TAG_EXPR})"
    )
    remove_udf = chunked_text_udf(
        partial(_remove_windows, window_words),
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()),
    )
    fields = {name: col(f"{result_col}.{name}") for name in _RESULT_FIELDS}
    return (
        joined_df.withColumn(result_col, remove_udf("text", hashes_col))
        .withColumns(fields)
        .drop(hashes_col, result_col)
    )


@stored
def _find_repeated_windows(
    docs: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Return the packed `hashes` of each `document`'s windows that also occur under a smaller id.

    Each input block is deduplicated map-side. Repeats found there are shuffled by document rather than
    by hash, which avoids skew: even a very frequent passage reaches its hash bucket only once per block.
    """
    texts_df = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"{_TAG_EXPR} AS tag", "text"
    )
    total_bytes = texts_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    buckets = total_bytes // block_bytes + 1

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_occurrences = np.empty(0, _WINDOW_DTYPE)
        for batch in coalesce_batches(batches, 4 * block_bytes):
            yield batch.filter(batch["is_repeat"])
            candidates = _unpack(batch["windows"].filter(pc.invert(batch["is_repeat"])))
            first_occurrences, repeats = _split_by_first_occurrence(
                np.concatenate([first_occurrences, candidates])
            )
            yield _pack_by_document(repeats, buckets)

    windows_df = texts_df.mapInArrow(
        partial(_partition_windows, window_words, block_bytes, buckets), _PACKED_SCHEMA
    )
    repeats_df = windows_df.groupBy("bucket").applyInArrow(
        find_bucket_repeats, _PACKED_SCHEMA
    )
    document_hashes_df = repeats_df.groupBy("bucket").applyInArrow(
        _group_hashes_by_document, "doc_id bigint, tag int, hashes binary"
    )
    return document_hashes_df.selectExpr("struct(doc_id, tag) AS document", "hashes")


def _partition_windows(
    window_words: int, block_bytes: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (
            batch[chunk] for chunk in iter_text_chunks(batch["text"], block_bytes)
        ):
            hashed_chunks = [
                _hash_windows(block[chunk], window_words, buckets)
                for chunk in iter_text_chunks(block["text"])
            ]
            windows, bucket_ids = map(np.concatenate, zip(*hashed_chunks))
            order = np.argsort(windows["hash"])
            windows = windows.take(order)
            bucket_ids = bucket_ids[order]
            is_first, is_repeat = _flag_first_occurrences(
                windows, run_offsets(windows["hash"], bucket_ids)
            )
            yield _pack(
                windows.compress(is_first), bucket_ids[is_first], is_repeat=False
            )
            yield _pack_by_document(windows.compress(is_repeat), buckets)


def _hash_windows(
    rows: pa.RecordBatch, window_words: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(rows["text"])
    text_indices, window_starts = words.windows(window_words)
    windows = np.empty(len(text_indices), _WINDOW_DTYPE)
    windows["hash"] = words.run_hashes(window_starts, window_words)
    windows["doc_id"], windows["tag"] = (
        rows["doc_id"].to_numpy()[text_indices],
        rows["tag"].to_numpy()[text_indices],
    )
    return windows, _assign_buckets(
        words.run_hashes(window_starts, window_words, HASH_BASES[1]), buckets
    )


def _split_by_first_occurrence(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    windows = windows.take(np.argsort(windows["hash"]))
    is_first, is_repeat = _flag_first_occurrences(windows, run_offsets(windows["hash"]))
    return windows.compress(is_first), windows.compress(is_repeat)


def _flag_first_occurrences(
    windows: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for records with their run's smallest id and with a larger id, excluding consecutive duplicates."""
    is_new = np.zeros(len(windows) + 1, bool)
    is_new[bounds] = is_new[run_offsets(windows["doc_id"], windows["tag"])] = True
    min_doc_ids = np.repeat(
        np.minimum.reduceat(windows["doc_id"], bounds[:-1]), np.diff(bounds)
    )
    return is_new[:-1] & (windows["doc_id"] == min_doc_ids), is_new[:-1] & (
        windows["doc_id"] > min_doc_ids
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def _pack_by_document(repeats: np.ndarray, buckets: int) -> pa.RecordBatch:
    document_keys = mix64(repeats["doc_id"].astype(np.uint64)) + repeats["tag"]
    return _pack(repeats, _assign_buckets(document_keys, buckets), is_repeat=True)


def _pack(
    windows: np.ndarray, bucket_ids: np.ndarray, is_repeat: bool
) -> pa.RecordBatch:
    """Pack windows into one row per bucket, byte-transposed so that the ids' common bytes compress well."""
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_offsets(bucket_ids[order])
    records = windows.take(order).view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "is_repeat": np.full(len(bounds) - 1, is_repeat),
            "windows": pa.array(
                [records[start:end].T.tobytes() for start, end in pairwise(bounds)],
                pa.binary(),
            ),
        }
    )


def _unpack(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    byte_planes = [
        np.frombuffer(row, np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1)
        for row in rows.to_pylist() or [b""]
    ]
    return np.concatenate(byte_planes, axis=1).T.reshape(-1).view(_WINDOW_DTYPE)


def _group_hashes_by_document(rows: pa.Table) -> pa.Table:
    repeats = _unpack(rows["windows"])
    repeats = repeats.take(np.lexsort([repeats["tag"], repeats["doc_id"]]))
    bounds = run_offsets(repeats["doc_id"], repeats["tag"])
    doc_ids = repeats["doc_id"][bounds[:-1]]
    tags = repeats["tag"][bounds[:-1]].astype(np.int32)
    return pa.table(
        {
            "doc_id": doc_ids,
            "tag": tags,
            "hashes": to_binary_array(repeats["hash"], bounds),
        }
    )


def _remove_windows(window_words: int, texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    output_texts = texts.cast(pa.binary()).to_pylist()
    removed = [[] for _ in range(len(texts))]
    n_removed = np.zeros(len(texts), np.int64)
    if repeats.null_count < len(repeats):
        text_indices, window_starts = words.windows(window_words)
        hashes = np.split(
            words.run_hashes(window_starts, window_words),
            np.searchsorted(text_indices, np.arange(1, len(texts))),
        )
        for row in pc.indices_nonzero(repeats.is_valid()).to_pylist():
            repeated_hashes = np.sort(np.frombuffer(repeats[row].as_buffer(), "<u8"))
            is_repeat = (
                repeated_hashes.take(
                    np.searchsorted(repeated_hashes, hashes[row]), mode="clip"
                )
                == hashes[row]
            )
            removed[row] = _merge_windows(np.flatnonzero(is_repeat), window_words)
            n_removed[row] = sum(end - start for start, end in removed[row])
            word_starts = (
                words.starts[words.bounds[row] : words.bounds[row + 1]]
                - words.byte_bounds[row]
            )
            offsets = np.append(word_starts, len(output_texts[row]))
            slice_bounds = [
                0,
                *(
                    offsets[word_index]
                    for interval in removed[row]
                    for word_index in interval
                ),
                None,
            ]
            output_texts[row] = b"".join(
                output_texts[row][start:end]
                for start, end in zip(slice_bounds[0::2], slice_bounds[1::2])
            )
    intervals = pa.array(
        removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )
    columns = [
        pa.array(output_texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
        intervals,
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))


def _merge_windows(
    window_starts: np.ndarray, window_words: int
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. `window_starts` must be in ascending order."""
    gaps = np.flatnonzero(np.diff(window_starts) > window_words)
    first_starts = np.concatenate([window_starts[:1], window_starts[gaps + 1]])
    last_starts = np.concatenate([window_starts[gaps], window_starts[-1:]])
    return list(zip(first_starts.tolist(), (last_starts + window_words).tolist()))
