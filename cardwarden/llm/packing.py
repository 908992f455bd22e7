"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    pmod,
    row_number,
    xxhash64,
)

from cardwarden.functions.sql import aliased_columns
from cardwarden.llm.packing_plan import Configuration, plan_sequences
from cardwarden.llm.sieve import unique_column_name
from cardwarden.llm.tasks import to_binary_array, iter_text_chunks
from cardwarden.llm.tokens import Vocabulary
from cardwarden.llm.words import group_offsets, enumerate_within_groups
from cardwarden.scratch import spill
from cardwarden.session import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 2048

END_OF_DOCUMENT = 0

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Maximum number of shards per shuffle partition when ranking pieces of the same length.
_SHARDS_PER_PARTITION = 16


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian 32-bit token ids, and `start` is the piece's token offset in the document.
    Only documents with more than `capacity` ids are split: the first piece holds the remainder and the rest
    are full. A null or empty text yields only `end_id`. Every row is treated as a separate document, even
    if its id is null or duplicated.
    """
    split_batches = partial(_tokenize_and_split_batches, vocabulary, capacity, end_id)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def assign_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, both zero-based and without gaps.

    Only the histogram of `length` is collected to the driver, where `plan_sequences` plans the packing.
    Pieces fill its slots in content hash order, so the result does not depend on partitioning. Duplicate
    rows each get their own position. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    pieces = spill(pieces.drop("sequence_id", "offset"))
    length_or_zero = expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces have no length between 1 and {capacity}"
        )
    slots = _build_slots(plan_sequences(length_counts))

    def assign_positions(ranks: pa.Array) -> pa.Array:
        slot = slots[np.searchsorted(slots.first_rank, ranks, "right") - 1]
        sequence, position = np.divmod(ranks.to_numpy() - slot.first_rank, slot.each)
        assignments = [
            slot.first_sequence + sequence,
            slot.offset + position * slot.length,
        ]
        return pa.StructArray.from_arrays(assignments, ["sequence_id", "offset"])

    rank_col = unique_column_name(pieces, "rank")
    assigned = _rank_by_length(pieces, length_counts, rank_col).withColumn(
        rank_col,
        arrow_udf(assign_positions, "sequence_id bigint, offset bigint")(rank_col),
    )
    return assigned.select("*", f"{rank_col}.*").drop(rank_col)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, `length`, `ids`, and `pieces` for building masks."""
    assigned = assign_sequences(
        tokenize_and_split(docs, vocabulary, capacity), capacity
    )
    sorted_parts_expr = "sort_array(collect_list(struct(struct(offset, length, doc_id, piece) AS place, ids)))"
    sequences = assigned.groupBy("sequence_id").agg(
        *aliased_columns(length="sum(length)", parts=sorted_parts_expr)
    )
    ids_expr = "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail))"
    return sequences.selectExpr(
        "sequence_id", "length", f"{ids_expr} AS ids", "parts.place AS pieces"
    )


def _rank_by_length(
    pieces: DataFrame, length_counts: np.ndarray, rank_col: str
) -> DataFrame:
    """Add a zero-based global rank, shortest piece first. Frequent lengths are sharded across tasks to avoid skew."""
    spark = pieces.sparkSession
    hash_col, shard_col, shard_offset_col = (
        unique_column_name(pieces, name) for name in ("draw", "shard", "first")
    )
    shard_size = (
        length_counts.sum() // (_SHARDS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    length_lookup = {
        "length": np.arange(len(length_counts)),
        shard_col: length_counts // shard_size + 1,
        rank_col: group_offsets(length_counts)[:-1],
    }
    length_lookup = broadcast(spark.createDataFrame(pa.table(length_lookup)))
    hashable_cols = (
        _quote_identifier(column)
        for column, dtype in pieces.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    )
    sharded = pieces.withColumn(hash_col, xxhash64(*hashable_cols)).join(
        length_lookup, "length"
    )
    sharded = sharded.withColumn(shard_col, pmod(hash_col, shard_col))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(shard_col)
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", shard_col)
        .count()
        .select("length", shard_col, preceding_count.alias(shard_offset_col))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", shard_col).orderBy(hash_col)) - 1
    )
    ranked = sharded.join(shard_offsets, ["length", shard_col]).withColumn(
        rank_col, col(rank_col) + col(shard_offset_col) + rank_in_shard
    )
    return ranked.select(*map(_quote_identifier, pieces.columns), rank_col)


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _build_slots(plan: Counter[Configuration]) -> np.recarray:
    """Build one slot per (configuration, length) pair, covering consecutive piece ranks from its `first_rank`."""
    slots, first_sequence = [], 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, pieces_per_sequence in Counter(lengths).items():
            slots.append(
                (
                    length,
                    first_sequence,
                    offset,
                    pieces_per_sequence,
                    pieces_per_sequence * num_sequences,
                )
            )
            offset += length * pieces_per_sequence
        first_sequence += num_sequences
    *fields, sizes = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    return np.rec.fromarrays(
        [*fields, group_offsets(sizes)[:-1]],
        names="length, first_sequence, offset, each, first_rank",
    )


def _tokenize_and_split_batches(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_text_chunks(batch["text"])):
            encoded = list(vocabulary.encode(chunk["text"]))
            doc_lengths = np.array([len(ids) + 1 for ids in encoded])
            piece_counts = -(-doc_lengths // capacity)
            doc_idx, piece_idx = enumerate_within_groups(piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            ids = np.concatenate(
                [part for ids in encoded for part in (ids, end_token)], dtype="<u4"
            )
            columns = {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "length": lengths,
                    "ids": to_binary_array(ids, group_offsets(lengths)),
                }
            )
