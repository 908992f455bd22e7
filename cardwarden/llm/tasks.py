"""Helpers for processing rows with NumPy on executors, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cardwarden.llm.words import run_offsets

# Small enough that the arrays derived from a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# Per-row overhead added to the text length when sizing chunks.
_ROW_OVERHEAD_BYTES = 256


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows with about `chunk_bytes` of text each. A single text is never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(np.cumsum(sizes) // chunk_bytes).tolist()
        )
    )


def chunked_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of its input columns. The first column must be text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `target_bytes`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_buckets(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Group by the integer `bucket` column and call `func` with batches of complete buckets and their offsets.

    Unlike a grouped map, this handles thousands of small buckets per call. The caller must bound bucket size.
    Each task's output is passed through `combine`.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            bounds = run_offsets(batch["bucket"].to_numpy())[:-1]
            if len(bounds) > 1:
                yield from func(batch[: bounds[-1]], bounds)
            pending = [batch[bounds[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    sorted_df = df.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(
        lambda batches: combine(process_partition(batches)), schema
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive bounds."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    ).cast(pa.binary())


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.reshape(-1)
    )
