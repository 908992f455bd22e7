"""Exact all-pairs comparison within groups of any size, using bounded tiles instead of materialising pairs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.llm.components import build_spanning_stars

_ROW_BATCH_SIZE = 128


def replicate_to_tiles(
    members_df: DataFrame,
    is_passive_expr: str = "false",
    passive_blocks_expr: str = "0",
) -> DataFrame:
    """Replicate each `node` of a group (`crowd`) to its tiles, with one `bucket` per tile.

    Each group is hash-partitioned into `blocks` blocks, and a tile covers one block or a pair of blocks.
    Passive members need no comparison with each other. They are assigned to separate blocks, so the cost
    is linear in group size when only a few members are active.
    """
    hash_expr = "xxhash64(node)"
    replicated_df = members_df.selectExpr(
        "*",
        f"IF({is_passive_expr}, blocks + pmod({hash_expr}, {passive_blocks_expr}), pmod({hash_expr}, blocks)) AS block",
        f"explode(sequence(0L, blocks + IF({is_passive_expr}, 0, {passive_blocks_expr}) - 1)) AS other",
    )
    bucket_expr = (
        "xxhash64(crowd, least(block, other), greatest(block, other)) AS bucket"
    )
    return replicated_df.selectExpr(
        "*", bucket_expr, "block <= other AS is_row", "block >= other AS is_column"
    )


def iter_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile with the indices of its row and column members. Runs on executors."""
    for start, end in pairwise(bounds.tolist()):
        tile = batch[start:end]
        rows, columns = (
            np.flatnonzero(tile[flag_col].to_numpy(zero_copy_only=False))
            for flag_col in ("is_row", "is_column")
        )
        if len(rows) and len(columns):
            yield tile, rows, columns


def adjacency_to_stars(
    adjacency: np.ndarray, row_nodes: np.ndarray, column_nodes: np.ndarray
) -> pa.RecordBatch:
    """Reduce an adjacency matrix to at most one edge per node, preserving connectivity. Runs on executors."""
    stars = build_spanning_stars(row_nodes[:0], row_nodes[:0])
    for start in range(0, len(row_nodes), _ROW_BATCH_SIZE):
        rows, columns = np.nonzero(adjacency[start : start + _ROW_BATCH_SIZE])
        a, b = (endpoints.to_numpy() for endpoints in stars.columns)
        stars = build_spanning_stars(
            np.concatenate([a, row_nodes[start + rows]]),
            np.concatenate([b, column_nodes[columns]]),
        )
    return stars
