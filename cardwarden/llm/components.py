"""Compute connected components of a graph with 64-bit node ids by iterative contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import coalesce_batches
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import spill

EDGE_SCHEMA = "a bigint, b bigint"

EDGES_PER_TASK = 500_000


@stored
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each edge endpoint (`a` or `b`) as `node`, with the smallest reachable node id as its `component`.

    Each edge is partitioned by a randomly chosen endpoint, and each task contracts its edges in chunks of
    `edges_per_task`. Local components that share a node form the next, smaller graph, until the remaining
    edges fit in one task. Chains shrink by a constant fraction per round, and the edges of a high-degree
    node are split across tasks.
    """
    round_mappings = []
    edges = spill(edges.select("a", "b"))
    while (n_edges := edges.count()) > edges_per_task:
        endpoint_hash = f"least(xxhash64(a, {len(round_mappings)}), xxhash64(b, {len(round_mappings)}))"
        shard_expr = f"pmod({endpoint_hash}, {n_edges // edges_per_task + 1})"
        partitioned = edges.selectExpr(
            "*", f"{endpoint_hash} AS centre", f"{shard_expr} AS shard"
        ).hint("rebalance", "shard")
        local_components = spill(
            _contract_edges(partitioned.sortWithinPartitions("centre"), edges_per_task)
        )
        round_mappings.append(
            spill(
                local_components.groupBy("node").agg(
                    *aliased_columns(piece="min(component)")
                )
            )
        )
        overlaps = lookup_join(local_components, round_mappings[-1], ["node"]).filter(
            "component <> piece"
        )
        edges = spill(overlaps.selectExpr("component AS a", "piece AS b").distinct())
    components = _contract_edges(edges.coalesce(1), edges_per_task)
    for local_components in reversed(round_mappings):
        joined = lookup_join(
            local_components,
            spill(components).withColumnRenamed("node", "piece"),
            ["piece"],
            "left",
        )
        components = joined.selectExpr(
            "node", "coalesce(component, piece) AS component"
        )
    return components


def get_component_minimums(
    nodes: DataFrame, components: DataFrame, value_expr: str
) -> DataFrame:
    """Return each `node` in `components` with `smallest`, the minimum of `value_expr` over its component's `nodes`."""
    members = spill(
        nodes.selectExpr("node", f"{value_expr} AS value").join(components, "node")
    )
    minimums = members.groupBy("component").agg(*aliased_columns(smallest="min(value)"))
    return lookup_join(
        members.select("node", "component"), minimums, ["component"]
    ).select("node", "smallest")


def build_spanning_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per node while preserving connectivity. Runs inside a task."""
    nodes, roots = _find_component_roots(src, dst)
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    return edges.select("a", "b").mapInArrow(
        partial(_contract_chunks, edges_per_task), "node bigint, component bigint"
    )


def _contract_chunks(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, 32 * edges_per_chunk):
        for start in range(0, len(batch), edges_per_chunk):
            nodes, roots = _find_component_roots(
                *(
                    column.to_numpy()
                    for column in batch.slice(start, edges_per_chunk).columns
                )
            )
            yield pa.record_batch({"node": nodes, "component": roots})


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]
