"""Executor-side graph algorithms. Each runs within a single task on input of bounded size."""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def contract_chunks(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into a star forest with the same connected components."""
    chunk = []
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_chunk):
            chunk.append(batch.slice(start, edges_per_chunk))
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield _contract_to_stars(pa.concat_batches(chunk))
                chunk = []
    if chunk:
        yield _contract_to_stars(pa.concat_batches(chunk))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    node_ids = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (pc.index_in(column, node_ids).to_numpy() for column in edges.columns)
    root = np.arange(len(node_ids))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.record_batch(
        [node_ids.take(leaves), node_ids.take(root[leaves])], names=["node", "parent"]
    )


def search_from_sources(members: pa.Table) -> pa.Table:
    """Run a multi-source BFS over whole components, seeded by nodes with a `source`, all at the same `distance`.

    Returns the non-seed nodes reached. Seeds are queued in source order, so ties go to the smallest source.
    """
    links_by_node = defaultdict(list)
    nodes_by_link = defaultdict(list)
    for node, link in zip(members["node"].to_pylist(), members["link"].to_pylist()):
        links_by_node[node].append(link)
        nodes_by_link[link].append(node)
    seeds = {
        row["node"]: row
        for row in members.filter(members["source"].is_valid())
        .sort_by("source")
        .to_pylist()
    }
    queue, visited = deque(seeds), dict(seeds)
    while queue:
        current = visited[queue.popleft()]
        for link in links_by_node[current["node"]]:
            for node in nodes_by_link.pop(link, ()):
                if node not in visited:
                    visited[node] = {
                        "node": node,
                        "distance": current["distance"] + 1,
                        "source": current["source"],
                    }
                    queue.append(node)
    schema = pa.schema(
        {"node": pa.string(), "distance": pa.int32(), "source": pa.string()}
    )
    return pa.Table.from_pylist(
        [row for node, row in visited.items() if node not in seeds], schema
    )
