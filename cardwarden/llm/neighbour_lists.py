"""Executor-side helpers that reduce neighbour proposals to one top-k list per node."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cardwarden.llm.tasks import coalesce_batches
from cardwarden.llm.vector_tasks import SATURATED_FLOOR, NeighbourListSettings
from cardwarden.llm.words import (
    group_offsets,
    enumerate_within_groups,
    run_offsets,
    mix64,
)

NEIGHBOUR_LIST_SCHEMA = "node bigint, links bigint, floor double, entries array<struct<neighbour:bigint,cosine:double,is_new:boolean>>"

_PROPOSAL_BATCH_BYTES = 1 << 24


def thinned_offers(
    rules: NeighbourListSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Prune proposals to the top k per node, limiting how many a high-degree node receives from each task.

    Connectivity is preserved: all null-cosine edges are kept, and the links of a saturated node are also
    emitted as null-cosine edges.
    """
    for batch in coalesce_batches(batches, _PROPOSAL_BATCH_BYTES):
        nearest = _select_nearest_neighbours(batch.drop_null(), rules.max_neighbours)
        linked_nodes = nearest["node"].to_numpy()[
            nearest["cosine"].to_numpy() >= rules.threshold
        ]
        nodes, link_counts = np.unique(linked_nodes, return_counts=True)
        is_saturated = np.isin(
            batch["node"].to_numpy(), nodes[link_counts == rules.max_neighbours]
        )
        cosines = batch["cosine"].to_numpy(zero_copy_only=False)
        connectivity_edges = batch.filter(
            np.isnan(cosines) | is_saturated & (cosines >= rules.threshold)
        )
        yield nearest
        yield connectivity_edges.drop_columns("cosine").append_column(
            "cosine", pa.nulls(len(connectivity_edges), pa.float64())
        )


def merged_lists(
    rules: NeighbourListSettings, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge entries sorted by `node` into neighbour lists. A node's entries may span any number of batches.

    A list's capacity starts at `rules.extra` and doubles while it is full of `links`. Its `floor` is the
    cosine a proposal must exceed. An entry with the cosine `SATURATED_FLOOR` is a sentinel that only marks
    its node as saturated. New entries come first, in a pseudorandom order determined by `seed`. An entry
    that appears as both new and old is treated as old.
    """
    pending = []
    for batch in batches:
        nearest = _select_nearest_neighbours(
            pa.concat_batches([*pending, batch]), rules.max_neighbours, "is_new"
        )
        last_node_start = run_offsets(nearest["node"].to_numpy())[-2]
        if last_node_start:
            yield _to_neighbour_lists(rules, seed, nearest[:last_node_start])
        pending = [nearest[last_node_start:]]
    for nearest in pending:
        yield _to_neighbour_lists(rules, seed, nearest)


def _select_nearest_neighbours(
    entries: pa.RecordBatch, k: int, *tiebreak_cols: str
) -> pa.RecordBatch:
    """Return each node's `k` nearest distinct neighbours, nearest first.

    Among duplicates, keep the entry with the lowest values in `tiebreak_cols`.
    """
    sort_keys = [
        entries[name].to_numpy(zero_copy_only=False)
        for name in (*tiebreak_cols, "neighbour", "node")
    ]
    *_, neighbours, nodes = sort_keys
    order = np.lexsort(sort_keys)
    order = order[run_offsets(nodes[order], neighbours[order])[:-1]]
    order = order[np.lexsort([-entries["cosine"].to_numpy()[order], nodes[order]])]
    _, rank = enumerate_within_groups(np.diff(run_offsets(nodes[order])))
    return entries.take(order[rank < k])


def _to_neighbour_lists(
    rules: NeighbourListSettings, seed: int, nearest: pa.RecordBatch
) -> pa.RecordBatch:
    nodes, neighbours, cosines, is_new = (
        column.to_numpy(zero_copy_only=False) for column in nearest.columns
    )
    bounds = run_offsets(nodes)
    starts, (node_idx, rank) = bounds[:-1], enumerate_within_groups(np.diff(bounds))
    link_counts = np.bincount(
        node_idx[cosines >= rules.threshold], minlength=len(starts)
    )
    link_counts[cosines[starts] == SATURATED_FLOOR] = rules.max_neighbours
    doublings = np.ceil(np.log2((link_counts + 0.5) / rules.extra)).clip(0).astype(int)
    capacity = np.minimum(rules.extra << doublings, rules.max_neighbours)

    floors = np.full(len(starts), -np.inf)
    is_full = np.diff(bounds) >= capacity
    floors[is_full] = cosines[(starts + capacity - 1)[is_full]]
    floors[link_counts == rules.max_neighbours] = SATURATED_FLOOR

    selected = np.flatnonzero(
        (rank < capacity[node_idx]) & (cosines != SATURATED_FLOOR)
    )
    random_keys = mix64(
        mix64((nodes[selected] ^ seed).view(np.uint64))
        ^ neighbours[selected].view(np.uint64)
    )
    entries = nearest.drop_columns("node").take(
        selected[np.lexsort([random_keys, ~is_new[selected], node_idx[selected]])]
    )
    offsets = group_offsets(
        np.bincount(node_idx[selected], minlength=len(starts))
    ).astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, entries.to_struct_array())
    return pa.record_batch(
        {"node": nodes[starts], "links": link_counts, "floor": floors, "entries": lists}
    )
