"""Executor-side cosine similarity and nearest-neighbour search over small groups of vectors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwarden.llm.tiles import iter_tiles
from cardwarden.llm.words import group_offsets, run_offsets

# A null cosine marks a connectivity edge: `node` is saturated and reaches `neighbour` (possibly itself) via saturated nodes.
PROPOSAL_SCHEMA = "node bigint, neighbour bigint, cosine double"

PROBE_RESULT_SCHEMA = "node bigint, links bigint, copies bigint"

# Sentinel floor for a saturated neighbour list. No cosine can reach it, so all further proposals are rejected.
SATURATED_FLOOR = 2.0

_PROPOSAL_ARROW_SCHEMA = pa.schema(
    {"node": pa.int64(), "neighbour": pa.int64(), "cosine": pa.float64()}
)

_Proposals = tuple[np.ndarray, np.ndarray, np.ndarray]

_MATMUL_BATCH_ROWS = 1024

# Tolerance well above the rounding error of a double-precision cosine.
_ROUNDING_MARGIN = 1e-9

# Corresponding tolerance for angles, whose error near zero is the square root of the cosine error.
_ANGLE_MARGIN = 1e-4


class NeighbourListSettings(NamedTuple):
    """Per-node proposal limits: up to `max_neighbours` links (cosine >= `threshold`) and the `extra` next-nearest vectors."""

    threshold: float
    max_neighbours: int
    extra: int


def compute_lsh_codes(tables: range, vectors: pa.Array) -> pa.Array:
    """Compute a 64-bit random-hyperplane LSH code per vector and table. Similar vectors share a long prefix."""
    codes = np.zeros((len(vectors), len(tables)), np.int64)
    for rows, matrix in _group_by_dimension(vectors):
        for table_index, table in enumerate(tables):
            hyperplanes = np.random.default_rng(table).standard_normal(
                (matrix.shape[1], 64)
            )
            codes[rows, table_index] = np.packbits(matrix @ hyperplanes > 0).view(">i8")
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1, dtype=np.int32) * len(tables), codes.ravel()
    )


def leaf_proposals(
    rules: NeighbourListSettings, leaf_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split vectors sorted by `table` and LSH code into evenly sized leaves and propose neighbours within each."""
    for batch in batches:
        run_bounds = run_offsets(
            batch["table"].to_numpy(), pc.list_value_length(batch["vector"]).to_numpy()
        )
        proposals = []
        for start, end in pairwise(run_bounds.tolist()):
            num_leaves = -(-(end - start) // leaf_size)
            for leaf_start, leaf_end in pairwise(
                np.linspace(start, end, num_leaves + 1, dtype=int).tolist()
            ):
                proposals += _search_leaf(
                    rules,
                    batch["node"][leaf_start:leaf_end].to_numpy(),
                    _to_scaled_matrix(batch["vector"][leaf_start:leaf_end]),
                )
        yield _to_record_batch(proposals)


def local_join_proposals(
    rules: NeighbourListSettings, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Run the NN-Descent local join: compare pairs of each node's neighbours where at least one is new this round."""
    nodes, floors, is_new = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "floor", "is_new")
    )
    starts, proposals = bounds[:-1], []
    shapes = np.column_stack(
        [np.diff(bounds), pc.list_value_length(batch["vector"]).to_numpy()[starts]]
    )
    for shape in np.unique(shapes, axis=0):
        groups = starts[(shapes == shape).all(axis=1), None] + np.arange(shape[0])
        matrices = _to_scaled_matrix(batch["vector"].take(groups.ravel())).reshape(
            -1, *shape
        )
        cosines = np.where(
            is_new[groups[:, :, None]] | is_new[groups[:, None]],
            _cosine_similarities(matrices, matrices),
            -np.inf,
        )
        proposals += _propose_neighbours(rules, nodes[groups], cosines, floors[groups])
    yield _to_record_batch(proposals)


def probe_links(
    threshold: float, probes: pa.RecordBatch, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each probe's links to other nodes in `batches` by brute force, and sum those nodes' `copies`."""
    nodes, (link_counts, copies) = probes["node"].to_numpy(), np.zeros(
        (2, len(probes)), np.int64
    )
    probes_by_dimension = {
        matrix.shape[1]: (rows, matrix)
        for rows, matrix in _group_by_dimension(probes["vector"])
    }
    for batch in batches:
        for block in (
            batch.slice(start, _MATMUL_BATCH_ROWS)
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS)
        ):
            for columns, matrix in _group_by_dimension(block["vector"]):
                if matrix.shape[1] in probes_by_dimension:
                    rows, probe_matrix = probes_by_dimension[matrix.shape[1]]
                    candidates = _find_candidate_rows(
                        threshold,
                        _approximate_cosines(probe_matrix, matrix),
                        matrix.shape[1],
                    )
                    is_other = (
                        nodes[rows[candidates], None]
                        != block["node"].to_numpy()[columns]
                    )
                    is_linked = (
                        _cosine_similarities(probe_matrix[candidates], matrix)
                        >= threshold
                    ) & is_other
                    link_counts[rows[candidates]] += is_linked.sum(axis=1)
                    copies[rows[candidates]] += (
                        is_linked @ block["copies"].to_numpy()[columns]
                    )
    yield pa.record_batch(
        {"node": nodes, "links": link_counts, "copies": copies}
    ).filter(link_counts > 0)


def directions(vectors: pa.Array) -> pa.Array:
    """Normalise vectors to unit length in double precision."""
    bounds = group_offsets(pc.list_value_length(vectors).to_numpy())
    values = np.empty(bounds[-1])
    for rows, matrix in _group_by_dimension(vectors):
        values[bounds[rows, None] + np.arange(matrix.shape[1])] = _normalise_rows(
            matrix
        )
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def is_within_half_angle(
    threshold: float, vectors: pa.Array, centres: pa.Array
) -> pa.Array:
    """Check whether each vector is safely within half the threshold angle of its centre. False for a zero centre or angle."""
    min_cosine = np.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    is_within = np.zeros(len(vectors), bool)
    for rows, matrix in _group_by_dimension(vectors):
        centre_matrix = _to_scaled_matrix(centres.take(rows))
        is_within[rows] = np.vecdot(
            _normalise_rows(matrix), centre_matrix
        ) > min_cosine * np.linalg.norm(centre_matrix, axis=1)
    return pa.array(is_within)


def angles_to(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Return the angle between each vector and its centre."""
    angles = np.zeros(len(vectors))
    for rows, matrix in _group_by_dimension(vectors):
        angles[rows] = _to_angles(
            np.vecdot(_normalise_rows(matrix), _normalise_centres(centres.take(rows)))
        )
    return pa.array(angles)


def max_link_angle(threshold: float) -> float:
    """Return an upper bound on the angle between linked vectors, allowing for rounding error."""
    return float(_to_angles(threshold)) + _ANGLE_MARGIN


def tile_close_regions(
    threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct pairs of regions in each tile that could be linked, given their `centre` and `radius`."""
    for tile, rows, columns in iter_tiles(batch, bounds):
        nodes = tile["node"].to_numpy()
        radii = tile["radius"].to_numpy()
        centres = _normalise_centres(tile["centre"])
        gaps = (
            _to_angles(centres[rows] @ centres[columns].T)
            - radii[rows, None]
            - radii[columns]
        )
        is_close = gaps <= max_link_angle(threshold)
        a, b = np.nonzero(
            np.triu(is_close, 1) if np.array_equal(rows, columns) else is_close
        )
        yield pa.record_batch({"a": nodes[rows[a]], "b": nodes[columns[b]]})


def tile_link_counts(
    threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count each node's links to other nodes within each tile, weighted by those nodes' `copies`.

    `a` and `b` hold the group ids (`crowd`) of the tile's rows and columns, respectively.
    """
    for tile, rows, columns in iter_tiles(batch, bounds):
        matrix = _to_scaled_matrix(tile["vector"])
        copies = tile["copies"].to_numpy()
        is_linked = (
            _cosine_similarities(matrix[rows], matrix[columns]) >= threshold
        ) & (rows[:, None] != columns)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[rows], link_counts[columns] = (
            is_linked @ copies[columns],
            copies[rows] @ is_linked,
        )
        a, b = (
            pa.repeat(tile["crowd"][indices[0]], len(tile))
            for indices in (rows, columns)
        )
        yield pa.record_batch(
            {"node": tile["node"], "links": link_counts, "a": a, "b": b}
        ).filter(link_counts > 0)


def _search_leaf(
    rules: NeighbourListSettings, nodes: np.ndarray, matrix: np.ndarray
) -> Iterator[_Proposals]:
    """Propose neighbours in a leaf, verifying candidate links in float64 and ranking the other pairs in float32."""
    approx_cosines = _approximate_cosines(matrix, matrix)
    rows = np.arange(len(nodes))
    approx_cosines[rows, rows] = -np.inf
    candidates = _find_candidate_rows(rules.threshold, approx_cosines, matrix.shape[1])
    if len(candidates):
        matrices = matrix[None, candidates]
        yield from _propose_neighbours(
            rules,
            nodes[None, candidates],
            _cosine_similarities(matrices, matrices),
            np.full((1, len(candidates)), -np.inf),
        )
        approx_cosines[np.ix_(candidates, candidates)] = -np.inf
    for _ in range(rules.extra):
        nearest = approx_cosines.argmax(axis=1)
        cosines, approx_cosines[rows, nearest] = (
            approx_cosines[rows, nearest].astype(np.float64),
            -np.inf,
        )
        is_proposed = cosines > -np.inf
        yield nodes[is_proposed], nodes[nearest[is_proposed]], cosines[is_proposed]


def _propose_neighbours(
    rules: NeighbourListSettings,
    nodes: np.ndarray,
    cosines: np.ndarray,
    floors: np.ndarray,
) -> Iterator[_Proposals]:
    """Propose each node's nearest neighbours above its floor. Saturated nodes get a connectivity edge instead of links.

    The first axis of each array indexes equal-sized groups, which are processed in one vectorised pass.
    """
    group_size = nodes.shape[1]
    capacity = min(rules.max_neighbours, group_size)
    cosines[:, range(group_size), range(group_size)] = -np.inf
    top_cosines = np.sort(
        np.partition(cosines, -capacity)[..., -capacity:]
        if capacity < group_size
        else cosines
    )
    link_counts = (top_cosines >= rules.threshold).sum(axis=2)
    is_saturated = (link_counts == rules.max_neighbours) | (floors == SATURATED_FLOOR)
    target_counts = np.minimum(
        np.where(is_saturated, 0, link_counts) + rules.extra, capacity
    )
    cutoff_cosines = np.take_along_axis(top_cosines, -target_counts[..., None], axis=2)
    is_proposed = cosines >= np.maximum(
        cutoff_cosines, np.nextafter(floors, np.inf)[..., None]
    )
    for group, row in np.argwhere(is_proposed.sum(axis=2) > capacity):
        is_proposed[
            group, row, np.argsort(-cosines[group, row])[target_counts[group, row] :]
        ] = False
    groups, rows, columns = np.unravel_index(
        np.flatnonzero(is_proposed), is_proposed.shape
    )
    yield nodes[groups, rows], nodes[groups, columns], cosines[groups, rows, columns]

    groups, rows = np.nonzero(is_saturated)
    if len(groups):
        adjacency = (
            (cosines >= rules.threshold)
            & is_saturated[:, :, None]
            & is_saturated[:, None]
        )
        roots = _first_reached(adjacency | adjacency.mT, is_saturated)
        yield nodes[groups, rows], nodes[groups, roots[groups, rows]], np.full(
            len(groups), np.nan
        )


def _first_reached(adjacency: np.ndarray, is_member: np.ndarray) -> np.ndarray:
    """Return the smallest index in each member's connected component, using BFS over all groups at once."""
    roots = np.zeros(is_member.shape, int)
    is_unvisited = is_member.copy()
    while is_unvisited.any():
        sources = is_unvisited.argmax(axis=1, keepdims=True)
        frontier = is_unvisited & (np.arange(is_unvisited.shape[1]) == sources)
        while frontier.any():
            roots = np.where(frontier, sources, roots)
            is_unvisited = is_unvisited & ~frontier
            frontier = is_unvisited & (adjacency & frontier[:, None]).any(axis=2)
    return roots


def _to_record_batch(proposals: Iterable[_Proposals]) -> pa.RecordBatch:
    nodes, neighbours, cosines = map(np.concatenate, zip(*proposals))
    return pa.record_batch(
        [nodes, neighbours, pa.array(cosines, mask=np.isnan(cosines))],
        schema=_PROPOSAL_ARROW_SCHEMA,
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    for rows in (
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ):
        yield rows, _to_scaled_matrix(vectors.take(rows))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to a float64 matrix, scaling by exact powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]


def _normalise_centres(centres: pa.Array) -> np.ndarray:
    """Normalise centres. Zero centres become the first basis vector, as the triangle inequality holds for any direction."""
    matrix = _to_scaled_matrix(centres)
    matrix[~matrix.any(axis=1), 0] = 1
    return _normalise_rows(matrix)


def _to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _approximate_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        _normalise_rows(left).astype(np.float32)
        @ _normalise_rows(right).astype(np.float32).T
    )


def _find_candidate_rows(
    threshold: float, approx_cosines: np.ndarray, dimension: int
) -> np.ndarray:
    """Return the indices of rows that may reach the threshold, allowing twice the worst-case float32 rounding error."""
    return np.flatnonzero(
        approx_cosines.max(axis=1)
        >= threshold - (dimension + 4) * np.finfo(np.float32).eps
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of two matrices or two batches of matrices."""
    products = left @ right.mT.copy()
    products /= (
        np.sqrt(np.vecdot(left, left))[..., :, None]
        * np.sqrt(np.vecdot(right, right))[..., None, :]
    )
    return products
