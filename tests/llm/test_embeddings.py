from itertools import count, permutations

import numpy as np
import pyarrow as pa
import pytest

from cardwarden.llm import embeddings
from cardwarden.llm.embeddings import near_duplicate_vectors, get_region_members
from cardwarden.llm.neighbour_descent import DescentSettings, search_neighbours
from cardwarden.llm.neighbour_lists import merged_lists, thinned_offers
from cardwarden.llm.vector_tasks import (
    SATURATED_FLOOR,
    NeighbourListSettings,
    leaf_proposals,
    local_join_proposals,
)
from tests.llm.support import (
    sort_rows,
    collect_sorted_rows,
    compute_component_ids,
    table,
)

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "digest": pa.string()}
)


def build_adjacency_matrix(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)


def make_vectors_with_near_duplicates(n_singletons: int, n_pairs: int) -> np.ndarray:
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(n_singletons + n_pairs, 64))
    return np.concatenate(
        [matrix, matrix[:n_pairs] + 0.35 * rng.normal(size=(n_pairs, 64))]
    )


def test_pairs_chains_duplicates_and_saturated_clusters_match_brute_force(
    spark, without_broadcasts
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(200, 32))
    angles = np.arange(12)[:, None] * 0.3
    clusters = [
        base_vectors[0] + 0.25 * rng.normal(size=(150, 32)),
        base_vectors[1] + 0.05 * rng.normal(size=(11, 32)),
    ]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    matrix = np.concatenate(
        [
            base_vectors,
            base_vectors[2:40] + 0.4 * rng.normal(size=(38, 32)),
            *clusters,
            chain,
            clusters[0][[0] * 50],
        ]
    )
    ids = rng.permutation(len(matrix)).tolist()
    vectors_df = spark.createDataFrame(table(VECTOR_SCHEMA, zip(ids, matrix.tolist())))
    settings = DescentSettings(
        neighbours=4,
        max_neighbours=16,
        leaf_size=64,
        tables=20,
        wave_copies=5,
        min_wave_rows=0,
    )
    result_df = near_duplicate_vectors(vectors_df, settings)
    adjacency = build_adjacency_matrix(matrix)
    component_ids = compute_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
        [1.0] * len(ids),
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_clusters_with_and_without_non_core_members_match_brute_force(spark):
    rng = np.random.default_rng(3)
    tight_cluster = np.eye(32)[0] + 0.01 * rng.normal(size=(300, 32))
    loose_cluster = np.eye(32)[1] + rng.uniform(0.01, 0.07, (300, 1)) * rng.normal(
        size=(300, 32)
    )
    matrix = np.concatenate(
        [tight_cluster, loose_cluster, tight_cluster[:20], loose_cluster[:20]]
    )
    vectors_df = spark.createDataFrame(table(VECTOR_SCHEMA, enumerate(matrix.tolist())))
    result_df = near_duplicate_vectors(
        vectors_df, DescentSettings(leaf_size=100, tables=30)
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == sort_rows(
        enumerate(build_adjacency_matrix(matrix).sum(axis=1).tolist())
    )


def test_cross_region_edges_missed_by_search_are_recovered_and_audited(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    sizes = [80, 80, 80, 1, 80]
    region_ids = np.repeat(range(5), sizes)
    angles = np.cumsum(np.arccos([1, 0.91, 0.9, 0.91, 0.89]))[region_ids, None]
    matrix = (
        np.cos(angles) * np.eye(32)[0]
        + np.sin(angles) * np.eye(32)[1]
        + 0.002 * rng.normal(size=(321, 32))
    )
    region_by_vector = dict(zip(map(tuple, matrix.tolist()), region_ids.tolist()))

    def search_within_regions(nodes, settings):
        first_node_by_region = {}
        pairs = [
            (
                first_node_by_region.setdefault(
                    region_by_vector[tuple(row.vector)], row.node
                ),
                row.node,
            )
            for row in nodes.collect()
        ]
        edges_df = spark.createDataFrame(
            pa.table(list(zip(*pairs)), names=["a", "b"])
        ).filter("a <> b")
        return search_neighbours(nodes, settings)._replace(
            edges=edges_df, saturated=nodes.select("node")
        )

    monkeypatch.setattr(embeddings, "search_neighbours", search_within_regions)
    matrix = np.concatenate([matrix, matrix[70:90]])
    vectors_df = spark.createDataFrame(table(VECTOR_SCHEMA, enumerate(matrix.tolist())))
    result_df = near_duplicate_vectors(
        vectors_df, DescentSettings(tables=1, leaf_size=30, max_rounds=0)
    )
    adjacency = build_adjacency_matrix(matrix)
    ids = list(range(len(matrix)))
    component_ids = compute_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = zip(ids, adjacency.sum(axis=1).tolist(), component_ids, [1.0] * len(ids))
    assert collect_sorted_rows(result_df.drop("kept")) == sort_rows(expected)


def test_core_radius_is_half_the_threshold_angle(spark):
    half_angle = np.arccos(0.9) / 2
    unit_vectors = [
        [float(np.cos(factor * half_angle)), float(np.sin(factor * half_angle))]
        for factor in (0, 0.999, -0.999, 1.001, -1.001)
    ]
    vectors = [*unit_vectors, [1e300, 0.0, 0.0], [1e-300, 0.0, 0.0], [1.0], [-1.0]]
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(9), "vector": vectors, "copies": [1] * 9})
    )
    regions_df = spark.createDataFrame(
        pa.table({"node": range(9), "component": [0] * 5 + [5, 5, 7, 7]})
    )
    assert collect_sorted_rows(
        get_region_members(regions_df, nodes_df, 0.9).filter("in_core"), "node"
    ) == [(0,), (1,), (2,), (5,), (6,)]


def test_descent_recovers_from_poor_initialization_and_reports_accurate_recall(spark):
    matrix = np.random.default_rng(1).normal(size=(1200, 7))
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.arange(len(matrix)), "vector": matrix.tolist()})
    )
    adjacency = build_adjacency_matrix(matrix)

    def check_and_get_recall(rounds: int) -> float:
        graph = search_neighbours(
            nodes_df,
            DescentSettings(tables=2, leaf_size=12, max_rounds=rounds, min_gain=0.02),
        )
        actual = np.zeros_like(adjacency)
        for a, b, _ in graph.edges.collect():
            actual[a, b] = actual[b, a] = True
        assert not (actual & ~adjacency).any()
        has_edges = adjacency.any(axis=1)
        assert graph.recall == pytest.approx(
            np.mean(actual.sum(axis=1)[has_edges] / adjacency.sum(axis=1)[has_edges])
        )
        return graph.recall

    assert (
        check_and_get_recall(rounds=0) < 0.8 and check_and_get_recall(rounds=10) >= 0.98
    )


def test_dense_cluster_does_not_stop_search_for_isolated_pairs(spark):
    cluster = np.eye(64)[0] + 0.001 * np.random.default_rng(6).normal(size=(1500, 64))
    matrix = np.concatenate([make_vectors_with_near_duplicates(3000, 12), cluster])
    vectors_df = spark.createDataFrame(table(VECTOR_SCHEMA, enumerate(matrix.tolist())))
    result_df = near_duplicate_vectors(
        vectors_df, DescentSettings(tables=3, leaf_size=128)
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == sort_rows(
        enumerate(build_adjacency_matrix(matrix).sum(axis=1).tolist())
    )


def test_recall_audit_samples_until_it_finds_rare_edges(spark):
    matrix = make_vectors_with_near_duplicates(600, 3)
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.arange(len(matrix)), "vector": matrix.tolist()})
    )
    graph = search_neighbours(
        nodes_df, DescentSettings(tables=1, leaf_size=2, audit_size=40, max_rounds=0)
    )
    assert graph.recall == pytest.approx(graph.edges.count() / 3) and graph.recall < 1


def test_only_large_tables_are_processed_in_multiple_batches():
    assert [
        DescentSettings().waves(12 * n_nodes, n_nodes)
        for n_nodes in (0, 1000, 10**6, 10**11)
    ] == [1, 1, 4, 4]


def test_batched_local_join_matches_per_group_results_for_mixed_sizes_and_dimensions():
    rng = np.random.default_rng(2)
    members = []
    bounds = [0]
    expected = set()
    for size, dim in rng.integers([1, 3], [7, 5], (60, 2)).tolist():
        matrix = rng.normal(size=(size, dim))
        floors = rng.uniform(-1, 1, size)
        is_new = rng.random(size) < 0.5
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for a, b in permutations(range(size), 2):
            if (is_new[a] or is_new[b]) and unit_vectors[a] @ unit_vectors[b] > floors[
                a
            ]:
                expected.add((bounds[-1] + a, bounds[-1] + b))
        members += zip(
            count(bounds[-1]), matrix.tolist(), floors.tolist(), is_new.tolist()
        )
        bounds.append(len(members))
    batch = pa.record_batch(
        list(map(list, zip(*members))), names=["node", "vector", "floor", "is_new"]
    )
    (proposals,) = local_join_proposals(
        NeighbourListSettings(0.9, 64, 8), batch, np.array(bounds)
    )
    assert sorted(
        zip(proposals["node"].to_pylist(), proposals["neighbour"].to_pylist())
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_batch", [1, 4, 100])
def test_neighbour_lists_double_when_full_of_edges_and_do_not_mark_existing_entries_new(
    rows_per_batch,
):
    rows = [
        (1, 7, 0.3, True),
        (1, 8, 0.5, True),
        (1, 8, 0.5, False),
        (1, 9, 0.4, True),
        (2, 7, 0.1, True),
    ]
    rows += [
        (3, 7, 0.95, False),
        (3, 8, 0.9, False),
        *((3, neighbour, neighbour / 100, False) for neighbour in (10, 20, 30)),
    ]
    rows += [
        (4, 7, 0.99, True),
        (4, 4, SATURATED_FLOOR, False),
        *((5, neighbour, 0.95, True) for neighbour in range(10, 40)),
    ]
    entries = pa.table(
        list(map(list, zip(*rows))), names=["node", "neighbour", "cosine", "is_new"]
    )
    lists = pa.Table.from_batches(
        merged_lists(
            NeighbourListSettings(0.9, 8, 2), 0, entries.to_batches(rows_per_batch)
        )
    ).to_pydict()
    assert (lists["node"], lists["links"]) == ([1, 2, 3, 4, 5], [0, 0, 2, 8, 8])
    assert lists["floor"] == [0.4, -np.inf, 0.2, SATURATED_FLOOR, SATURATED_FLOOR]
    assert list(map(len, lists["entries"])) == [2, 1, 4, 1, 8]
    assert [(entry["neighbour"], entry["is_new"]) for entry in lists["entries"][0]] == [
        (9, True),
        (8, False),
    ]


def test_pruning_keeps_top_proposals_per_node_and_preserves_connectivity():
    cosines = [*np.arange(100) / 100, None, None, 0.1, 0.2, 0.3, 0.95]
    proposals = pa.table(
        {"node": [1] * 102 + [2] * 4, "neighbour": range(106), "cosine": cosines}
    )
    retained = pa.Table.from_batches(
        thinned_offers(NeighbourListSettings(0.9, 3, 1), proposals.to_batches(7))
    )
    assert sorted(retained.drop_null()["neighbour"].to_pylist()) == [
        97,
        98,
        99,
        103,
        104,
        105,
    ]
    assert sorted(
        retained.filter(retained["cosine"].is_null())["neighbour"].to_pylist()
    ) == list(range(90, 102))


def test_leaf_proposals_resolve_threshold_beyond_single_precision():
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(200, 200)))[0]
    cosines = 0.9 + np.resize([1e-12, -1e-12], (100, 1))
    matrix = np.concatenate(
        [basis[:100], cosines * basis[:100] + np.sqrt(1 - cosines**2) * basis[100:]]
    )
    leaf = pa.record_batch(
        {"node": range(200), "vector": matrix.tolist(), "table": [0] * 200}
    )
    (proposals,) = leaf_proposals(NeighbourListSettings(0.9, 64, 2), 1024, [leaf])
    edges = [
        (proposal["node"], proposal["neighbour"])
        for proposal in proposals.to_pylist()
        if proposal["cosine"] >= 0.9
    ]
    assert sorted(edges) == [(node, (node + 100) % 200) for node in range(0, 200, 2)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (2, [1e-300, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), (4, [-1.0, 0.0]), (None, [0.0, 1.0])]
    rows += [
        (5, [1.0, 0.0, 0.0, 0.0]),
        (6, [9.0, 3.0, 3.0, 1.0]),
        (7, [9.0, -3.0, -3.0, -1.000001]),
    ]
    result_df = near_duplicate_vectors(
        spark.createDataFrame(table(VECTOR_SCHEMA, rows))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), 3, 4, 7)]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
        (None, 0, None, False),
    ]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    assert collect_sorted_rows(result_df.drop("audited_recall")) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            spark.createDataFrame(table(VECTOR_SCHEMA, []))
        ).collect()
        == []
    )
