"""Compare the skew-safe operators with brute-force results, using limits small enough to exercise every split."""

import random
from collections import Counter
from functools import cache
from unittest.mock import patch

import pytest

from cardwarden.operators import graphs
from cardwarden.operators.bloom import build_bloom_filter, apply_bloom_filter
from cardwarden.operators.dedupe import first_per_key, flag_duplicates
from cardwarden.operators.graphs import connected_components, find_nearest_sources
from cardwarden.operators.lanes import (
    drop_overlap_rows,
    bucket_window_clause,
    bucket_for_row_window,
    range_sum,
    bucket_for_range_window,
)
from cardwarden.operators.lookup import lookup_join, salted_join
from cardwarden.operators.pairs import count_cross_label_pairs, find_cross_label_pairs
from cardwarden.operators.sessions import assign_session_numbers
from cardwarden.operators.similarity import fuzzy_match_texts
from cardwarden.scratch import materialize
from tests.support import timestamp_at, to_multiset, make_df, values

_rng = random.Random(0)
EVENTS = [
    (
        event_id,
        _rng.choice("aaaabcd"),
        _rng.choice(["x", "x", "x", "y", "z", None]),
        _rng.randrange(0, 3000, 10),
    )
    for event_id in range(300)
]


@pytest.fixture(scope="module")
def events(spark):
    return make_df(
        spark,
        "id bigint, key string, label string, time timestamp_ntz",
        [(*e[:3], timestamp_at(e[3])) for e in EVENTS],
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_expected_pairs(limit: int) -> list[tuple]:
    return [
        (a[0], b[0], b[3] - a[3])
        for a in EVENTS
        for b in EVENTS
        if a[1] == b[1] and a[2] and b[2] and a[2] != b[2] and 0 < b[3] - a[3] <= limit
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    dimension_df = make_df(
        spark,
        "label string, value int",
        [("x", 1), ("x", 2), ("y", 3), (None, 4), ("unused", 5)],
    )
    facts_df = events.union(events)
    salted_df = salted_join(facts_df, dimension_df, ["label"], how, fraction=1.0)
    assert to_multiset(salted_df) == to_multiset(
        facts_df.join(dimension_df, "label", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(9000).selectExpr("id", "IF(id < 3000, 0, id) AS key")
    joined_df = salted_join(
        facts_df, session.range(9000).toDF("key"), ["key"], fraction=1.0
    )
    assert max(Counter(values(joined_df, "spark_partition_id()")).values()) < 1600


def test_lookup_join_broadcasts_small_table(spark, events):
    assert "BroadcastHashJoin [key" in get_executed_plan(
        lookup_join(events, make_df(spark, "key string", [("a",)]), ["key"])
    )


def test_lookup_join_salts_above_broadcast_threshold(spark, without_broadcasts):
    facts_df = spark.range(10_000).selectExpr(
        "id", "IF(id < 5000, 'a', string(id)) AS key"
    )
    plan = get_executed_plan(
        lookup_join(facts_df, make_df(spark, "key string", [("a",)]), ["key"])
    )
    assert "SortMergeJoin [key" in plan and "_salt" in plan


def test_first_per_key_reduces_before_shuffle(events):
    deduplicated_df = first_per_key(events, ["key"], ["id DESC"])
    assert "Partial" in get_executed_plan(deduplicated_df).partition("Exchange")[2]
    assert to_multiset(deduplicated_df, "key", "id") == to_multiset(
        {key: event_id for event_id, key, *_ in EVENTS}.items()
    )


def test_flag_duplicates_ignores_null_keys_and_excluded_rows(spark):
    df = make_df(
        spark,
        "id int, key string",
        [(0, "a"), (1, "a"), (2, "a"), (3, None), (4, None), (5, ""), (6, "")],
    )
    assert values(
        flag_duplicates(df, ["key"], ["id"], among="id > 0").filter("is_repeat"), "id"
    ) == [2, 6]


@pytest.mark.parametrize("slice_seconds", [1, 60, 600])
def test_bucketed_row_window_matches_unbucketed_window(events, slice_seconds):
    def build_lag_lead_exprs(window: str) -> list[str]:
        return [
            "*",
            f"lag(id, 2) {window} AS a",
            f"lag(id) {window} AS b",
            f"lead(id) {window} AS c",
        ]

    bucketed_df = bucket_for_row_window(
        events, ["key"], ["time", "id"], back=2, ahead=1, slice_seconds=slice_seconds
    )
    expected_df = events.selectExpr(
        *build_lag_lead_exprs("OVER (PARTITION BY key ORDER BY time, id)")
    )
    assert to_multiset(
        drop_overlap_rows(
            bucketed_df.selectExpr(
                *build_lag_lead_exprs(bucket_window_clause(["key"], ["time", "id"]))
            )
        )
    ) == to_multiset(expected_df)


def test_bucketed_range_sums_match_brute_force(spark):
    df = make_df(spark, "id int, key string, label string, s bigint", EVENTS)
    bucketed_df = bucket_for_range_window(df, ["key"], "s", back=40, ahead=20)
    summed_df = drop_overlap_rows(
        bucketed_df.selectExpr(
            "*", f"{range_sum('id', ['key'], 's', -41, 20)} AS total"
        )
    )
    expected = [
        (a[0], sum(b[0] for b in EVENTS if a[1] == b[1] and -40 <= b[3] - a[3] <= 20))
        for a in EVENTS
    ]
    assert to_multiset(summed_df, "id", "total") == to_multiset(expected)
    assert max(values(bucketed_df.groupBy("key", "lane").count(), "count")) < 30


@pytest.mark.parametrize(
    "limit, rows_per_block", [(0, 500), (10, 500), (64, 500), (300, 2)]
)
def test_cross_label_pairs_match_brute_force(events, limit, rows_per_block):
    pairs_df = find_cross_label_pairs(
        events, "key", "label", "time", limit, rows_per_block
    )
    assert to_multiset(pairs_df, "id", "later_id", "seconds_apart") == to_multiset(
        compute_expected_pairs(limit)
    )


def test_hot_key_with_one_differing_label_avoids_quadratic_join(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "id",
        "0 AS key",
        "id = 0 AS label",
        "TIMESTAMP_NTZ '2021-03-01' + id % 3000 * INTERVAL '1' SECOND AS time",
    )
    assert (
        find_cross_label_pairs(skewed_df, "key", "label", "time", 3600).count()
        == skewed_df.filter("id % 3000 > 0").count()
    )


@pytest.mark.parametrize(
    "later_start, pairs", [(9000, 0), (4200, 0), (4199, 333 * 334)]
)
def test_pairing_two_bursts_scales_with_output_size(spark, later_start, pairs):
    offset_expr = f"id % 200000 % 600 + IF(id < 200000, 0, {later_start})"
    bursts_df = spark.range(400_000).selectExpr(
        "id",
        "0 AS key",
        "id < 200000 AS label",
        f"TIMESTAMP_NTZ '2021-03-01' + ({offset_expr}) * INTERVAL '1' SECOND AS at",
    )
    assert (
        find_cross_label_pairs(bursts_df, "key", "label", "at", 3600).count() == pairs
    )


def test_cross_label_pair_counts_match_brute_force(events):
    short_counts, long_counts = (
        Counter(pair[0] for pair in compute_expected_pairs(limit))
        for limit in (10, 300)
    )
    counts_df = count_cross_label_pairs(events, "key", "label", "time", [10, 300])
    assert to_multiset(counts_df, "id", "partners[0]", "partners[1]") == to_multiset(
        [(n, short_counts[n], long_counts[n]) for n, *_ in EVENTS]
    )


def test_session_gap_is_measured_from_latest_interval_end(spark):
    intervals = [(0, 100), (10, 20), (110, 110), (121, 130)]
    df = make_df(
        spark,
        "key int, first_dt timestamp_ntz, last_dt timestamp_ntz",
        [(0, timestamp_at(a), timestamp_at(b)) for a, b in intervals],
    )
    assert values(assign_session_numbers(df, ["key"], 10), "session") == [1, 1, 1, 2]


@pytest.fixture(scope="module")
def memberships() -> list[tuple[str, str]]:
    """Return (node, link) pairs for a shuffled chain, a clique with a leaf node, a cycle and an isolated node."""
    chain = random.Random(1).sample([f"n{i}" for i in range(9)], 9)
    return [
        *(
            (node, f"chain{i + offset}")
            for i, node in enumerate(chain)
            for offset in (0, 1)
        ),
        *((f"c{i}", "crowd") for i in range(30)),
        *[("c7", "tail"), ("", "tail"), ("loner", "own")],
        *((f"r{i}", f"ring{(i + offset) % 4}") for i in range(4) for offset in (0, 1)),
    ]


def compute_shortest_distances(source: str, memberships) -> dict[str, int]:
    distances, distance = {source: 0}, 0
    while distance in distances.values():
        links = {link for node, link in memberships if node in distances}
        distance += 1
        distances = {
            node: distance for node, link in memberships if link in links
        } | distances
    return distances


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_connected_components_match_brute_force(spark, memberships, rows_per_task):
    component_by_node = {
        node: min(compute_shortest_distances(node, memberships))
        for node, _ in memberships
    }
    components_df = connected_components(
        make_df(spark, "node string, link string", memberships), rows_per_task
    )
    assert to_multiset(components_df) == to_multiset(
        [pair for pair in component_by_node.items() if pair[0] != pair[1]]
    )


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_nearest_sources_match_brute_force(spark, memberships, rows_per_task):
    sources = ["n1", "n5", "c9", "c12", "r3", "r1", "unlinked"]
    expected = {}
    for source in sources:
        for node, distance in compute_shortest_distances(source, memberships).items():
            expected[node] = min(expected.get(node, (99, "")), (distance, source))
    memberships_df = make_df(spark, "node string, link string", memberships)
    sources_df = make_df(spark, "node string", zip(sources))
    assert to_multiset(
        find_nearest_sources(memberships_df, sources_df, rows_per_task)
    ) == to_multiset([(n, *nearest) for n, nearest in expected.items()])


def test_long_chain_attached_to_clique_needs_one_search_pass(spark):
    clique = [(f"c{i}", "link0") for i in range(300)]
    chain = [(f"n{i}", f"link{i + offset}") for i in range(100) for offset in (0, 1)]
    memberships_df = make_df(spark, "node string, link string", clique + chain)
    sources_df = make_df(spark, "node string", [("c7",)])
    with patch.object(
        graphs, "_search_by_levels", wraps=graphs._search_by_levels
    ) as search_spy:
        nearest_df = find_nearest_sources(memberships_df, sources_df, rows_per_task=250)
    assert to_multiset(nearest_df) == to_multiset(
        [
            (*node_distance, "c7")
            for node_distance in compute_shortest_distances(
                "c7", clique + chain
            ).items()
        ]
    )
    assert search_spy.call_count == 1


@cache
def edit_distance(a: str, b: str) -> int:
    if not (a and b):
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(2)
    left_rows, right_rows = (
        [
            (
                rng.randrange(2),
                "".join(rng.choices("aя\N{GRINNING FACE}", k=rng.randrange(10))),
            )
            for _ in range(size)
        ]
        for size in (100, 300)
    )
    expected = {
        (k, a, b, edit_distance(a, b))
        for k, a in left_rows
        for j, b in right_rows
        if k == j and edit_distance(a, b) <= 2
    }
    input_dfs = (
        make_df(spark, "key int, text string", rows) for rows in (left_rows, right_rows)
    )
    assert to_multiset(
        fuzzy_match_texts(*input_dfs, ["key"], "text", 2)
    ) == to_multiset(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers_df = spark.range(60_000).selectExpr(
        "id", "nullif(string(id), '59999') AS text"
    )
    bloom_filter = materialize(
        build_bloom_filter(numbers_df.filter("id < 10000"), "text")
    )
    matched_ids = values(apply_bloom_filter(numbers_df, "text", bloom_filter), "id")
    assert (
        matched_ids[:10_000] == list(range(10_000))
        and len(matched_ids) < 10_050
        and 59_999 not in matched_ids
    )
    assert bloom_filter.count() * 72 < 3 * 10_000
