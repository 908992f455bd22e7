import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa

from cardwarden.llm.components import connected_components
from cardwarden.llm.corpus import DOCUMENT_KEY_EXPR, attach_findings
from cardwarden.llm.sieve import (
    build_bloom_filter,
    might_contain,
    collect_bloom_filter,
    split_by_bloom_filter,
)
from cardwarden.llm.steps import stored
from cardwarden.llm.tasks import map_buckets
from cardwarden.llm.tiles import replicate_to_tiles
from cardwarden.scratch import spill
from tests.llm.support import (
    make_corpus,
    sort_rows,
    preserves_conflicting_columns,
    collect_sorted_rows,
    compute_component_ids,
)


def test_connected_components_handles_chains_and_stars_larger_than_one_task(spark):
    node_ids = random.Random(0).sample(range(-(10**18), 10**18), 400)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(201, 320)
    ]
    edges += [(node, node + 1) for node in range(320, 400, 2)] * 2
    edges_df = spark.createDataFrame(
        pa.table(
            {"a": [node_ids[a] for a, _ in edges], "b": [node_ids[b] for _, b in edges]}
        )
    )
    component_ids = compute_component_ids(node_ids, edges)
    expected = {
        (node_ids[node], component_ids[node]) for edge in edges for node in edge
    }
    assert collect_sorted_rows(
        connected_components(edges_df, edges_per_task=40)
    ) == sort_rows(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(4000).selectExpr("id", "xxhash64(id) AS hashed")
    bloom_filter = build_bloom_filter(hashes_df.filter("id < 1000"), "hashed")
    matched, unmatched = (
        set(df.toArrow()["id"].to_pylist())
        for df in split_by_bloom_filter(hashes_df, "hashed", bloom_filter)
    )
    assert (
        matched >= set(range(1000))
        and len(matched) < 1005
        and unmatched == set(range(4000)) - matched
    )
    assert (
        set(
            np.flatnonzero(
                might_contain(
                    collect_bloom_filter(bloom_filter),
                    hashes_df.toArrow()["hashed"].to_numpy(),
                )
            )
        )
        == matched
    )


def test_attach_findings_matches_on_both_id_and_text(spark):
    docs = make_corpus(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None), (2, "b")],
        clashing=True,
    )
    findings_df = (
        docs.filter("text = 'a'")
        .selectExpr(f"{DOCUMENT_KEY_EXPR} AS document", "true AS found")
        .distinct()
    )
    result_df = attach_findings(docs, findings_df)
    expected = [
        (1, "a", True),
        (1, "a", True),
        (1, "b", None),
        (None, "a", True),
        (None, None, None),
        (2, "b", None),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "found") == sort_rows(
        expected
    )
    assert preserves_conflicting_columns(result_df)


def test_tiles_cover_every_pair_unless_both_members_are_passive(spark):
    members_df = spark.range(30).selectExpr("id AS node", "0 AS crowd", "3L AS blocks")
    tiles = replicate_to_tiles(members_df, "node >= 12", "4L").collect()
    pairs = {
        (a.node, b.node)
        for a in tiles
        for b in tiles
        if a.bucket == b.bucket and a.is_row and b.is_column
    }
    pairs = {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}
    assert pairs == {pair for pair in combinations(range(30), 2) if pair[0] < 12}


def test_map_buckets_does_not_split_buckets_across_batches(spark):
    def compute_bucket_sizes(batch, bounds):
        yield pa.record_batch(
            {"bucket": batch["bucket"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    sizes_df = map_buckets(
        session.range(100).selectExpr("bigint(sqrt(id)) AS bucket"),
        compute_bucket_sizes,
        "bucket long, size long",
    )
    assert collect_sorted_rows(sizes_df) == [
        (bucket, 2 * bucket + 1) for bucket in range(10)
    ]


def test_stored_decorator_deletes_intermediate_files_and_restores_spark_conf(spark):
    intermediate_files = []

    @stored
    def duplicate_rows(df):
        df = spill(df)
        intermediate_files.extend(df.inputFiles())
        return df.union(df)

    original_conf = spark.conf.getAll
    assert duplicate_rows(spark.range(3)).count() == 6
    assert intermediate_files and not any(
        Path.from_uri(path).exists() for path in intermediate_files
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
    assert original_conf.items() <= spark.conf.getAll.items()
