from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cardwarden.llm.__main__ import main
from cardwarden.llm.minhash import (
    MinHashSettings,
    estimate_jaccard,
    minhash_signature,
    similarity_classes,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
    compute_component_ids,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    return sort_rows(zip(ids, compute_component_ids(ids, edges)))


def test_minhash_estimate_approximates_jaccard_similarity(spark):
    text = generate_text(0, 600)
    pairs = [
        (text, mutate_text(text, n_edits, n_edits)) for n_edits in (0, 5, 20, 60, 600)
    ] + [(None, " "), ("a b", "a\tb")]
    signatures_df = spark.createDataFrame(pairs, "a string, b string").withColumns(
        {"a": minhash_signature("a"), "b": minhash_signature("b")}
    )
    for (estimate,), pair in zip(
        signatures_df.select(estimate_jaccard("a", "b")).collect(), pairs
    ):
        exact = jaccard(*map(shingles, pair))
        assert estimate == pytest.approx(
            exact, abs=3 * (exact * (1 - exact) / 126) ** 0.5
        )


def test_many_documents_near_threshold_match_brute_force(spark, without_broadcasts):
    base_text = generate_text(0, 150)
    variants = [mutate_text(base_text, seed, 4) for seed in range(25)]
    texts = [
        mutate_text(variant, 100 * i + seed, seed)
        for i, variant in enumerate(variants)
        for seed in range(5)
    ]
    rows = list(enumerate(texts + [generate_text(seed, 30) for seed in range(1, 20)]))
    settings = MinHashSettings(bands=40, band_rows=3, block_texts=32)
    expected = compute_expected_clusters(rows)
    assert (
        collect_sorted_rows(
            similarity_classes(make_corpus(spark, rows), settings), "doc_id", "class_id"
        )
        == expected
    )
    assert 30 < len({class_id for _, class_id in expected}) < 100


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(7, 104).split()
    rows = [
        *EDGE_CASE_ROWS,
        (20, " ".join(words)),
        (21, " ".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    rows += [(23, mutate_text(generate_text(4, 120_000), 0, 100))]
    clusters = collect_sorted_rows(
        similarity_classes(make_corpus(spark, rows, clashing=True)),
        "doc_id",
        "class_id",
    )
    assert clusters == compute_expected_clusters(rows)
    assert {(21, 20), (22, 22), (23, 9), (5, 3)} <= set(clusters)


def test_empty_corpus_has_no_clusters(spark):
    assert similarity_classes(make_corpus(spark, [])).collect() == []


def test_cli_job_matches_brute_force_on_sample_data(spark, tmp_path):
    main(
        [
            "minhash_classes",
            "--data",
            get_sample_dir(),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    actual = sort_rows(
        tuple(row.values()) for row in pq.read_table(tmp_path / "out").to_pylist()
    )
    assert actual == compute_expected_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")]
    )
