import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cardwarden.llm import jobs
from cardwarden.llm.simhash import (
    SimHashSettings,
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    mutate_text,
    sort_rows,
    preserves_conflicting_columns,
    generate_text,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
    compute_component_ids,
    split_words,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 2
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [compute_expected_fingerprint(row[1]) for row in rows]
    return sort_rows(
        zip(
            ids,
            fingerprints,
            compute_component_ids(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(bucket_size=16), SimHashSettings(max_distance=3, key_blocks=1)],
)
def test_splitting_oversized_buckets_preserves_connected_components(spark, settings):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(2)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for centre in centres * 200
    }
    fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    edges = link_similar_fingerprints(
        spark.createDataFrame(pa.table({"node": fingerprints})), settings
    ).collect()
    component_ids = compute_component_ids(
        fingerprints, [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    )
    assert component_ids == compute_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints, settings.max_distance)
    )
    assert 2 < len(set(component_ids)) < len(fingerprints) / 2


def test_edge_case_rows_match_brute_force(spark):
    groups = near_duplicate_groups(
        make_corpus(spark, EDGE_CASE_ROWS, clashing=True)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == compute_expected_clusters(EDGE_CASE_ROWS)


def test_deduplication_keeps_one_row_per_cluster(spark, without_broadcasts):
    text = generate_text(8, 3000)
    near_duplicates = [
        (doc_id, text.upper() if doc_id % 2 else mutate_text(text, 0, 1))
        for doc_id in range(100, 400)
    ]
    docs_df = make_corpus(spark, EDGE_CASE_ROWS + near_duplicates, clashing=True)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected_ids = [1, 1, 3, None, -7, 8, 9, 10, 2**63 - 1, 100]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark):
    expected = compute_expected_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents")]
    )
    result = collect_sorted_rows(jobs.simhash_groups(spark, get_sample_dir()))
    assert result == sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
