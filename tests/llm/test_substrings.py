import random

import duckdb
import pytest

from cardwarden.llm import jobs
from cardwarden.llm.plain_sql import load_sql
from cardwarden.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    preserves_conflicting_columns,
    generate_text,
    collect_sorted_rows,
    get_sample_dir,
    split_words,
)


def remove_substrings_brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    results = []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window_size + 1) if doc_id is not None else ()
        removed_positions = {
            i + offset
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + window_size])] < doc_id
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sort_rows(results)


def summary(cleaned_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_df.collect()
    )


@pytest.mark.parametrize("block_bytes", [500, 1 << 22])
def test_random_texts_with_shared_passage_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    fragments = [*"abcdef", "A", "g g g g g g", generate_text(0, 9)]
    rows = [
        (
            rng.randrange(-100, 100),
            " ".join(rng.choices(fragments, k=rng.randrange(30))),
        )
        for _ in range(120)
    ]
    assert summary(
        remove_repeated_passages(make_corpus(session, rows), 4, block_bytes)
    ) == remove_substrings_brute_force(rows, 4)


def test_merges_windows_into_maximal_intervals_and_preserves_remaining_whitespace(
    spark,
):
    rows = [
        (1, "a b c . d e f . b c x"),
        (2, " é\ta b\nc x d e f  keep\n\nthis a b c"),
        (3, "q r s q r s a b"),
    ]
    cleaned_rows = collect_sorted_rows(
        remove_repeated_passages(make_corpus(spark, rows), 3),
        "doc_id",
        "text",
        "removed",
    )
    assert cleaned_rows == [
        (*rows[0], []),
        (2, " é\tkeep\n\nthis ", [(1, 8), (10, 13)]),
        (*rows[2], []),
    ]


def test_edge_case_rows_match_brute_force(spark, without_broadcasts):
    rows = [
        *EDGE_CASE_ROWS,
        (30, "new start " + generate_text(4, 120_000)),
        (31, "z " * 50_000),
        (32, "z " * 50_000),
    ]
    cleaned_df = remove_repeated_passages(
        make_corpus(spark, rows, clashing=True).selectExpr("*", "'old' AS n_words")
    )
    assert summary(cleaned_df) == remove_substrings_brute_force(rows, 13)
    assert (
        preserves_conflicting_columns(cleaned_df)
        and cleaned_df.filter("text IS NULL").count() == 2
    )
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_job_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{get_sample_dir()}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.execute(load_sql("repeated_passages")).fetchall()
    assert collect_sorted_rows(
        jobs.repeated_passages(spark, get_sample_dir())
    ) == sort_rows(expected)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
