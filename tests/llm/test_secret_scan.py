"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

from cardwarden.llm import jobs
from cardwarden.llm.secret_scan import (
    BASE_KINDS,
    OwnershipSettings,
    find_secret_candidates,
    find_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    preserves_conflicting_columns,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

OWN, COPIED, PAIRED = (
    f"ghp_{word}9Zq4Lm7Rt2Vb8Nc5" for word in ("Own", "Copied", "Paired")
)


def compute_expected_spans(text: str | None) -> list[tuple]:
    rules = (
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "paſsword",
        "=",
        " = ",
        ":",
        "'",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "x9/+_.-",
    ]
    parts += ["AKIA", "Z" * 15, "Z", "0f" * 11, "a"]
    rows = [(doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(100, 500)]
    rows += [
        *EDGE_CASE_ROWS,
        (1, "secret: token = abcdefg"),
        *[(None, "token=abcdef")] * 2,
        (1, "token=abcde"),
    ]
    result_df = find_secrets(make_corpus(spark, rows, clashing=True))
    spans = [
        (row.doc_id, [tuple(span[:3]) for span in row.secrets])
        for row in result_df.collect()
    ]
    assert sort_rows(spans) == sort_rows(
        (row[0], compute_expected_spans(row[1])) for row in rows
    )
    assert {span[0] for _, doc_spans in spans for span in doc_spans} == set(BASE_KINDS)
    assert preserves_conflicting_columns(result_df)


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [(doc_id, f"use {OWN}", "one", "ann") for doc_id in range(12)]
    rows += [
        (doc_id, f"{COPIED} token={COPIED}", "one", owner)
        for doc_id, owner in enumerate(["ann", "bo", None, None], 20)
    ]
    rows += [
        (30, PAIRED, "one", "ann"),
        (31, PAIRED, "two", "bo"),
        (31, PAIRED, "two", "bo"),
    ]
    rows += [(40, "password=changeme123 Bearer your-own-token-goes-here", "one", "ann")]
    rows += [(41, "db://admin:k3Jq81xZ@host.example", "one", "ann")]
    secrets_by_doc_id = {
        row.doc_id: list(map(tuple, row.secrets))
        for row in find_secrets(make_corpus(spark, rows)).collect()
    }
    assert secrets_by_doc_id[0] == [("vendor", 4, 27, "live", 1, 12)]
    assert secrets_by_doc_id[20] == [("assign", 27, 59, "example", 3, 4)]
    assert secrets_by_doc_id[31] == [("vendor", 0, 26, "shared", 2, 2)]
    assert secrets_by_doc_id[40] == [("assign", 0, 20, "placeholder", 1, 1)]
    assert secrets_by_doc_id[41] == [("login", 5, 19, "live", 1, 1)]

    by_lang_df = find_secrets(
        make_corpus(spark, rows),
        OwnershipSettings(repository="lang", example_repositories=2),
    )
    secrets_by_doc_id = {
        row.doc_id: [tuple(span[3:]) for span in row.secrets]
        for row in by_lang_df.collect()
    }
    assert secrets_by_doc_id[0] == [("live", 1, 1)] and secrets_by_doc_id[30] == []


def test_finds_all_secrets_in_large_document(spark, without_broadcasts):
    text = "é token=abc123xyz " * 30_000
    (row,) = find_secrets(make_corpus(spark, [(1, text)])).collect()
    assert [tuple(span[:3]) for span in row.secrets] == compute_expected_spans(text)


def test_empty_corpus_has_no_secrets(spark):
    assert find_secrets(make_corpus(spark, [])).collect() == []


def test_scan_plan_has_no_python_udfs_or_shuffles(spark):
    plan = (
        find_secret_candidates(jobs.read_table(spark, get_sample_dir(), "documents"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_job_matches_reference_on_sample_data(spark):
    def compute_expected_summary(doc):
        spans = compute_expected_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        return (
            doc["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        )

    actual = collect_sorted_rows(
        jobs.secret_spans(spark, get_sample_dir()),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == sort_rows(
        map(compute_expected_summary, read_sample_rows("documents"))
    )
