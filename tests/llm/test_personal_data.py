"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm import jobs, personal_data
from cardwarden.llm.identifiers import (
    BASE_KINDS,
    Span,
    extract_contexts,
    find_known_identifiers,
    find_candidate_identifiers,
)
from cardwarden.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    preserves_conflicting_columns,
    generate_text,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
)

CARD_NUMBER = "4111111111111111"


def compute_expected_spans(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(value):
        weighted_digits = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number - 9 * (number > 9) for number in weighted_digits) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_rows_with_context_cues() -> list[tuple]:
    """Build rows where "ring me on" is learned from seeds, and "extension:" only from that pattern's matches."""
    sentences = [f"ring me on +44 20 7946 0{i:03d}" for i in range(20)]
    sentences += [
        f"{cue} 555 01{i:02d}" for i in range(6) for cue in ("ring me on", "extension:")
    ]
    sentences += [
        "extension: desk_4471",
        "and then desk_4471",
        "sold 987 6543",
        "ring me on 2021-03-01",
    ]
    sentences += (
        ["2021-03-01"] * 30
        + [f"the +44 20 7946 1{i:03d}" for i in range(9)]
        + ["the 7654321"]
    )
    sentences += ["the end"] * 60
    return [
        (
            doc_id,
            f"{generate_text(doc_id, 4)} {sentence} {generate_text(-doc_id - 999, 4)}",
        )
        for doc_id, sentence in enumerate(sentences)
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- ()aé10",
                "a.b",
                "1.2.3",
                "256",
                "0255",
                CARD_NUMBER,
                "555 0100",
                "+44",
            ]
        ),
        max_size=14,
    )
)
def test_known_identifiers_match_reference_regexes(parts):
    assert find_known_identifiers("".join(parts)) == compute_expected_spans(
        "".join(parts)
    )


def test_candidates_are_whole_tokens_outside_seed_spans():
    text = 'In 1999 (id=AB-1234), "jo[at]mail.example" or (555) 010 9999, @jo_doe. 10.0.0.1 77 88 99! plain words'
    candidates = [
        text[span.start : span.end]
        for span in find_candidate_identifiers(text, find_known_identifiers(text))
    ]
    assert candidates == [
        "AB-1234",
        "jo[at]mail.example",
        "(555) 010 9999",
        "@jo_doe",
        "77 88 99",
    ]


def test_contexts_include_words_and_labels_but_not_adjacent_punctuation():
    assert extract_contexts("so call (12345), at once now", Span(None, 9, 14)) == [
        ("before", "call"),
        ("before", "so call"),
        ("after", "at once"),
    ]
    assert extract_contexts("tel:12345", Span(None, 4, 9)) == [("before", "tel:")]


def test_confidence_propagates_from_seeds_for_only_two_rounds(
    spark, without_broadcasts
):
    results = find_personal_data(
        make_corpus(spark, make_rows_with_context_cues())
    ).collect()
    detections = [
        (row.text[span.start : span.end], span.kind, span.score)
        for row in results
        for span in row.spans
    ]
    inferred = [detection for detection in detections if detection[2] < 1]
    expected = [*(f"555 01{i:02d}" for i in range(6)), "desk_4471"] * 2
    assert sorted(value for value, *_ in inferred) == sorted(expected)
    assert {kind for _, kind, _ in inferred} == {"likely_phone"}
    scores = {value: score for value, _, score in inferred}
    assert 0.5 <= scores["desk_4471"] < scores["555 0100"]


def test_arbitrary_tokens_in_trusted_contexts_are_redacted_everywhere_and_seed_new_patterns(
    spark,
):
    names = ["Zorvath", "qix", "j7", "x9" * 40, "Ülmarra"]
    sentences = [f"write to user{i}@mail.example" for i in range(20)]
    sentences += [
        f"{cue}{name}" for name in names[:4] for cue in ("write to ", "handle:")
    ]
    sentences += [
        "handle:Ülmarra",
        "(Zorvath),",
        "write to everyone",
        *["everyone"] * 30,
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 4)} {sentence} {generate_text(-doc_id - 999, 4)}",
        )
        for doc_id, sentence in enumerate(sentences)
    ]
    pii_pattern = "|".join([*names, r"\S+@\S+"])
    expected = [(doc_id, re.sub(pii_pattern, "[EMAIL]", text)) for doc_id, text in rows]
    empty_rows = [(100, None), (101, "")]
    assert collect_sorted_rows(
        redact_personal_data(make_corpus(spark, rows + empty_rows)), "doc_id", "text"
    ) == sort_rows(expected + empty_rows)


def test_rejects_common_word_after_cue_without_materializing_its_mentions(
    spark, monkeypatch
):
    sentences = [f"write to user{i}@mail.example" for i in range(20)]
    sentences += ["write to everyone", "write to Zorvath", *["everyone"] * 3000]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 4)} {sentence} {generate_text(-doc_id - 9999, 4)}",
        )
        for doc_id, sentence in enumerate(sentences)
    ]
    rows += [(5000 + i, "😀é\u00a0«ZORVATH»") for i in range(100)]
    row_counts = []
    original_spill = personal_data.spill

    def spill_and_count(df):
        spilled_df = original_spill(df)
        if "patterns" in df.columns:
            row_counts.append(spilled_df.count())
        return spilled_df

    monkeypatch.setattr(personal_data, "spill", spill_and_count)
    results = find_personal_data(make_corpus(spark, rows).coalesce(2)).collect()
    inferred = [
        row.text[span.start : span.end]
        for row in results
        for span in row.spans
        if span.score < 1
    ]
    assert sorted(inferred) == ["ZORVATH"] * 100 + ["Zorvath"]
    assert max(row_counts) < 200


def test_detects_spans_per_row_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, "😀 a@b.example 1.2.3.4")] * 2,
        (None, f"{CARD_NUMBER}@x.example"),
        (11, "a@b.example " * 20_000),
    ]
    result_df = find_personal_data(make_corpus(spark, rows, clashing=True))
    spans = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans])
        for row in result_df.collect()
    ]
    assert sort_rows(spans) == sort_rows(
        [(row[0], []) for row in EDGE_CASE_ROWS]
        + [(doc_id, compute_expected_spans(text)) for doc_id, text in rows[-4:]]
    )
    assert preserves_conflicting_columns(result_df)
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_redacts_overlapping_inferred_and_newly_exposed_identifiers(spark):
    rows = [
        (500, f"é {CARD_NUMBER}@x.example, 1.2.3.4 {CARD_NUMBER}."),
        (501, None),
        (502, ""),
        *make_rows_with_context_cues(),
    ]
    docs = make_corpus(spark, rows, clashing=True).selectExpr("*", "'mine' AS spans")
    redacted_df = redact_personal_data(docs)
    texts = dict(collect_sorted_rows(redacted_df, "doc_id", "text"))
    assert [texts[500], texts[501], texts[502]] == ["é [EMAIL], [IP] [CARD].", None, ""]
    assert texts[32] == dict(rows)[32].replace("desk_4471", "[PHONE]") != dict(rows)[32]
    assert texts[34] == dict(rows)[34]
    assert redacted_df.columns == docs.columns and preserves_conflicting_columns(
        redacted_df
    )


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

    result_df = jobs.personal_data_spans(spark, get_sample_dir())
    assert collect_sorted_rows(result_df, *result_df.columns[:6]) == sort_rows(
        map(compute_expected_summary, read_sample_rows("documents"))
    )
