import math
import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwarden.llm import jobs
from cardwarden.llm.packing import assign_sequences, tokenize_and_split, pack_documents
from cardwarden.llm.packing_plan import (
    pack_best_fit_decreasing,
    compute_lower_bound,
    plan_sequences,
    solve_relaxation,
    compute_knapsack_log_weights,
)
from cardwarden.llm.tokens import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
)


@cache
def tokenizers(name: str = DEFAULT_TOKENIZER_FILE) -> tuple[Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Vocabulary(path), Tokenizer.from_file(path)


def compute_expected_pieces(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    token_ids = np.array(
        [*tokenizers()[1].encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )
    ends = range(len(token_ids), 0, -capacity)[::-1]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, piece_index, start, end - start, token_ids[start:end].tobytes())
        for piece_index, (start, end) in spans
    ]


def check_and_get_sequence_lengths(packed_pieces: list) -> list[int]:
    """Assert that pieces and sequence IDs are contiguous, and return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["'s", " \n\n", "<|endoftext|>", "ab" * 600, " " * 1200])
    ).map("".join),
    st.sampled_from([DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"]),
)
def test_token_ids_match_reference_tokenizer(text, name):
    vocabulary, tokenizer = tokenizers(name)
    assert (
        next(vocabulary.encode(pa.array([text]))).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_knapsack_weights_count_each_configuration_once():
    weight_2, weight_3 = 0.5, 3.0
    totals = np.exp(
        compute_knapsack_log_weights(
            np.array(
                [-1e30, -1e30, math.log(weight_2), math.log(weight_3), -1e30, -1e30]
            )
        )
    )
    assert totals == pytest.approx(
        np.cumsum([1, 0, weight_2, weight_3, weight_2**2 / 2, weight_2 * weight_3])
    )


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_meets_demand_exactly_and_is_no_worse_than_best_fit(counts):
    demand = np.array([0, *counts])
    plan = plan_sequences(demand)
    slot_counts = [
        sum(lengths.count(n) * count for lengths, count in plan.items())
        for n in range(len(demand))
    ]
    assert slot_counts == [0, *counts]
    assert all(
        0 < sum(lengths) <= len(counts) and count > 0 for lengths, count in plan.items()
    )
    assert plan.total() <= pack_best_fit_decreasing(Counter(), demand).total()


def test_linear_program_is_optimal_on_best_fit_worst_case():
    demand = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert (
        pack_best_fit_decreasing(Counter(), demand).total(),
        plan_sequences(demand).total(),
    ) == (1100, 900)


def test_plan_for_hard_histogram_is_within_two_percent_of_lower_bound():
    demand = np.bincount(
        np.random.default_rng(0).integers(62, 125, 50_000), minlength=257
    )
    relaxation = solve_relaxation(demand)
    lower_bound = compute_lower_bound(demand, relaxation.prices)
    assert relaxation.sequences == pytest.approx(lower_bound, rel=0.01)
    assert (
        lower_bound
        <= plan_sequences(demand).total()
        < 1.02 * lower_bound
        < 0.97 * pack_best_fit_decreasing(Counter(), demand).total()
    )


def test_packing_preserves_tokens_of_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64)]
    actual = []
    for sequence in pack_documents(
        make_corpus(spark, rows, clashing=True), Vocabulary(), capacity=64
    ).collect():
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 64
        actual += [
            (p.doc_id, p.piece, sequence.ids[4 * p.offset : 4 * (p.offset + p.length)])
            for p in sequence.pieces
        ]
    expected = [
        piece for row in rows for piece in compute_expected_pieces(*row[:2], 64)
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, piece_index, token_ids)
        for doc_id, piece_index, _, _, token_ids in expected
    )
    assert [piece[:4] for piece in expected[-3:]] == [
        (20, 0, 0, 64),
        (21, 0, 0, 1),
        (21, 1, 1, 64),
    ]


def test_assignments_are_independent_of_partitioning_and_other_column_names(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS rank",
        "IF(id % 3 = 0, 7, id % 32 + 1) AS length",
        "1 AS shard",
        "2 AS offset",
    )
    assigned_df = assign_sequences(pieces_df, 32)
    assert collect_sorted_rows(assigned_df) == collect_sorted_rows(
        assign_sequences(pieces_df.repartition(5), 32)
    )
    assert max(
        check_and_get_sequence_lengths(assigned_df.collect())
    ) == 32 and collect_sorted_rows(
        assigned_df, "rank", "length"
    ) == collect_sorted_rows(
        pieces_df, "rank", "length"
    )


def test_empty_corpus_yields_no_sequences_and_oversized_piece_raises(spark):
    assert (
        assign_sequences(
            tokenize_and_split(make_corpus(spark, []), Vocabulary())
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 pieces"):
        assign_sequences(spark.range(1, 10).toDF("length"), 8)


def test_job_uses_minimum_number_of_sequences_on_sample_data(spark):
    packed_pieces = jobs.packed_pieces(spark, get_sample_dir()).collect()
    expected = [
        piece
        for doc in read_sample_rows("documents")
        for piece in compute_expected_pieces(doc["doc_id"], doc["text"], 2048)
    ]
    checksums = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected]
    assert sort_rows(tuple(row[:5]) for row in packed_pieces) == sort_rows(checksums)
    sequence_lengths = check_and_get_sequence_lengths(packed_pieces)
    assert max(sequence_lengths) == 2048 and len(sequence_lengths) == math.ceil(
        sum(sequence_lengths) / 2048
    )
