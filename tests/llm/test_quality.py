import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardwarden.llm import jobs, quality
from cardwarden.llm.passages import extract_passage_features
from cardwarden.llm.quality import (
    fit_on_texts,
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from cardwarden.llm.training import SampleLimit, collect_sample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    preserves_conflicting_columns,
    generate_text,
    collect_sorted_rows,
    get_sample_dir,
    read_sample_rows,
    table,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def generate_corrupted_text(
    seed: int, n_passages: int, corrupted_index: int | None
) -> str:
    """Generate synthetic text, corrupting the passage at `corrupted_index` unless it is None."""
    passages = [generate_text(seed * 1000 + i, 64) for i in range(n_passages)]
    return " ".join(
        passage.replace(" ", "$$$ ") if i == corrupted_index else passage
        for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    texts = [
        generate_corrupted_text(seed, 12, rng.randrange(12) if seed % 2 else None)
        for seed in range(200)
    ]
    return fit_on_texts(pa.array(texts), np.array([1, 0] * 100, np.float32))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = quality._init_weights(5, rng)
    features = rng.normal(size=(9, 5))
    # Finite differences are invalid across the encoder activation's kink at zero, so shift units that are close to it.
    weights["encoder_bias"] += 0.01 * (
        np.abs(features @ weights["encoder"]).min(axis=0) < 0.002
    )
    passage_counts = np.array([1, 3, 5])
    targets = np.array([1.0, 0.0, 0.5])

    def compute_loss(name, delta):
        scores = quality._forward(
            weights | {name: weights[name] + delta}, features, passage_counts
        ).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in quality.compute_loss_gradient(
        weights, features, passage_counts, targets
    ).items():
        delta = 1e-4 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), abs=1e-8), name


def test_attention_finds_corrupted_passage_at_end_of_long_text(spark, model):
    docs = make_corpus(
        spark,
        [
            (1, generate_corrupted_text(900, 60, 59)),
            (2, generate_corrupted_text(900, 60, None)),
        ],
    )
    corrupted, clean = docs.select(
        model.score("text"), model.attention("text")
    ).collect()
    assert corrupted[0] < 0.3 and clean[0] > 0.7
    assert np.argmax(corrupted[1]) == 59 and corrupted[1][59] > 0.5


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = [row[1] for row in EDGE_CASE_ROWS]
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts))[0], np.concatenate(per_text_features)
    )


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    docs = make_corpus(spark, EDGE_CASE_ROWS, clashing=True).selectExpr(
        "*", "'old' AS score"
    )
    scored = collect_sorted_rows(score_quality(docs, model), "text", "score")
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert len({(text or "", score) for text, score in scored}) == len(
        {row[1] or "" for row in EDGE_CASE_ROWS}
    )
    filtered_df = keep_good_documents(docs, model)
    assert filtered_df.columns == docs.columns and preserves_conflicting_columns(
        filtered_df
    )
    assert filtered_df.count() == sum(score >= 0.7 for _, score in scored)
    assert score_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1),
        ([(None, 0), (2, None), (4, 7), (99, 0)], 1),
        ([(1, 0), (1, 0), (3, 0)], 0),
        ([(2, 0), (2, 1), (2, 1)], 0.5),
    ],
)
def test_uninformative_labels_yield_constant_score(spark, labels, score):
    docs = make_corpus(spark, EDGE_CASE_ROWS[:10], clashing=True)
    model = fit_quality_model(docs, spark.createDataFrame(table(LABEL_SCHEMA, labels)))
    assert set(collect_sorted_rows(score_quality(docs, model), "score")) == {(score,)}


def test_sample_respects_row_and_size_limits(spark):
    examples_df = spark.range(100).selectExpr(
        "id AS priority", "repeat('x', IF(id = 0, 500, 10)) AS text", "id AS label"
    )
    assert collect_sample(examples_df, SampleLimit(5, 10_000))[1].to_pylist() == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert collect_sample(examples_df, SampleLimit(50, 125))[1].to_pylist() == list(
        range(1, 13)
    )


def test_held_out_accuracy_on_sample_data(spark):
    scored = {
        row.doc_id: row
        for row in jobs.quality_scores(spark, get_sample_dir()).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scored.items()
    )
    for true_class in (0, 1):
        class_rows = [
            scored[label["doc_id"]]
            for label in read_sample_rows("labels")
            if label["quality"] == true_class
        ]
        assert (
            np.mean([row.predicted == true_class for row in class_rows if row.held_out])
            > 0.93
        )
