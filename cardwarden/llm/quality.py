"""A quality classifier using attention-based multiple-instance learning (Ilse et al., 2018).

Each document is a bag of passages, labelled only at the bag level. Every passage is embedded, gated
attention learns which passages determine the label, and the attention-pooled embedding is scored. This
handles long texts without truncation and keeps the few informative passages from being averaged away.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from cardwarden.functions.sql import aliased_columns
from cardwarden.llm.passages import extract_passage_features
from cardwarden.llm.tasks import chunked_text_udf, iter_text_chunks
from cardwarden.llm.training import SampleLimit, Weights, collect_sample, minimise
from cardwarden.llm.words import group_offsets, enumerate_within_groups

MIN_SCORE = 0.7

_CODE_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS = 500
_BAGS_PER_STEP = 128
_RATE = 0.02
_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The fitted `weights` and the mean passage features used to `centre` the encoder's input."""

    weights: Weights
    centre: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full text. Null is treated as empty."""
        return chunked_text_udf(
            lambda texts: pa.array(self._read(texts).scores.astype(np.float64)),
            "double",
        )(text)

    def attention(self, text: Column | str) -> Column:
        """Return per-passage attention weights, which help explain why a text was kept or rejected."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            outputs = self._read(texts)
            return pa.ListArray.from_arrays(
                outputs.bounds.astype(np.int32), outputs.attention.astype(np.float64)
            )

        return chunked_text_udf(compute_attention, "array<double>")(text)

    def _read(self, texts: pa.Array) -> "_Reading":
        features, passage_counts = extract_passage_features(texts)
        return _forward(
            self.weights, features - self.centre.astype(np.float64), passage_counts
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, and `label` 0 or 1), using documents sampled by the hash of their id.

    Null ids, null or invalid labels, and labels with no matching document are ignored. Duplicate labels count
    once, and conflicting labels give a target of 0.5. If only one class is present, every text gets that label
    as its score. With no labels, every text scores 1, since there is no evidence for rejecting any.
    """
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="(min(label) + max(label)) / 2"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("priority", xxhash64("doc_id"))
    sampled_labels = broadcast(
        matched_labels.orderBy("priority").limit(sample_limit.documents)
    )
    texts, targets = collect_sample(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), sample_limit
    )
    return fit_on_texts(texts, np.array(targets.to_pylist(), np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column. Identical texts get the same score, regardless of other columns."""
    return docs.withColumn("score", model.score("text"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`."""
    return docs.filter(model.score("text") >= min_score)


def fit_on_texts(texts: pa.Array, targets: np.ndarray) -> QualityModel:
    """Jointly train the encoder, attention and output layers by minimising bag-level cross-entropy."""
    rng = np.random.default_rng(0)
    if len(set(targets.tolist())) < 2:
        num_features = extract_passage_features(pa.array([""]))[0].shape[1]
        weights = {
            name: np.zeros_like(value)
            for name, value in _init_weights(num_features, rng).items()
        }
        weights["score_bias"] += 100 * (targets[0] - 0.5 if len(targets) else 0.5)
        return QualityModel(weights, np.zeros(num_features, np.float32))

    features, passage_counts = map(
        np.concatenate,
        zip(
            *(extract_passage_features(texts[rows]) for rows in iter_text_chunks(texts))
        ),
    )
    feature_means = features.mean(axis=0)
    bag_offsets = group_offsets(passage_counts)
    features -= feature_means

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch = rng.choice(
            len(targets), min(_BAGS_PER_STEP, len(targets)), replace=False
        )
        bag_indices, positions = enumerate_within_groups(passage_counts[batch])
        grads = compute_loss_gradient(
            weights,
            features[bag_offsets[batch][bag_indices] + positions],
            passage_counts[batch],
            targets[batch],
        )
        return {
            name: grad + _DECAY * weights[name] * (not name.endswith("bias"))
            for name, grad in grads.items()
        }

    return QualityModel(
        minimise(
            _init_weights(len(feature_means), rng),
            compute_batch_gradient,
            _STEPS,
            _RATE,
        ),
        feature_means,
    )


def compute_loss_gradient(
    weights: Weights,
    features: np.ndarray,
    passage_counts: np.ndarray,
    targets: np.ndarray,
) -> Weights:
    """Return the gradient of the mean bag-level cross-entropy with respect to each weight."""
    outputs = _forward(weights, features, passage_counts)
    embeddings = outputs.codes
    content = outputs.content
    gate = outputs.gate
    repeat_per_passage = partial(np.repeat, repeats=passage_counts, axis=0)
    grad_logit = (outputs.scores - targets) / len(targets)
    weighted_grad = repeat_per_passage(grad_logit) * outputs.attention
    grad_relevance = weighted_grad * (
        (embeddings - repeat_per_passage(outputs.pooled)) @ weights["score"]
    )
    grad_gated = grad_relevance[:, None] * weights["relevance"]
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_embeddings = (
        weighted_grad[:, None] * weights["score"]
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_embeddings *= embeddings > 0
    return {
        "encoder": features.T @ grad_embeddings,
        "encoder_bias": grad_embeddings.sum(axis=0),
        "content": embeddings.T @ grad_content,
        "gate": embeddings.T @ grad_gate,
        "relevance": grad_relevance @ (content * gate),
        "score": grad_logit @ outputs.pooled,
        "score_bias": grad_logit.sum(keepdims=True),
    }


class _Reading(NamedTuple):
    bounds: np.ndarray
    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _forward(
    weights: Weights, features: np.ndarray, passage_counts: np.ndarray
) -> _Reading:
    bag_offsets = group_offsets(passage_counts)
    embeddings = np.maximum(features @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(embeddings @ weights["content"])
    gate = _sigmoid(embeddings @ weights["gate"])
    relevance = (content * gate) @ weights["relevance"]
    attention = np.exp(
        relevance
        - np.repeat(np.maximum.reduceat(relevance, bag_offsets[:-1]), passage_counts)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets[:-1]), passage_counts)
    pooled = np.add.reduceat(attention[:, None] * embeddings, bag_offsets[:-1])
    # Round off floating-point noise from the matrix products, which varies with the other rows in the batch.
    scores = _sigmoid(pooled @ weights["score"] + weights["score_bias"]).round(9)
    return _Reading(bag_offsets, embeddings, content, gate, attention, pooled, scores)


def _init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (num_features, _CODE_SIZE),
        "content": (_CODE_SIZE, _ATTENTION_SIZE),
        "gate": (_CODE_SIZE, _ATTENTION_SIZE),
        "relevance": (_ATTENTION_SIZE,),
        "score": (_CODE_SIZE,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {"encoder_bias": np.zeros(_CODE_SIZE), "score_bias": np.zeros(1)}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
