"""Text classifier that predicts the probability of each domain, such as a language or a genre."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, expr, lit, when

from cardwarden.llm.tasks import to_list_array, chunked_text_udf, iter_text_chunks
from cardwarden.llm.training import (
    SampleLimit,
    Weights,
    collect_sample,
    minimise,
    compute_sqrt_frequencies,
)
from cardwarden.llm.words import TokenizedTexts

MAX_DOMAINS = 256

# Catch-all domain for the rarest labels when there are more than MAX_DOMAINS, and the only domain if there are none.
OTHER_DOMAIN = "other"

_FEATURE_BITS = 11
_STEPS = 300
_TEXTS_PER_STEP = 256
_RATE = 0.2
_DECAY = 1e-6


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on the relative frequencies of a text's hashed byte trigrams."""

    domains: tuple[str, ...]
    weights: Weights

    def posteriors(self, text: Column | str) -> Column:
        """Return the probability of each of the `domains`, given the full text. Null is treated as empty."""

        def predict(texts: pa.Array) -> pa.Array:
            return to_list_array(
                _predict_probabilities(
                    self.weights, _extract_features(texts).astype(np.float64)
                ).round(12)
            )

        return chunked_text_udf(predict, "array<double>")(text)


def fit_domain_model(
    labelled: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> DomainModel:
    """Fit the classifier on a table of `text` and `domain`, using a stratified sample with equal domain quotas.

    The model is corrected for the true domain frequencies. Rows with a null domain are ignored.
    """
    labelled = labelled.filter("domain IS NOT NULL").selectExpr(
        "text", "string(domain) AS label"
    )
    label_counts = dict(
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(MAX_DOMAINS + 1)
        .collect()
    )
    if len(label_counts) > MAX_DOMAINS:
        is_common = col("label").isin(list(label_counts)[: MAX_DOMAINS - 1])
        relabelled = labelled.withColumn(
            "domain", when(is_common, col("label")).otherwise(OTHER_DOMAIN)
        )
        return fit_domain_model(relabelled, sample_limit)
    if len(label_counts) < 2:
        return DomainModel(tuple(label_counts) or (OTHER_DOMAIN,), _init_weights(1))

    # The priority approximates a text's rank in a random ordering of its domain.
    domain_size = create_map(
        *(lit(value) for entry in label_counts.items() for value in entry)
    )[col("label")]
    ranked = labelled.withColumn(
        "priority", expr("xxhash64(text) / pow(2, 64) + 0.5") * domain_size
    )
    texts, labels = collect_sample(
        ranked.filter(f"priority <= {sample_limit.documents / len(label_counts)}"),
        sample_limit,
    )
    domains = sorted(label_counts)
    if not len(texts):
        return DomainModel(tuple(domains), _init_weights(len(domains)))
    label_ids = np.array([domains.index(name) for name in labels.to_pylist()])
    return DomainModel(
        tuple(domains),
        _fit_softmax_regression(
            texts, label_ids, np.array([label_counts[name] for name in domains])
        ),
    )


def _fit_softmax_regression(
    texts: pa.Array, label_ids: np.ndarray, label_counts: np.ndarray
) -> Weights:
    features = np.concatenate(
        [_extract_features(texts[chunk]) for chunk in iter_text_chunks(texts)]
    )
    feature_means = features.mean(axis=0)
    rng = np.random.default_rng(0)
    features -= feature_means

    def compute_gradient(weights: Weights) -> Weights:
        batch = rng.choice(
            len(label_ids), min(_TEXTS_PER_STEP, len(label_ids)), replace=False
        )
        errors = (
            _predict_probabilities(weights, features[batch])
            - (label_ids[batch, None] == np.arange(len(label_counts)))
        ) / len(batch)
        return {
            "features": features[batch].T @ errors + _DECAY * weights["features"],
            "bias": errors.sum(axis=0),
        }

    weights = minimise(
        _init_weights(len(label_counts)), compute_gradient, _STEPS, _RATE
    )
    downsampling_factors = label_counts / np.maximum(
        np.bincount(label_ids, minlength=len(label_counts)), 1
    )
    return weights | {
        "bias": weights["bias"]
        - feature_means @ weights["features"]
        + np.log(downsampling_factors)
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    tokenized = TokenizedTexts(texts)
    data = tokenized.data.astype(np.uint32)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(tokenized.byte_bounds))
    trigram_hashes = (
        (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    ) >> (32 - _FEATURE_BITS)
    # Trigrams that cross a text boundary are counted in an extra row, which is then dropped.
    text_indices[:-2][text_indices[:-2] != text_indices[2:]] = len(texts)
    return compute_sqrt_frequencies(
        text_indices[:-2], trigram_hashes, (len(texts) + 1, 1 << _FEATURE_BITS)
    )[:-1]


def _predict_probabilities(weights: Weights, features: np.ndarray) -> np.ndarray:
    logits = features @ weights["features"] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _init_weights(n_domains: int) -> Weights:
    return {
        "features": np.zeros((1 << _FEATURE_BITS, n_domains)),
        "bias": np.zeros(n_domains),
    }
