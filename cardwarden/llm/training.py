"""Training utilities shared by both classifiers: bounded sampling of labelled texts and an optimiser."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwarden.scratch import passing_spills, spill

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Training sample limits: at most `documents` untruncated labelled texts, totalling at most `text_bytes`."""

    documents: int = 4000
    text_bytes: int = 24 << 20


def collect_sample(
    examples_df: DataFrame, limit: SampleLimit
) -> tuple[pa.Array, pa.Array]:
    """Collect the `text` and `label` of distinct examples in ascending `priority` order, up to `limit`.

    `examples_df` is written to disk once, so it should already be downsampled to roughly the limit.
    Texts larger than a tenth of the byte limit are skipped.
    """
    examples_df = examples_df.selectExpr(
        "priority", "coalesce(text, '') AS text", "label"
    )
    with passing_spills(examples_df.sparkSession):
        examples_df = spill(
            examples_df.filter(
                f"octet_length(text) <= {limit.text_bytes // 10}"
            ).distinct()
        )
        examples_df = examples_df.selectExpr(
            "*", "xxhash64(text, label) AS draw", "octet_length(text) AS bytes"
        )
        sorted_df = examples_df.select("priority", "draw", "bytes").orderBy(
            "priority", "draw"
        )
        candidates = sorted_df.limit(limit.documents).collect()
        sample_size = int(
            np.searchsorted(
                np.cumsum([row.bytes for row in candidates]), limit.text_bytes, "right"
            )
        )
        if not sample_size:
            return pa.array([], pa.string()), pa.array([])
        cutoff = candidates[sample_size - 1]
        sample_df = examples_df.filter(
            (examples_df.priority < cutoff.priority)
            | (
                (examples_df.priority == cutoff.priority)
                & (examples_df.draw <= cutoff.draw)
            )
        )
        sample = sample_df.toArrow().sort_by(
            [("priority", "ascending"), ("draw", "ascending")]
        )
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()


def minimise(
    weights: Weights,
    gradient_func: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Optimise the weights using Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_func(weights).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights


def compute_sqrt_frequencies(
    row_indices: np.ndarray, column_indices: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Return the square root of each column's relative frequency per row, giving non-empty rows unit L2 norm."""
    counts = (
        np.bincount(
            row_indices * shape[1] + column_indices, minlength=shape[0] * shape[1]
        )
        .reshape(shape)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
