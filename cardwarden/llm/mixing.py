"""Resample a corpus to target token proportions per domain, using soft domain assignments.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the expected domain totals.
Starting from a uniform rate, projected gradient descent minimizes the squared distance between those
totals and the targets. The distance is weighted by the inverse second moment of the posteriors, which
makes a step of size 1 exact as long as no rate is clipped.

A step updates each rate in proportion to its document's posteriors, so it needs only one value per domain.
Tasks replay the steps taken so far and return only the totals; no rate is stored or collected until the end.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, greatest, lit

from cardwarden.functions.sql import literal, aliased_columns
from cardwarden.llm.corpus import DOCUMENT_KEY_EXPR, attach_findings
from cardwarden.llm.domains import DomainModel
from cardwarden.llm.sieve import unique_column_name
from cardwarden.llm.steps import stored
from cardwarden.scratch import spill

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target domain `weights` and the maximum expected number of copies per document (`max_rate`).

    Unlisted domains keep their current share, and listed domains split the remainder by weight. Listed
    domains unknown to the model are ignored. `tokens` is the output size. It defaults to the corpus size,
    reduced if a scarce domain could not meet its target at `max_rate`. The fit converges when every domain
    is within `tolerance` times the output size of its target.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    max_rate: float = 4.0
    tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = 0

    def __post_init__(self):
        if min(self.weights.values(), default=0) < 0 or self.max_rate <= 0:
            raise ValueError(
                "Weights cannot be negative, and the greatest rate must be positive"
            )

    def targets(
        self, domains: Iterable[str], available_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the target token count per domain, given the counts available in the corpus."""
        weights = np.array(
            [self.weights.get(domain, np.nan) for domain in domains], float
        )
        has_weight = ~np.isnan(weights)
        shares = available_tokens / available_tokens.sum()
        if weights[has_weight].sum():
            shares[has_weight] = (
                weights[has_weight]
                / weights[has_weight].sum()
                * shares[has_weight].sum()
            )
        else:
            shares[has_weight] = 0
        if self.tokens is not None:
            return shares * self.tokens
        return shares * np.min(
            self.max_rate * available_tokens[shares > 0] / shares[shares > 0],
            initial=available_tokens.sum(),
        )


@stored
def mixing_rates(
    docs: DataFrame, model: DomainModel, n_tokens: Column, mixture: Mixture
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `posteriors`, `domain`, `rate`, `copies` and the `document` key per input row.

    `domain` is the most likely domain. `copies` is the rate stochastically rounded using a hash of the id and
    text, so it is unbiased and deterministic. Duplicate rows are each counted and get the same result.
    A null or negative `n_tokens` is treated as 0; if no row has tokens, all rates are 1. Infeasible targets
    are approximated as closely as possible, and a warning is logged.
    """
    doc_stats = docs.select(
        expr(f"{DOCUMENT_KEY_EXPR} AS document"),
        greatest(n_tokens, lit(0)).cast("bigint").alias("n_tokens"),
        model.posteriors("text").alias("posteriors"),
    )
    doc_stats = spill(doc_stats)
    state = _fit_rates(doc_stats.drop("document"), model.domains, mixture)

    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(state.rates(_to_matrix(posteriors)).round(9))

    domains_expr = f"array({', '.join(map(literal, model.domains))})"
    uniform_expr = (
        f"shiftrightunsigned(xxhash64(document, {mixture.seed}), 11) / pow(2, 53)"
    )
    return doc_stats.withColumn(
        "rate", arrow_udf(compute_rates, "double")("posteriors")
    ).selectExpr(
        "document.doc_id",
        "n_tokens",
        f"map_from_arrays({domains_expr}, posteriors) AS posteriors",
        f"{domains_expr}[array_position(posteriors, array_max(posteriors)) - 1] AS domain",
        "rate",
        f"int(floor(rate + {uniform_expr})) AS copies",
        "document",
    )


def resample_corpus(
    docs: DataFrame, model: DomainModel, n_tokens: Column, mixture: Mixture
) -> DataFrame:
    """Replicate or drop each row according to the `copies` computed by `mixing_rates`."""
    copies_col = unique_column_name(docs, "copies")
    changed = mixing_rates(docs, model, n_tokens, mixture).filter("copies <> 1")
    with_copies = attach_findings(
        docs,
        spill(changed.selectExpr("document", f"copies AS {copies_col}").distinct()),
    )
    return with_copies.withColumn(
        copies_col, expr(f"explode(array_repeat(0, coalesce({copies_col}, 1)))")
    ).drop(copies_col)


@dataclass(frozen=True)
class _DescentState:
    """Gradient steps from a uniform `first_rate`, each with the momentum (Nesterov, 1983) applied before it."""

    first_rate: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for momentum, step in self.steps:
            rates, prev_rates = (
                np.clip(
                    rates + momentum * (rates - prev_rates) - posteriors @ step,
                    0,
                    self.max_rate,
                ),
                rates,
            )
        return rates


def _fit_rates(
    doc_stats: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> _DescentState:
    num_domains = len(domains)
    moment = _sum_over_batches(
        doc_stats, num_domains * num_domains, lambda tokens, p: (p.T * tokens) @ p
    ).reshape(num_domains, num_domains)
    available_tokens = moment.sum(axis=1)
    if not available_tokens.any():
        return _DescentState(1.0, mixture.max_rate)
    targets = mixture.targets(domains, available_tokens)
    preconditioner = np.linalg.pinv(moment, rcond=1e-10, hermitian=True)
    state = _DescentState(
        min(targets.sum() / available_tokens.sum(), float(mixture.max_rate)),
        mixture.max_rate,
    )
    totals = prev_totals = state.first_rate * available_tokens
    abs_tolerance = mixture.tolerance * targets.sum()
    for iteration in range(mixture.max_steps):
        if np.abs(totals - targets).max() <= abs_tolerance:
            return state
        if iteration and np.abs(totals - prev_totals).max() <= abs_tolerance / 1000:
            break
        momentum = iteration / (iteration + 3)
        step = preconditioner @ (totals + momentum * (totals - prev_totals) - targets)
        state = replace(state, steps=(*state.steps, (momentum, step)))
        totals, prev_totals = (
            _sum_over_batches(
                doc_stats, num_domains, lambda tokens, p: (tokens * state.rates(p)) @ p
            ),
            totals,
        )
    log.warning(
        "The mixture misses its targets by %s tokens",
        dict(zip(domains, (totals - targets).round().tolist())),
    )
    return state


def _sum_over_batches(
    doc_stats: DataFrame,
    size: int,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `batch_fn(tokens, posteriors)` element-wise over all batches. Each call must return `size` values."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            batch_fn(
                batch["n_tokens"].to_numpy(), _to_matrix(batch["posteriors"])
            ).ravel()
            for batch in batches
        )
        yield pa.record_batch(
            {"place": np.arange(size), "value": sum(batch_sums, np.zeros(size))}
        )

    partition_sums = doc_stats.mapInArrow(sum_partition, "place bigint, value double")
    totals = dict(
        partition_sums.groupBy("place")
        .agg(*aliased_columns(value="sum(value)"))
        .collect()
    )
    return np.array([totals.get(i, 0.0) for i in range(size)])


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
