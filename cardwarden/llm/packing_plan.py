"""Plan sequence packing from a histogram of item lengths.

A *configuration* is a list of lengths that fit into one sequence. The cutting-stock LP relaxation
minimises the number of sequences needed to meet the demand for every length (Gilmore and Gomory, 1961).

The LP is solved with multiplicative weights. Each length has a dual price, in tokens, and a weight that
is exponential in that price. A configuration's usage is proportional to the product of its lengths'
weights, so the highest-value configurations dominate. A knapsack dynamic program prices all
configurations at once, and each weight is then multiplied by a power of demand / usage. As the temperature
decreases, usage concentrates on the best configurations and the solution approaches the optimum.

Time and memory depend only on the sequence capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

# Annealing schedule. A value gap of this fraction of the capacity reduces a configuration's usage by a factor of e.
_TEMPERATURES = (1 / 64, 1 / 256, 1 / 1024, 1 / 4096, 1 / 14000)
_UPDATES_PER_TEMPERATURE = 24

# Each rounding step assigns half of the remaining tokens, and each sample a quarter of a length's items.
_ROUNDINGS, _DRAWS_PER_LENGTH = 4, 4

# Sentinel for log(0). It is finite so that subtraction does not produce NaN.
_LOG_ZERO = -1e30


class Relaxation(NamedTuple):
    """An LP solution: the fractional number of `sequences`, and each length's dual price and log weight."""

    sequences: float
    prices: np.ndarray
    log_weights: np.ndarray


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration, giving exactly `demand[n]` slots of length n.

    The capacity is the last index of `demand`. The LP solution is rounded iteratively, longest items first,
    and re-solved for the remaining demand. After each step, best-fit decreasing packs the remaining items.
    The smallest complete plan is returned, so it never uses more sequences than best-fit decreasing alone.
    """
    remaining = demand.astype(np.int64)
    prices = None
    temperatures = _TEMPERATURES
    partial_plan = Counter()
    rng = np.random.default_rng(0)
    best_plan = pack_best_fit_decreasing(partial_plan, remaining)
    for _ in range(_ROUNDINGS):
        if remaining.any():
            relaxation = solve_relaxation(remaining, prices, temperatures)
            prices = relaxation.prices
            temperatures = _TEMPERATURES[-1:]
            partial_plan += _round_partial_solution(
                relaxation.log_weights, remaining, rng
            )
            best_plan = min(
                pack_best_fit_decreasing(partial_plan, remaining),
                best_plan,
                key=Counter.total,
            )
    return best_plan


def solve_relaxation(
    demand: np.ndarray,
    prices: np.ndarray | None = None,
    temperatures: Sequence[float] = _TEMPERATURES,
) -> Relaxation:
    """Solve the LP relaxation, starting from `prices` if given, otherwise from each length's token count."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    prices = np.arange(capacity + 1.0) if prices is None else prices.copy()
    relative_sizes = lengths / capacity
    volume = demand[lengths] @ relative_sizes
    log_demand = np.log(demand[lengths] / volume)
    log_weights = np.full(capacity + 1, _LOG_ZERO)
    step_size = np.sqrt(relative_sizes) / 2
    prev_residual = 0
    for temperature in capacity * np.repeat(temperatures, _UPDATES_PER_TEMPERATURE):
        log_weights[lengths] = log_demand + prices[lengths] / temperature
        knapsack_table = (
            compute_knapsack_log_weights(log_weights) - capacity / temperature
        )
        log_usage = log_weights[lengths] + knapsack_table[capacity - lengths]
        log_norm = np.logaddexp.reduce(log_usage + np.log(relative_sizes))
        residual = log_demand - log_usage + log_norm
        # A step size of `relative_sizes` never overshoots. It grows beyond that while the residual keeps its sign.
        step_size = np.clip(
            np.where(residual * prev_residual < 0, step_size / 2, step_size * 1.2),
            relative_sizes / 2,
            8,
        )
        prices[lengths] += temperature * (
            step_size * np.clip(residual, -2, 2) - log_norm * relative_sizes
        )
        prev_residual = residual
    return Relaxation(
        volume * math.exp(knapsack_table[capacity] - log_norm), prices, log_weights
    )


def compute_knapsack_log_weights(log_weights: np.ndarray) -> np.ndarray:
    """Return, for each capacity, the log of the total weight of all configurations that fit.

    This is the unbounded knapsack dynamic program with log-sum-exp in place of max. Weighting each item
    by its length counts every configuration once, regardless of item order.
    """
    capacity = len(log_weights) - 1
    min_length, max_length = np.flatnonzero(log_weights > _LOG_ZERO)[[0, -1]].tolist()
    scaled_log_weights = _scale_log_weights_by_length(log_weights)
    # Stored in descending order of exact total length, so each step reads a forward slice.
    dp = np.full(capacity + 1, _LOG_ZERO)
    dp[capacity] = 0
    for total in range(min_length, capacity + 1):
        feasible = slice(min_length, min(total, max_length) + 1)
        log_terms = scaled_log_weights[feasible] + dp[capacity - total :][feasible]
        max_term = log_terms[log_terms.argmax()]
        dp[capacity - total] = max_term + math.log(
            np.exp(np.maximum(log_terms - max_term, -50)).sum() / total
        )
    return np.logaddexp.accumulate(dp[::-1])


def compute_lower_bound(demand: np.ndarray, prices: np.ndarray) -> float:
    """Return a lower bound on the sequence count: total item value / best knapsack value (Farley, 1990)."""
    prices = np.where(demand > 0, np.maximum(prices, 0), 0)
    best_values = np.zeros(len(prices))
    for capacity in range(1, len(best_values)):
        best_values[capacity] = (
            prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        ).max()
    return float(demand @ prices / best_values[-1])


def pack_best_fit_decreasing(
    plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Return `plan` extended with `demand`, placing each item, longest first, in the fullest sequence it fits."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, lengths, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            items_per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // items_per_sequence)
            insort(
                groups,
                (
                    free_space - items_per_sequence * length,
                    lengths + (length,) * items_per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < count:
                insort(groups, (free_space, lengths, count - num_filled))
            remaining -= items_per_sequence * num_filled
    completed_plan = Counter()
    for _, lengths, count in groups:
        completed_plan[tuple(sorted(lengths, reverse=True))] += count
    return completed_plan


def _scale_log_weights_by_length(log_weights: np.ndarray) -> np.ndarray:
    return log_weights + np.log(np.maximum(np.arange(len(log_weights)), 1))


def _round_partial_solution(
    log_weights: np.ndarray, remaining: np.ndarray, rng: np.random.Generator
) -> Counter[Configuration]:
    """Sample configurations for the longest items from the LP solution, decrementing `remaining` in place."""
    demand = remaining.copy()
    knapsack_table = compute_knapsack_log_weights(log_weights)
    initial_log_weights = _scale_log_weights_by_length(log_weights)
    scaled_log_weights = _scale_log_weights_by_length(log_weights)
    partial_plan = Counter()
    tokens_to_assign = remaining @ np.arange(len(remaining)) / 2
    for max_length in np.flatnonzero(remaining)[::-1].tolist():
        while remaining[max_length]:
            sample = _sample_configuration(
                max_length, scaled_log_weights, knapsack_table, remaining, rng
            )
            count = min(
                min(remaining[n], max(copies, demand[n] // _DRAWS_PER_LENGTH)) // copies
                for n, copies in sample.items()
            )
            partial_plan[tuple(sorted(sample.elements(), reverse=True))] += int(count)
            for length, copies in sample.items():
                remaining[length] -= count * copies
                tokens_to_assign -= count * copies * length
                remaining_ratio = remaining[length] / demand[length]
                scaled_log_weights[length] = (
                    initial_log_weights[length] + math.log(remaining_ratio)
                    if remaining_ratio
                    else _LOG_ZERO
                )
        if tokens_to_assign <= 0:
            break
    return partial_plan


def _sample_configuration(
    length: int,
    scaled_log_weights: np.ndarray,
    knapsack_table: np.ndarray,
    remaining: np.ndarray,
    rng: np.random.Generator,
) -> Counter[int]:
    """Sample a configuration containing `length` by backtracking through the knapsack table until length 0 is drawn."""
    sample, free_space = Counter(), len(remaining) - 1
    while length:
        sample[length] += 1
        free_space -= length
        if sample[length] == remaining[length]:
            scaled_log_weights[length] = _LOG_ZERO
        logits = scaled_log_weights[: free_space + 1] + knapsack_table[free_space::-1]
        logits[0] = math.log(max(free_space, 1))
        cumulative_weights = np.exp(logits - logits.max()).cumsum()
        length = int(
            cumulative_weights.searchsorted(rng.random() * cumulative_weights[-1])
        )
    return sample
