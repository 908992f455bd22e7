"""Compromised terminal detection and risk propagation from cards with confirmed fraud."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from cardwarden.concurrency import run_concurrently
from cardwarden.functions.sql import aliased_columns
from cardwarden.functions.times import DAY, seconds_between
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import materialize, spill

_VISIT_COLUMNS = ("transaction_id", "transaction_date", "card_num", "terminal_id")


def find_compromised_terminals(
    operations_df: DataFrame,
    verdicts_df: DataFrame,
    lookback_seconds: int = 7 * DAY,
    min_victims: int = 3,
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find terminals that unusually many cards visited shortly before their first confirmed fraud.

    `lift` is a terminal's share of such cards divided by the share across all terminals. The threshold
    is checked with integer arithmetic, so floating-point error cannot exclude a terminal on the boundary.
    """
    visits_df = materialize(operations_df.selectExpr(*_VISIT_COLUMNS))
    victims_df = (
        _filter_confirmed_fraud(visits_df, verdicts_df)
        .groupBy("card_num")
        .agg(*aliased_columns(fraud_dt="min(transaction_date)"))
    )
    in_lookback_window = f"{seconds_between('transaction_date', 'fraud_dt')} BETWEEN 1 AND {lookback_seconds}"
    terminal_stats_df = materialize(
        lookup_join(visits_df, victims_df, ["card_num"], "left")
        .groupBy("terminal_id", "card_num")
        .agg(*aliased_columns(was_exposed=f"max({in_lookback_window})"))
        .groupBy("terminal_id")
        .agg(
            *aliased_columns(
                exposed_victims="count_if(was_exposed)", card_count="count(*)"
            )
        )
    )
    total_exposed, total_cards = terminal_stats_df.selectExpr(
        "sum(exposed_victims)", "sum(card_count)"
    ).first()
    observed_expr = f"exposed_victims * {total_cards or 0}BD"
    expected_expr = f"card_count * {total_exposed or 0}BD"
    return terminal_stats_df.filter(
        f"exposed_victims >= {min_victims} AND {observed_expr} * {min_lift.denominator} >= {expected_expr} * {min_lift.numerator}"
    ).selectExpr(
        "*", f"try_divide(double({observed_expr}), double({expected_expr})) AS lift"
    )


def propagate_risk(
    operations_df: DataFrame,
    verdicts_df: DataFrame,
    steps: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank on the card-terminal graph, seeded with cards that have confirmed fraud.

    The result after `steps` iterations is a weighted sum of the random walk distributions after
    0, 1, 2, ... steps. The graph is bipartite, so the walk alternates between cards and terminals and each
    step traverses the edges in one direction only, half the work of updating all nodes.
    """
    visits_df = materialize(
        operations_df.selectExpr(
            "transaction_id", "card_num AS card", "terminal_id AS terminal"
        )
    )
    edges_df, seeds_df = run_concurrently(
        visits_df.sparkSession,
        lambda: spill(
            visits_df.groupBy("card", "terminal").agg(
                *aliased_columns(weight="count(*)")
            )
        ),
        lambda: spill(
            _filter_confirmed_fraud(visits_df, verdicts_df)
            .selectExpr("card", "1D AS is_seed")
            .distinct()
        ),
    )
    initial_mass_expr = f"coalesce(max(is_seed), 0) / {max(seeds_df.count(), 1)}"
    src_col, dst_col = "card", "terminal"
    mass_df = spill(
        lookup_join(edges_df, seeds_df, [src_col], "left")
        .groupBy(src_col)
        .agg(*aliased_columns(mass=initial_mass_expr, degree="sum(weight)"))
    )

    contribution_dfs = []
    for step in range(steps + 1):
        step_weight = (1 - restart) ** step * (restart if step < steps else 1)
        contribution_dfs.append(
            mass_df.selectExpr(
                f"'{src_col}' AS node_type",
                f"{src_col} AS node_key",
                f"mass * {step_weight!r}D AS risk",
            )
        )
        if step < steps:
            edges_by_dst = lookup_join(edges_df, mass_df, [src_col]).groupBy(dst_col)
            mass_df = spill(
                edges_by_dst.agg(
                    *aliased_columns(
                        mass="sum(mass * weight / degree)", degree="sum(weight)"
                    )
                )
            )
            src_col, dst_col = dst_col, src_col
    return (
        reduce(DataFrame.union, contribution_dfs)
        .groupBy("node_type", "node_key")
        .agg(*aliased_columns(risk="sum(risk)"))
    )


def _filter_confirmed_fraud(visits_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    return lookup_join(
        visits_df, verdicts_df.filter("is_fraud"), ["transaction_id"], "left_semi"
    )
