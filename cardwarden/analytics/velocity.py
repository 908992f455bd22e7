"""Velocity features: rolling aggregates of a card's activity as of each operation."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, over
from cardwarden.functions.times import DAY, HOUR, MINUTE, to_seconds
from cardwarden.operators.lanes import (
    bucket_window_clause,
    range_sum,
    bucket_for_range_window,
)
from cardwarden.operators.lookup import salted_join
from cardwarden.schemas import IS_SUCCESS

_CARD_KEY = ["card_num"]
_GAP_COLUMN = "seconds_since_previous"

# A single operation's contribution to each metric.
_METRIC_EXPRS = {
    "operations": "1",
    "failures": f"IF(NOT {IS_SUCCESS}, 1, 0)",
    "spent": f"IF({IS_SUCCESS}, amount, 0)",
}


def with_velocity_features(
    operations: DataFrame, has_busy_cards: bool = True
) -> DataFrame:
    """Add `count_1h`, `failures_20m`, `spent_24h` and `seconds_since_previous`. Reads its input twice.

    Windows include only strictly earlier seconds. To limit skew, they run over per-second aggregates
    (at most 86,400 rows per card per day) split into time buckets. If the caller has already separated
    the hot cards, `has_busy_cards=False` uses one bucket of raw operations per card, which takes a single shuffle.
    """
    timestamped_df = operations.selectExpr(
        "*", f"{to_seconds('transaction_date')} AS second"
    )
    if not has_busy_cards:
        previous_second_expr = f"max(second) {bucket_window_clause(_CARD_KEY, ['second'], 'RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
        bucketed_df = timestamped_df.repartition(*_CARD_KEY).selectExpr(
            "*", "0 AS lane"
        )
        return bucketed_df.selectExpr(
            *operations.columns,
            *_rolling_sum_exprs(**_METRIC_EXPRS),
            f"second - {previous_second_expr} AS {_GAP_COLUMN}",
        )
    agg_exprs = {name: f"sum({expr})" for name, expr in _METRIC_EXPRS.items()}
    per_second_df = timestamped_df.groupBy(*_CARD_KEY, "second").agg(
        *aliased_columns(**agg_exprs)
    )
    features_df = _with_time_gaps(_compute_rolling_sums(per_second_df))
    return salted_join(timestamped_df, features_df, [*_CARD_KEY, "second"]).drop(
        "second"
    )


def _rolling_sum_exprs(operations: str, failures: str, spent: str) -> list[str]:
    def build_rolling_sum(value_expr: str, lookback_seconds: int) -> str:
        return range_sum(value_expr, _CARD_KEY, "second", -lookback_seconds - 1, -1)

    return [
        f"{build_rolling_sum(operations, HOUR)} AS count_1h",
        f"{build_rolling_sum(failures, 20 * MINUTE)} AS failures_20m",
        f"CAST({build_rolling_sum(spent, DAY)} AS decimal(22,2)) AS spent_24h",
    ]


def _compute_rolling_sums(per_second_df: DataFrame) -> DataFrame:
    ordered_window = bucket_window_clause(_CARD_KEY, ["second"])
    return (
        bucket_for_range_window(per_second_df, _CARD_KEY, "second", back=DAY)
        .selectExpr(
            *_CARD_KEY,
            "second",
            "lane",
            "at_home",
            *_rolling_sum_exprs(*_METRIC_EXPRS),
            f"lag(second) {ordered_window} AS previous",
            f"lead(second) {ordered_window} IS NULL AS ends_lane",
        )
        .filter("at_home")
    )


def _with_time_gaps(rolling_sums_df: DataFrame) -> DataFrame:
    """Add the seconds since the previous operation, which after a long gap is in an earlier time bucket.

    To find it, the first and last rows of all of a card's buckets share one window partition.
    The other rows stay partitioned by bucket.
    """
    boundary_window = over(
        [*_CARD_KEY, "IF(previous IS NULL OR ends_lane, NULL, lane)"], ["second"]
    )
    return rolling_sums_df.selectExpr(
        "* EXCEPT (lane, at_home, previous, ends_lane)",
        f"second - coalesce(previous, lag(second) {boundary_window}) AS {_GAP_COLUMN}",
    )
