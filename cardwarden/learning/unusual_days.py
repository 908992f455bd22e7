"""Unsupervised anomaly detection for days on which a card deviates from its own baseline."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, over
from cardwarden.functions.times import MINUTE, to_seconds
from cardwarden.operators.lanes import (
    drop_overlap_rows,
    bucket_window_clause,
    bucket_for_range_window,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.records import Records
from cardwarden.rules.cities import with_city
from cardwarden.schemas import IS_SUCCESS
from cardwarden.scratch import materialize

# Maximum gap between consecutive transactions in a sequence.
SEQUENCE_SECONDS = 30 * MINUTE

# Pseudo-count used to smooth each card's distribution towards the global distribution.
PRIOR_OPERATIONS = 5

# The categorical feature expression for each aspect of behaviour.
ASPECTS = {
    "time": "string(hour(transaction_date) div 6)",
    "place": "coalesce(terminal_city, '')",
    "sequence": "concat_ws(' then ', previous_step, step)",
    "amount": "string(floor(ln(1 + abs(double(amount)))))",
}

_CARD_DAY_KEY = ["card_num", "transaction_day"]


def score_card_day_anomalies(records: Records) -> DataFrame:
    """Return each card-day with an anomaly score per aspect, their sum `unusualness`, and its `day_rank`.

    A transaction's score (`surprise`) is its negative log-likelihood given the card's other days, so a
    day is left out of its own baseline. A day's score is the mean over its transactions, so high volume
    alone is not anomalous. `client_id` is null for a card without a holder.
    """
    counts_df = materialize(
        _unpivot_aspects(records)
        .groupBy(*_CARD_DAY_KEY, "aspect", "value")
        .agg(*aliased_columns(uses="count(*)"))
    )
    global_shares_df = (
        counts_df.groupBy("aspect", "value")
        .agg(*aliased_columns(uses="sum(uses)"))
        .selectExpr(
            "aspect", "value", f"uses / sum(uses) {over(['aspect'])} AS common_share"
        )
    )

    def sum_counts_by(*keys: str) -> str:
        return f"sum(uses) {over(['card_num', 'aspect', *keys])}"

    likelihood = (
        f"({sum_counts_by('value')} - uses + {PRIOR_OPERATIONS} * common_share)"
        f" / ({sum_counts_by()} - {sum_counts_by('transaction_day')} + {PRIOR_OPERATIONS})"
    )
    operation_count = f"sum(uses) div {len(ASPECTS)}"
    score_exprs = {
        f"{aspect}_surprise": f"sum(IF(aspect = '{aspect}', uses * surprise, 0)) / ({operation_count})"
        for aspect in ASPECTS
    }
    scores_df = materialize(
        lookup_join(counts_df, global_shares_df, ["aspect", "value"])
        # Each card is already aggregated by day and value, so the windows and groupBy can share one shuffle by card.
        .repartition("card_num")
        .selectExpr("*", f"-ln({likelihood}) AS surprise")
        .groupBy(*_CARD_DAY_KEY)
        .agg(*aliased_columns(operation_count=operation_count, **score_exprs))
        .selectExpr("*", f"round({' + '.join(score_exprs)}, 3) AS unusualness")
    )
    ranked_df = lookup_join(
        scores_df, _ranks(scores_df), ["transaction_day", "unusualness"]
    )
    return lookup_join(
        ranked_df, records.holders.select("card_num", "client_id"), ["card_num"], "left"
    ).select(
        *_CARD_DAY_KEY,
        "client_id",
        "operation_count",
        *score_exprs,
        "unusualness",
        "day_rank",
    )


def _unpivot_aspects(records: Records) -> DataFrame:
    """Unpivot each transaction into one row per aspect, with that aspect's `value`."""
    steps_df = records.operations.selectExpr(
        "* EXCEPT (batch_date, oper_type, oper_result)",
        f"concat(oper_type, IF({IS_SUCCESS}, ' done', ' failed')) AS step",
        f"{to_seconds('transaction_date')} AS second",
    )
    window = bucket_window_clause(["card_num"], ["second", "transaction_id"])
    previous_step_expr = f"IF(second - lag(second) {window} <= {SEQUENCE_SECONDS}, lag(step) {window}, NULL) AS previous_step"
    sequenced_df = drop_overlap_rows(
        bucket_for_range_window(
            steps_df, ["card_num"], "second", back=SEQUENCE_SECONDS
        ).selectExpr("*", previous_step_expr)
    )
    aspect_structs = ", ".join(
        f"struct('{aspect}' AS aspect, {expr} AS value)"
        for aspect, expr in ASPECTS.items()
    )
    return with_city(sequenced_df, records, "left").selectExpr(
        *_CARD_DAY_KEY, f"inline(array({aspect_structs}))"
    )


def _ranks(scores_df: DataFrame) -> DataFrame:
    """Rank the scores within each day using a histogram, since a day has too many cards to sort."""
    cumulative_count = f"sum(cards) {over(['transaction_day'], ['unusualness DESC'])}"
    histogram_df = scores_df.groupBy("transaction_day", "unusualness").agg(
        *aliased_columns(cards="count(*)")
    )
    return histogram_df.selectExpr(
        "transaction_day", "unusualness", f"{cumulative_count} - cards + 1 AS day_rank"
    )
