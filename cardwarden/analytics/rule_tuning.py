"""Rule evaluation metrics and threshold sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, struct
from cardwarden.functions.times import MINUTE
from cardwarden.operators.pairs import count_cross_label_pairs, filter_pair_candidates
from cardwarden.records import Records
from cardwarden.rules.cities import VISIT_KEY, with_city, with_client
from cardwarden.rules.definitions import Rule
from cardwarden.rules.guessing import mark_last_attempts
from cardwarden.rules.report import ANY_FLAG
from cardwarden.scratch import spill_unless_scan

TIME_LIMITS_MINUTES = (5, 10, 20, 30, 60, 120)


def compute_precision_recall(flags_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Compute precision and recall against analyst verdicts for each rule and for their union ('any')."""
    rule_conditions = {**{rule.flag: rule.flag for rule in Rule}, "any": ANY_FLAG}
    outcome_templates = {
        "flagged": "{}",
        "flagged_fraud": "{} AND is_fraud",
        "flagged_honest": "{} AND NOT is_fraud",
        "missed_fraud": "NOT {} AND is_fraud",
    }
    score_structs_sql = ", ".join(
        struct(
            [
                f"'{name}'",
                *(
                    f"count_if({template.format(condition)})"
                    for template in outcome_templates.values()
                ),
            ]
        )
        for name, condition in rule_conditions.items()
    )
    return (
        flags_df.join(verdicts_df, "transaction_id", "left")
        .selectExpr(f"array({score_structs_sql}) AS scores")
        .selectExpr(f"inline(scores) AS (rule_name, {', '.join(outcome_templates)})")
        .selectExpr(
            "*",
            "try_divide(flagged_fraud, flagged_fraud + flagged_honest) AS rule_precision",
            "try_divide(flagged_fraud, flagged_fraud + missed_fraud) AS rule_recall",
        )
    )


def count_hits_by_time_limit(
    records: Records, limits_in_minutes: Sequence[int] = TIME_LIMITS_MINUTES
) -> DataFrame:
    """Count hits for the two time-based rules under each limit, in one pass and without materializing pairs.

    Pairs are counted from rows pre-aggregated by client, city and second, so a long limit does not overload
    a task. Operations are first filtered to those that could be hits under the longest limit.
    """
    limits_in_seconds = [minutes * MINUTE for minutes in limits_in_minutes]
    operations_df = records.operations.selectExpr(
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
        "terminal_id",
        "oper_result",
    )
    visits_df = spill_unless_scan(
        with_city(
            with_client(operations_df, records, records.traffic),
            records,
            "left",
            records.traffic,
        )
    )
    guessing_candidates_df = mark_last_attempts(
        visits_df, max(limits_in_seconds)
    ).filter("guessing_seconds IS NOT NULL")
    pair_candidates_df = filter_pair_candidates(
        visits_df.select(*VISIT_KEY), *VISIT_KEY, max(limits_in_seconds)
    ).selectExpr("*", "1 AS visits")
    candidates_df = pair_candidates_df.unionByName(
        guessing_candidates_df.selectExpr(
            *VISIT_KEY, "0 AS visits", "guessing_seconds"
        ),
        True,
    )
    guess_counts_expr = f"array({', '.join(f'count_if(guessing_seconds <= {limit})' for limit in limits_in_seconds)})"
    per_second_df = candidates_df.groupBy(*VISIT_KEY).agg(
        *aliased_columns(visits="sum(visits)", guesses=guess_counts_expr)
    )
    pair_counts_df = count_cross_label_pairs(
        per_second_df, *VISIT_KEY, limits_in_seconds, weight="visits"
    )

    exprs_by_setting = {}
    for index, minutes in enumerate(limits_in_minutes):
        pair_count_expr = f"visits * partners[{index}]"
        exprs_by_setting[f"'{Rule.DIFFERENT_CITIES.flag}', {minutes}"] = (
            pair_count_expr,
            "visits",
        )
        exprs_by_setting[f"'{Rule.AMOUNT_GUESSING.flag}', {minutes}"] = (
            f"guesses[{index}]",
        ) * 2
    hit_structs_sql = ", ".join(
        struct([setting, f"{hits_expr} AS hits", f"{operations_expr} AS operations"])
        for setting, (hits_expr, operations_expr) in exprs_by_setting.items()
    )
    hits_df = (
        pair_counts_df.filter("array_max(partners) > 0 OR array_max(guesses) > 0")
        .selectExpr(
            f"inline(array({hit_structs_sql})) AS (rule_name, limit_minutes, hits, operations)",
            "client_id",
        )
        .filter("hits > 0")
    )
    # Add a placeholder row per setting so that settings without hits appear with zero counts.
    placeholders_df = hits_df.sparkSession.sql(
        f"VALUES {', '.join(f'({setting}, 0, 0, NULL)' for setting in exprs_by_setting)}"
    )
    agg_exprs = aliased_columns(
        hit_count="sum(hits)",
        operation_count="sum(operations)",
        client_count="count(DISTINCT client_id)",
    )
    return (
        hits_df.union(placeholders_df)
        .groupBy("rule_name", "limit_minutes")
        .agg(*agg_exprs)
    )
