"""Case management for flagged operations: cases, client rankings, alert totals and audit samples.

`flags_df` is always the result of `rules.report.flag_operations`.
"""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, total
from cardwarden.functions.times import DAY
from cardwarden.operators.dedupe import top_n_per_key
from cardwarden.operators.labels import symmetric_diff
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.sessions import assign_session_numbers, session_slot
from cardwarden.rules.definitions import Rule
from cardwarden.rules.report import ANY_FLAG, explode_alerts
from cardwarden.scratch import materialize

_RULE_COUNT_EXPR = f"bigint({' + '.join(f'int(max({rule.flag}))' for rule in Rule)})"
_AMOUNT_AT_RISK_EXPR = total("amount", "is_success")


def build_cases(flags_df: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Sessionize each client's flagged operations into cases. A gap over `gap_seconds` starts a new case."""
    slot_expr = session_slot("transaction_date", gap_seconds)
    flagged_df = materialize(
        flags_df.filter(ANY_FLAG).selectExpr("*", f"{slot_expr} AS slot")
    )
    slot_bounds_df = flagged_df.groupBy("client_id", "slot").agg(
        *aliased_columns(
            first_dt="min(transaction_date)", last_dt="max(transaction_date)"
        )
    )
    sessions_df = assign_session_numbers(
        slot_bounds_df, ["client_id"], gap_seconds
    ).select("client_id", "slot", "session")
    agg_exprs = aliased_columns(
        first_transaction_id="min(struct(transaction_date, transaction_id)).transaction_id",
        opened_dt="min(transaction_date)",
        last_dt="max(transaction_date)",
        operation_count="count(*)",
        card_count="count(DISTINCT card_num)",
        rule_count=_RULE_COUNT_EXPR,
        amount_at_risk=_AMOUNT_AT_RISK_EXPR,
    )
    sessionized_df = lookup_join(flagged_df, sessions_df, ["client_id", "slot"])
    return (
        sessionized_df.groupBy("client_id", "session").agg(*agg_exprs).drop("session")
    )


def rank_riskiest_clients(flags_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` clients per day, ranked by number of rules triggered, then by amount at risk."""
    daily_totals_df = (
        flags_df.filter(ANY_FLAG)
        .groupBy("transaction_day", "client_id")
        .agg(
            *aliased_columns(
                rule_count=_RULE_COUNT_EXPR,
                operation_count="count(*)",
                amount_at_risk=_AMOUNT_AT_RISK_EXPR,
            )
        )
    )
    order_by = ["rule_count DESC", "amount_at_risk DESC", "client_id"]
    return top_n_per_key(
        daily_totals_df, ["transaction_day"], order_by, top_n, "review_rank"
    ).select("transaction_day", "review_rank", *daily_totals_df.columns[1:])


def aggregate_alert_totals(flags_df: DataFrame) -> DataFrame:
    """Aggregate flagged operations by day, rule and city, including all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for day, 2 for rule and 1 for city.
    Each operation is exploded into one row per triggered rule plus one row with a null rule, so totals
    across rules count it once without a distinct aggregation.
    """
    event_types_sql = ", ".join(f"IF({rule.flag}, {rule.label}, NULL)" for rule in Rule)
    exploded_df = (
        flags_df.filter(ANY_FLAG)
        .selectExpr(
            "*", f"posexplode(array(NULL, {event_types_sql})) AS (entry, event_type)"
        )
        .filter("entry = 0 OR event_type IS NOT NULL")
    )
    day_col = "transaction_day"
    rule_col = "event_type"
    city_col = "terminal_city"
    agg_exprs = aliased_columns(
        total_level=f"4 * grouping({day_col}) + 2 * int({rule_col} IS NULL) + grouping({city_col})",
        operation_count="count(*)",
        client_count="count(DISTINCT client_id)",
        total_amount=total("amount"),
    )
    return (
        exploded_df.groupingSets(
            [
                [day_col, rule_col, city_col],
                [day_col, rule_col],
                [rule_col, city_col],
                [rule_col],
            ],
            day_col,
            rule_col,
            city_col,
        )
        .agg(*agg_exprs)
        .select(
            "total_level",
            day_col,
            rule_col,
            city_col,
            "operation_count",
            "client_count",
            "total_amount",
        )
    )


def sample_alerts_for_audit(flags_df: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a sample of alerts stratified by rule and day, with sampling weights.

    Selects the smallest SHA-256 hashes of the transaction id, so the sample is reproducible.
    """
    stratum_cols = ["event_type", "transaction_day"]
    population_df = materialize(
        explode_alerts(flags_df).select(*stratum_cols, "transaction_id")
    )
    sample_df = top_n_per_key(
        population_df,
        stratum_cols,
        ["sha2(string(transaction_id), 256)"],
        per_stratum,
        "draw",
    )
    return sample_df.join(
        population_df.groupBy(*stratum_cols).agg(
            *aliased_columns(stratum_size="count(*)")
        ),
        stratum_cols,
    ).selectExpr(
        *stratum_cols,
        "transaction_id",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )


def diff_alerts(earlier_flags_df: DataFrame, later_flags_df: DataFrame) -> DataFrame:
    """Return the alerts that are 'new' in the later report or were 'withdrawn' since the earlier one."""
    key_exprs = ("transaction_id", "event_type", "transaction_date AS event_dt")
    earlier_df, later_df = (
        explode_alerts(flags_df).selectExpr(*key_exprs)
        for flags_df in (earlier_flags_df, later_flags_df)
    )
    return symmetric_diff(earlier_df, later_df, came="new", went="withdrawn")
