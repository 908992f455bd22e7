"""Detection of suspicious patterns not covered by the four fraud rules."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, aliased_columns, is_in, total
from cardwarden.functions.times import MINUTE, from_seconds, to_seconds
from cardwarden.operators.lanes import bucket_window_clause, bucket_for_range_window
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.sessions import assign_session_numbers
from cardwarden.operators.timelines import point_in_time_join
from cardwarden.quality.snapshots import build_change_log
from cardwarden.schemas import CLIENTS, IS_SUCCESS, TERMINALS, TRANSACTIONS
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import Deliveries, get_batch_dates


def find_rapid_withdrawals(
    operations_df: DataFrame, limit_seconds: int = 30 * MINUTE, min_withdrawals: int = 3
) -> DataFrame:
    """Find bursts of successful withdrawals on one card, as when a stolen card is emptied.

    A run is `min_withdrawals` consecutive withdrawals within `limit_seconds`. Runs that overlap or
    share a boundary timestamp are merged into one burst.
    """
    partition_cols = ["card_num"]
    order_by = ["second", "transaction_id"]
    ordered_window = bucket_window_clause(partition_cols, order_by)
    withdrawals_df = operations_df.filter(
        f"{IS_SUCCESS} AND oper_type = 'WITHDRAW'"
    ).selectExpr(
        "transaction_id",
        "card_num",
        "transaction_date",
        "amount",
        f"{to_seconds('transaction_date')} AS second",
    )
    run_start_expr = f"lag(second, {min_withdrawals - 1}) {ordered_window}"
    lookahead_window = bucket_window_clause(
        partition_cols,
        order_by,
        f"ROWS BETWEEN CURRENT ROW AND {min_withdrawals - 1} FOLLOWING",
    )
    run_members_df = (
        bucket_for_range_window(
            withdrawals_df,
            partition_cols,
            "second",
            back=limit_seconds,
            ahead=limit_seconds,
        )
        .selectExpr(
            "*",
            f"IF(second - {run_start_expr} <= {limit_seconds}, {run_start_expr}, NULL) AS run_start",
        )
        .selectExpr("*", f"min(run_start) {lookahead_window} AS reaches_back")
        .filter("at_home AND reaches_back IS NOT NULL")
        .selectExpr("*", f"count_if(reaches_back = second) {ordered_window} AS stretch")
    )
    intervals_df = run_members_df.groupBy(*partition_cols, "lane", "stretch").agg(
        *aliased_columns(
            first_dt=from_seconds("min(reaches_back)"),
            last_dt="max(transaction_date)",
            withdrawals="count(*)",
            amount="sum(amount)",
        )
    )
    agg_exprs = aliased_columns(
        first_dt="min(first_dt)",
        last_dt="max(last_dt)",
        withdrawal_count="sum(withdrawals)",
        amount_withdrawn=total("amount"),
    )
    return (
        assign_session_numbers(intervals_df, partition_cols, 0)
        .groupBy(*partition_cols, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def find_excess_refunds(operations_df: DataFrame) -> DataFrame:
    """Find card-terminal pairs where the amount refunded exceeds the amount paid, a sign of merchant fraud.

    `finding` is 'above_payments' or 'no_payment_seen', a weaker signal since the purchase may predate the data.
    """
    agg_exprs = aliased_columns(
        refund_count="count_if(oper_type = 'REFUND')",
        amount_refunded=total("amount", "oper_type = 'REFUND'"),
        amount_paid=total("amount", "oper_type = 'PAYMENT'"),
        finding="IF(max(oper_type = 'PAYMENT'), 'above_payments', 'no_payment_seen')",
    )
    return (
        operations_df.filter(f"{IS_SUCCESS} AND oper_type IN ('PAYMENT', 'REFUND')")
        .groupBy("card_num", "terminal_id")
        .agg(*agg_exprs)
        .filter("refund_count > 0 AND amount_refunded > amount_paid")
    )


def find_unlisted_terminal_usage(deliveries: Deliveries) -> DataFrame:
    """Aggregate operations by terminal and day for terminals missing from that day's snapshot.

    The dimension record stays open when a terminal disappears from the snapshot, so the rules treat its
    operations as normal. Days without a snapshot are skipped.
    """
    snapshots_df = deliveries.raw(TERMINALS)
    join_keys = ["terminal_id", "transaction_day"]
    daily_usage_df = (
        deliveries.operations.filter(
            is_in("transaction_day", get_batch_dates(snapshots_df))
        )
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                operation_count="count(*)", amount_moved=total("amount", IS_SUCCESS)
            )
        )
    )
    return daily_usage_df.join(
        snapshots_df.select("terminal_id", "batch_date").distinct().toDF(*join_keys),
        join_keys,
        "left_anti",
    )


def compare_spending_around_changes(deliveries: Deliveries, days: int = 7) -> DataFrame:
    """Compare each client's spending in the `days` days before and after a phone or passport change.

    A spike suggests account takeover. The change date falls in the "after" window. Spending is attributed
    to the cardholder as of the transaction day, and only counts on days for which the feed was delivered.
    `days_before` and `days_after` count those days; if there are none, the amount is null.
    Changes that only clear a value are ignored.
    """
    change_log_df = build_change_log(
        deliveries.kept(CLIENTS), CLIENTS.key, ["passport_num", "phone"]
    ).filter("new_value <> ''")
    changes_df = spill(
        change_log_df.selectExpr("client_id", "batch_date AS changed_on", "column_name")
    )
    batch_dates = get_batch_dates(deliveries.raw(TRANSACTIONS))
    spending_df = deliveries.operations.filter(
        f"{IS_SUCCESS} AND oper_type IN ('PAYMENT', 'WITHDRAW')"
    )
    spending_df = spending_df.filter(is_in("transaction_day", batch_dates))
    spending_df = spending_df.select(
        "transaction_id", "transaction_day", "card_num", "amount"
    )
    owners_df = lookup_join(
        deliveries.account_timeline(),
        changes_df.select("client_id"),
        ["client_id"],
        "left_semi",
    )
    daily_spending_df = (
        point_in_time_join(
            spending_df, owners_df, "card_num", "transaction_day", "inner"
        )
        .groupBy("client_id", "transaction_day")
        .agg(*aliased_columns(spent=total("amount")))
    )
    batch_dates_expr = (
        f"CAST(array({', '.join(map(literal, batch_dates))}) AS array<date>)"
    )
    agg_exprs = {}
    for period, day_range in {
        "before": f"BETWEEN {-days} AND -1",
        "after": f"BETWEEN 0 AND {days - 1}",
    }.items():
        day_count_expr = agg_exprs[f"days_{period}"] = (
            f"size(filter({batch_dates_expr}, day -> datediff(day, changed_on) {day_range}))"
        )
        spent_expr = total(
            "spent", f"datediff(transaction_day, changed_on) {day_range}"
        )
        agg_exprs[f"spent_{period}"] = f"IF({day_count_expr} > 0, {spent_expr}, NULL)"
    return (
        changes_df.join(daily_spending_df, "client_id", "left")
        .groupBy(*changes_df.columns)
        .agg(*aliased_columns(**agg_exprs))
    )
