"""Supervised fraud scoring model trained on analyst verdicts."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardwarden.analytics.velocity import with_velocity_features
from cardwarden.functions.sql import aliased_columns, over
from cardwarden.functions.times import DAY
from cardwarden.operators.lookup import lookup_join, split_by_hot_keys
from cardwarden.records import Records
from cardwarden.rules.cities import with_city
from cardwarden.rules.documents import is_expired_expr, with_blacklist_date
from cardwarden.schemas import IS_SUCCESS
from cardwarden.scratch import materialize, spill
from cardwarden.session import get_shuffle_partitions

# No feature looks ahead of the transaction's own second, so scores could have been computed in real time.
FEATURES = {
    "log_amount": "log_amount",
    "above_usual_amount": "float(coalesce(log_amount - usual_log_amount, 0))",
    "is_success": IS_SUCCESS,
    "is_withdrawal": "oper_type = 'WITHDRAW'",
    "is_payment": "oper_type = 'PAYMENT'",
    "hour": "hour(transaction_date)",
    "count_1h": "count_1h",
    "failures_20m": "failures_20m",
    "spent_24h": "spent_24h",
    "seconds_since_previous": f"coalesce(seconds_since_previous, {365 * DAY})",
    "usual_share_of_city": "coalesce(usual_share_of_city, 1)",
    "has_no_holder": "client_id IS NULL",
    "passport_listed": "coalesce(blacklist_date <= transaction_day, false)",
    "passport_expired": is_expired_expr("passport_valid_to", "transaction_day"),
    "contract_expired": is_expired_expr("valid_to", "transaction_day"),
}


def build_operation_features(records: Records) -> DataFrame:
    """Return each transaction's ID, timestamp and day, with the `FEATURES` values in a `features` array.

    Hot cards are pre-aggregated to spread them across tasks and avoid skew. All others are shuffled once, by card.
    """
    transactions_df = materialize(
        with_city(
            records.operations.drop("batch_date"), records, "left", records.traffic
        ).selectExpr(
            "* EXCEPT (terminal_id, terminal_city)",
            "coalesce(terminal_city, '') AS city",
            "ln(1 + abs(double(amount))) AS log_amount",
        )
    )
    holders_df = with_blacklist_date(records.holders, records.blacklist)
    documents_df = spill(
        holders_df.select(
            "card_num", "client_id", "valid_to", "passport_valid_to", "blacklist_date"
        )
    )
    hot_df, cold_df = split_by_hot_keys(transactions_df, ["card_num"])
    hot_features_df = lookup_join(
        with_velocity_features(hot_df),
        _compute_card_baselines(hot_df),
        ["card_num", "transaction_day", "city"],
        like=hot_df,
    )
    cold_features_df = with_velocity_features(cold_df, has_busy_cards=False).selectExpr(
        "*", *_baseline_exprs("1", "log_amount")
    )
    enriched_df = lookup_join(
        hot_features_df, documents_df, ["card_num"], "left", hot_df
    ).unionByName(cold_features_df.join(documents_df, "card_num", "left"))
    feature_exprs = ", ".join(f"double({expr})" for expr in FEATURES.values())
    return enriched_df.selectExpr(
        "transaction_id",
        "transaction_date",
        "transaction_day",
        f"array({feature_exprs}) AS features",
    )


def train_model(features_df: DataFrame, labels_df: DataFrame, model_path: str) -> None:
    """Train a random forest on the labelled transactions and save it to `model_path`, which must not exist."""
    spark = features_df.sparkSession
    labelled_df = lookup_join(
        features_df.select("transaction_id", "features"),
        labels_df,
        ["transaction_id"],
        sparse=True,
    )
    # One all-zero example per class acts as a prior, so training succeeds even with few or no labels.
    prior_df = spark.sql(
        f"SELECT NULL, array_repeat(0D, {len(FEATURES)}), explode(array(false, true))"
    )
    # Random forest sampling depends on row order, so make the order deterministic for reproducible training.
    training_df = materialize(
        labelled_df.union(prior_df)
        .repartition(get_shuffle_partitions(spark), "transaction_id")
        .sortWithinPartitions("transaction_id", "is_fraud")
        .select(
            array_to_vector(col("features")).alias("features"),
            *aliased_columns(label="double(is_fraud)"),
        )
    )
    RandomForestClassifier(numTrees=30, maxDepth=7, minInstancesPerNode=3, seed=0).fit(
        training_df
    ).save(model_path)


def score_operations(features_df: DataFrame, model_path: str) -> DataFrame:
    """Compute a `fraud_score` from 0 to 1 for each transaction using the saved model."""
    model = RandomForestClassificationModel.load(model_path)
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector(col("features")))
    )
    fraud_score = vector_to_array(col("probability"))[1]
    return scored_df.select(
        "transaction_id", "transaction_date", fraud_score.alias("fraud_score")
    )


def _compute_card_baselines(transactions_df: DataFrame) -> DataFrame:
    """For each card, day and city, compute the card's mean log amount and the city's share over prior days."""
    daily_df = transactions_df.groupBy("card_num", "transaction_day", "city").agg(
        *aliased_columns(visits="count(*)", amounts="sum(log_amount)")
    )
    return daily_df.selectExpr(
        "* EXCEPT (visits, amounts)", *_baseline_exprs("visits", "amounts")
    )


def _baseline_exprs(count_expr: str, amount_expr: str) -> list[str]:
    """Build the card baseline window expressions from each row's transaction count and sum of log amounts."""

    def sum_prior_days(expr: str, *keys: str) -> str:
        return f"sum({expr}) {over(keys, ['transaction_day'], 'RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"

    return [
        f"{sum_prior_days(amount_expr, 'card_num')} / {sum_prior_days(count_expr, 'card_num')} AS usual_log_amount",
        f"coalesce({sum_prior_days(count_expr, 'card_num', 'city')}, 0) / {sum_prior_days(count_expr, 'card_num')} AS usual_share_of_city",
    ]
