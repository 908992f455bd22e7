"""Machine learning jobs that train on historical data and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.functions.sql import literal
from cardwarden.learning.baselines import AmountBaseline, build_amount_examples
from cardwarden.learning.fraud_score import (
    build_operation_features,
    score_operations,
    train_model,
)
from cardwarden.learning.segments import segment_clients
from cardwarden.learning.unusual_days import score_card_day_anomalies
from cardwarden.queries.common import read_analyst_verdicts
from cardwarden.scratch import materialize, new_scratch_path
from cardwarden.sources.deliveries import Deliveries

# Train/test cutoff: models train on data before this date and score data on or after it.
FIRST_SCORED_DAY = date(2021, 2, 24)


def learn_fraud_score(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train a fraud model on labeled transactions before the cutoff, save it, and score later transactions."""
    train_df, test_df = _train_test_split(
        build_operation_features(Deliveries.from_parquet(spark, data_dir)),
        first_scored_day,
    )
    model_path = new_scratch_path(spark, "model")
    train_model(train_df, read_analyst_verdicts(spark, data_dir), model_path)
    return score_operations(test_df, model_path)


def learn_amount_baselines(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Fit an amount baseline on transactions before the cutoff and score each later transaction's deviation."""
    train_df, test_df = _train_test_split(
        build_amount_examples(Deliveries.from_parquet(spark, data_dir)),
        first_scored_day,
    )
    predictions_df = AmountBaseline.fit(train_df).predict(test_df)
    return predictions_df.select(
        "transaction_id", "log_amount", "expected_log_amount", "surprise"
    )


def learn_client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into four segments by transaction amounts, cash usage and nighttime activity."""
    return segment_clients(Deliveries.from_parquet(spark, data_dir))


def learn_unusual_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cards within each day by how far their activity deviates from their own baseline."""
    return score_card_day_anomalies(Deliveries.from_parquet(spark, data_dir))


def _train_test_split(
    rows: DataFrame, first_scored_day: date
) -> tuple[DataFrame, DataFrame]:
    rows = materialize(rows)
    train_filter = f"transaction_day < {literal(first_scored_day)}"
    return rows.filter(train_filter), rows.filter(f"NOT {train_filter}")
