"""Tests for model inputs and data leakage. Model accuracy is covered by the tests for the built-in jobs."""

import math
import random

import pandas as pd
import pyarrow as pa
import pytest

from cardwarden.learning.baselines import (
    FACTOR_GROUPS,
    AmountBaseline,
    build_amount_examples,
)
from cardwarden.learning.fraud_score import build_operation_features
from cardwarden.learning.segments import segment_clients
from cardwarden.learning.unusual_days import score_card_day_anomalies
from tests.support import (
    date_at,
    make_transaction,
    make_single_client_deliveries,
    values,
)

SECONDS_PER_DAY = 86400


def test_features_do_not_leak_future_transactions(spark):
    past_transactions = [
        make_transaction(1, -SECONDS_PER_DAY),
        make_transaction(2, -60, result="REJECT"),
        make_transaction(3),
    ]
    future_transactions = [
        make_transaction(4, 1, "9000", terminal="t2"),
        make_transaction(5, SECONDS_PER_DAY, "1"),
    ]
    features_without_future, features_with_future = (
        values(
            build_operation_features(
                make_single_client_deliveries(spark, transactions)
            ).where("transaction_id <= 3"),
            "features",
        )
        for transactions in (past_transactions, past_transactions + future_transactions)
    )
    assert features_without_future == features_with_future


def test_baseline_falls_back_to_mean_for_unseen_categories(spark):
    unseen_transaction = make_transaction(
        3, amount="5", card="?", terminal="?", oper_type="?", second=3600
    )
    examples_df = build_amount_examples(
        make_single_client_deliveries(
            spark,
            [
                make_transaction(1, amount="10"),
                make_transaction(2, amount="1000"),
                unseen_transaction,
            ],
        )
    )
    predictions_df = AmountBaseline.fit(
        examples_df.where("transaction_id < 3")
    ).predict(examples_df.where("transaction_id = 3"))
    assert values(predictions_df, "expected_log_amount") == pytest.approx(
        [math.log(100)]
    )


def test_baseline_fitted_on_aggregates_matches_row_level_fit(spark):
    rng = random.Random(0)
    priors = {
        factor: prior for group in FACTOR_GROUPS for factor, prior in group.items()
    }
    rows = [
        (rng.uniform(0, 9), *rng.choices(["a", "b", "c", None], k=len(priors)))
        for _ in range(600)
    ]
    pandas_df = pd.DataFrame(rows, columns=["log_amount", *priors])
    examples_df = spark.createDataFrame(pa.table(pandas_df))
    residuals = pandas_df.log_amount - pandas_df.log_amount.mean()
    for factor, prior in priors.items():
        residuals_by_level = residuals.groupby(pandas_df[factor])
        residuals -= (
            residuals_by_level.transform("sum")
            / (residuals_by_level.transform("count") + prior)
        ).fillna(0)
    actual_residuals = values(
        AmountBaseline.fit(examples_df).predict(examples_df), "surprise"
    )
    assert sorted(actual_residuals) == pytest.approx(sorted(residuals))


def test_single_client_yields_one_segment(spark):
    assert values(
        segment_clients(
            make_single_client_deliveries(
                spark, [make_transaction(i) for i in range(10)]
            )
        ),
        "segment",
    ) == [0]


def test_night_transaction_in_another_city_has_highest_anomaly_score(spark):
    normal_transactions = [make_transaction(i, i * SECONDS_PER_DAY) for i in range(10)]
    anomalous_transaction = make_transaction(
        10, 10 * SECONDS_PER_DAY - 9 * 3600, terminal="t2"
    )
    scores_df = score_card_day_anomalies(
        make_single_client_deliveries(
            spark, [*normal_transactions, anomalous_transaction]
        )
    )
    assert scores_df.orderBy(
        scores_df.unusualness.desc()
    ).first().transaction_day == date_at(10)
