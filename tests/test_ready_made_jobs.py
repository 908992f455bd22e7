"""Check every built-in job against an independent computation on the sample and edge-case datasets."""

from collections import defaultdict

import numpy as np
import pytest

from cardwarden.queries.catalog import JOBS
from cardwarden.queries.common import LANDED_DATES
from cardwarden.queries.plain_sql import has_plain_sql, get_job_sql, with_shared_views
from tests import brute_force
from tests.support import to_multiset, connect_duckdb

on_both_datasets = pytest.mark.parametrize("data", ["sample", "odd"])
on_sample_dataset = pytest.mark.parametrize("data", ["sample"])


def parametrize_jobs(*names: str):
    return pytest.mark.parametrize("job", names)


@pytest.fixture
def select(data_dirs, data):
    """Return a function that runs SQL in DuckDB with the shared views available."""
    connection = connect_duckdb(data_dirs[data])
    return lambda statement: connection.sql(with_shared_views(statement)).fetchall()


def compute_roc_auc(scores: dict, labels: list[tuple]) -> float:
    fraud_scores, legitimate_scores = (
        np.array([scores[key] for key, label in labels if label is is_fraud])
        for is_fraud in (True, False)
    )
    return (
        (fraud_scores[:, None] > legitimate_scores)
        + 0.5 * (fraud_scores[:, None] == legitimate_scores)
    ).mean()


@on_both_datasets
@parametrize_jobs(*filter(has_plain_sql, JOBS))
def test_job_matches_reference_sql(result, data_dirs, job, data):
    expected = connect_duckdb(data_dirs[data]).sql(get_job_sql(job))
    assert result.column_names == expected.columns
    assert result.num_rows > 0
    assert to_multiset(result) == to_multiset(expected.fetchall())


@on_both_datasets
@parametrize_jobs("stage_daily_feeds")
def test_staging_counts_match_row_by_row_load(result, data_dirs, data):
    assert to_multiset(result) == to_multiset(
        brute_force.stage(data_dirs[data], LANDED_DATES[0])[1]
    )


@on_both_datasets
@pytest.mark.parametrize(
    "job, feed",
    [
        ("read_terminal_workbooks", "terminals"),
        ("read_blacklist_workbooks", "passport_blacklist"),
    ],
)
def test_workbook_rows_match_reference_xml_reader(result, data_dirs, data, feed):
    files = (
        file for file in brute_force.read_feed_files(data_dirs[data]) if file[2] == feed
    )
    assert to_multiset(result) == to_multiset(
        [
            (key, day, n, *row)
            for key, _, _, day, rows in files
            for n, row in rows.items()
        ]
    )


@on_both_datasets
@parametrize_jobs("approx_active_cards")
def test_active_card_estimates_are_within_tolerance(result, select):
    exact = select(
        """SELECT terminal_city, transaction_day, count(*), count(DISTINCT card_num)
                      FROM operations JOIN current_terminals USING (terminal_id)
                      GROUP BY terminal_city, ROLLUP (transaction_day)"""
    )
    estimates = {row[:3]: row[3] for row in to_multiset(result)}
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


@on_both_datasets
@parametrize_jobs("approx_amount_quantiles")
def test_quantiles_are_observed_amounts_within_rank_tolerance(result, select):
    groups = dict(
        select(
            "SELECT (oper_type, is_success), list(amount) FROM operations GROUP BY ALL"
        )
    )
    assert result.num_rows == len(groups)
    for oper_type, is_success, count, *estimates in to_multiset(result):
        amounts = groups[oper_type, is_success]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * count
            )


@on_both_datasets
@parametrize_jobs("approx_blacklist_screen")
def test_blacklist_screen_has_no_false_negatives_and_few_false_positives(
    result, select
):
    blacklisted = set(
        select(
            "SELECT client_id, passport_num FROM current_clients SEMI JOIN listed USING (passport_num)"
        )
    )
    assert blacklisted and blacklisted <= set(to_multiset(result))
    assert result.num_rows <= len(blacklisted) + 5


@on_both_datasets
@parametrize_jobs("learn_fraud_score")
def test_every_holdout_transaction_has_fraud_score(result, select):
    holdout = select(
        "SELECT transaction_id, transaction_date FROM operations WHERE transaction_day >= '2021-02-24'"
    )
    assert to_multiset(result.drop_columns("fraud_score")) == to_multiset(holdout)
    assert all(0 <= score <= 1 for score in result["fraud_score"].to_pylist())


@on_sample_dataset
@parametrize_jobs("learn_fraud_score")
def test_fraud_score_meets_auc_threshold_on_holdout(result, select):
    labels = select(
        """SELECT transaction_id, is_fraud FROM verdicts JOIN operations USING (transaction_id)
                         WHERE transaction_day >= '2021-02-24'"""
    )
    assert (
        compute_roc_auc({row[0]: row[2] for row in to_multiset(result)}, labels) >= 0.85
    )


@on_both_datasets
@parametrize_jobs("learn_amount_baselines")
def test_every_positive_holdout_amount_has_prediction(result, select):
    holdout = select("""SELECT transaction_id, ln(amount) FROM operations
                      WHERE amount > 0 AND transaction_day >= '2021-02-24'""")
    assert to_multiset(result.select(["transaction_id", "log_amount"])) == to_multiset(
        holdout
    )
    _, actual, predicted, residuals = (column.to_numpy() for column in result.columns)
    assert np.isfinite(predicted).all() and np.allclose(actual - predicted, residuals)


@on_sample_dataset
@parametrize_jobs("learn_amount_baselines")
def test_baselines_outperform_global_mean_on_holdout(result, select):
    [(mean,)] = select(
        "SELECT avg(ln(amount)) FROM operations WHERE amount > 0 AND transaction_day < '2021-02-24'"
    )
    assert np.linalg.norm(result["surprise"]) <= 0.8 * np.linalg.norm(
        result["log_amount"].to_numpy() - mean
    )


@on_both_datasets
@parametrize_jobs("learn_client_segments")
def test_segment_features_match_reference_sql_for_active_clients(result, select):
    features = select(
        """SELECT client_id, count(*), avg(ln(1 + abs(amount))), avg((oper_type = 'WITHDRAW')::INT),
                                avg((hour(transaction_date) < 6)::INT)
                         FROM held_operations GROUP BY ALL HAVING count(*) >= 10"""
    )
    assert to_multiset(result.drop_columns("segment")) == to_multiset(features)
    assert set(result["segment"].to_pylist()) == {0, 1, 2, 3}


@on_sample_dataset
@parametrize_jobs("learn_client_segments")
def test_segments_have_low_within_cluster_variance(result):
    points = np.column_stack(
        [result[name] for name in ("mean_log_amount", "cash_share", "night_share")]
    )
    points, segments = (points - points.mean(0)) / points.std(0), result[
        "segment"
    ].to_numpy()
    centroids = np.array([points[segments == segment].mean(0) for segment in range(4)])
    assert ((points - centroids[segments]) ** 2).sum() <= 0.2 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.99


@on_both_datasets
@parametrize_jobs("learn_unusual_behaviour")
def test_cards_are_ranked_by_anomaly_score_per_day(result, select):
    card_days = select(
        """SELECT card_num, transaction_day, client_id, count(*)
                          FROM operations LEFT JOIN holders USING (card_num) GROUP BY ALL"""
    )
    assert to_multiset(result.select(range(4))) == to_multiset(card_days)
    scores = defaultdict(list)
    for row in result.to_pylist():
        scores[row["transaction_day"]].append(row["unusualness"])
    for row in result.to_pylist():
        assert row["day_rank"] == 1 + sum(
            score > row["unusualness"] for score in scores[row["transaction_day"]]
        )


@on_sample_dataset
@parametrize_jobs("learn_unusual_behaviour")
def test_unsupervised_anomaly_score_meets_auc_threshold(result, select):
    labels = select(
        """SELECT (card_num, transaction_day), bool_or(is_fraud)
                         FROM verdicts JOIN operations USING (transaction_id) GROUP BY ALL"""
    )
    scores = {
        (row["card_num"], row["transaction_day"]): row["unusualness"]
        for row in result.to_pylist()
    }
    assert compute_roc_auc(scores, labels) >= 0.7
