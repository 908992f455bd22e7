"""Behavioural segmentation of clients for peer group comparison."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.concurrency import map_concurrently
from cardwarden.functions.sql import aliased_columns
from cardwarden.records import Records
from cardwarden.rules.cities import with_client
from cardwarden.scratch import materialize

MEASURES = {
    "mean_log_amount": "avg(ln(1 + abs(double(amount))))",
    "cash_share": "avg(double(oper_type = 'WITHDRAW'))",
    "night_share": "avg(double(hour(transaction_date) < 6))",
}

# About one initialisation in ten converges to a poor local optimum, so run several concurrently.
KMEANS_RESTARTS = 4

# A smaller standard deviation is floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def segment_clients(
    records: Records, num_segments: int = 4, min_operations: int = 10
) -> DataFrame:
    """Return the `MEASURES` of each sufficiently active client, with a `segment` from k-means on their z-scores."""
    transactions_df = records.operations.select(
        "card_num", "transaction_date", "amount", "oper_type"
    )
    clients_df = materialize(
        with_client(transactions_df, records)
        .groupBy("client_id")
        .agg(*aliased_columns(operation_count="count(*)", **MEASURES))
        .filter(f"operation_count >= {min_operations}")
    )
    stats = clients_df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in MEASURES)
    ).first()
    z_scores = [
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev) in zip(MEASURES, stats)
        if (stddev or 0) > _ZERO_VARIANCE_TOLERANCE
    ]
    if not z_scores:
        return clients_df.selectExpr("*", "0 AS segment")

    features_df = clients_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(z_scores)})"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(
            features_df
        )

    models = map_concurrently(
        features_df.sparkSession, range(KMEANS_RESTARTS), fit_kmeans
    )
    return (
        min(models.values(), key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
