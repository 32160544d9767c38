"""Cluster clients by behaviour to distinguish human visitors, crawlers, scripts and scanners without rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_distinct, expr, lit

from hitlake.functions.measures import error_count, request_count
from hitlake.storage.scratch import materialized

# Counts and sizes span orders of magnitude, so they are log-transformed.
_FEATURE_EXPRESSIONS = (
    "ln(request_count)",
    "uri_share",
    "error_share",
    "log1p(bytes_per_request)",
)


def compute_client_features(log: DataFrame) -> DataFrame:
    """Compute each client's request count, distinct URI ratio, error rate and average bytes per request."""
    return (
        log.filter("remote_addr IS NOT NULL")
        .groupBy("remote_addr")
        .agg(
            request_count(),
            error_count(),
            count_distinct("request_uri").alias("uris"),
            expr("sum(CAST(greatest(body_bytes_sent, 0) AS DOUBLE)) AS bytes"),
        )
        .selectExpr(
            "remote_addr",
            "request_count",
            "uris / request_count AS uri_share",
            "error_count / request_count AS error_share",
            "bytes / request_count AS bytes_per_request",
        )
    )


def cluster_client_behaviour(
    log: DataFrame,
    k: int = 5,
    max_unexplained: float = 0.5,
    attempts: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return ``compute_client_features`` with a ``cluster`` column from k-means on the standardized features.

    K-means can converge to a poor local optimum, so it is run with up to ``attempts`` seeds, stopping once the
    within-cluster share of the variance is at most ``max_unexplained``.
    """
    clients = materialized(compute_client_features(log))
    stats_exprs = (
        f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))"
        for x in _FEATURE_EXPRESSIONS
    )
    client_count, *feature_stats = clients.selectExpr("count(*)", *stats_exprs).first()
    standardized = [
        (expr(feature) - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            _FEATURE_EXPRESSIONS, feature_stats, strict=True
        )
        if has_variance
    ]
    if not standardized:
        return clients.withColumn("cluster", lit(0))
    features_df = clients.withColumn("features", array_to_vector(array(*standardized)))

    models = []
    for attempt in range(attempts):
        models.append(
            KMeans(k=k, predictionCol="cluster", seed=seed + attempt, tol=0.01).fit(
                features_df
            )
        )
        if models[-1].summary.trainingCost <= max_unexplained * client_count * len(
            standardized
        ):
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
