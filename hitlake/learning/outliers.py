"""Unsupervised outlier detection on client behaviour, without labels or signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, log1p, row_number

from hitlake.functions.times import day_of
from hitlake.storage.scratch import materialized

# Characters that rarely appear in legitimate URIs.
_SUSPICIOUS_CHARS = r"""[%'"<>(){};$|*`\\]"""

# Features per client and day. Percentages are smoothed by adding 2 to the denominator, so that a single
# failed request does not produce a 100% failure rate.
FEATURES = {
    "requests": "count(*)",
    "different_uris": "count(DISTINCT request_uri)",
    "megabytes": "sum(greatest(body_bytes_sent, 0) / 1e6)",
    "longest_uri": "coalesce(max(octet_length(request_uri)), 0)",
    "percent_denied": "100 * count_if(status IN (401, 403)) / (count(*) + 2)",
    "percent_not_found": "100 * count_if(status = 404) / (count(*) + 2)",
    "percent_other_errors": "100 * count_if(status >= 400 AND status NOT IN (401, 403, 404)) / (count(*) + 2)",
    "percent_not_get": "100 * count_if(request_method != 'GET') / (count(*) + 2)",
    "percent_without_referer": "100 * count_if(http_referer IS NULL) / (count(*) + 2)",
    "percent_odd_uris": "100 * count_if(has_odd_uri) / (count(*) + 2)",
}


def compute_daily_client_features(log: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each client and day."""
    uri = col("request_uri")
    requests = log.filter("remote_addr IS NOT NULL").withColumn(
        "has_odd_uri", uri.contains("..") | uri.rlike(_SUSPICIOUS_CHARS)
    )
    grouped = requests.groupBy(day_of().alias("day"), "remote_addr")
    return grouped.agg(
        *(
            expr(f"CAST({agg_expr} AS DOUBLE) AS {feature}")
            for feature, agg_expr in FEATURES.items()
        )
    )


def fit_baseline(daily_features: DataFrame) -> DataFrame:
    """Compute ``surprise``, the negative log tail probability -ln P(bucket >= level), for each feature and bucket.

    Buckets are 0.25 wide on a log scale, so the model has at most a few thousand rows.
    """
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(feature_window.orderBy(desc("level")))
    histogram = _bucketize_features(daily_features).groupBy("trait", "level").count()
    return histogram.select(
        "trait",
        "level",
        F.log(F.sum("count").over(feature_window) / tail_count).alias("surprise"),
    )


def score_unusual_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` outlier clients per day, each with its top three contributing features.

    The score sums each feature's negative log tail probability over all client-days (Li et al., "ECOD: Unsupervised
    Outlier Detection Using Empirical Cumulative Distribution Functions", 2022). Tail probabilities need no feature
    scaling and, unlike a mean, are robust to a single extreme client.
    """
    daily_features = materialized(compute_daily_client_features(log))
    reasons = "slice(filter(sort_array(collect_list(struct(surprise, trait)), false), t -> t.surprise > 0).trait, 1, 3)"
    # Decimal addition is order-independent, so identical clients get exactly the same score.
    score = "CAST(sum(CAST(surprise AS DECIMAL(8, 4))) AS DOUBLE)"
    scored = (
        _bucketize_features(daily_features)
        .join(broadcast(fit_baseline(daily_features)), ["trait", "level"])
        .groupBy("day", "remote_addr", "request_count")
        .agg(expr(f"{score} AS score"), expr(f"{reasons} AS reasons"))
    )
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("score"), "remote_addr")
    )
    ranked = scored.select(
        "day", rank.alias("rank"), "remote_addr", "score", "reasons", "request_count"
    )
    return ranked.filter(col("rank") <= k).orderBy("day", "rank")


def _bucketize_features(daily_features: DataFrame) -> DataFrame:
    id_columns = [
        "day",
        "remote_addr",
        col("requests").cast("bigint").alias("request_count"),
    ]
    unpivoted = daily_features.unpivot(id_columns, list(FEATURES), "trait", "value")
    return unpivoted.withColumn("level", floor(log1p("value") * 4))
