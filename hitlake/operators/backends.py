"""Health metrics for the upstream backends behind a proxy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, session_window

from hitlake.functions.measures import ranking_order, request_count, sums
from hitlake.functions.times import minute_of
from hitlake.operators.quantiles import quantile_of_counts


def upstream_latency(log: DataFrame, p: float = 0.95, k: int = 20) -> DataFrame:
    """Return the top ``k`` backends by mean response time, with their maximum and exact ``p`` quantile.

    The log is scanned once to count requests per backend and response time. All metrics are derived from those counts.
    """
    time_col = "upstream_response_time"
    quantile_col = f"p{p * 100:g}_response_time".replace(".", "_")
    counts = (
        log.filter("upstream_addr IS NOT NULL")
        .groupBy("upstream_addr", time_col)
        .agg(request_count())
    )
    mean = expr(
        f"sum({time_col} * request_count) / sum(request_count) FILTER (WHERE {time_col} IS NOT NULL)"
    )
    backends = counts.groupBy("upstream_addr").agg(
        *sums("request_count"),
        mean.alias("avg_response_time"),
        F.max(time_col).alias("max_response_time"),
    )
    quantiles = quantile_of_counts(
        counts, ["upstream_addr"], time_col, "request_count", p, quantile_col
    )
    slowest_first = ranking_order("avg_response_time", "upstream_addr")
    return (
        backends.join(quantiles, "upstream_addr", "left")
        .orderBy(*slowest_first)
        .limit(k)
    )


def upstream_outages(log: DataFrame, min_requests: int = 5) -> DataFrame:
    """Find runs of consecutive minutes in which a backend got at least ``min_requests`` per minute, over half 5xx."""
    failing_minutes = (
        log.dropna(subset=["upstream_addr", "upstream_status"])
        .groupBy("upstream_addr", minute_of().alias("minute"))
        .agg(
            request_count(),
            count_if(col("upstream_status") >= 500).alias("failed_count"),
        )
        .filter(
            (col("request_count") >= min_requests)
            & expr("2 * failed_count > request_count")
        )
    )
    return (
        failing_minutes.groupBy(
            "upstream_addr", session_window("minute", "1 minute").alias("outage")
        )
        .agg(*sums("request_count", "failed_count"))
        .selectExpr(
            "upstream_addr",
            "outage.start AS outage_start",
            "outage.end AS outage_end",
            "request_count",
            "failed_count",
        )
    )
