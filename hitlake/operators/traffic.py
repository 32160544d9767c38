"""Traffic reports by client, URI, time period and user agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, desc

from hitlake.functions.measures import (
    percentage,
    ranking_order,
    request_count,
    total_bytes_sent,
)
from hitlake.functions.signatures import browser_family, is_crawler
from hitlake.functions.times import day_of, hour_of
from hitlake.operators.joins import null_safe_join
from hitlake.operators.shaping import highest_first, filter_without_pushdown


def request_summary(log: DataFrame) -> DataFrame:
    """Count requests per client, method, URI and status, most frequent first."""
    keys = ("remote_addr", "request_method", "request_uri", "status")
    return highest_first(
        log.groupBy(*keys).agg(request_count()), "request_count", *keys
    )


def daily_requests(log: DataFrame) -> DataFrame:
    """Count requests per UTC date, oldest first."""
    daily_df = log.groupBy(day_of().alias("day")).agg(request_count())
    return daily_df.selectExpr(
        "CAST(day AS STRING) AS request_date", "request_count"
    ).orderBy("request_date")


def busiest_days(log: DataFrame) -> DataFrame:
    """Rank all dates by request count, including total bytes sent."""
    return _rank_periods_by_requests(log, day_of().alias("day")).withColumn(
        "day", col("day").cast("string")
    )


def busiest_hours(log: DataFrame) -> DataFrame:
    """Rank all calendar hours by request count, including total bytes sent."""
    return _rank_periods_by_requests(log, hour_of().alias("hour"))


def _rank_periods_by_requests(log: DataFrame, period: Column) -> DataFrame:
    return (
        log.groupBy(period)
        .agg(request_count(), total_bytes_sent())
        .orderBy(desc("request_count"))
    )


def top_ips_by_bytes(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` clients that received the most bytes."""
    clients_df = log.groupBy("remote_addr").agg(total_bytes_sent())
    return clients_df.orderBy(*ranking_order("total_bytes_sent", "remote_addr")).limit(
        k
    )


def top_ips_by_requests(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` clients by request count, with their distinct URI count and bytes received.

    The top clients are selected first, so that only their URIs are shuffled.
    """
    order = ranking_order("request_count", "remote_addr")
    top_clients_df = (
        log.groupBy("remote_addr")
        .agg(request_count(), total_bytes_sent())
        .orderBy(*order)
        .limit(k)
    )
    return (
        null_safe_join(
            log.select("remote_addr", "request_uri"),
            broadcast(top_clients_df),
            ["remote_addr"],
        )
        .groupBy(*top_clients_df.columns)
        .agg(count_distinct("request_uri").alias("unique_urls"))
        .select("remote_addr", "request_count", "unique_urls", "total_bytes_sent")
        .orderBy(*order)
        .limit(k)
    )


def top_urls(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most requested URIs, including query strings, with their mean response size."""
    uris_df = log.groupBy("request_uri").agg(
        count("*").alias("hits"), avg("body_bytes_sent").alias("avg_bytes_sent")
    )
    return uris_df.orderBy(*ranking_order("hits", "request_uri")).limit(k)


def status_distribution(log: DataFrame) -> DataFrame:
    """Return the count and percentage of each response status."""
    return _distribution(log, ["status"], "count")


def method_distribution(log: DataFrame) -> DataFrame:
    """Return the count and percentage of each request method."""
    return _distribution(log, ["request_method"], "request_count")


def ssl_usage(log: DataFrame) -> DataFrame:
    """Return the count and percentage of each protocol and cipher pair among encrypted requests."""
    return _distribution(
        log.filter("ssl_protocol IS NOT NULL"),
        ["ssl_protocol", "ssl_cipher"],
        "connection_count",
    )


def _distribution(log: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Return the count and percentage of each group.

    The total is a scalar subquery: the keys are client-controlled, so a global window would be unbounded in size.
    """
    counts_df = log.groupBy(*keys).agg(count("*").alias(count_col))
    total = counts_df.agg(F.sum(count_col)).scalar()
    return highest_first(counts_df, count_col, *keys).withColumn(
        "percentage", percentage(col(count_col), total, decimals=3)
    )


def browser_distribution(log: DataFrame) -> DataFrame:
    """Count requests per browser family. The first matching family is used, so Chromium-based Edge counts as Chrome."""
    agents_df = log.groupBy("http_user_agent").agg(request_count())
    families_df = agents_df.groupBy(browser_family().alias("browser")).agg(
        F.sum("request_count").alias("request_count")
    )
    return families_df.orderBy(desc("request_count"))


def bot_traffic(log: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` crawlers by request count, with the bytes they received.

    The crawler filter runs after aggregation, so each distinct user agent is evaluated only once.
    """
    agents_df = log.groupBy("http_user_agent").agg(request_count(), total_bytes_sent())
    return (
        filter_without_pushdown(agents_df, is_crawler())
        .orderBy(*ranking_order("request_count", "http_user_agent"))
        .limit(k)
    )
