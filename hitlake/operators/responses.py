"""Reports on HTTP error responses and abnormal response sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, substring_index

from hitlake.functions.measures import (
    FIRST_ERROR_STATUS,
    error_count,
    percentage,
    ranking_order,
    request_count,
)
from hitlake.functions.times import minute_of
from hitlake.operators.joins import fits_broadcast, null_safe_join
from hitlake.operators.shaping import sort_with_single_scan
from hitlake.storage.scratch import materialized

LARGE_BYTES = 1_000_000

# Dimensions an error spike can be attributed to. ``path`` is the URI without its query string.
SPIKE_DIMENSIONS = (
    "host",
    "tp_index",
    "upstream_addr",
    "remote_addr",
    "http_user_agent",
    "path",
)


def failed_requests(log: DataFrame, min_status: int = FIRST_ERROR_STATUS) -> DataFrame:
    """Return all requests that ended in a client or server error, latest first."""
    columns = (
        "tp_timestamp",
        "remote_addr",
        "status",
        "request_method",
        "request_uri",
        "server_protocol",
    )
    failed_df = log.filter(col("status") >= min_status)
    return sort_with_single_scan(
        failed_df.select(*columns, "body_bytes_sent"), desc("tp_timestamp")
    )


def error_distribution(log: DataFrame) -> DataFrame:
    """Count responses per error status code."""
    errors_df = log.filter(col("status") >= FIRST_ERROR_STATUS)
    return (
        errors_df.groupBy("status")
        .agg(count("*").alias("error_count"))
        .orderBy(desc("error_count"))
    )


def large_responses(log: DataFrame, min_bytes: int = LARGE_BYTES) -> DataFrame:
    """Return all requests whose response body exceeded ``min_bytes``, largest first."""
    columns = (
        "tp_timestamp",
        "remote_addr",
        "request_method",
        "request_uri",
        "body_bytes_sent",
    )
    large_df = log.filter(col("body_bytes_sent") > min_bytes)
    return sort_with_single_scan(
        large_df.select(*columns, "http_referer", "http_user_agent"),
        desc("body_bytes_sent"),
    )


def top_large_responses(
    log: DataFrame, min_bytes: int = LARGE_BYTES, k: int = 20
) -> DataFrame:
    """Return the ``k`` largest responses above ``min_bytes``."""
    request_cols = ("tp_timestamp", "remote_addr", "request_method", "request_uri")
    large_df = log.filter(col("body_bytes_sent") > min_bytes).select(
        *request_cols, "body_bytes_sent"
    )
    return large_df.orderBy(*ranking_order("body_bytes_sent", *request_cols)).limit(k)


def abnormal_sizes(log: DataFrame, high: int = 10_000_000, low: int = 100) -> DataFrame:
    """Return responses above ``high`` bytes, and HTTP 200 responses below ``low``, which may be stubs or truncated."""
    size = col("body_bytes_sent")
    abnormal_df = log.filter((size > high) | ((col("status") == 200) & (size < low)))
    columns = (
        "request_uri",
        "remote_addr",
        "body_bytes_sent",
        "status",
        "tp_timestamp",
    )
    return sort_with_single_scan(abnormal_df.select(*columns), size.desc())


def error_spikes(
    log: DataFrame, min_requests: int = 100, min_rate: float = 20
) -> DataFrame:
    """Return minutes with over ``min_requests`` requests and an error rate above ``min_rate`` percent, latest first."""
    return (
        errors_per_minute(log)
        .filter(is_spike(min_requests, min_rate))
        .orderBy(desc("minute"))
    )


def explain_error_spikes(
    log: DataFrame, min_requests: int = 100, min_rate: float = 20
) -> DataFrame:
    """For each ``error_spikes`` minute and dimension, return the ``suspect`` value with over half the errors, if any.

    Each row has the suspect's request and error counts for that minute and two baseline error rates: that of the other
    requests in the same minute, and the suspect's own outside all spikes. Null is treated as a regular value.
    """

    def unpivot_dimensions(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(f"'{name}', {name}" for name in SPIKE_DIMENSIONS)
        stack_expr = (
            f"stack({len(SPIKE_DIMENSIONS)}, {stack_args}) AS (dimension, suspect)"
        )
        return df.selectExpr("minute", "status", stack_expr)

    keys = ["dimension", "suspect"]
    aggs = (request_count(), error_count())
    spikes_df = errors_per_minute(log).filter(is_spike(min_requests, min_rate))
    spikes_df = materialized(
        spikes_df.selectExpr("minute", "total_requests", "error_count AS total_errors")
    )
    requests_df = log.withColumns(
        {"minute": minute_of(), "path": substring_index("request_uri", "?", 1)}
    )
    counts_df = (
        unpivot_dimensions(requests_df.join(spikes_df, "minute", "left_semi"))
        .groupBy("minute", *keys)
        .agg(*aggs)
    )
    suspects_df = materialized(
        counts_df.join(spikes_df, "minute").filter("2 * error_count > total_errors")
    )

    non_spike_df = unpivot_dimensions(
        requests_df.join(spikes_df, "minute", "left_anti")
    )
    # Pre-filter only if the suspects can be broadcast. Otherwise aggregate all values, which still avoids join skew.
    if fits_broadcast(suspects_df):
        non_spike_df = null_safe_join(
            non_spike_df, broadcast(suspects_df.select(keys)), keys, "left_semi"
        )
    baseline_df = non_spike_df.groupBy(keys).agg(
        (error_count() / request_count()).alias("usual_error_share")
    )
    others_share_expr = "try_divide(total_errors - error_count, total_requests - request_count) AS others_error_share"
    return null_safe_join(suspects_df, baseline_df, keys, "left").selectExpr(
        "minute",
        *keys,
        "request_count",
        "error_count",
        others_share_expr,
        "usual_error_share",
    )


def errors_per_minute(log: DataFrame) -> DataFrame:
    """Compute the request count, error count and error rate per minute for a batch or streaming DataFrame."""
    counts_df = log.groupBy(minute_of().alias("minute")).agg(
        count("*").alias("total_requests"), error_count()
    )
    return counts_df.withColumn(
        "error_rate", percentage(col("error_count"), col("total_requests"), decimals=2)
    )


def is_spike(min_requests: int, min_rate: float) -> Column:
    """Return the spike predicate for ``errors_per_minute`` rows, using the exact rather than the rounded rate."""
    total_requests = col("total_requests")
    return (total_requests > min_requests) & (
        col("error_count") * 100 > total_requests * min_rate
    )
