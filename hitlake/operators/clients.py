"""Client behavior over time. Requests are pre-aggregated before windowing so a hot client cannot overload a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lit, pmod, struct

from hitlake.functions.measures import (
    error_count,
    request_count,
    sums,
    total_bytes_sent,
)
from hitlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    period_number,
    interval_seconds,
)
from hitlake.operators.shaping import filter_without_pushdown

# Sliding counts are computed in time buckets of this many hours, each including a copy of the preceding hour.
_TIME_BUCKET_HOURS = 6


def client_sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize requests by IP address and user agent, splitting on gaps longer than ``gap_seconds``.

    Such a gap cannot occur within a period of ``gap_seconds``, so each period is pre-aggregated to one row before
    periods are merged into sessions.
    """
    visitor_keys = ["remote_addr", "http_user_agent"]
    request = struct("tp_timestamp", "tp_id", "request_uri")
    periods = (
        log.filter("remote_addr IS NOT NULL")
        .groupBy(
            *visitor_keys, period_number("tp_timestamp", gap_seconds).alias("period")
        )
        .agg(
            F.min(request).alias("entry"),
            F.max(request).alias("exit"),
            request_count(),
            error_count(),
            total_bytes_sent(),
        )
    )
    visitor_window = Window.partitionBy(*visitor_keys).orderBy("period")
    gap = col("entry.tp_timestamp") - lag("exit.tp_timestamp").over(visitor_window)
    metric_columns = ("request_count", "error_count", "total_bytes_sent")
    return (
        periods.withColumn("is_new", gap > interval_seconds(gap_seconds))
        .withColumn("visit", count_if("is_new").over(visitor_window))
        .groupBy(*visitor_keys, "visit")
        .agg(
            F.min("entry").alias("entry"),
            F.max("exit").alias("exit"),
            *sums(*metric_columns),
        )
        .selectExpr(
            *visitor_keys,
            "entry.tp_timestamp AS session_start",
            "exit.tp_timestamp AS session_end",
            "entry.request_uri AS entry_uri",
            "exit.request_uri AS exit_uri",
            *metric_columns,
        )
    )


def peak_request_rates(log: DataFrame, hourly_limit: int = 1000) -> DataFrame:
    """Return each client's peak request count over sliding minute and hour windows, as a basis for rate limits.

    Requests are pre-aggregated per second, so even the busiest client has at most three rows per second in a time
    bucket. Each sliding count is the difference of two running totals, regardless of the window length.
    """
    timestamp_counts = (
        log.filter("remote_addr IS NOT NULL")
        .groupBy("remote_addr", "tp_timestamp")
        .agg(request_count())
    )
    timestamp_counts = timestamp_counts.withColumns(
        {
            "second": period_number("tp_timestamp", 1),
            "fraction": pmod(epoch_micros("tp_timestamp"), lit(MICROS_PER_SECOND)),
        }
    )
    # Each second has two ticks: an even one for its exact start and an odd one for the remainder.
    whole_seconds = filter_without_pushdown(
        timestamp_counts, col("fraction") == 0
    ).selectExpr(
        "remote_addr",
        "2 * second AS tick",
        "request_count",
        "0L AS minute_gain",
        "0L AS hour_gain",
        "tp_timestamp",
    )
    ticks = (
        whole_seconds.unionByName(
            _subsecond_load_deltas(
                filter_without_pushdown(timestamp_counts, col("fraction") > 0)
            )
        )
        .withColumn("hour", expr(f"tick div {2 * HOUR}"))
        .selectExpr(
            "*",
            f"explode(sequence(hour div {_TIME_BUCKET_HOURS}, (hour + 1) div {_TIME_BUCKET_HOURS})) AS stretch",
        )
    )
    bucket_window = Window.partitionBy("remote_addr", "stretch").orderBy("tick")

    def running_total(seconds_ago: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, -2 * seconds_ago)
        return coalesce(F.sum("request_count").over(frame), lit(0))

    sliding_counts = ticks.withColumns(
        {
            "minute_load": running_total(0)
            - running_total(MINUTE)
            + col("minute_gain"),
            "hour_load": running_total(0) - running_total(HOUR) + col("hour_gain"),
        }
    )
    return (
        sliding_counts.filter(f"stretch = hour div {_TIME_BUCKET_HOURS}")
        .groupBy("remote_addr")
        .agg(
            *sums("request_count"),
            F.max("minute_load").alias("peak_minute"),
            F.max("hour_load").alias("peak_hour"),
            expr(
                "min(struct(-coalesce(hour_load, 0), tp_timestamp)).tp_timestamp AS peak_hour_end"
            ),
        )
        .withColumn("over_limit", col("peak_hour") > hourly_limit)
    )


def _subsecond_load_deltas(timestamp_counts: DataFrame) -> DataFrame:
    """Return two tick rows for each second in which a client has requests with fractional timestamps.

    The first holds the maximum delta between the sliding counts at those requests and at the start of the second:
    requests that have arrived since then, minus those that have left the window. The second holds the request count.
    """
    deltas = timestamp_counts.selectExpr(
        "*",
        f"""stack(3, 0, request_count, request_count, {MINUTE}, -request_count, 0L, {HOUR}, 0L, -request_count)
            AS (delay, minute_change, hour_change)""",
    ).withColumn("second", col("second") + col("delay"))
    running_window = Window.partitionBy("remote_addr", "second").orderBy("fraction")
    cumulative_deltas = deltas.withColumns(
        {
            f"{unit}_gain": F.sum(f"{unit}_change").over(running_window)
            for unit in ("minute", "hour")
        }
    )
    peaks = (
        cumulative_deltas.filter("delay = 0")
        .groupBy("remote_addr", "second")
        .agg(
            F.sum("request_count").alias("requests"),
            F.max("minute_gain").alias("gain"),
            expr("min(struct(-hour_gain AS loss, tp_timestamp)) AS peak"),
        )
    )
    return peaks.selectExpr(
        "remote_addr",
        """stack(2, 2 * second, 0L, gain, -peak.loss, 2 * second + 1, requests, NULL, NULL)
           AS (tick, request_count, minute_gain, hour_gain)""",
        "peak.tp_timestamp",
    )
