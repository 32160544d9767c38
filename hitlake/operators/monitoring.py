"""Detect outages, traffic spikes and log collection gaps for servers and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, sort_array, window

from hitlake.functions.measures import request_count, time_bounds
from hitlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    hour_of,
    interval_seconds,
    whole_units_between,
)

_BASELINE_DAYS = 7


def source_silences(log: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Return gaps longer than ``min_seconds`` in each server's log.

    Such a gap always crosses a boundary between tumbling windows of that length, so only the first and last
    timestamps of each window are compared.
    """
    server_keys = ["tp_partition", "tp_index"]
    window_start = window("tp_timestamp", f"{min_seconds:d} seconds")["start"]
    return (
        log.groupBy(*server_keys, window_start)
        .agg(*time_bounds("resumed_at", "period_last"))
        .withColumn(
            "last_seen",
            lag("period_last").over(
                Window.partitionBy(*server_keys).orderBy("resumed_at")
            ),
        )
        .filter(col("resumed_at") - col("last_seen") > interval_seconds(min_seconds))
        .select(*server_keys, "last_seen", "resumed_at")
        .withColumn(
            "silent_seconds",
            whole_units_between("last_seen", "resumed_at", MICROS_PER_SECOND),
        )
    )


def traffic_anomalies(
    log: DataFrame, spreads: float = 5, margin: int = 20
) -> DataFrame:
    """Return hours in which a host's request count deviates from the median for that hour over the prior seven days.

    The deviation must exceed ``spreads`` median absolute deviations plus ``margin``. Each hourly count is exploded to
    the same hour on the next seven days, so hours with no traffic are evaluated without cross-joining hosts and hours.
    """
    hourly_df = log.groupBy("host", hour_of().alias("hour")).agg(request_count())
    start_hour = hourly_df.agg(
        F.min("hour") + interval_seconds(_BASELINE_DAYS * 24 * HOUR)
    ).scalar()
    end_hour = hourly_df.agg(F.max("hour")).scalar()

    def lagged_count_sql(days_ago: int) -> str:
        return f"sum(IF(days_ago = {days_ago}, request_count, 0))"

    history_sql = ", ".join(map(lagged_count_sql, range(1, _BASELINE_DAYS + 1)))
    median_index = _BASELINE_DAYS // 2
    return (
        hourly_df.filter("host IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {_BASELINE_DAYS})) AS days_ago")
        .withColumn("hour", expr("hour + days_ago * INTERVAL '24' HOUR"))
        .groupBy("host", "hour")
        .agg(
            expr(f"{lagged_count_sql(0)} AS request_count"),
            expr(f"array({history_sql}) AS history"),
        )
        .filter(col("hour").between(start_hour, end_hour))
        .withColumn("baseline", sort_array("history")[median_index])
        .withColumn(
            "spread",
            sort_array(expr("transform(history, count -> abs(count - baseline))"))[
                median_index
            ],
        )
        .filter(
            expr("abs(request_count - baseline)") > col("spread") * spreads + margin
        )
        .selectExpr(
            "* EXCEPT (history)",
            "IF(request_count > baseline, 'surge', 'drop') AS direction",
        )
    )
