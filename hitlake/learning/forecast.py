"""Forecast a week of hourly traffic from daily and weekly seasonality, for capacity planning."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    pmod,
    sqrt,
    try_divide,
    when,
)

from hitlake.functions.times import HOUR, hour_of, interval_seconds, timestamp
from hitlake.operators.selection import collect_time_range
from hitlake.storage.scratch import materialized

HOURS_PER_WEEK = 168


def forecast_hourly_traffic(
    log: DataFrame, start: datetime, weekly_decay: float = 0.7
) -> DataFrame:
    """Forecast the 168 hours from ``start``, which must be on the hour, using only earlier requests.

    ``actual_requests`` and ``previous_week`` are included for evaluation. When estimating the traffic level, each week
    is weighted ``weekly_decay`` times as much as the following week. The log is scanned once; all later steps work on
    hourly aggregates.
    """
    hour_offset = call_function(
        "div", col("hour") - timestamp(start), interval_seconds(HOUR)
    )
    hourly_counts = materialized(
        collect_time_range(log, end=start + timedelta(hours=HOURS_PER_WEEK))
        .groupBy(hour_of().alias("hour"))
        .count()
        .select(
            floor(hour_offset / HOURS_PER_WEEK).alias("week"),
            pmod(hour_offset, lit(HOURS_PER_WEEK)).alias("slot"),
            "count",
        )
    )
    actuals = hourly_counts.groupBy("slot").agg(
        expr("sum(IF(week = 0, count, 0)) AS actual_requests"),
        expr("sum(IF(week = -1, count, 0)) AS previous_week"),
    )
    return (
        log.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
        .toDF("slot")
        .join(actuals, "slot", "left")
        .join(
            _fit_weekly_profile(
                _fill_missing_hours(hourly_counts.filter("week < 0")), weekly_decay
            ),
            "slot",
            "left",
        )
        .fillna(0)
        .withColumn("hour", timestamp(start) + col("slot") * interval_seconds(HOUR))
        .select("hour", "actual_requests", "previous_week", "forecast_requests")
    )


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill missing hours in weeks that have traffic. Hours before the log begins are unknown and left out."""
    hour_offset = expr(f"week * {HOURS_PER_WEEK} + slot")
    all_hours = (
        hourly_counts.select("week")
        .distinct()
        .selectExpr("week", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS slot")
    )
    covered_hours = all_hours.filter(
        hour_offset >= hourly_counts.agg(F.min(hour_offset)).scalar()
    )
    return covered_hours.join(hourly_counts, ["week", "slot"], "left").fillna(0)


def _fit_weekly_profile(history: DataFrame, weekly_decay: float) -> DataFrame:
    """Estimate ``forecast_requests`` per slot (hour of the week) as the hour-of-day profile times the weekday level.

    Pooling across hours and days averages out noise. A slot's residual from that product, such as a weekly batch job,
    is retained to the extent that it recurs and exceeds the noise.
    """
    hour_window = Window.partitionBy(col("slot") % 24)
    weekday_window = Window.partitionBy(expr("slot div 24"))
    slot_window = Window.partitionBy("slot")
    weight = F.pow(lit(weekly_decay), F.max("week").over(weekday_window) - col("week"))

    count, slot_median, hourly_profile, expected = map(
        col, ("count", "usual", "shape", "expected")
    )
    baseline = greatest(slot_median, median(count).over(hour_window))
    level = try_divide(
        F.sum(weight * col("calm")).over(weekday_window),
        F.sum(weight * hourly_profile).over(weekday_window),
    )
    slot_stats = (
        history.withColumn("usual", percentile_approx(count, 0.5).over(slot_window))
        # Clip outliers such as attacks and floods relative to the hour's baseline, so they are not forecast to recur.
        .withColumn("calm", least(count, 1.5 * baseline + 5 * sqrt(baseline + 1)))
        .withColumn("shape", avg("calm").over(hour_window))
        .withColumn("expected", hourly_profile * coalesce(level, lit(0)))
        .groupBy("slot")
        .agg(
            F.max(expected).alias("expected"),
            F.max(slot_median).alias("usual"),
            when(F.count("*") > 1, median(F.abs(count - slot_median))).alias("scatter"),
        )
    )
    noise = sqrt(expected + 1) + col("scatter")
    residual_weight = greatest(
        lit(0), 1 - try_divide(F.pow(noise, 2), F.pow(slot_median - expected, 2))
    )
    return slot_stats.select(
        "slot",
        F.round(expected + residual_weight * (slot_median - expected), 3).alias(
            "forecast_requests"
        ),
    )
