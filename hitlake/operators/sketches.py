"""Approximate aggregations using bounded-size sketches, for when exact results would shuffle the whole log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from hitlake.functions.measures import request_count
from hitlake.functions.times import day_of, week_of

SKETCH_LANES = 1000


def daily_sketches(log: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the daily request count and HyperLogLog sketches of clients and URIs.

    At the default precision, each sketch takes 8 KiB and has a standard error of 0.8%.
    """

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would ignore empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision)

    by_day = log.groupBy(day_of().alias("day"))
    return by_day.agg(
        request_count(),
        build_sketch("remote_addr").alias("clients"),
        build_sketch("request_uri").alias("uris"),
    )


def approx_distinct_traffic(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct clients and URIs per day, per week and overall, using only the ``daily_sketches`` output."""
    periods_expr = "stack(3, 'day', day, 'week', week, 'all', NULL) AS (period, start)"
    return (
        sketches_df.withColumn("week", week_of("day"))
        .selectExpr("*", periods_expr)
        .groupBy("period", "start")
        .agg(
            expr("coalesce(start, min(day)) AS period_start"),
            F.sum("request_count").alias("request_count"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("client_estimate"),
            hll_sketch_estimate(hll_union_agg("uris")).alias("uri_estimate"),
        )
        .drop("start")
    )


def approx_upstream_percentiles(log: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p95 and p99 response times per upstream and day, each within ``rank_error`` of its true rank."""
    quantiles = percentile_approx(
        "upstream_response_time", [0.5, 0.95, 0.99], math.ceil(1 / rank_error)
    )
    return (
        log.filter("upstream_addr IS NOT NULL AND upstream_response_time IS NOT NULL")
        .groupBy("upstream_addr", day_of().alias("day"))
        .agg(count("*").alias("timed_requests"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p95",
            "quantiles[2] AS p99",
        )
    )


def approx_heavy_hitters(
    log: DataFrame,
    dimensions: Sequence[str] = ("remote_addr", "request_uri", "http_user_agent"),
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a column, using one frequent-items sketch per column.

    Values with a share below ``min_share - error`` are never reported, and each estimate is accurate to within
    ``error`` times the row count. Only sketches are shuffled, never raw values.
    """
    # A sketch tracking m values is off by at most 3.5 / m of the rows; this leaves half of ``error`` as a margin.
    max_tracked = math.ceil(7 / error)
    max_candidates = min(max_tracked, math.ceil(1 / (min_share - error)))
    values_df = log.unpivot([], list(dimensions), "dimension", "value").filter(
        "value IS NOT NULL"
    )
    return (
        frequent_items(
            values_df, ["dimension"], col("value"), max_candidates, max_tracked
        )
        .selectExpr(
            "dimension",
            "inline(frequent) AS (value, request_estimate)",
            "total AS dimension_rows",
        )
        .filter(
            col("request_estimate") >= col("dimension_rows") * (min_share - error / 2)
        )
    )


def frequent_items(
    df: DataFrame, keys: Sequence[str], value: Column, k: int, max_tracked: int
) -> DataFrame:
    """Return each group's ``total`` row count and its ``k`` most ``frequent`` values with their estimated counts.

    Per-partition sketches are merged in two stages, so that no single task receives one from every input partition.
    """
    salt = (spark_partition_id() % SKETCH_LANES).alias("lane")
    return (
        df.select(*keys, value.alias("value"), salt)
        .groupBy(*keys, "lane")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(value, {max_tracked}) AS sketch"),
        )
        .groupBy(*keys, lit(0).alias("all"))
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr(*keys, "total", f"approx_top_k_estimate(sketch, {k}) AS frequent")
    )
