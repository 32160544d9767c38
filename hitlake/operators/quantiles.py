"""Exact quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, isnotnull, log1p, signum

from hitlake.operators.joins import null_safe_join
from hitlake.operators.shaping import filter_without_pushdown


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: float, output_col: str
) -> DataFrame:
    """Return the linearly interpolated value at position ``quantile * (n - 1)`` of each group's n non-null values.

    Spark's ``percentile`` collects all distinct values of a group in one task. This instead counts each value, sums
    the counts into narrow buckets, and sorts only the one or two buckets that contain the target position.
    """
    counts_df = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_count"))
    )
    return quantile_of_counts(
        counts_df, keys, value_col, "_count", quantile, output_col
    )


def quantile_of_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantile: float,
    output_col: str,
) -> DataFrame:
    """Compute ``exact_quantile`` from value frequencies in ``count_col``. A value may appear in multiple rows."""
    counts_df = counts_df.select(
        *keys, col(value_col).alias("_value"), col(count_col).alias("_count")
    )
    counts_df = filter_without_pushdown(counts_df, isnotnull("_value")).withColumn(
        "_band", _value_bucket(col("_value"))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets_df = (
        counts_df.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(cumulative_window) - col("_size"),
                "_position": (F.sum("_size").over(group_window) - 1) * quantile,
            }
        )
        .filter("_before <= ceil(_position) AND _before + _size > floor(_position)")
    )
    running_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_band").orderBy("_value")
    )
    bounds_df = (
        null_safe_join(counts_df, target_buckets_df, [*keys, "_band"])
        .withColumn("_through", col("_before") + running_count)
        .groupBy(*keys)
        .agg(
            expr("min(_value) FILTER (WHERE _through > floor(_position)) AS _low"),
            expr("min(_value) FILTER (WHERE _through > ceil(_position)) AS _high"),
            expr("max(_position - floor(_position)) AS _fraction"),
        )
    )
    return bounds_df.select(
        *keys, expr("_low + _fraction * (_high - _low)").alias(output_col)
    )


def _value_bucket(value: Column) -> Column:
    """Map ``value`` to a log-scale bucket that never decreases as the value increases.

    Buckets are about 0.025% wide, so all durations up to an hour fit in 62,000 buckets.
    """
    return floor(signum(value) * log1p(F.abs(value) * 1000) * 4096)
