"""Shared aggregate expressions that keep metric definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    negative,
    sort_array,
    struct,
    when,
)

FIRST_ERROR_STATUS = 400


def request_count() -> Column:
    return count("*").alias("request_count")


def client_count() -> Column:
    return count_distinct("remote_addr").alias("client_count")


def error_count() -> Column:
    return count_if(col("status") >= FIRST_ERROR_STATUS).alias("error_count")


def total_bytes_sent() -> Column:
    return F.sum("body_bytes_sent").alias("total_bytes_sent")


def time_bounds(min_alias: str, max_alias: str) -> list[Column]:
    """Return the earliest and latest request timestamps under the given aliases."""
    return [
        F.min("tp_timestamp").alias(min_alias),
        F.max("tp_timestamp").alias(max_alias),
    ]


def sums(*columns: str) -> list[Column]:
    """Sum partial aggregates, keeping their column names."""
    return [F.sum(column).alias(column) for column in columns]


def percentage(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Compute a percentage rounded half up, using integer arithmetic to avoid floating-point errors on ties."""
    scale = 10**decimals
    doubled_numerator = numerator.cast("decimal(20,0)") * (200 * scale)
    return (
        call_function("div", doubled_numerator + denominator, denominator * 2) / scale
    )


def sorted_list(value: Column, where: Column | None = None) -> Column:
    """Collect a group's values in ascending order, with one trailing null if any is null. Expects distinct values."""
    where = lit(True) if where is None else where
    non_null_values = sort_array(collect_list(when(where, value)))
    has_null = bool_or(where & value.isNull()).cast("int")
    return concat(non_null_values, array_repeat(lit(None), has_null))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count, breaking ties by smallest value. Expects one row per value."""
    return F.min(struct(negative(count_col), col(value_col).alias("value")))["value"]


def ranking_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Return a top-N sort order: ``metric`` descending, then ``tie_breakers`` to make the cutoff deterministic."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tie_breakers)]
