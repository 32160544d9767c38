"""Query plan helpers that avoid recomputation and skew without changing results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, desc, explode, spark_partition_id, xxhash64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def prevent_inlining(column: Column) -> Column:
    """Wrap ``column`` so that downstream filters and projections cannot inline it.

    Catalyst pushes a filter below a projection by copying the projection's expressions into it, regardless of cost.
    A generator acts as an optimization barrier that blocks this pushdown.
    """
    return explode(array(column))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns, blocking predicate pushdown so that they are not evaluated twice."""
    return (
        df.withColumn("_passes", prevent_inlining(condition))
        .filter("_passes")
        .drop("_passes")
    )


def highest_first(groups: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Sort groups by ``measure`` in descending order.

    Ties are broken by a hash of the keys to avoid skew; otherwise all groups of size 1 would go to a single task.
    """
    return (
        groups.withColumn("_tie", xxhash64(*keys))
        .orderBy(desc(measure), "_tie")
        .drop("_tie")
    )


def sort_with_single_scan(df: DataFrame, order: Column) -> DataFrame:
    """Sort the filtered rows of a large table without scanning the table twice.

    A global sort reads its input twice, first to sample range boundaries. Shuffling beforehand means only the filtered
    rows are reread. Ties are broken by input partition ID, so that many identical rows still spread across tasks.
    """
    rebalanced_df = df.withColumn("_split", spark_partition_id()).hint("rebalance")
    return rebalanced_df.orderBy(order, "_split").drop("_split")
