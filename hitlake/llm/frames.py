"""Join and aggregation helpers shared by the corpus operators.

The operators join materialized tables, whose sizes are known to Spark. A table is therefore broadcast only if it fits
within the session's ``spark.sql.autoBroadcastJoinThreshold``; larger tables use a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hitlake.storage.scratch import materialized


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size for the duration of a ``with`` block, and destroy it on exit.

    The value must not reference classes from this library, which may not be installed on the executors.
    """
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(...)`` for joining back to ``df`` when the keys may be skewed.

    Adaptive query execution splits skewed partitions only if both sides are shuffled for the join. Returning the keys
    as aggregates hides from the planner that this side is already partitioned by them.
    """
    grouping_columns = [col(key).alias(f"_{key}") for key in keys]
    aggregated = df.groupBy(*grouping_columns).agg(
        *(F.min(key).alias(key) for key in keys), *aggregates
    )
    return aggregated.drop(*(f"_{key}" for key in keys))


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``. Rows with a null id are always kept."""
    ids = materialized(excluded.select("doc_id").distinct())
    return docs.alias("docs").join(
        ids.alias("ids"), expr("docs.doc_id = ids.doc_id"), "left_anti"
    )


def key_columns(
    struct_column: str, keys: Sequence[str], result_columns: Sequence[str]
) -> list[Column]:
    """Extract ``keys`` from a struct as columns, prefixing names that collide with ``result_columns`` with ``key_``."""
    return [
        col(struct_column)[key].alias(f"key_{key}" if key in result_columns else key)
        for key in keys
    ]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
