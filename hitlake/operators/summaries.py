"""Pre-aggregated summary tables that let dashboards avoid scanning the log."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from hitlake.functions.measures import (
    client_count,
    error_count,
    most_frequent,
    request_count,
    sums,
    total_bytes_sent,
)
from hitlake.functions.signatures import is_crawler, uses_weak_protocol
from hitlake.functions.times import day_of, hour_of, week_of
from hitlake.operators.joins import null_safe_join
from hitlake.operators.quantiles import quantile_of_counts
from hitlake.storage.scratch import temporary_folder
from hitlake.storage.table import StoredTable


def daily_site_report(log: DataFrame) -> DataFrame:
    """Report traffic, errors, crawlers, weak encryption, latency and top URI per day and host, with daily totals."""
    keys = ["day", "is_total", "host"]
    clients_df = _subtotals(
        log,
        "remote_addr",
        total_bytes_sent(),
        error_count(),
        count_if(is_crawler()).alias("bot_requests"),
        count_if(uses_weak_protocol()).alias("weak_ssl_requests"),
    )
    metrics_df = clients_df.groupBy(*keys).agg(
        *sums("request_count"),
        client_count(),
        *sums("total_bytes_sent", "error_count", "bot_requests", "weak_ssl_requests"),
    )
    histogram_df = _subtotals(log.filter("request_time IS NOT NULL"), "request_time")
    histogram_df = histogram_df.groupBy(*keys, "request_time").agg(
        *sums("request_count")
    )
    latency_df = quantile_of_counts(
        histogram_df, keys, "request_time", "request_count", 0.95, "p95_request_time"
    )
    top_uris_df = (
        _subtotals(log.filter("request_uri IS NOT NULL"), "request_uri")
        .groupBy(*keys, "request_uri")
        .agg(*sums("request_count"))
        .groupBy(*keys)
        .agg(most_frequent("request_uri", "request_count").alias("top_uri"))
    )
    return null_safe_join(
        null_safe_join(metrics_df, latency_df, keys, "left"), top_uris_df, keys, "left"
    )


def _subtotals(log: DataFrame, dimension: str, *measures: Column) -> DataFrame:
    """Aggregate the request count and ``measures`` by day, host and ``dimension``.

    Each row is emitted twice: once for its host, and once with a null host for the daily total.
    """
    aggregated_df = log.groupBy(day_of().alias("day"), "host", dimension).agg(
        request_count(), *measures
    )
    exploded_df = aggregated_df.selectExpr(
        "*", "explode(array(false, true)) AS is_total"
    )
    return exploded_df.withColumn("host", expr("IF(is_total, NULL, host)"))


def overwrite_by_day(summary_df: DataFrame, root: str) -> DataFrame:
    """Overwrite the matching ``day`` partitions of the table at ``root`` and return the full table."""
    table = StoredTable(summary_df.sparkSession, root, summary_df.schema, ["day"])
    table.overwrite_partitions(summary_df)
    return table.read()


class HourlyRollup:
    """Requests, errors, bytes and latency per hour and host, updated incrementally with each delivery (batch).

    The table stores additive sums and counts, so a merge reads only the new batch and the week partitions it affects,
    even for late-arriving requests.
    """

    INPUTS = ("tp_timestamp", "host", "status", "body_bytes_sent", "request_time")
    _SUMS = (
        "request_count",
        "error_count",
        "total_bytes_sent",
        "timed_requests",
        "total_time",
        "deliveries",
    )
    _SCHEMA = (
        "week date, hour timestamp_ntz, host string, request_count bigint, error_count bigint, "
        "total_bytes_sent bigint, timed_requests bigint, total_time double, deliveries bigint"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, self._SCHEMA, ["week"])

    def merge(self, requests_df: DataFrame, delivery: str) -> None:
        """Merge a batch of requests into the rollup. Idempotent: an already merged ``delivery`` is skipped."""
        merged_deliveries = self.table.notes.get("deliveries", [])
        if delivery in merged_deliveries:
            return
        updates_df = requests_df.groupBy(hour_of().alias("hour"), "host").agg(
            request_count(),
            error_count(),
            total_bytes_sent(),
            count("request_time").alias("timed_requests"),
            F.sum("request_time").alias("total_time"),
            expr("1L AS deliveries"),
        )
        self.table.merge(
            updates_df.withColumn("week", week_of("hour")),
            lambda old, new: old.unionByName(new)
            .groupBy("week", "hour", "host")
            .agg(*sums(*self._SUMS)),
            deliveries=[*merged_deliveries, delivery],
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "hour",
            "host",
            "request_count",
            "error_count",
            "total_bytes_sent",
            "try_divide(total_time, timed_requests) AS avg_request_time",
            "CAST(deliveries AS INT) AS deliveries",
        )


@contextmanager
def weekly_deliveries(log: DataFrame) -> Iterator[list[tuple[str, DataFrame]]]:
    """Yield the log as weekly batches in ingestion order, each paired with the date of its week's Monday.

    The log is partitioned by ingestion week in a single pass, so each batch reads only its own partition.
    The batches are valid only inside the ``with`` block.
    """
    with temporary_folder(log.sparkSession, "deliveries") as folder:
        log.withColumn("week", week_of("tp_ingest_timestamp")).write.partitionBy(
            "week"
        ).parquet(f"{folder.uri}/log")
        reader = log.sparkSession.read.schema(log.schema)
        yield [
            (name.partition("=")[2], reader.parquet(f"{folder.uri}/{name}"))
            for name in folder.names("log/week=*")
        ]
