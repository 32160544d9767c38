"""Alerts on a stream of typed requests. Each table converges to the same rows regardless of arrival order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hitlake.functions import signatures
from hitlake.functions.measures import request_count, time_bounds
from hitlake.functions.times import (
    as_instant,
    as_utc,
    day_of,
    epoch_micros,
    period_number,
    interval_seconds,
)
from hitlake.operators.responses import LARGE_BYTES, errors_per_minute, is_spike
from hitlake.storage.table import StoredTable
from hitlake.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_alerts,
    upsert_aggregates,
    read_alerts,
    start,
)

# Number of hash partitions for failed-authentication alerts. A batch rewrites only the partitions it changes.
ALERT_BUCKETS = 16

_ERROR_SPIKES_SCHEMA = "minute timestamp_ntz, total_requests bigint, error_count bigint, error_rate double, day date"
_OFFENDERS_SCHEMA = (
    "remote_addr string, window_start timestamp_ntz, window_end timestamp_ntz, request_count bigint, "
    "first_request timestamp_ntz, last_request timestamp_ntz, day date"
)
_FAILURES_SCHEMA = (
    "remote_addr string, failed_attempts bigint, first_attempt timestamp_ntz, last_attempt timestamp_ntz, "
    "limit_passed_at timestamp_ntz, bucket int"
)
_THEFTS_SCHEMA = (
    "probe_id string, download_id string, remote_addr string, probe_time timestamp_ntz, "
    "download_time timestamp_ntz, body_bytes_sent bigint"
)


def track_error_spikes(
    requests: DataFrame,
    root: str,
    min_requests: int = 100,
    min_rate: float = 20,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table of minutes with a high error rate. Late-arriving successful requests can remove a minute."""
    minute_stats = errors_per_minute(requests).withColumn("day", day_of("minute"))
    table = _table(requests.sparkSession, root, _ERROR_SPIKES_SCHEMA, "day")
    return upsert_aggregates(
        minute_stats, table, ["minute"], is_spike(min_requests, min_rate), root, trigger
    )


def read_error_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Read the table maintained by ``track_error_spikes``."""
    return _table(spark, root, _ERROR_SPIKES_SCHEMA, "day").read().drop("day")


def track_rate_limit(
    requests: DataFrame,
    root: str,
    limit: int = 1000,
    window: str = "60 minutes",
    slide: str = "10 minutes",
    lateness: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a table with one row per client and sliding window that has more than ``limit`` requests."""
    offenders = (
        _with_event_time(requests, "instant", lateness)
        .groupBy("remote_addr", F.window("instant", window, slide))
        .agg(request_count(), *time_bounds("first_request", "last_request"))
        .where(col("request_count") > limit)
        .withColumns(
            {
                "window_start": as_utc(col("window.start")),
                "window_end": as_utc(col("window.end")),
            }
        )
        .withColumn("day", day_of("window_start"))
        .drop("window")
    )
    table = _table(requests.sparkSession, root, _OFFENDERS_SCHEMA, "day")
    return upsert_aggregates(
        offenders, table, ["remote_addr", "window_start"], lit(True), root, trigger
    )


def read_rate_limit_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Read the table maintained by ``track_rate_limit``."""
    return _table(spark, root, _OFFENDERS_SCHEMA, "day").read().drop("day")


def track_failed_auth(
    requests: DataFrame, root: str, limit: int = 10, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one alert per client with more than ``limit`` failed authentications, including when it exceeded that.

    The state holds each client's failure count, its ``limit + 1`` earliest timestamps and its latest one, which is
    enough to correct the alert when a failure arrives late.
    """
    table = _table(requests.sparkSession, root, _FAILURES_SCHEMA, "bucket")
    if "limit" not in table.notes:
        table.publish([], limit=limit)
    if table.notes["limit"] != limit:
        raise ValueError(
            f"the table under {root} is kept with a limit of {table.notes['limit']}"
        )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        count, timestamps = state.get if state.exists else (0, [])
        for batch in batches:
            count = count + int(batch["count"].sum())
            timestamps = sorted([*timestamps, *batch["micros"].tolist()])
            del timestamps[limit + 1 : -1]
        state.update((count, timestamps))
        if count > limit:
            yield pd.DataFrame(
                {"remote_addr": key, "failed_attempts": [count], "times": [timestamps]}
            )

    def timestamp_at(position: int, col_name: str) -> Column:
        return as_utc(timestamp_micros(element_at("times", position))).alias(col_name)

    failures = requests.where(signatures.is_failed_auth() & isnotnull("tp_timestamp"))
    state_schema = "failed_attempts bigint, times array<bigint>"
    failures_by_client = _preaggregate_failures(failures, limit + 1).groupBy(
        "remote_addr"
    )
    alerts = failures_by_client.applyInPandasWithState(
        update_state,
        f"remote_addr string, {state_schema}",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    ).select(
        "remote_addr",
        "failed_attempts",
        timestamp_at(1, "first_attempt"),
        timestamp_at(-1, "last_attempt"),
        timestamp_at(limit + 1, "limit_passed_at"),
        pmod(F.hash("remote_addr"), lit(ALERT_BUCKETS)).alias("bucket"),
    )
    return upsert_aggregates(alerts, table, ["remote_addr"], lit(True), root, trigger)


def _preaggregate_failures(failures: DataFrame, num_earliest: int) -> DataFrame:
    """Reduce each client's failures map-side to the first ``num_earliest`` and the last, which carries the count."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(
                [("remote_addr", "ascending"), ("micros", "ascending")]
            )
            run_ends = pc.run_end_encode(
                sorted_batch["remote_addr"]
            ).run_ends.to_numpy()
            run_lengths = np.diff(run_ends, prepend=0)
            counts = np.zeros(len(batch), np.int64)
            counts[run_ends - 1] = run_lengths
            is_early = np.arange(len(batch)) < np.repeat(
                run_ends - run_lengths + num_earliest, run_lengths
            )
            yield sorted_batch.append_column("count", pa.array(counts)).filter(
                is_early | (counts > 0)
            )

    failure_times = failures.select(
        "remote_addr", epoch_micros("tp_timestamp").alias("micros")
    )
    return failure_times.mapInArrow(
        reduce_batches, "remote_addr string, micros bigint, count bigint"
    )


def failed_auth_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the table maintained by ``track_failed_auth``."""
    return _table(spark, root, _FAILURES_SCHEMA, "bucket").read().drop("bucket")


def raise_theft_alerts(
    requests: DataFrame,
    root: str,
    within_seconds: int = 600,
    min_bytes: int = LARGE_BYTES,
    probe_shards: int = 2,
    download_shards: int = 4,
    lateness: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write an alert for each pair of an attack attempt and a large download by the same client soon afterwards.

    Only attempts and large downloads enter the join state. The join key includes a time bucket of ``within_seconds``,
    so a request is compared only with those close in time. To limit skew, a scanner's pairs in one bucket are spread
    over a grid of ``probe_shards`` by ``download_shards`` keys; each side is salted along one axis and replicated along
    the other. These three parameters must not change for a given ``root``. The number of pairs is quadratic in a
    client's activity; if counts are enough, use ``investigations.downloads_after_probes``.
    """

    def build_join_side(condition: Column, prefix: str, *extra_cols: str) -> DataFrame:
        df = _with_event_time(
            requests.where(isnotnull("remote_addr") & condition),
            f"{prefix}_instant",
            lateness,
        )
        return df.withColumn(
            "period", period_number("tp_timestamp", within_seconds)
        ).selectExpr(
            "remote_addr",
            "period",
            f"tp_id AS {prefix}_id",
            f"tp_timestamp AS {prefix}_time",
            f"{prefix}_instant",
            *extra_cols,
        )

    def salt_and_replicate(
        df: DataFrame, prefix: str, shards: int, other_prefix: str, other_shards: int
    ) -> DataFrame:
        salted_df = df.withColumn(
            f"{prefix}_shard", pmod(F.hash(f"{prefix}_id"), lit(shards))
        )
        return salted_df.withColumn(
            f"{other_prefix}_shard", explode(lit(list(range(other_shards))))
        )

    is_large_download = (col("status") == 200) & (col("body_bytes_sent") > min_bytes)
    downloads = build_join_side(
        is_large_download, "download", "body_bytes_sent"
    ).withColumn("period", expr("explode(array(period - 1, period))"))
    downloads = salt_and_replicate(
        downloads, "download", download_shards, "probe", probe_shards
    )
    probes = salt_and_replicate(
        build_join_side(signatures.is_attack(), "probe"),
        "probe",
        probe_shards,
        "download",
        download_shards,
    )
    probe_instant = col("probe_instant")
    alerts = (
        probes.join(
            downloads, ["remote_addr", "period", "probe_shard", "download_shard"]
        )
        .where(
            col("download_instant").between(
                probe_instant, probe_instant + interval_seconds(within_seconds)
            )
        )
        .where("probe_id != download_id")
        .select(
            "probe_id",
            "download_id",
            "remote_addr",
            "probe_time",
            "download_time",
            "body_bytes_sent",
        )
    )
    return append_alerts(alerts, root, trigger)


def theft_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by ``raise_theft_alerts``."""
    return read_alerts(spark, root, _THEFTS_SCHEMA)


def _with_event_time(
    requests: DataFrame, col_name: str, lateness: str | None
) -> DataFrame:
    df = requests.withColumn(col_name, as_instant("tp_timestamp"))
    return df if lateness is None else df.withWatermark(col_name, lateness)


def _table(
    spark: SparkSession, root: str, schema: str, partition_by: str
) -> StoredTable:
    return StoredTable(spark, f"{root}/table", schema, [partition_by])
