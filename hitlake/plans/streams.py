"""Backfills that replay a dataset's history through the streaming jobs, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitlake.plans.signature_sql import IS_ATTACK
from hitlake.sources.dataset import read_formats, read_log, read_table
from hitlake.storage.scratch import new_work_folder
from hitlake.streaming import lines, requests
from hitlake.streaming.replay import replay


def _run_line_stream(spark: SparkSession, data_dir: str, job: Callable) -> str:
    root = new_work_folder(spark, job.__name__)
    formats = read_formats(spark, data_dir)
    replay(
        read_table(spark, data_dir, "log_lines"),
        "read_at",
        lambda stream_df: job(stream_df, root, formats),
    )
    return root


def _run_request_stream(
    spark: SparkSession, data_dir: str, job: Callable, *columns: str
) -> str:
    root = new_work_folder(spark, job.__name__)
    log_df = read_log(spark, data_dir).select(
        "tp_ingest_timestamp", "tp_timestamp", *columns
    )
    replay(log_df, "tp_ingest_timestamp", lambda stream_df: job(stream_df, root))
    return root


def stream_collect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw log lines into the request table, deduplicating redelivered lines, and return its rows."""
    table = lines.open_collected_table(
        spark, _run_line_stream(spark, data_dir, lines.collect_lines)
    )
    metadata_cols = ("line_id", "tp_source_location", "tp_timestamp", "tp_date")
    request_cols = (
        "remote_addr",
        "host",
        "request_method",
        "request_uri",
        "status",
        "body_bytes_sent",
        "http_user_agent",
    )
    return table.requests().selectExpr(
        *metadata_cols, *request_cols, "upstream_addr", "request_time"
    )


def stream_threat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate probe, injection and traversal alerts directly from the stream of raw log lines."""
    return lines.read_threat_alerts(
        spark, _run_line_stream(spark, data_dir, lines.raise_threat_alerts)
    )


def stream_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log as a stream and return the minutes with high error rates."""
    return requests.read_error_spikes(
        spark,
        _run_request_stream(spark, data_dir, requests.track_error_spikes, "status"),
    )


SLIDING_HOUR_OFFENDERS_SQL = """
WITH windows AS (
    SELECT remote_addr, tp_timestamp,
           time_bucket(INTERVAL 10 MINUTE, tp_timestamp) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM access_log
)
SELECT remote_addr, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS request_count,
       min(tp_timestamp) AS first_request, max(tp_timestamp) AS last_request
FROM windows GROUP BY ALL HAVING request_count > 1000
"""


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return clients with more than 1,000 requests in a one-hour sliding window."""
    root = _run_request_stream(
        spark, data_dir, requests.track_rate_limit, "remote_addr"
    )
    return requests.read_rate_limit_offenders(spark, root)


FAILED_AUTH_ALERTS_SQL = """
WITH clients AS (SELECT remote_addr, list_sort(list(tp_timestamp)) AS t FROM access_log WHERE status = 401 GROUP BY ALL)
SELECT remote_addr, len(t) AS failed_attempts, t[1] AS first_attempt, t[-1] AS last_attempt, t[11] AS limit_passed_at
FROM clients WHERE len(t) > 10
"""


def stream_failed_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return clients with more than 10 failed logins and when each exceeded that threshold."""
    root = _run_request_stream(
        spark, data_dir, requests.track_failed_auth, "remote_addr", "status"
    )
    return requests.failed_auth_alerts(spark, root)


PROBE_THEN_DOWNLOAD_SQL = f"""
WITH probes AS (SELECT * FROM access_log WHERE {IS_ATTACK}),
     downloads AS (SELECT * FROM access_log WHERE status = 200 AND body_bytes_sent > 1000000)
SELECT probes.tp_id AS probe_id, downloads.tp_id AS download_id, remote_addr, probes.tp_timestamp AS probe_time,
       downloads.tp_timestamp AS download_time, downloads.body_bytes_sent
FROM probes JOIN downloads USING (remote_addr)
WHERE probe_id != download_id AND download_time BETWEEN probe_time AND probe_time + INTERVAL 600 SECOND
"""


def stream_probe_then_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for large downloads within 10 minutes after an attack attempt by the same client."""
    columns = ("tp_id", "remote_addr", "request_uri", "status", "body_bytes_sent")
    return requests.theft_alerts(
        spark,
        _run_request_stream(spark, data_dir, requests.raise_theft_alerts, *columns),
    )
