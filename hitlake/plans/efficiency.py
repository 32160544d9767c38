"""Tuning reports over a dataset's request log: latency phases, keep-alive, compression and error budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import efficiency
from hitlake.sources.dataset import read_log

LATENCY_BREAKDOWN_SQL = """
WITH timed AS (
    SELECT upstream_addr, tp_timestamp::DATE AS day, upstream_connect_time AS connected, upstream_header_time AS begun,
           upstream_response_time AS received, request_time AS sent
    FROM access_log
), means AS (
    SELECT upstream_addr, day, count(*) AS request_count, avg(connected) AS connect_time,
           avg(begun - connected) AS wait_time, avg(received - begun) AS transfer_time,
           avg(sent - received) AS client_time
    FROM timed WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, [floor(t * 1e6 + 0.5) FOR t IN [wait_time, transfer_time, connect_time, client_time]] AS micros FROM means
)
SELECT * EXCLUDE (micros),
       ['wait', 'transfer', 'connect', 'client'][list_position(micros, list_max(micros))] AS longest_phase
FROM compared
"""


def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down proxied request latency by phase and identify the longest phase, per backend and day."""
    return efficiency.latency_breakdown(read_log(spark, data_dir))


CONNECTION_REUSE_SQL = """
SELECT tp_partition, tp_index, tp_timestamp::DATE AS day, count(*) AS request_count,
       count(*) FILTER (connection_requests = 1) AS new_connections,
       count(ssl_protocol) FILTER (connection_requests = 1) AS tls_handshakes,
       count(*) FILTER (pipe = 'p') AS pipelined_requests, max(connection_requests) AS longest_connection,
       ((20000 * (request_count - new_connections) + request_count) // (2 * request_count))::DOUBLE / 100 AS reuse_rate
FROM access_log WHERE connection_requests > 0 GROUP BY 1, 2, 3
"""


def connection_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connection reuse rate per server and day."""
    return efficiency.connection_reuse(read_log(spark, data_dir))


COMPRESSION_SAVINGS_SQL = rf"""
WITH answers AS (
    SELECT host, body_bytes_sent AS size, IF(gzip_ratio > 0, gzip_ratio, NULL) AS ratio,
           translate(nullif(regexp_extract(split_part(request_uri, '?', 1), '\.[^./]*$'), '')[2:],
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS extension
    FROM access_log WHERE status = 200 AND size > 0
), groups AS (
    SELECT host, extension, count(*) AS request_count, count(ratio) AS compressed_requests,
           coalesce(sum(size) FILTER (ratio IS NOT NULL), 0)::BIGINT AS compressed_bytes,
           coalesce(sum(size) FILTER (ratio IS NULL), 0)::BIGINT AS uncompressed_bytes,
           coalesce(sum(size * ratio - size), 0) AS saved_bytes, sum(size * ratio) AS original,
           (extension IN {efficiency.COMPRESSED_EXTENSIONS}) IS TRUE AS packed
    FROM answers GROUP BY 1, 2
), rated AS (
    SELECT *, [IF(packed, 0, NULL), saved_bytes / original, sum(saved_bytes) OVER alike / sum(original) OVER alike,
               sum(saved_bytes) OVER texts / sum(original) OVER texts] AS shares
    FROM groups WINDOW alike AS (PARTITION BY extension), texts AS (PARTITION BY packed)
)
SELECT * EXCLUDE (original, packed, shares), uncompressed_bytes * list_any_value(shares) AS savable_bytes,
       ['incompressible', 'host', 'extension', 'all_text'][list_position([s IS NULL FOR s IN shares], false)] AS basis
FROM rated
"""


def compression_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual and potential gzip savings per host and file extension."""
    return efficiency.compression_savings(read_log(spark, data_dir))


ERROR_BUDGET_BURN_SQL = """
WITH hours AS (
    SELECT host, time_bucket(INTERVAL 1 HOUR, tp_timestamp) AS hour, count(*) AS request_count,
           count(*) FILTER (status >= 500) AS server_errors
    FROM access_log GROUP BY ALL
)
SELECT hours.*, 1000 * hours.server_errors / hours.request_count AS hour_burn,
       1000 * sum(recent.server_errors) / sum(recent.request_count) AS long_burn
FROM hours JOIN hours AS recent
    ON recent.host IS NOT DISTINCT FROM hours.host AND recent.hour BETWEEN hours.hour - INTERVAL 5 HOUR AND hours.hour
GROUP BY ALL HAVING hour_burn > 6 AND long_burn > 6 AND sum(recent.request_count) >= 20
"""


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a host's error budget burn rate puts a 99.9% availability SLO at risk."""
    return efficiency.error_budget_burn(read_log(spark, data_dir))
