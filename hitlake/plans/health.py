"""Health reports over a dataset's request log: errors, response sizes, backends and logging gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import backends, monitoring, responses
from hitlake.sources.dataset import read_log

FAILED_REQUESTS_SQL = """
SELECT tp_timestamp, remote_addr, status, request_method, request_uri, server_protocol, body_bytes_sent
FROM access_log WHERE status >= 400
"""


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests that ended in a client or server error."""
    return responses.failed_requests(read_log(spark, data_dir))


ERROR_DISTRIBUTION_SQL = "SELECT status, count(*) AS error_count FROM access_log WHERE status >= 400 GROUP BY ALL"


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error responses by status code."""
    return responses.error_distribution(read_log(spark, data_dir))


ERROR_SPIKES_SQL = """
WITH minutes AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, tp_timestamp) AS minute, count(*) AS total_requests,
           count(*) FILTER (status >= 400) AS error_count
    FROM access_log GROUP BY ALL
)
SELECT *, ((20000 * error_count + total_requests) // (2 * total_requests))::DOUBLE / 100 AS error_rate
FROM minutes WHERE total_requests > 100 AND 5 * error_count > total_requests
"""


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes with more than 100 requests and an error rate above 20%."""
    return responses.error_spikes(read_log(spark, data_dir))


SPIKE_SUSPECTS_SQL = f"""
WITH spikes AS (SELECT minute, total_requests, error_count AS total_errors FROM ({ERROR_SPIKES_SQL})), requests AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, tp_timestamp) AS minute, coalesce(status >= 400, false) AS failed,
           unnest(['host', 'tp_index', 'upstream_addr', 'remote_addr', 'http_user_agent', 'path']) AS dimension,
           unnest([host, tp_index, upstream_addr, remote_addr, http_user_agent, regexp_extract(request_uri, '^[^?]*')])
               AS suspect
    FROM access_log
), suspects AS (
    SELECT spikes.*, dimension, suspect, count(*) AS request_count, count(*) FILTER (failed) AS error_count
    FROM requests JOIN spikes USING (minute) GROUP BY ALL
), usual AS (
    SELECT dimension, suspect, avg(failed::INT) AS usual_error_share
    FROM requests ANTI JOIN spikes USING (minute) GROUP BY ALL
)
SELECT minute, s.dimension, s.suspect, request_count, error_count,
       (total_errors - error_count) / nullif(total_requests - request_count, 0) AS others_error_share, usual_error_share
FROM suspects s LEFT JOIN usual ON s.dimension = usual.dimension AND s.suspect IS NOT DISTINCT FROM usual.suspect
WHERE 2 * error_count > total_errors
"""


def explain_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute most of each spike's errors to a host, server, backend, client, agent or path, with baseline rates."""
    return responses.explain_error_spikes(read_log(spark, data_dir))


LARGE_RESPONSES_SQL = """
SELECT tp_timestamp, remote_addr, request_method, request_uri, body_bytes_sent, http_referer, http_user_agent
FROM access_log WHERE body_bytes_sent > 1000000
"""


def large_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses larger than 1 MB."""
    return responses.large_responses(read_log(spark, data_dir))


TOP_LARGE_RESPONSES_SQL = f"""
SELECT * EXCLUDE (http_referer, http_user_agent) FROM ({LARGE_RESPONSES_SQL})
ORDER BY body_bytes_sent DESC, tp_timestamp, remote_addr, request_method, request_uri LIMIT 20
"""


def top_large_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest responses over 1 MB."""
    return responses.top_large_responses(read_log(spark, data_dir))


ABNORMAL_SIZES_SQL = """
SELECT request_uri, remote_addr, body_bytes_sent, status, tp_timestamp
FROM access_log WHERE body_bytes_sent > 10000000 OR status = 200 AND body_bytes_sent < 100
"""


def abnormal_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses over 10 MB, and HTTP 200 responses under 100 bytes."""
    return responses.abnormal_sizes(read_log(spark, data_dir))


UPSTREAM_LATENCY_SQL = """
WITH proxied AS (SELECT upstream_addr, upstream_response_time AS t FROM access_log WHERE upstream_addr IS NOT NULL)
SELECT upstream_addr, count(*) AS request_count, avg(t) AS avg_response_time, max(t) AS max_response_time,
       quantile_cont(t, 0.95) AS p95_response_time
FROM proxied GROUP BY ALL ORDER BY avg_response_time DESC, upstream_addr LIMIT 20
"""


def upstream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 slowest backends by average response time, with their exact p95 latency."""
    return backends.upstream_latency(read_log(spark, data_dir))


UPSTREAM_OUTAGES_SQL = """
WITH bad_minutes AS (
    SELECT upstream_addr, time_bucket(INTERVAL 1 MINUTE, tp_timestamp) AS minute, count(*) AS requests,
           count(*) FILTER (upstream_status >= 500) AS failures
    FROM access_log WHERE upstream_addr IS NOT NULL AND upstream_status IS NOT NULL
    GROUP BY ALL HAVING requests >= 5 AND 2 * failures > requests
), runs AS (
    SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY upstream_addr ORDER BY minute)) AS run
    FROM bad_minutes
)
SELECT upstream_addr, min(minute) AS outage_start, max(minute) + INTERVAL 1 MINUTE AS outage_end,
       sum(requests)::BIGINT AS request_count, sum(failures)::BIGINT AS failed_count
FROM runs GROUP BY upstream_addr, run
"""


def upstream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of consecutive minutes in which a backend failed most of its requests."""
    return backends.upstream_outages(read_log(spark, data_dir))


SOURCE_SILENCES_SQL = """
WITH neighbours AS (
    SELECT tp_partition, tp_index,
           lag(tp_timestamp) OVER (PARTITION BY tp_partition, tp_index ORDER BY tp_timestamp) AS last_seen,
           tp_timestamp AS resumed_at
    FROM access_log
)
SELECT *, (epoch_us(resumed_at) - epoch_us(last_seen)) // 1000000 AS silent_seconds
FROM neighbours WHERE resumed_at > last_seen + INTERVAL 1 HOUR
"""


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of more than an hour in each server's log."""
    return monitoring.source_silences(read_log(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = """
WITH counts AS (
    SELECT host, time_bucket(INTERVAL 1 HOUR, tp_timestamp) AS hour, count(*) AS n FROM access_log GROUP BY ALL
), grid AS (
    SELECT host, unnest((SELECT generate_series(min(hour), max(hour), INTERVAL 1 HOUR) FROM counts)) AS hour
    FROM (SELECT DISTINCT host FROM counts WHERE host IS NOT NULL)
), histories AS (
    SELECT host, hour, coalesce(n, 0) AS request_count,
           list(coalesce(n, 0)) OVER (
               PARTITION BY host, hour::TIME ORDER BY hour ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS history
    FROM grid LEFT JOIN counts USING (host, hour)
), baselines AS (
    SELECT *, list_sort(history)[4] AS baseline FROM histories WHERE len(history) = 7
), spreads AS (
    SELECT * EXCLUDE (history), list_sort([abs(n - baseline) FOR n IN history])[4] AS spread FROM baselines
)
SELECT *, IF(request_count > baseline, 'surge', 'drop') AS direction
FROM spreads WHERE abs(request_count - baseline) > 5 * spread + 20
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a host's traffic deviates sharply from its baseline for that time of day."""
    return monitoring.traffic_anomalies(read_log(spark, data_dir))
