"""Site usage reports over a dataset's request log: sessions, request rates, paths, query parameters and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import clients, content
from hitlake.sources.dataset import read_log

CLIENT_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, tp_timestamp > lag(tp_timestamp) OVER visitor + INTERVAL 1800 SECOND AS is_new
    FROM access_log WHERE remote_addr IS NOT NULL
    WINDOW visitor AS (PARTITION BY remote_addr, http_user_agent ORDER BY tp_timestamp, tp_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (
        PARTITION BY remote_addr, http_user_agent ORDER BY tp_timestamp, tp_id) AS visit
    FROM marked
)
SELECT remote_addr, http_user_agent, min(tp_timestamp) AS session_start, max(tp_timestamp) AS session_end,
       first(request_uri ORDER BY tp_timestamp, tp_id) AS entry_uri,
       last(request_uri ORDER BY tp_timestamp, tp_id) AS exit_uri,
       count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
       sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM numbered GROUP BY remote_addr, http_user_agent, visit
"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's requests into sessions."""
    return clients.client_sessions(read_log(spark, data_dir))


PEAK_REQUEST_RATES_SQL = """
WITH loads AS (
    SELECT remote_addr, tp_timestamp,
           count(*) OVER (client RANGE 59999999 PRECEDING) AS minute_load,
           count(*) OVER (client RANGE 3599999999 PRECEDING) AS hour_load
    FROM access_log WHERE remote_addr IS NOT NULL
    WINDOW client AS (PARTITION BY remote_addr ORDER BY epoch_us(tp_timestamp))
)
SELECT remote_addr, count(*) AS request_count, max(minute_load) AS peak_minute, max(hour_load) AS peak_hour,
       first(tp_timestamp ORDER BY hour_load DESC, tp_timestamp) AS peak_hour_end, peak_hour > 1000 AS over_limit
FROM loads GROUP BY remote_addr
"""


def peak_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak request rate over one-minute and one-hour sliding windows."""
    return clients.peak_request_rates(read_log(spark, data_dir))


_SEGMENTS_SQL = "[piece FOR piece IN string_split(split_part(request_uri, '?', 1), '/') IF piece != '']"
_PARAMETERS_SQL = """
SELECT tp_id, split_part(piece, '=', 1) AS name, arg_max(substr(piece, instr(piece, '=') + 1), place) AS value
FROM (
    SELECT tp_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT tp_id, string_split(split_part(request_uri, '?', 2), '&') AS pieces FROM access_log)
)
WHERE contains(piece, '=') GROUP BY ALL
"""

REQUEST_DETAILS_SQL = f"""
WITH queries AS (SELECT tp_id, list_sort(list(name || '=' || value)) AS pieces FROM ({_PARAMETERS_SQL}) GROUP BY ALL)
SELECT tp_id, IF(request_uri IS NULL, NULL, coalesce(pieces, [])) AS query_params,
       CASE WHEN request_uri IS NULL THEN NULL WHEN {_SEGMENTS_SQL} = [] THEN ['/']
            ELSE {_SEGMENTS_SQL} END AS path_segments,
       IF(contains(path_segments[-1], '.'), string_split(path_segments[-1], '.')[-1], NULL) AS extension,
       regexp_replace(server_protocol, '^HTTP/', '') AS http_version
FROM access_log LEFT JOIN queries USING (tp_id)
"""


def request_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's query parameters, path segments, file extension and HTTP version."""
    param_pairs_expr = "transform(map_entries(request_details.query_params), entry -> concat(entry.key, '=', entry.value))"
    return content.request_details(read_log(spark, data_dir)).selectExpr(
        "tp_id",
        f"sort_array({param_pairs_expr}) AS query_params",
        "request_details.path_segments",
        "request_details.extension",
        "request_details.http_version",
    )


PATH_TREE_TRAFFIC_SQL = f"""
WITH levels AS (
    SELECT *, unnest(generate_series(0, len(segments)))::INT AS depth
    FROM (SELECT *, {_SEGMENTS_SQL} AS segments FROM access_log WHERE request_uri IS NOT NULL)
)
SELECT host, '/' || coalesce(array_to_string(segments[1:depth], '/'), '') AS path_prefix, depth,
       count(*) AS request_count, count(DISTINCT remote_addr) AS client_count,
       count(*) FILTER (status = 404) AS not_found_count, sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM levels GROUP BY ALL
"""


def path_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per host and path prefix at every depth."""
    return content.path_tree_traffic(read_log(spark, data_dir))


QUERY_PARAMETER_USAGE_SQL = f"""
WITH sent AS (
    SELECT split_part(request_uri, '?', 1) AS path, name, value, status,
           count(*) OVER (PARTITION BY path, name, value) AS repeats
    FROM ({_PARAMETERS_SQL}) JOIN access_log USING (tp_id)
)
SELECT path, name, count(*) AS request_count, count(*) FILTER (status >= 400) AS error_count,
       count(DISTINCT value) AS value_count, max(length(value))::INT AS longest_value,
       first(value ORDER BY repeats DESC, value) AS top_value
FROM sent GROUP BY ALL
"""


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile query parameter usage per path."""
    return content.query_parameter_usage(read_log(spark, data_dir))


BROKEN_LINKS_SQL = """
WITH links AS (
    SELECT host, request_uri, http_referer, count(*) AS hits, count(DISTINCT remote_addr) AS client_count,
           min(tp_timestamp) AS first_seen, max(tp_timestamp) AS last_seen
    FROM access_log WHERE status = 404 AND request_uri IS NOT NULL AND http_referer != '' GROUP BY ALL
)
SELECT *, (SELECT max(tp_timestamp) FROM access_log AS served
           WHERE status = 200 AND served.host IS NOT DISTINCT FROM links.host
             AND served.request_uri = links.request_uri) AS last_ok
FROM links
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer and URI pairs that resulted in 404 responses."""
    return content.broken_links(read_log(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages and referring sites by the referral traffic between them."""
    return content.page_importance(read_log(spark, data_dir))
