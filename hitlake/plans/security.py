"""Detections and investigations over a dataset's request log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import detections, investigations, territories, watchlist
from hitlake.plans.signature_sql import (
    IS_ATTACK,
    IS_PROBE,
    IS_SQL_INJECTION,
    IS_TOOL_AGENT,
    IS_TRAVERSAL,
    IS_UNUSUAL_METHOD,
    IS_WEAKLY_ENCRYPTED,
    ascii_lower,
)
from hitlake.sources.dataset import read_log, read_table
from hitlake.storage.scratch import new_work_folder

SECURITY_THREATS_SQL = f"""
SELECT tp_timestamp, remote_addr, request_method, request_uri, status, http_user_agent
FROM access_log WHERE {IS_PROBE} ORDER BY 1 DESC, 2, 3, 4, 5, 6 LIMIT 10
"""


def security_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent probes for admin pages, dumps or repositories."""
    return detections.security_threats(read_log(spark, data_dir))


SQL_INJECTION_SQL = f"""
SELECT remote_addr, request_uri, status, tp_timestamp, http_user_agent FROM access_log WHERE {IS_SQL_INJECTION}
"""


def sql_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose URI contains SQL keywords or always-true conditions."""
    return detections.sql_injection(read_log(spark, data_dir))


DIRECTORY_TRAVERSAL_SQL = f"""
SELECT remote_addr, request_uri, status, tp_timestamp, http_user_agent FROM access_log WHERE {IS_TRAVERSAL}
"""


def directory_traversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests whose URI matches a path traversal signature."""
    return detections.directory_traversal(read_log(spark, data_dir))


def _url_decode_sql(expr: str) -> str:
    return f"""array_to_string(
        [CASE WHEN piece = '+' THEN ' ' WHEN length(piece) = 3 THEN decode(unhex(piece[2:])) ELSE piece END
         FOR piece IN regexp_extract_all({expr}, '(?s)%[2-6][0-9A-Fa-f]|%7[0-9A-Ea-e]|.')], '')"""


DECODED_ATTACK_SCAN_SQL = rf"""
WITH families(family, pattern) AS (
    VALUES ('path_traversal', '\.\.[/\\]'), ('sql_injection', 'union (all )?select|1=1|''='''),
           ('script_injection', '<script>'), ('lookup_injection', '\$\{{(jndi:|\$\{{)')
), once AS (
    SELECT tp_id, remote_addr, request_uri, {_url_decode_sql("request_uri")} AS text FROM access_log
), twice AS (
    SELECT *, {ascii_lower(_url_decode_sql("text"))} AS decoded_uri FROM once
)
SELECT tp_id, family, remote_addr, decoded_uri, NOT regexp_matches(request_uri, pattern) AS hidden
FROM twice JOIN families ON regexp_matches(decoded_uri, pattern)
"""


def decoded_attack_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect injection and traversal attempts, including those obfuscated by percent-encoding or mixed case."""
    return detections.decoded_attack_scan(read_log(spark, data_dir))


WEAK_SSL_SQL = f"""
SELECT ssl_cipher, ssl_protocol, count(*) AS request_count FROM access_log WHERE {IS_WEAKLY_ENCRYPTED} GROUP BY ALL
"""


def weak_ssl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests using deprecated SSL/TLS protocols, by cipher and protocol."""
    return detections.weak_ssl(read_log(spark, data_dir))


SUSPICIOUS_METHODS_SQL = f"""
SELECT request_method, count(*) AS request_count FROM access_log WHERE {IS_UNUSUAL_METHOD} GROUP BY ALL
"""


def suspicious_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per unusual HTTP method."""
    return detections.suspicious_methods(read_log(spark, data_dir))


SUSPICIOUS_AGENTS_SQL = f"""
SELECT http_user_agent, count(*) AS request_count, list_sort(list(DISTINCT remote_addr)) AS source_ips,
       list_sort(list(DISTINCT request_uri)) AS requested_urls
FROM access_log WHERE {IS_TOOL_AGENT} GROUP BY ALL
"""


def suspicious_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspicious user agents (tools, scanners or missing) with their client IPs and URIs."""
    return detections.suspicious_agents(read_log(spark, data_dir))


SUSPICIOUS_AGENT_VALUES_SQL = f"""
WITH fields AS (
    SELECT http_user_agent, unnest(['remote_addr', 'request_uri']) AS field, unnest([remote_addr, request_uri]) AS value
    FROM access_log WHERE {IS_TOOL_AGENT}
)
SELECT *, count(*) AS request_count FROM fields GROUP BY ALL
"""


def suspicious_agent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client IP or URI for each suspicious user agent (tool, scanner or missing)."""
    return detections.suspicious_agent_values(read_log(spark, data_dir))


RATE_LIMIT_OFFENDERS_SQL = """
WITH recent AS (SELECT remote_addr, request_uri, tp_timestamp AS t FROM access_log WHERE t >= '2025-03-30 22:10:00')
SELECT remote_addr, count(*) AS request_count, count(DISTINCT request_uri) AS unique_urls,
       min(t) AS first_request, max(t) AS last_request
FROM recent GROUP BY ALL HAVING request_count > 1000
"""


def rate_limit_offenders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 3, 30, 23, 10, 30),
) -> DataFrame:
    """Return clients with more than 1,000 requests in the hour before ``as_of``."""
    return detections.rate_limit_offenders(read_log(spark, data_dir), as_of)


FAILED_AUTH_SQL = """
WITH failures AS (SELECT remote_addr, request_uri, tp_timestamp AS t FROM access_log WHERE status = 401)
SELECT remote_addr, count(*) AS failed_attempts, min(t) AS first_attempt, max(t) AS last_attempt,
       list_sort(list(DISTINCT request_uri)) AS attempted_urls
FROM failures GROUP BY ALL HAVING failed_attempts > 10
"""


def failed_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with more than 10 failed authentication attempts."""
    return detections.failed_auth(read_log(spark, data_dir))


IP_RANGE_ACTIVITY_SQL = """
SELECT remote_addr, count(*) AS request_count, list_sort(list(DISTINCT request_uri)) AS accessed_urls,
       min(tp_timestamp) AS first_seen, max(tp_timestamp) AS last_seen
FROM access_log WHERE remote_addr ^@ '192.' OR remote_addr ^@ '10.' OR remote_addr ^@ '172.16.' GROUP BY ALL
"""


def ip_range_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the activity of clients in private network IP ranges."""
    return detections.ip_range_activity(read_log(spark, data_dir))


CLIENT_URIS_SQL = r"""
SELECT remote_addr, request_uri, count(*) AS request_count, min(t) AS first_seen, max(t) AS last_seen,
       count(*) FILTER (failed) AS failed_attempts, min(t) FILTER (failed) AS first_attempt,
       max(t) FILTER (failed) AS last_attempt,
       sum(count(*) FILTER (failed)) OVER (PARTITION BY remote_addr) > 10 AS over_auth_limit,
       regexp_matches(remote_addr, '^(192|10|172\.16)\.') IS TRUE AS in_address_range
FROM (SELECT *, tp_timestamp AS t, status = 401 AS failed FROM access_log) GROUP BY 1, 2
"""


def client_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and failed logins per client and URI."""
    return detections.client_uris(read_log(spark, data_dir))


CLIENT_THREAT_PROFILE_SQL = f"""
WITH tested AS (
    SELECT remote_addr, tp_timestamp, {IS_PROBE} AS probe, {IS_SQL_INJECTION} AS injection,
           {IS_TRAVERSAL} AS traversal, {IS_UNUSUAL_METHOD} AS method, {IS_TOOL_AGENT} AS agent,
           status = 401 AS auth, probe OR injection OR traversal OR method OR agent OR auth AS flagged
    FROM access_log
)
SELECT remote_addr, count(*) AS request_count, count(*) FILTER (flagged) AS flagged_requests,
       count(*) FILTER (probe) AS probe_hits, count(*) FILTER (injection) AS injection_hits,
       count(*) FILTER (traversal) AS traversal_hits, count(*) FILTER (method) AS method_hits,
       count(*) FILTER (agent) AS agent_hits, count(*) FILTER (auth) AS auth_hits,
       (sign(probe_hits) + sign(injection_hits) + sign(traversal_hits) + sign(method_hits) + sign(agent_hits)
        + sign(auth_hits))::INT AS rule_count,
       min(tp_timestamp) FILTER (flagged) AS first_hit, max(tp_timestamp) FILTER (flagged) AS last_hit
FROM tested GROUP BY remote_addr HAVING flagged_requests > 0
"""


def client_threat_profile(
    spark: SparkSession, data_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Write the findings of all request-level rules to a new table and aggregate them per client for triage."""
    log_df = read_log(spark, data_dir)
    findings_dir = findings_dir or new_work_folder(spark, "findings")
    findings_df = investigations.findings(log_df)
    findings_df.hint("rebalance", "rule").write.partitionBy("rule").parquet(
        findings_dir
    )
    return investigations.client_threat_profile(
        log_df, spark.read.schema(findings_df.schema).parquet(findings_dir)
    )


AUTH_BREAKTHROUGHS_SQL = """
WITH attempts AS (
    SELECT tp_id, remote_addr, remote_user, tp_timestamp, status = 401 AS failed,
           count(*) FILTER (status != 401) OVER (
               PARTITION BY remote_addr ORDER BY tp_timestamp, tp_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM access_log
    WHERE remote_addr IS NOT NULL AND (status = 401 OR status BETWEEN 200 AND 299 AND remote_user IS NOT NULL)
), runs AS (
    SELECT remote_addr, run, count(*) AS failed_attempts, min(tp_timestamp) AS first_failure,
           count(DISTINCT remote_user) AS tried_users
    FROM attempts WHERE failed GROUP BY ALL HAVING failed_attempts > 10
)
SELECT * EXCLUDE (failed, run) FROM attempts JOIN runs USING (remote_addr, run) WHERE NOT failed
"""


def auth_breakthroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins that directly follow more than 10 consecutive failures by the same client."""
    return investigations.auth_breakthroughs(read_log(spark, data_dir))


TARGETED_ACCOUNTS_SQL = """
WITH failures AS (
    SELECT remote_user, remote_addr, tp_timestamp AS t,
           EXISTS (FROM access_log AS later
                   WHERE later.status BETWEEN 200 AND 299 AND later.remote_user = failed.remote_user
                     AND later.remote_addr = failed.remote_addr AND later.tp_timestamp >= failed.tp_timestamp) AS got_in
    FROM access_log AS failed WHERE status = 401 AND remote_user IS NOT NULL AND remote_addr IS NOT NULL
)
SELECT remote_user, count(DISTINCT remote_addr) AS client_count, count(*) AS failed_attempts, min(t) AS first_failure,
       max(t) AS last_failure, count(DISTINCT remote_addr) FILTER (got_in) AS admitted_clients
FROM failures GROUP BY ALL HAVING client_count >= 3
"""


def targeted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usernames with failed logins from at least 3 distinct clients."""
    return investigations.targeted_accounts(read_log(spark, data_dir))


DOWNLOADS_AFTER_PROBES_SQL = f"""
WITH probes AS (SELECT tp_id AS probe_id, remote_addr AS sender, tp_timestamp AS t FROM access_log WHERE {IS_ATTACK})
SELECT tp_id AS download_id, remote_addr, tp_timestamp AS download_time, request_uri, body_bytes_sent,
       count(probe_id) AS probe_count, min(t) AS first_probe_time, max(t) AS last_probe_time
FROM access_log LEFT JOIN probes
    ON sender = remote_addr AND probe_id != tp_id AND tp_timestamp BETWEEN t AND t + INTERVAL 600 SECOND
WHERE status = 200 AND body_bytes_sent > 1000000 GROUP BY ALL
"""


def downloads_after_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each large download with the client's attack attempt count over the preceding 10 minutes."""
    return investigations.downloads_after_probes(read_log(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacking clients into campaigns: connected components linked by shared attack URIs."""
    return investigations.attack_campaigns(read_log(spark, data_dir))


WATCHLIST_HITS_SQL = f"""
WITH fields AS (
    SELECT tp_id, tp_timestamp, remote_addr, unnest(['ip', 'ip', 'ip', 'domain', 'domain', 'username']) AS kind,
           unnest([remote_addr, server_addr, upstream_addr, host, http_host, remote_user]) AS value
    FROM access_log
), sightings AS (
    SELECT DISTINCT * REPLACE ({ascii_lower("value")} AS value) FROM fields
)
SELECT entry_id, count(tp_id) AS hit_count, count(DISTINCT remote_addr) AS client_count,
       min(tp_timestamp) AS first_hit, max(tp_timestamp) AS last_hit
FROM watchlist LEFT JOIN sightings
    ON sightings.kind = watchlist.kind AND value = {ascii_lower("needle")}
    AND tp_timestamp >= valid_from AND tp_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL
"""


def watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each watchlist entry (IP address, host or user) within its validity period."""
    return watchlist.watchlist_hits(
        read_log(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


TERRITORY_ACTIVITY_SQL = r"""
WITH octets AS (
    SELECT DISTINCT remote_addr, TRY_CAST(string_split(remote_addr, '.') AS BIGINT[]) AS o
    FROM access_log WHERE regexp_full_match(remote_addr || '.', '((0|[1-9][0-9]{0,2})\.){4}')
), located AS (
    SELECT remote_addr, first(territory ORDER BY last_ip - first_ip, range_id) AS territory
    FROM octets JOIN ip_ranges ON ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] BETWEEN first_ip AND last_ip
    WHERE list_max(o) < 256 GROUP BY ALL
)
SELECT tp_timestamp::DATE AS day, territory, count(*) AS request_count, count(DISTINCT remote_addr) AS client_count,
       count(*) FILTER (status >= 400) AS error_count, sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log LEFT JOIN located USING (remote_addr) GROUP BY ALL
"""


def territory_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic and errors by territory, looked up from the client IP."""
    return territories.territory_activity(
        read_log(spark, data_dir), read_table(spark, data_dir, "ip_ranges")
    )
