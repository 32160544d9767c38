"""Traffic reports over a dataset's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import traffic
from hitlake.plans.signature_sql import IS_CRAWLER
from hitlake.sources.dataset import read_log

REQUEST_SUMMARY_SQL = """
SELECT remote_addr, request_method, request_uri, status, count(*) AS request_count FROM access_log GROUP BY ALL
"""


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client, method, URI and status."""
    return traffic.request_summary(read_log(spark, data_dir))


DAILY_REQUESTS_SQL = """
SELECT tp_timestamp::DATE::VARCHAR AS request_date, count(*) AS request_count FROM access_log GROUP BY ALL
"""


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day."""
    return traffic.daily_requests(read_log(spark, data_dir))


BUSIEST_DAYS_SQL = """
SELECT tp_timestamp::DATE::VARCHAR AS day, count(*) AS request_count, sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log GROUP BY ALL
"""


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all days by request count."""
    return traffic.busiest_days(read_log(spark, data_dir))


BUSIEST_HOURS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, tp_timestamp) AS hour, count(*) AS request_count,
       sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log GROUP BY ALL
"""


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all calendar hours by request count."""
    return traffic.busiest_hours(read_log(spark, data_dir))


TOP_IPS_BY_BYTES_SQL = """
SELECT remote_addr, sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log GROUP BY ALL ORDER BY total_bytes_sent DESC, remote_addr LIMIT 10
"""


def top_ips_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 clients by bytes received."""
    return traffic.top_ips_by_bytes(read_log(spark, data_dir))


TOP_IPS_BY_REQUESTS_SQL = """
SELECT remote_addr, count(*) AS request_count, count(DISTINCT request_uri) AS unique_urls,
       sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log GROUP BY ALL ORDER BY request_count DESC, remote_addr LIMIT 10
"""


def top_ips_by_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 clients by request count."""
    return traffic.top_ips_by_requests(read_log(spark, data_dir))


TOP_URLS_SQL = """
SELECT request_uri, count(*) AS hits, avg(body_bytes_sent) AS avg_bytes_sent
FROM access_log GROUP BY ALL ORDER BY hits DESC, request_uri LIMIT 20
"""


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 URIs by request count."""
    return traffic.top_urls(read_log(spark, data_dir))


_PERCENTAGE_SQL = "((200000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::DOUBLE / 1000"

STATUS_DISTRIBUTION_SQL = f"""
SELECT status, count(*) AS count, {_PERCENTAGE_SQL} AS percentage FROM access_log GROUP BY status
"""


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of requests per HTTP status code."""
    return traffic.status_distribution(read_log(spark, data_dir))


METHOD_DISTRIBUTION_SQL = f"""
SELECT request_method, count(*) AS request_count, {_PERCENTAGE_SQL} AS percentage FROM access_log GROUP BY request_method
"""


def method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of requests per HTTP method."""
    return traffic.method_distribution(read_log(spark, data_dir))


SSL_USAGE_SQL = f"""
SELECT ssl_protocol, ssl_cipher, count(*) AS connection_count, {_PERCENTAGE_SQL} AS percentage
FROM access_log WHERE ssl_protocol IS NOT NULL GROUP BY ssl_protocol, ssl_cipher
"""


def ssl_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of encrypted requests per SSL/TLS protocol and cipher."""
    return traffic.ssl_usage(read_log(spark, data_dir))


BROWSER_DISTRIBUTION_SQL = """
WITH words(priority, word, family) AS (
    VALUES (1, 'Chrome', 'Chrome'), (2, 'Firefox', 'Firefox'), (3, 'Safari', 'Safari'),
           (4, 'MSIE', 'Internet Explorer'), (4, 'Trident', 'Internet Explorer'), (5, 'Edge', 'Edge'),
           (6, 'bot', 'Bot'), (6, 'Bot', 'Bot'), (6, 'spider', 'Bot')
), requests AS (
    SELECT coalesce(arg_min(family, priority), 'Other') AS browser
    FROM access_log LEFT JOIN words ON contains(http_user_agent, word) GROUP BY tp_id
)
SELECT browser, count(*) AS request_count FROM requests GROUP BY ALL
"""


def browser_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per browser family."""
    return traffic.browser_distribution(read_log(spark, data_dir))


BOT_TRAFFIC_SQL = f"""
SELECT http_user_agent, count(*) AS request_count, sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log WHERE {IS_CRAWLER} GROUP BY ALL ORDER BY request_count DESC, http_user_agent LIMIT 20
"""


def bot_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 crawlers by request count."""
    return traffic.bot_traffic(read_log(spark, data_dir))
