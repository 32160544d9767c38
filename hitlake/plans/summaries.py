"""Materialized summaries and approximate aggregates of a dataset's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.operators import sketches, summaries
from hitlake.plans.signature_sql import IS_CRAWLER, IS_WEAKLY_ENCRYPTED
from hitlake.sources.dataset import read_log
from hitlake.storage.scratch import new_work_folder

DAILY_SITE_REPORT_SQL = f"""
WITH doubled AS (
    SELECT tp_timestamp::DATE AS day, false AS is_total, * FROM access_log
    UNION ALL
    SELECT tp_timestamp::DATE, true, * REPLACE (NULL AS host) FROM access_log
), counted AS (
    SELECT *, count(request_uri) OVER (PARTITION BY day, is_total, host, request_uri) AS repeats FROM doubled
)
SELECT day, is_total, host, count(*) AS request_count, count(DISTINCT remote_addr) AS client_count,
       sum(body_bytes_sent)::BIGINT AS total_bytes_sent, count(*) FILTER (status >= 400) AS error_count,
       count(*) FILTER ({IS_CRAWLER}) AS bot_requests,
       count(*) FILTER ({IS_WEAKLY_ENCRYPTED}) AS weak_ssl_requests,
       quantile_cont(request_time, 0.95) AS p95_request_time,
       first(request_uri ORDER BY repeats DESC, request_uri) AS top_uri
FROM counted GROUP BY ALL
"""


def daily_site_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the daily per-host report to a table partitioned by day and read it back."""
    report_df = summaries.daily_site_report(read_log(spark, data_dir))
    return summaries.overwrite_by_day(
        report_df, root or new_work_folder(spark, "site-report")
    )


HOURLY_ROLLUP_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, tp_timestamp) AS hour, host, count(*) AS request_count,
       count(*) FILTER (status >= 400) AS error_count, sum(body_bytes_sent)::BIGINT AS total_bytes_sent,
       avg(request_time) AS avg_request_time, count(DISTINCT yearweek(tp_ingest_timestamp))::INT AS deliveries
FROM access_log GROUP BY ALL
"""


def hourly_rollup_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the log into the hourly rollup in weekly batches, in ingestion order.

    The last batch is merged twice to simulate a retry after a missed acknowledgement; the merge is idempotent.
    """
    rollup = summaries.HourlyRollup(
        spark, root or new_work_folder(spark, "hourly-rollup")
    )
    log_df = read_log(spark, data_dir).select("tp_ingest_timestamp", *rollup.INPUTS)
    with summaries.weekly_deliveries(log_df) as batches:
        for week_start, batch_df in batches + batches[-1:]:
            rollup.merge(batch_df, delivery=week_start)
    return rollup.read()


def approx_distinct_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct clients and URIs per day, per week and overall."""
    sketches_df = sketches.daily_sketches(read_log(spark, data_dir))
    return sketches.approx_distinct_traffic(
        summaries.overwrite_by_day(
            sketches_df, root or new_work_folder(spark, "sketches")
        )
    )


def approx_upstream_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per backend and day."""
    return sketches.approx_upstream_percentiles(read_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients, URIs and user agents that each account for at least 0.5% of traffic."""
    return sketches.approx_heavy_hitters(read_log(spark, data_dir))
