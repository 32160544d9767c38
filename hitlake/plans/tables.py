"""Jobs that write a dataset's request log to a table, then query, inspect and maintain it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hitlake.functions.measures import total_bytes_sent
from hitlake.operators.enrich import validate_lines, enrich_provenance
from hitlake.operators.summaries import weekly_deliveries
from hitlake.sources.dataset import (
    read_formats,
    read_log,
    read_named_formats,
    read_table,
)
from hitlake.storage import upkeep
from hitlake.storage.requests import (
    RequestTable,
    query_log_table,
    with_kind,
    write_log_table,
)
from hitlake.storage.scratch import new_work_folder

DAILY_SERVER_QUERY = """
SELECT tp_partition, tp_index, tp_date, count(*) AS request_count, count(DISTINCT remote_addr) AS client_count,
       count_if(status >= 400) AS error_count, sum(body_bytes_sent) AS total_bytes_sent
FROM access_log
GROUP BY tp_partition, tp_index, tp_date
"""

DAILY_SERVER_TRAFFIC_SQL = """
SELECT tp_partition, tp_index, tp_timestamp::DATE AS tp_date, count(*) AS request_count,
       count(DISTINCT remote_addr) AS client_count, count(*) FILTER (status >= 400) AS error_count,
       sum(body_bytes_sent)::BIGINT AS total_bytes_sent
FROM access_log GROUP BY ALL
"""


def query_stored_table(
    spark: SparkSession, data_dir: str, query: str = DAILY_SERVER_QUERY
) -> DataFrame:
    """Write the log to a table and run a Spark SQL query against it (default: daily traffic per server)."""
    root = new_work_folder(spark, "requests")
    write_log_table(read_log(spark, data_dir), root)
    return query_log_table(spark, root, query)


def inspect_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to a table and return each column's type, description and completeness per partition."""
    return write_log_table(
        read_log(spark, data_dir), new_work_folder(spark, "requests")
    ).inspect()


def compact_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log in weekly ingestion batches, compact small files, and count rows and files per partition."""
    table = RequestTable(spark, new_work_folder(spark, "requests"))
    with weekly_deliveries(read_log(spark, data_dir)) as batches:
        for _, batch_df in batches:
            table.append(batch_df)
    files_before_df = table.file_counts().withColumnRenamed("files", "files_before")
    table.compact()
    files_after_df = table.file_counts().withColumnRenamed("files", "files_after")

    partition_cols = ["tp_partition", "tp_date"]
    id_bounds = (F.min("tp_id").alias("first_id"), F.max("tp_id").alias("last_id"))
    stats_df = (
        table.requests()
        .groupBy(*partition_cols)
        .agg(count("*").alias("row_count"), *id_bounds, total_bytes_sent())
    )
    return stats_df.join(files_before_df, partition_cols).join(
        files_after_df, partition_cols
    )


RETAINED_REQUESTS_SQL = """
WITH dated AS (SELECT *, tp_timestamp::DATE AS tp_date, tp_timestamp >= '2025-03-24' AS recent FROM access_log)
SELECT tp_id, tp_partition, tp_date, IF(recent, remote_addr, NULL) AS remote_addr,
       IF(recent, remote_user, NULL) AS remote_user, IF(recent, http_cookie, NULL) AS http_cookie,
       IF(recent, ssl_session_id, NULL) AS ssl_session_id, IF(recent, ssl_client_cert, NULL) AS ssl_client_cert,
       IF(recent, request_uri, regexp_extract(request_uri, '^[^?]*')) AS request_uri,
       IF(recent, http_referer, regexp_extract(http_referer, '^[^?]*')) AS http_referer, status, body_bytes_sent
FROM dated WHERE tp_date >= '2025-03-10'
"""


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    delete_before: date = date(2025, 3, 10),
    anonymize_before: date = date(2025, 3, 24),
    runs: int = 2,
) -> DataFrame:
    """Write the log to a table, apply a retention policy and return the retained rows. Retention is idempotent."""
    table = write_log_table(
        read_log(spark, data_dir), new_work_folder(spark, "requests")
    )
    for _ in range(runs):
        upkeep.apply_retention(table, delete_before, anonymize_before)
    pii_cols = (
        "remote_addr",
        "remote_user",
        "http_cookie",
        "ssl_session_id",
        "ssl_client_cert",
    )
    return table.requests().select(
        "tp_id",
        "tp_partition",
        "tp_date",
        *pii_cols,
        *upkeep.QUERY_STRING_COLUMNS,
        "status",
        "body_bytes_sent",
    )


def replay_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    format_names: Sequence[str] = ("combined", "api", "combined"),
) -> DataFrame:
    """Ingest raw log lines, reprocess quarantined lines with each format in turn, and return each line's outcome."""
    table = RequestTable(spark, new_work_folder(spark, "requests"))
    lines_df = read_table(spark, data_dir, "log_lines").dropDuplicates(["line_id"])
    validated_df = table.rebalanced(
        with_kind(validate_lines(lines_df, read_formats(spark, data_dir)))
    )
    table.stored.publish(
        table.stage_lines(enrich_provenance(validated_df, "live", source_type="feed"))
    )
    for log_format in read_named_formats(spark, data_dir, *format_names):
        if not log_format.problem:
            upkeep.replay_rejected(table, log_format)

    stored_df = table.requests().selectExpr(
        "line_id",
        "IF(first_reason IS NULL, 'stored', 'recovered') AS outcome",
        "format_name AS used_format",
        *("first_reason", "tp_timestamp", "remote_addr", "request_uri", "status"),
    )
    quarantined_df = table.rejected_lines().selectExpr(
        "line_id", "'quarantined' AS outcome", "reason AS first_reason"
    )
    return stored_df.unionByName(quarantined_df, allowMissingColumns=True)
