"""Jobs that parse and validate a dataset's feed of mixed-format log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.collection import audits
from hitlake.formats import COMBINED
from hitlake.operators import enrich, parse
from hitlake.schema import LOG_COLUMNS
from hitlake.sources.dataset import read_formats, read_table
from hitlake.storage.scratch import new_work_folder


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.drop_blank_lines(read_table(spark, data_dir, "log_lines"))


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.parse_mixed(
        _read_lines(spark, data_dir), read_formats(spark, data_dir)
    )


def _read_lines_by_format(
    spark: SparkSession, data_dir: str, format_name: str
) -> DataFrame:
    return (
        _read_lines(spark, data_dir)
        .filter(parse.format_name() == format_name)
        .select("line_id", "line")
    )


def _get_format_layout(spark: SparkSession, data_dir: str, format_name: str) -> str:
    return {
        log_format.name: log_format.layout
        for log_format in read_formats(spark, data_dir)
    }[format_name]


def parse_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines in the default layout into a string column for each of its ten raw fields."""
    return parse.parse_combined(
        _read_lines_by_format(spark, data_dir, COMBINED.name)
    ).drop("line", "other_fields")


def parse_layout(
    spark: SparkSession, data_dir: str, format_name: str = "proxy"
) -> DataFrame:
    """Parse lines in a custom layout into a string column for each log column it populates."""
    layout = _get_format_layout(spark, data_dir, format_name)
    return parse.parse_layout(
        _read_lines_by_format(spark, data_dir, format_name), layout
    ).drop("line", "other_fields")


def parse_regex(
    spark: SparkSession, data_dir: str, format_name: str = "balancer"
) -> DataFrame:
    """Parse lines in a regex format into a string column for each log column its capture groups populate."""
    pattern = _get_format_layout(spark, data_dir, format_name)
    return parse.parse_regex(
        _read_lines_by_format(spark, data_dir, format_name), pattern
    ).drop("line", "other_fields")


def parse_request_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract method, URI and protocol from lines in the default layout; missing trailing fields are null."""
    return parse.parse_request_line(
        _read_lines_by_format(spark, data_dir, COMBINED.name), COMBINED.layout
    ).drop("line")


def typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the log columns of matched lines to their schema types; missing, ``-`` or malformed values become null."""
    typed_df = enrich.cast_log_columns(
        _read_parsed_lines(spark, data_dir).filter("matched")
    )
    return typed_df.selectExpr("line_id", *LOG_COLUMNS.names)


def parse_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw fields as ``name=value`` strings, before type casting."""
    parsed_df = _read_parsed_lines(spark, data_dir)
    return parsed_df.select(
        "line_id", "matched", parse.captured_fields(parsed_df).alias("fields")
    )


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched line's event time in UTC, the field it was derived from, and the ingestion lag."""
    event_time_df = enrich.add_event_time(
        enrich.cast_log_columns(_read_parsed_lines(spark, data_dir).filter("matched"))
    )
    lag_millis = enrich.read_lag_millis().alias("lag_millis")
    return event_time_df.select(
        "line_id", "time_source", "tp_timestamp", "tp_date", lag_millis
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to a new quarantine table, and return them."""
    rejected_df = enrich.rejected_rows(
        enrich.assess(_read_parsed_lines(spark, data_dir)), "line_id", "file_path"
    )
    quarantine_dir = quarantine_dir or new_work_folder(spark, "quarantine")
    rejected_df.hint("rebalance").write.parquet(quarantine_dir)
    return spark.read.schema(rejected_df.schema).parquet(quarantine_dir)


def enrich_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's IP address, domain and username arrays, used to search across logs."""
    requests_df = enrich.accepted_rows(
        enrich.assess(_read_parsed_lines(spark, data_dir))
    )
    return requests_df.select(
        "line_id", "tp_source_ip", "tp_ips", "tp_domains", "tp_akas", "tp_usernames"
    )


def validate_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each configured format's validation errors and how many of its lines it matches."""
    return audits.validate_formats(
        _read_lines(spark, data_dir), read_formats(spark, data_dir)
    )


def detect_source_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the best-matching format for each live file, to identify files configured with the wrong one."""
    return audits.detect_source_format(
        _read_lines(spark, data_dir), read_formats(spark, data_dir)
    )
