"""Readers for the input dataset of the built-in jobs: a folder with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hitlake.config import Config, formats_from_table, partitions_from_table
from hitlake.formats import LogFormat
from hitlake.schema import COMMON_COLUMNS, LOG_COLUMNS

_PROVENANCE_COLUMNS = (
    "tp_id",
    "tp_timestamp",
    "tp_ingest_timestamp",
    "tp_partition",
    "tp_index",
    "tp_source_location",
)

SCHEMAS = {
    "access_log": StructType(
        [*(COMMON_COLUMNS[name] for name in _PROVENANCE_COLUMNS), *LOG_COLUMNS]
    ),
    "log_files": "file_path string, modified_at timestamp_ntz, content binary",
    "log_lines": "line_id bigint, file_path string, format_name string, read_at timestamp_ntz, line string",
    "log_partitions": (
        "partition_name string, source_type string, paths array<string>, bucket_name string, key_prefix string, "
        "file_layout string, format_name string, row_filter string"
    ),
    "log_formats": "format_name string, format_type string, layout string, description string",
    "watchlist": "entry_id bigint, kind string, needle string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "request_labels": "tp_id string, label string",
    "ip_ranges": "range_id bigint, first_ip bigint, last_ip bigint, territory string",
    "live_files": "snapshot_id bigint, run_no int, file_path string, content binary",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously ingested requests."""
    return read_table(spark, data_dir, "access_log")


def read_formats(spark: SparkSession, data_dir: str) -> tuple[LogFormat, ...]:
    return formats_from_table(read_table(spark, data_dir, "log_formats"))


def read_named_formats(
    spark: SparkSession, data_dir: str, *names: str
) -> list[LogFormat]:
    """Look up formats by name. An unknown name gives an empty format, which is rejected downstream."""
    formats_by_name = {
        log_format.name: log_format for log_format in read_formats(spark, data_dir)
    }
    return [formats_by_name.get(name, LogFormat(name, "")) for name in names]


def read_live_runs(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the sorted run numbers for which ``live_files`` has snapshots of the rotating log folders."""
    return sorted(
        row.run_no
        for row in read_table(spark, data_dir, "live_files")
        .select("run_no")
        .distinct()
        .collect()
    )


def read_live_files(
    spark: SparkSession, data_dir: str, run_no: int | None
) -> DataFrame:
    """Return ``file_path`` and ``content`` from the latest snapshot of each file in the given run."""
    snapshots_df = read_table(spark, data_dir, "live_files").filter(
        col("run_no") == run_no
    )
    latest_df = snapshots_df.groupBy("file_path").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )
    return snapshots_df.join(
        latest_df, ["file_path", "snapshot_id"], "left_semi"
    ).select("file_path", "content")


def read_config(spark: SparkSession, data_dir: str) -> Config:
    return Config(
        partitions_from_table(read_table(spark, data_dir, "log_partitions")),
        read_formats(spark, data_dir),
    )
