"""Jobs that read raw lines from a dataset's log files, for inspecting a source before its format is configured.

Each job restores the files under one partition's folders to the shared file system and scans them there. A null
``line`` marks a corrupt archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlake.config import Locations, Source
from hitlake.sources import files
from hitlake.sources.bundles import (
    filter_by_source_folders,
    restore_files,
    restored_locations,
)
from hitlake.sources.dataset import read_config, read_table
from hitlake.storage.scratch import new_work_folder


def _restore_source(
    spark: SparkSession, data_dir: str, partition: str
) -> tuple[Source, Locations]:
    source = read_config(spark, data_dir).partition(partition).source
    folder = new_work_folder(spark, "files")
    restore_files(
        filter_by_source_folders([source], read_table(spark, data_dir, "log_files")),
        folder,
    )
    return source, restored_locations(folder)


def scan_lines(spark: SparkSession, data_dir: str, partition: str = "web") -> DataFrame:
    """Read lines from every file under a partition's first folder, regardless of file name."""
    source, locations = _restore_source(spark, data_dir, partition)
    if not source.prefixes:
        return files.scan_source(spark, source)
    return files.scan_lines(spark, source.prefixes[0], locations)


def scan_file_layout(
    spark: SparkSession, data_dir: str, partition: str = "web"
) -> DataFrame:
    """Read lines from the files whose names match a partition's file pattern."""
    source, locations = _restore_source(spark, data_dir, partition)
    return files.scan_file_layout(spark, source.prefixes, source.file_layout, locations)


def scan_multi_path(
    spark: SparkSession, data_dir: str, partition: str = "multi_server"
) -> DataFrame:
    """Read lines from the files under all of a partition's folders."""
    source, locations = _restore_source(spark, data_dir, partition)
    return files.scan_multi_path(spark, source.prefixes, locations)


def scan_gzip(
    spark: SparkSession, data_dir: str, partition: str = "gzip_archive"
) -> DataFrame:
    """Read lines from the gzip files in a partition's folders."""
    source, locations = _restore_source(spark, data_dir, partition)
    return files.scan_gzip(spark, source.prefixes, locations)


def scan_zip(
    spark: SparkSession, data_dir: str, partition: str = "zip_archive"
) -> DataFrame:
    """Read lines from the ZIP archives in a partition's folders."""
    source, locations = _restore_source(spark, data_dir, partition)
    return files.scan_zip(spark, source.prefixes, locations)


def scan_object_store(
    spark: SparkSession, data_dir: str, partition: str = "object_store"
) -> DataFrame:
    """Read lines from the objects under a partition's bucket prefix."""
    source, locations = _restore_source(spark, data_dir, partition)
    if not source.prefixes:
        return files.scan_source(spark, source)
    bucket, _, prefix = source.prefixes[0].removeprefix("s3://").partition("/")
    return files.scan_object_store(spark, bucket, prefix, locations)
