"""Jobs that collect a dataset's log files using its configured partitions and formats.

The dataset bundles its files in one table. A job restores the files under the partition's folders to the shared file
system, collects them into a new request table, and queries that table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    isnull,
    lit,
)

from hitlake.collection import audits, search
from hitlake.collection.collector import Collector
from hitlake.config import Config, Partition, Source, partitions_from_table
from hitlake.formats import COMBINED, LogFormat
from hitlake.functions.measures import time_bounds, total_bytes_sent
from hitlake.functions.times import timestamp
from hitlake.operators.traffic import request_summary
from hitlake.schema import LOG_COLUMNS
from hitlake.session import create_local_df
from hitlake.sources.bundles import (
    filter_by_source_folders,
    restore_files,
    restored_locations,
)
from hitlake.sources.dataset import (
    read_config,
    read_formats,
    read_live_files,
    read_live_runs,
    read_log,
    read_named_formats,
    read_table,
)
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.requests import TABLE_NAME, RequestTable
from hitlake.storage.scratch import temporary_folder, new_work_folder

_ORIGIN_COLUMNS = ("tp_source_location", "tp_timestamp")
_REQUEST_COLUMNS = (
    "request_method",
    "request_uri",
    "server_protocol",
    "status",
    "body_bytes_sent",
)
_HEADER_COLUMNS = ("http_referer", "http_user_agent")
_COMBINED_COLUMNS = (
    *_ORIGIN_COLUMNS,
    "remote_addr",
    "remote_user",
    *_REQUEST_COLUMNS,
    *_HEADER_COLUMNS,
)

# Default time ranges for the jobs below.
_WEEKEND = (datetime(2025, 3, 29), datetime(2025, 3, 31))
_LONG_WEEKEND = (datetime(2025, 3, 28, 12), datetime(2025, 4, 1, 6, 30))

# The bucket each account's profile can access, and partitions with both valid and misconfigured profiles.
_BUCKET_BY_PROFILE = {"logging": "weblogs.example", "archive": "backups.example"}
_ACCOUNT_PARTITIONS = (
    Partition("site", Source.bucket("weblogs.example", "logs/"), profile="logging"),
    Partition("backup", Source.bucket("backups.example", "logs/"), profile="archive"),
    Partition("crossed", Source.bucket("backups.example", "logs/"), profile="logging"),
    Partition("old", Source.bucket("weblogs.example", "logs-old/"), profile="retired"),
)

# Variant of the combined layout for servers that backslash-escape quotes in header values.
ESCAPED_FORMAT = LogFormat(
    "escaped",
    r'^(?P<remote_addr>[^ ]*) - (?P<remote_user>[^ ]*) \[(?P<time_local>[^\]]*)\] "(?P<request_method>[^ ]+) '
    r'(?P<request_uri>[^ ]+) (?P<server_protocol>[^ ]+)" (?P<status>[^ ]*) (?P<body_bytes_sent>[^ ]*) '
    r'"(?P<http_referer>(?:[^"\\]|\\.)*)" "(?P<http_user_agent>(?:[^"\\]|\\.)*)"',
    kind="regex",
)

# Threat-hunting patterns that analysts run against raw lines.
HUNTING_RULES = {
    "injection": r"(?i)^(?:.|\n)*?(?P<evidence>union(?:(?:\+|%20| )+|all)+select)",
    "scanner": r'(?i)^(?:.|\n)* "(?:\\.|[^"])*?(?P<evidence>(?:sqlmap|nikto)/[0-9.]+)',
    "traversal": r"(?i)^(?:[^ ]+ ?)*(?P<evidence>(?:\.|%2e){2}(?:/|%2f)[^ ]*)",
}


@dataclass(frozen=True)
class LandingZone:
    """A staging folder for restoring bundled ``files``, which are then collected into the table at ``root``."""

    config: Config
    files: DataFrame
    folder: str
    root: str

    def receive(self, files_df: DataFrame) -> None:
        restore_files(files_df, self.folder)

    def collector(self, **options) -> Collector:
        """Create a collector whose only state is what earlier collectors persisted in the table."""
        return Collector(self.files.sparkSession, self.config, self.root, **options)


@contextmanager
def landing(
    spark: SparkSession, data_dir: str, only: str | None = None
) -> Iterator[LandingZone]:
    """Yield an empty landing zone for one or all partitions. Its folder is deleted on exit; its table is kept."""
    config = read_config(spark, data_dir)
    partitions = config.partitions if only is None else [config.partition(only)]
    files_df = filter_by_source_folders(
        [partition.source for partition in partitions],
        read_table(spark, data_dir, "log_files"),
    )
    with temporary_folder(spark, "landing") as folder:
        landing_config = replace(config, locations=restored_locations(folder.uri))
        yield LandingZone(
            landing_config, files_df, folder.uri, new_work_folder(spark, "requests")
        )


def collect_dataset(
    spark: SparkSession,
    data_dir: str,
    only: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> Collector:
    """Collect all partitions, or the one named ``only``, optionally within a time range, into a new table."""
    with landing(spark, data_dir, only) as landing_zone:
        landing_zone.receive(landing_zone.files)
        collector = landing_zone.collector()
        collector.collect(only, start, end)
    return collector


def _collect_partition(
    spark: SparkSession, data_dir: str, partition: str, *columns: str
) -> DataFrame:
    return (
        collect_dataset(spark, data_dir, partition)
        .table.requests()
        .selectExpr(*columns)
    )


def collect_access_log(
    spark: SparkSession, data_dir: str, partition: str = "web"
) -> DataFrame:
    """Collect typed, enriched requests from files in the default layout."""
    enriched_cols = (
        "tp_partition",
        *_ORIGIN_COLUMNS,
        "tp_date",
        "tp_source_ip",
        "tp_ips",
        "tp_usernames",
    )
    log_cols = (
        "remote_addr",
        "remote_user",
        "time_local",
        *_REQUEST_COLUMNS,
        *_HEADER_COLUMNS,
    )
    return _collect_partition(spark, data_dir, partition, *enriched_cols, *log_cols)


def collect_custom_layout(
    spark: SparkSession, data_dir: str, partition: str = "proxy"
) -> DataFrame:
    """Collect requests from files whose layout populates every log column, including all identifier arrays."""
    identifier_cols = ("tp_ips", "tp_domains", "tp_akas", "tp_usernames")
    return _collect_partition(
        spark,
        data_dir,
        partition,
        *_ORIGIN_COLUMNS,
        *identifier_cols,
        *LOG_COLUMNS.names,
    )


def collect_minimal_layout(
    spark: SparkSession, data_dir: str, partition: str = "minimal"
) -> DataFrame:
    """Collect requests from files with a five-field layout; columns missing from the layout are null."""
    log_cols = ("time_local", "request_uri", "status", "body_bytes_sent", "remote_addr")
    missing_cols = ("request_method", "http_user_agent", "request_time")
    return _collect_partition(
        spark, data_dir, partition, *_ORIGIN_COLUMNS, *log_cols, *missing_cols
    )


def collect_regex_format(
    spark: SparkSession, data_dir: str, partition: str = "balancer"
) -> DataFrame:
    """Collect requests from files that can only be parsed with a regular expression."""
    log_cols = (
        "remote_addr",
        "host",
        *_REQUEST_COLUMNS,
        "upstream_addr",
        "http_cookie",
    )
    return _collect_partition(spark, data_dir, partition, *_ORIGIN_COLUMNS, *log_cols)


def collect_http_errors(
    spark: SparkSession, data_dir: str, partition: str = "http_errors"
) -> DataFrame:
    """Collect the requests that pass a partition's row filter."""
    return _collect_partition(spark, data_dir, partition, *_COMBINED_COLUMNS)


def collect_multi_server(
    spark: SparkSession, data_dir: str, partition: str = "multi_server"
) -> DataFrame:
    """Collect requests from several servers' folders as a single source."""
    return _collect_partition(spark, data_dir, partition, *_COMBINED_COLUMNS)


def collect_gzip_archives(
    spark: SparkSession, data_dir: str, partition: str = "gzip_archive"
) -> DataFrame:
    """Collect requests from gzip files. Corrupt files are reported and do not fail the job."""
    return _collect_partition(spark, data_dir, partition, *_COMBINED_COLUMNS)


def collect_zip_archives(
    spark: SparkSession, data_dir: str, partition: str = "zip_archive"
) -> DataFrame:
    """Collect requests from all members of ZIP archives. Corrupt archives are reported and do not fail the job."""
    return _collect_partition(spark, data_dir, partition, *_COMBINED_COLUMNS)


def collect_object_store(
    spark: SparkSession, data_dir: str, partition: str = "object_store"
) -> DataFrame:
    """Collect requests from the compressed and uncompressed objects under a bucket prefix."""
    return _collect_partition(spark, data_dir, partition, *_COMBINED_COLUMNS)


def collect_all_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every partition with its own source, format and filter into one table, and report on each."""
    return collect_dataset(spark, data_dir).report()


def collect_and_summarize(
    spark: SparkSession, data_dir: str, partition: str = "web"
) -> DataFrame:
    """Collect raw files into a table, then count its requests per client, method, URI and status."""
    table = collect_dataset(spark, data_dir, partition).table
    return request_summary(table.sql(f"TABLE {TABLE_NAME}"))


def collect_time_range(
    spark: SparkSession,
    data_dir: str,
    partition: str = "web",
    start: datetime | None = _LONG_WEEKEND[0],
    end: datetime | None = _LONG_WEEKEND[1],
) -> DataFrame:
    """Collect and store only the requests from ``start`` (inclusive) to ``end`` (exclusive)."""
    return (
        collect_dataset(spark, data_dir, partition, start, end)
        .table.requests()
        .selectExpr(*_COMBINED_COLUMNS)
    )


def collect_extend_range(
    spark: SparkSession,
    data_dir: str,
    partition: str = "web",
    ranges: tuple[tuple[datetime | None, datetime | None], ...] = (
        _WEEKEND,
        _LONG_WEEKEND,
        _WEEKEND,
        (None, None),
    ),
) -> DataFrame:
    """Collect each time range in order into the same table, and return the rows and bytes added per run and date."""
    with landing(spark, data_dir, partition) as landing_zone:
        landing_zone.receive(landing_zone.files)
        for start, end in ranges:
            landing_zone.collector().collect(partition, start, end)
    grouped = (
        landing_zone.collector()
        .table.requests()
        .groupBy(col("tp_run").cast("int").alias("run_no"), "tp_date")
    )
    return grouped.agg(
        count("*").alias("added_rows"), F.sum("body_bytes_sent").alias("added_bytes")
    )


def collect_incremental(
    spark: SparkSession,
    data_dir: str,
    partition: str = "web",
    run_times: tuple[datetime, ...] = (
        datetime(2025, 3, 29),
        datetime(2025, 4, 1),
        datetime.max,
        datetime.max,
    ),
) -> DataFrame:
    """Incrementally collect the files available at each of ``run_times``, and report which run ingested each file."""
    modified_at = col("modified_at")
    with landing(spark, data_dir, partition) as landing_zone:
        for prev_time, run_time in zip(
            (datetime.min, *run_times), run_times, strict=False
        ):
            if prev_time < run_time:
                landing_zone.receive(
                    landing_zone.files.filter(
                        (modified_at >= timestamp(prev_time))
                        & (modified_at < timestamp(run_time))
                    )
                )
            landing_zone.collector().collect(partition)
    grouped = (
        landing_zone.collector()
        .table.requests()
        .groupBy("tp_source_location", col("tp_run").cast("int").alias("run_no"))
    )
    return grouped.agg(
        count("*").alias("row_count"), *time_bounds("first_time", "last_time")
    )


def collect_rotated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the rotating logs in ``live_files`` across all runs; return each request with the run that ingested it.

    Each run uses a new collector that sees only that run's file snapshot. The last run also ingests unterminated lines.
    """
    catch_all_partition = Partition("rotating", Source.folders(["/"]))
    formats = read_formats(spark, data_dir)
    root = new_work_folder(spark, "requests")
    run_numbers = read_live_runs(spark, data_dir)
    for run_no in run_numbers:
        with temporary_folder(spark, "landing") as folder:
            restore_files(read_live_files(spark, data_dir, run_no), folder.uri)
            config = Config(
                (catch_all_partition,), formats, restored_locations(folder.uri)
            )
            Collector(spark, config, root).collect(
                catch_all_partition.name, live=run_no != run_numbers[-1]
            )
    run_no = element_at(
        lit(run_numbers).cast("array<int>"), col("tp_run").cast("int")
    ).alias("run_no")
    log_cols = (
        "remote_addr",
        "request_method",
        "request_uri",
        "status",
        "body_bytes_sent",
        "http_user_agent",
    )
    return (
        RequestTable(spark, root).requests().select(run_no, *_ORIGIN_COLUMNS, *log_cols)
    )


def collect_named_profiles(
    spark: SparkSession,
    data_dir: str,
    partitions: Sequence[Partition] = _ACCOUNT_PARTITIONS,
    bucket_by_profile: Mapping[str, str] = _BUCKET_BY_PROFILE,
) -> DataFrame:
    """Collect the buckets of several accounts in one run, using each source's own profile, and report per partition.

    Each profile is mounted on a separate folder that contains only its account's bucket.
    """
    files_df = read_table(spark, data_dir, "log_files")
    profiles = {}
    with temporary_folder(spark, "accounts") as folder:
        for index, (profile, bucket) in enumerate(bucket_by_profile.items()):
            profiles[profile] = restored_locations(mount_uri := f"{folder.uri}/{index}")
            HadoopFolder(spark, profiles[profile].resolve(f"s3://{bucket}/")).make("")
            restore_files(
                filter_by_source_folders([Source.bucket(bucket)], files_df), mount_uri
            )
        config = Config(
            tuple(partitions), read_formats(spark, data_dir), profiles=profiles
        )
        collector = Collector(spark, config, new_work_folder(spark, "requests"))
        collector.collect()
    profiles_df = create_local_df(
        spark,
        [(p.name, p.profile) for p in partitions],
        "partition_name string, profile string",
    )
    return profiles_df.join(collector.report(), "partition_name").drop(
        "filtered_lines", "first_time", "last_time"
    )


def collect_resume_after_stop(
    spark: SparkSession, data_dir: str, partition: str = "multi_server"
) -> DataFrame:
    """Simulate a crash between write and checkpoint in a two-batch collection, then resume with a new collector.

    The last batch's rows are written but its progress is not recorded. The counts per file and date show that every
    line is still stored exactly once.
    """
    with landing(spark, data_dir, partition) as landing_zone:
        landing_zone.receive(landing_zone.files)
        matched_files_df = landing_zone.files.filter(
            col("file_path").rlike(
                landing_zone.config.partition(partition).source.path_regex()
            )
        )
        file_count = matched_files_df.count()
        interrupted_collector = landing_zone.collector(
            portion_files=max(1, math.ceil(file_count / 2))
        )
        batches = interrupted_collector.write_portions(
            interrupted_collector.begin(partition)
        )
        if file_count > 1:
            interrupted_collector.record(islice(batches, 1))
        next(batches, None)
        batches.close()

        restarted_collector = landing_zone.collector()
        restarted_collector.collect(partition)
    grouped = restarted_collector.table.requests().groupBy(
        "tp_source_location", "tp_date"
    )
    distinct_ids = count_distinct("tp_id").alias("distinct_ids")
    return grouped.agg(count("*").alias("row_count"), distinct_ids, total_bytes_sent())


def recollect_days(
    spark: SparkSession,
    data_dir: str,
    partition: str = "web",
    first_day: date = date(2025, 3, 26),
    last_day: date = date(2025, 3, 29),
    num_runs: int = 2,
) -> DataFrame:
    """Store the dataset's log, overwrite a date range of one partition from its files, and count old and new rows.

    The overwrite is idempotent, so a retry does not change the counts.
    """
    with landing(spark, data_dir, partition) as landing_zone:
        landing_zone.receive(landing_zone.files)
        landing_zone.collector().table.append(read_log(spark, data_dir))
        for _ in range(num_runs):
            landing_zone.collector().recollect(partition, first_day, last_day)
    grouped = (
        landing_zone.collector().table.requests().groupBy("tp_partition", "tp_date")
    )
    retained_count = count_if(isnull("tp_run")).alias("kept_rows")
    return grouped.agg(
        count("*").alias("row_count"), retained_count, total_bytes_sent()
    )


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files each partition would collect, and the files that match no partition."""
    partitions = partitions_from_table(read_table(spark, data_dir, "log_partitions"))
    return audits.source_file_inventory(
        read_table(spark, data_dir, "log_files"), partitions
    )


def collection_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how collection would handle the lines of every source file."""
    return audits.collection_quality_report(
        read_table(spark, data_dir, "log_files"), read_config(spark, data_dir)
    )


def preview_format_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview switching the latest live files from the combined format to ``proxy`` or ``ESCAPED_FORMAT``."""
    current_format, proxy_format = read_named_formats(
        spark, data_dir, COMBINED.name, "proxy"
    )
    return audits.preview_format_change(
        _read_latest_live_files(spark, data_dir),
        current_format,
        [proxy_format, ESCAPED_FORMAT],
    )


def search_raw_logs(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = HUNTING_RULES
) -> DataFrame:
    """Return the lines in pending and live files that match each rule, and whether any format can parse them."""
    pending_files_df = read_table(spark, data_dir, "log_files").select(
        "file_path", "content"
    )
    catch_all_source = Source("file", ("/", "s3://"))
    formats = read_formats(spark, data_dir)
    with temporary_folder(spark, "landing") as folder:
        restore_files(
            pending_files_df.union(_read_latest_live_files(spark, data_dir)), folder.uri
        )
        return search.search_raw_logs(
            spark, catch_all_source, rules, formats, restored_locations(folder.uri)
        ).hits


def _read_latest_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_live_files(
        spark, data_dir, max(read_live_runs(spark, data_dir), default=None)
    )
