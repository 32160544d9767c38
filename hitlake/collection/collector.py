"""Collect the configured partitions into a request table."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode

from hitlake.collection.following import TrackedFiles, track_files, as_new_files
from hitlake.collection.portions import (
    StagedBatch,
    iter_file_batches,
    retract_partial_lines,
    stage_batch,
)
from hitlake.collection.progress import ALL_TIME, BLOCK_BYTES, Run, TimeRange
from hitlake.config import Config, ConfigError, Partition
from hitlake.formats import FormatError
from hitlake.functions.measures import sums, time_bounds, total_bytes_sent
from hitlake.operators.selection import collect_filter
from hitlake.session import create_local_df
from hitlake.sources.files import (
    get_file_systems,
    folder_uri,
    list_files,
    root_folders,
    matching_partitions,
)
from hitlake.sources.stores import CredentialError
from hitlake.storage.folder import TemporaryFolder
from hitlake.storage.requests import RequestTable
from hitlake.storage.table import parse_partition_values

logger = logging.getLogger(__name__)


class UnreachableSourceError(ConfigError):
    """Raised when a partition's profile cannot access its source bucket."""


class Collector:
    """Ingests each line of the configured sources exactly once, however runs are repeated or split up.

    A run lists the files, joins them with the recorded progress and processes the pending ones in batches.
    ``portion_files`` limits the paths held in memory, and ``portion_bytes`` limits the work lost on failure.
    Request times are recorded for each ``block_bytes`` block of a file, which is the smallest unit of reparsing.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: Config,
        root: str,
        portion_files: int = 20_000,
        portion_bytes: int = 2 << 40,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.spark = spark
        self.config = config
        self.table = RequestTable(spark, root)
        self.portion_files = portion_files
        self.portion_bytes = portion_bytes
        self.block_bytes = block_bytes
        self._root = root
        # State of the latest run, used by report().
        self._outcomes: dict[str, str] = {}
        self._written: list[str] = []

    def collect(
        self,
        partition_name: str | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
        live: bool = False,
    ) -> None:
        """Append the requests in ``[start, end)`` that no earlier run has stored.

        If ``partition_name`` is given, only that partition is collected, and its format and profile must be usable.
        Otherwise, partitions with an unusable format or profile are skipped. Pass ``live`` if files may still be
        written to: a trailing line without LF is then deferred to a later run. Without ``live``, that line is ingested
        as is and replaced if it later grows.
        """
        for batch in self.write_portions(
            self.begin(partition_name, TimeRange.between(start, end), live)
        ):
            self.record([batch])

    def recollect(
        self, partition_name: str, first_day: date, last_day: date, live: bool = False
    ) -> None:
        """Atomically overwrite one partition's rows for a range of UTC dates with the current data in its files.

        Only files that contain these dates or have changed are opened.
        """
        days = [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]
        run = self.begin(
            partition_name, TimeRange.of_days(first_day, last_day), live, again=True
        )
        self.record(
            self.write_portions(run),
            replaced=self.table.folders("requests", [partition_name], days),
        )

    def begin(
        self,
        partition_name: str | None = None,
        time_range: TimeRange = ALL_TIME,
        live: bool = False,
        again: bool = False,
    ) -> Run:
        """Validate the formats, profiles and filters before any line is read, and allocate the next run number."""
        self._outcomes, self._written, partitions = {}, [], {}
        for partition in (
            self.config.partitions
            if partition_name is None
            else [self.config.partition(partition_name)]
        ):
            try:
                self._check(partition)
                self._outcomes[partition.name], partitions[partition.name] = (
                    "collected",
                    partition,
                )
            except (ConfigError, CredentialError, FormatError) as error:
                if partition_name is not None:
                    raise
                logger.warning("skipping partition %r: %s", partition.name, error)
                self._outcomes[partition.name] = (
                    "unreachable"
                    if isinstance(error, UnreachableSourceError)
                    else "refused"
                )
        return Run(
            self.table.next_run(), partitions, time_range, live, again, self.block_bytes
        )

    def _check(self, partition: Partition) -> None:
        """Validate a partition's configuration. Each step raises if the setting it uses is invalid."""
        self.config.format_of(partition)
        locations = self.config.locations_of(partition.profile)
        file_systems = get_file_systems(self.spark, locations)
        for root in root_folders([partition.source]):
            file_systems.locate(folder_uri(self.spark, root, locations))
            bucket = re.match("s3://[^/]*/", root) if locations.is_profile else None
            if bucket and not file_systems.reaches(
                folder_uri(self.spark, bucket[0], locations)
            ):
                raise UnreachableSourceError(
                    f"profile {partition.profile!r} does not reach {bucket[0]}"
                )
        if partition.row_filter is not None:
            collect_filter(self.table.stored.read([]), partition.row_filter)

    def write_portions(self, run: Run) -> Iterator[StagedBatch]:
        """Lazily stage the rows of the run's pending files, one batch per iteration."""
        for profile in dict.fromkeys(
            partition.profile for partition in run.partitions.values()
        ):
            partitions = {
                name: p for name, p in run.partitions.items() if p.profile == profile
            }
            locations = self.config.locations_of(profile)
            file_systems = get_file_systems(self.spark, locations)
            listing_df = list_files(
                self.spark,
                [partition.source for partition in partitions.values()],
                locations,
            )
            selected_df = listing_df.withColumn(
                "tp_partition", explode(matching_partitions(partitions.values()))
            )
            with TemporaryFolder(self.spark, self._root, "_listing") as temp_dir:
                if self.table.folders("progress", partitions):
                    tracked = track_files(
                        selected_df,
                        self.table.progress(partitions),
                        run,
                        file_systems,
                        temp_dir,
                    )
                else:
                    tracked = TrackedFiles(as_new_files(selected_df))
                for files in iter_file_batches(
                    tracked.files, self.portion_files, self.portion_bytes
                ):
                    with TemporaryFolder(
                        self.spark, temp_dir.uri, "portion"
                    ) as batch_dir:
                        batch = stage_batch(
                            self.table,
                            self.config,
                            run,
                            files,
                            tracked.unpacked,
                            batch_dir,
                        )
                    yield batch

    def record(
        self, batches: Iterable[StagedBatch], replaced: Sequence[str] = ()
    ) -> None:
        """Commit the rows and progress of staged batches atomically, so neither is visible without the other."""
        added_folders, partial_line_files, rewritten_folders, stale_folders = (
            [],
            [],
            [],
            [],
        )
        for batch in batches:
            added_folders += batch.folders
            partial_line_files += [
                file for file in batch.files if file.half_line is not None
            ]
        if partial_line_files:
            rewritten_folders, stale_folders = retract_partial_lines(
                self.table, self.config, batch.run, partial_line_files, spared=replaced
            )
        self.table.stored.publish(
            [*added_folders, *rewritten_folders], [*replaced, *stale_folders]
        )
        self._written += added_folders
        if any(
            parse_partition_values(folder)["kind"] == "damaged"
            for folder in added_folders
        ):
            logger.warning(
                "some archives are damaged and gave no rows; the table's damaged_files() lists them"
            )

    def report(self) -> DataFrame:
        """Return per-partition metrics for this collector's latest run, reading only the data that run wrote.

        The ``outcome`` is ``collected``, ``refused`` for an unusable format or profile, or ``unreachable``.
        """
        report_df = create_local_df(
            self.spark,
            list(self._outcomes.items()),
            "tp_partition string, outcome string",
        )

        def aggregate_by_partition(kind: str, *agg_exprs: Column) -> DataFrame:
            return (
                self.table.rows_in(kind, self._written)
                .groupBy("tp_partition")
                .agg(*agg_exprs)
            )

        file_metrics_df = aggregate_by_partition(
            "progress", count("*").alias("file_count"), *sums("filtered_lines")
        )
        rejected_metrics_df = aggregate_by_partition(
            "rejected", count("*").alias("rejected_lines")
        )
        request_metrics_df = aggregate_by_partition(
            "requests",
            count("*").alias("stored_rows"),
            *time_bounds("first_time", "last_time"),
            total_bytes_sent(),
        )
        for metrics_df in (file_metrics_df, rejected_metrics_df, request_metrics_df):
            report_df = report_df.join(metrics_df, "tp_partition", "left")
        return report_df.fillna(
            0, ["file_count", "rejected_lines", "filtered_lines", "stored_rows"]
        ).selectExpr(
            "tp_partition AS partition_name",
            "outcome",
            "file_count",
            "rejected_lines",
            "filtered_lines",
            "stored_rows",
            "first_time",
            "last_time",
            "total_bytes_sent",
        )


def collect_partitions(
    spark: SparkSession, config: Config, root: str, partition_name: str | None = None
) -> DataFrame:
    """Collect all partitions, or only ``partition_name`` if given, and return ``Collector.report``."""
    collector = Collector(spark, config, root)
    collector.collect(partition_name)
    return collector.report()


def collect_incremental(
    spark: SparkSession,
    config: Config,
    root: str,
    partition_name: str,
    live: bool = False,
) -> DataFrame:
    """Incrementally collect one partition and return only the requests added by this run."""
    collector = Collector(spark, config, root)
    collector.collect(partition_name, live=live)
    return collector.table.requests([partition_name]).filter(
        col("tp_run") == collector.table.stored.notes["runs"]
    )


def recollect(
    spark: SparkSession,
    config: Config,
    root: str,
    partition_name: str,
    first_day: date,
    last_day: date,
) -> None:
    """Reprocess a date range of one partition; see ``Collector.recollect``."""
    Collector(spark, config, root).recollect(partition_name, first_day, last_day)
