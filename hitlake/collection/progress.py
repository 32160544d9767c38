"""Determine what a run still has to read from the progress recorded by earlier runs.

Progress has two dimensions: files appear and grow, and runs request different time ranges. Each record therefore
covers one file up to the byte offset ``stop``, for one range of request times. Every file and every block within it
also stores its min and max request time, so later runs open only the relevant files and parse only the relevant
blocks. Lines are never deduplicated by content, because identical lines are real traffic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    exists,
    expr,
    greatest,
    isnotnull,
    least,
    when,
)

from hitlake.config import Partition
from hitlake.functions.times import to_naive_utc, timestamp

BLOCK_BYTES = 1 << 20
FILE_KEY_COLUMNS = ["tp_partition", "file_id"]


class TimeRange(NamedTuple):
    """A half-open range ``[start, end)`` of request times, in UTC."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    @classmethod
    def between(cls, start: datetime | None, end: datetime | None) -> TimeRange:
        bounds = cls(
            to_naive_utc(start or datetime.min), to_naive_utc(end or datetime.max)
        )
        if bounds.start > bounds.end:
            raise ValueError(f"the range starts at {start}, after its end at {end}")
        return bounds

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> TimeRange:
        end = (
            None
            if last_day == date.max
            else datetime.combine(last_day + timedelta(days=1), time())
        )
        return cls.between(datetime.combine(first_day, time()), end)


ALL_TIME = TimeRange()


@dataclass(frozen=True)
class Run:
    """A single collector invocation. With ``again``, requests that were already collected are reprocessed."""

    number: int
    partitions: dict[str, Partition]
    wanted: TimeRange = ALL_TIME
    live: bool = False
    again: bool = False
    block_bytes: int = BLOCK_BYTES


def get_known_files(progress_df: DataFrame) -> DataFrame:
    """Return the latest progress record for each file, with all of its known ``paths`` and its ``history``.

    ``history`` holds the ``stop`` offset reached for each time range (``start`` to ``end``) that runs have requested.
    """
    state_columns = (
        "tp_run, file_path, size, modified, taken, has_rest, first_time, last_time"
    )
    return (
        progress_df.groupBy(
            *FILE_KEY_COLUMNS,
            col("range_start").alias("start"),
            col("range_end").alias("end"),
        )
        .agg(
            expr(f"max(struct({state_columns})) AS latest"),
            collect_set("file_path").alias("paths"),
        )
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.max("latest").alias("latest"),
            expr("collect_list(struct(latest.taken.stop, start, end)) AS history"),
            expr("array_distinct(flatten(collect_list(paths))) AS paths"),
        )
        .select(*FILE_KEY_COLUMNS, "latest.*", "history", "paths")
    )


def request_time() -> Column:
    """Clamp ``tp_timestamp`` to the bounds of ``TimeRange``, since a zone offset can push it just outside them."""
    min_time = timestamp(datetime.min)
    max_time = timestamp(datetime.max - datetime.resolution)
    return when(
        isnotnull("tp_timestamp"), least(greatest("tp_timestamp", min_time), max_time)
    )


def _covering_history(stop_column: str, run: Run) -> Column:
    """Return the ``history`` entries that overlap the run's time range and reach the offset in ``stop_column``."""
    start, end = map(timestamp, run.wanted)
    return F.filter(
        "history",
        lambda entry: (entry.stop >= col(stop_column))
        & (entry.start < end)
        & (entry.end > start)
        & (not run.again),
    )


def is_in_run_range(ts: Column, run: Run) -> Column:
    """Return whether ``ts`` is in the run's range. Open ends aren't tested, keeping the parse stage's codegen small."""
    start, end = run.wanted
    meets_lower_bound = (ts >= timestamp(start)) | (start == ALL_TIME.start)
    return meets_lower_bound & ((ts < timestamp(end)) | (end == ALL_TIME.end))


def is_due(ts: Column, covered_ranges: Column, run: Run) -> Column:
    """Return whether ``ts`` is pending: within the run's time range and outside all ``covered_ranges``."""
    return is_in_run_range(ts, run) & ~exists(
        covered_ranges, lambda entry: (ts >= entry.start) & (ts < entry.end)
    )


def _has_pending_time(covered_ranges: Column, run: Run) -> Column:
    """Return whether any time from ``first_time`` to ``last_time`` is pending. Only range boundaries need testing."""
    boundaries = concat(
        array("first_time", timestamp(run.wanted.start)), covered_ranges.end
    )
    return exists(
        boundaries,
        lambda ts: ts.between(col("first_time"), col("last_time"))
        & is_due(ts, covered_ranges, run),
    )


def has_pending_requests(run: Run) -> Column:
    """Return whether the already ingested part of a known file may contain pending requests."""
    return _has_pending_time(_covering_history("taken.stop", run), run)


def get_pending_spans(files_df: DataFrame, blocks_df: DataFrame, run: Run) -> DataFrame:
    """Merge contiguous blocks that may hold pending requests into spans: ``file``, ``start``, ``stop``, ``covered``.

    If a block's last line has grown since it was ingested, that line belongs to the next block.
    """
    start, end = map(timestamp, run.wanted)
    in_range_df = blocks_df.filter(
        (col("first_time") < end) & (col("last_time") >= start)
    )
    file_blocks_df = in_range_df.join(
        files_df.select(*FILE_KEY_COLUMNS, "file", "taken", "history"), FILE_KEY_COLUMNS
    ).withColumns(
        {
            "covered": _covering_history("stop", run),
            "stop": expr("IF(stop = taken.stop, stop, complete)"),
        }
    )
    pending_df = file_blocks_df.filter("start < stop").filter(
        _has_pending_time(col("covered"), run)
    )
    gap_bytes = col("stop") - F.sum(col("stop") - col("start")).over(
        Window.partitionBy("file").orderBy("start")
    )
    contiguous_groups = pending_df.withColumn("skipped", gap_bytes).groupBy(
        "file", "covered", "skipped"
    )
    return contiguous_groups.agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).drop("skipped")
