"""Read, parse and write a bounded batch of files in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnull,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hitlake.collection.progress import (
    Run,
    get_pending_spans,
    is_due,
    is_in_run_range,
    request_time,
)
from hitlake.collection.traces import (
    FILE_CHANGED_ERROR_SQL,
    line_trace_columns,
    build_progress_records,
    aggregate_blocks,
)
from hitlake.config import Config, Locations, Partition
from hitlake.functions.text import any_of
from hitlake.operators.enrich import assess, enrich_provenance
from hitlake.operators.parse import parse_mixed
from hitlake.operators.shaping import filter_without_pushdown
from hitlake.schema import (
    TRACKED_FILES_SCHEMA,
    LOG_COLUMNS,
    REJECTED_LINES_SCHEMA,
    TRACE_SCHEMA,
)
from hitlake.session import create_local_df
from hitlake.sources import reading, tasks
from hitlake.sources.files import get_file_systems
from hitlake.sources.stores import FileSystems
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.requests import (
    SMALL_FILE_BYTES,
    STORED_LINES_SCHEMA,
    RequestTable,
    with_kind,
)
from hitlake.storage.scratch import materialized
from hitlake.storage.table import load_of, parse_partition_values

_FILES_SCHEMA = StructType(
    [TRACE_SCHEMA["file"], STORED_LINES_SCHEMA["format_name"], *TRACKED_FILES_SCHEMA]
)
_READ_SETTING_COLUMNS = (
    "file",
    "uri",
    "size",
    "file_path",
    "tp_partition",
    "format_name",
    "is_ordinary",
    "unread",
)
_PARTIAL_LINE_ORIGIN_SCHEMA = (
    "file_path string, tp_partition string, tp_source_location string, content bigint"
)
_TRACE_SCHEMA = StructType(
    [STORED_LINES_SCHEMA[name] for name in ("trace", "tp_timestamp")]
)
# Input bytes per salt bucket when writing skipped lines.
_LANE_BYTES = 64 << 20


@dataclass(frozen=True)
class StagedBatch:
    """A batch of files whose rows and progress are staged in ``folders``, invisible to readers until published."""

    run: Run
    files: Sequence[Row]
    folders: Sequence[str]


def iter_file_batches(
    tracked_files_df: DataFrame, max_files: int, max_bytes: int
) -> Iterator[list[Row]]:
    """Yield tracked files in batches, grouped by URI so that partitions sharing a file can share one read."""
    batch, batch_bytes = [], 0
    for file in (
        tracked_files_df.hint("rebalance", "uri")
        .sortWithinPartitions("uri")
        .toLocalIterator()
    ):
        batch.append(file)
        batch_bytes += file.size
        if len(batch) >= max_files or batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def stage_batch(
    table: RequestTable,
    config: Config,
    run: Run,
    files: Sequence[Row],
    extracted_df: DataFrame | None,
    scratch: HadoopFolder,
) -> StagedBatch:
    """Stage the pending rows and progress records for a batch of files that share one profile.

    The input is read once. Every new line is written with its trace: requests and rejected lines alongside their
    columns, and all other lines as ``skipped`` rows, which are deleted once the traces have been aggregated.
    """
    spark = table.spark
    partitions = _get_partitions(run, files)
    files_df = _build_files_df(spark, run, files)
    settings_df = files_df.select(*_READ_SETTING_COLUMNS)
    spans_df = settings_df.filter("unread IS NOT NULL").selectExpr(
        "*", "unread AS start", f"{tasks.MAX_OFFSET} AS stop"
    )
    is_pending = is_in_run_range(col("tp_timestamp"), run)
    if any(file.is_due for file in files):
        backfill_df = get_pending_spans(
            files_df.filter("is_due"), table.blocks(p.name for p in partitions), run
        )
        spans_df = materialized(
            settings_df.join(backfill_df, "file").unionByName(
                spans_df, allowMissingColumns=True
            ),
            scratch,
        )
        is_pending = when(isnull("covered"), is_pending).otherwise(
            is_due(request_time(), col("covered"), run)
        )
    else:
        spans_df = broadcast(spans_df)

    lines_df = _lines(
        spans_df,
        run,
        files,
        config.locations_of(partitions[0].profile),
        extracted_df,
        scratch,
    )
    rows = _with_trace(
        _parse_and_validate(lines_df, config, partitions), is_pending, partitions, run
    )
    rows = _with_provenance(
        (
            rows
            if _produces_large_files(files)
            else _rebalance_for_write(table, rows, files)
        ),
        partitions,
        run,
    )
    with reading.balanced_splits(
        spark, sum({file.uri: file.size for file in files}.values())
    ):
        folders = table.stage_lines(
            rows.withColumn("tp_id", expr("IF(kind = 'requests', tp_id, NULL)"))
        )

    traces_df = table.stored.read(folders, _TRACE_SCHEMA).select(
        "trace.*", request_time().alias("time")
    )
    blocks_df = materialized(
        aggregate_blocks(traces_df.filter("file IS NOT NULL"), files_df, run), scratch
    )
    skipped_folders = {
        folder
        for folder in folders
        if parse_partition_values(folder)["kind"] == "skipped"
    }
    table.stored.discard(skipped_folders)
    progress_folders = table.stage_progress(
        *build_progress_records(files_df, blocks_df, run)
    )
    return StagedBatch(
        run, files, [*sorted(set(folders) - skipped_folders), *progress_folders]
    )


def _get_partitions(run: Run, files: Sequence[Row]) -> list[Partition]:
    return [
        run.partitions[name] for name in sorted({file.tp_partition for file in files})
    ]


def _build_files_df(spark: SparkSession, run: Run, files: Sequence[Row]) -> DataFrame:
    """Build a DataFrame of the files, adding each one's batch index (``file``) and its partition's format name."""
    rows = [
        (index, run.partitions[file.tp_partition].format_name, *file)
        for index, file in enumerate(files)
    ]
    return create_local_df(spark, rows, _FILES_SCHEMA)


def _rebalance_for_write(
    table: RequestTable, rows: DataFrame, files: Sequence[Row]
) -> DataFrame:
    """Rebalance, salting skipped lines: they have no date key, and a filter or time range may skip nearly all lines."""
    num_buckets = sum(file.size for file in files) // _LANE_BYTES + 1
    salt = expr(
        f"IF(kind = 'skipped', pmod(hash(trace.file, trace.piece), {num_buckets}), 0)"
    )
    return table.rebalanced(rows.withColumn("lane", salt), "lane").drop("lane")


def _with_provenance(
    rows: DataFrame, partitions: Sequence[Partition], run: Run
) -> DataFrame:
    def lookup_by_partition(values: Sequence[str]) -> Column:
        by_name = map_from_arrays(lit(list(names)), lit(list(values)))
        return by_name[col("tp_partition")] if len(set(values)) > 1 else lit(values[0])

    names, *settings = zip(
        *((p.name, p.index, p.source.kind, p.source.name) for p in partitions),
        strict=True,
    )
    return enrich_provenance(
        rows, col("tp_partition"), *map(lookup_by_partition, settings), run.number
    )


def _lines(
    spans_df: DataFrame,
    run: Run,
    files: Sequence[Row],
    locations: Locations,
    extracted_df: DataFrame | None,
    scratch: HadoopFolder,
) -> DataFrame:
    """Read the raw lines in each span, using Spark's text reader for new, ordinary files outside of live runs."""
    spark, scans = spans_df.sparkSession, []
    file_systems = get_file_systems(spark, locations)
    full_scan_files = [
        file for file in files if file.is_ordinary and file.unread == 0 and not run.live
    ]
    if full_scan_files:
        scans.append(
            reading.read_whole(
                spark, {file.uri for file in full_scan_files}, locations.options
            )
        )
    if len(full_scan_files) < len(files):
        is_full_scan = expr(
            f"is_ordinary AND start = 0 AND stop = {tasks.MAX_OFFSET}"
        ) & (not run.live)
        ranges_df = (
            spans_df.filter(~is_full_scan).select(reading.SPAN_COLUMNS).distinct()
        )
        scans.append(
            reading.read_spans(
                ranges_df,
                file_systems,
                _read_archive_chunks(
                    spans_df, files, extracted_df, file_systems, scratch
                ),
            )
        )
    lines_df = reduce(DataFrame.unionByName, scans).join(
        spans_df, reading.SPAN_COLUMNS, "left"
    )
    return lines_df.filter(
        f"IF(file IS NULL, {FILE_CHANGED_ERROR_SQL}, true)"
    ).withColumns(line_trace_columns())


def _read_archive_chunks(
    spans_df: DataFrame,
    files: Sequence[Row],
    extracted_df: DataFrame | None,
    file_systems: FileSystems,
    scratch: HadoopFolder,
) -> DataFrame | None:
    """Return the archive chunks that the spans need, reading each archive once even if partitions share it.

    In any batch, an archive may already be in ``extracted_df`` for one partition while it is unchanged for another.
    """
    spark, chunks = spans_df.sparkSession, []
    archives = {
        file.uri: file for file in files if file.uri.endswith(tasks.ARCHIVE_SUFFIXES)
    }
    if extracted_files := [
        archives.pop(uri) for uri in {file.uri for file in files if file.is_unpacked}
    ]:
        chunks.append(
            extracted_df.join(
                broadcast(
                    create_local_df(spark, extracted_files, TRACKED_FILES_SCHEMA)
                ),
                "uri",
                "left_semi",
            )
        )
    if archives:
        archives_df = create_local_df(
            spark, list(archives.values()), TRACKED_FILES_SCHEMA
        )
        required_spans_df = spans_df if any(file.is_due for file in files) else None
        chunks.append(
            reading.extract_archives(
                archives_df, file_systems, scratch, required_spans_df
            )
        )
    return reduce(DataFrame.union, chunks) if chunks else None


def _parse_and_validate(
    lines_df: DataFrame, config: Config, partitions: Sequence[Partition]
) -> DataFrame:
    cleaned_df = lines_df.withColumn("line", reading.cleaned_line())
    return with_kind(
        assess(
            parse_mixed(cleaned_df, dict.fromkeys(map(config.format_of, partitions)))
        )
    )


def _with_trace(
    rows: DataFrame, is_pending: Column, partitions: Sequence[Partition], run: Run
) -> DataFrame:
    """Return the rows to write with a ``trace`` column. Skipped requests keep only their trace, timestamp and origin.

    Of the lines ingested by earlier runs, only pending requests are written, and only filtered-out ones are traced.
    In a live run, a new line without a trailing LF is skipped. Row filters can reference the provenance columns, but
    those are dropped from the output.
    """
    is_request = col("kind") == "requests"
    is_new = f"stop = {tasks.MAX_OFFSET}"
    is_deferred = expr(f"{is_new} AND is_open") & run.live
    is_new_nonempty = expr(f"{is_new} AND NOT line <=> ''")
    flagged_df = (
        _with_provenance(rows, partitions, run)
        if any(p.row_filter for p in partitions)
        else rows
    )
    flagged_df = flagged_df.withColumn(
        "is_due",
        when(is_deferred, False)
        .when(is_request, is_pending)
        .otherwise(is_new_nonempty),
    )
    flagged_df = flagged_df.withColumn(
        "is_filtered", when(is_request & col("is_due"), fails_filter(partitions))
    )
    if "covered" in rows.columns:
        flagged_df = filter_without_pushdown(flagged_df, expr(f"is_due OR {is_new}"))
    flagged_df = flagged_df.withColumns(
        {
            "hash": expr(f"IF({is_new}, hash, NULL)"),
            "is_kept": expr("is_due AND is_filtered IS NOT TRUE"),
        }
    )
    passthrough_columns = [
        "file_path",
        "format_name",
        "tp_timestamp",
        *sorted(set(REJECTED_LINES_SCHEMA.names) & set(rows.columns)),
    ]
    payload_columns = sorted(
        set(STORED_LINES_SCHEMA.names).intersection(rows.columns)
        - {"kind", *passthrough_columns}
    )
    return flagged_df.selectExpr(
        "IF(is_kept, kind, 'skipped') AS kind",
        f"IF({is_new} AND kind != 'damaged' OR is_filtered, struct({', '.join(TRACE_SCHEMA.names)}), NULL) AS trace",
        *passthrough_columns,
        *(f"IF(is_kept, {name}, NULL) AS {name}" for name in payload_columns),
    )


def retract_partial_lines(
    table: RequestTable,
    config: Config,
    run: Run,
    files: Sequence[Row],
    spared: Sequence[str],
) -> tuple[list[str], list[str]]:
    """Stage rewritten folders without the rows that earlier runs parsed from these files' partial last lines.

    Returns the new folders and the folders they replace. Folders listed in ``spared`` are never replaced.
    """
    lines_df = _build_files_df(table.spark, run, files).withColumn(
        "line", col("half_line").cast("string")
    )
    parsed_df = _parse_and_validate(lines_df, config, _get_partitions(run, files))
    paths_by_file = {(file.tp_partition, file.file_path): file.paths for file in files}
    added, replaced = [], []
    for kind, columns in (("requests", LOG_COLUMNS.names), ("rejected", ["line"])):
        content_hash = xxhash64(*columns).alias("content")
        partial_rows = (
            parsed_df.filter(col("kind") == kind)
            .select("tp_partition", "file_path", "tp_date", content_hash)
            .collect()
        )
        dates = {row.tp_date for row in partial_rows} if kind == "requests" else None
        folders = sorted(
            set(table.folders(kind, {row.tp_partition for row in partial_rows}, dates))
            - set(spared)
        )
        if folders:
            origins = [
                (row.file_path, row.tp_partition, path, row.content)
                for row in partial_rows
                for path in paths_by_file[row[:2]]
            ]
            rows = table.located_in(kind, folders).select("*", content_hash)
            positions_df = _find_latest_positions(
                rows, create_local_df(table.spark, origins, _PARTIAL_LINE_ORIGIN_SCHEMA)
            )
            load_ids = {row.place.load for row in positions_df.collect()}
            if affected_folders := [
                folder for folder in folders if load_of(folder) in load_ids
            ]:
                retained_df = table.located_in(kind, affected_folders).join(
                    broadcast(positions_df), "place", "left_anti"
                )
                added += table.stage_lines(retained_df.withColumn("kind", lit(kind)))
                replaced += affected_folders
    return added, replaced


def _find_latest_positions(rows: DataFrame, origins_df: DataFrame) -> DataFrame:
    """For each file in the small ``origins_df``, find the ``place`` of the latest row with that origin and content."""
    matched_df = rows.join(
        broadcast(origins_df), ["tp_partition", "tp_source_location", "content"]
    )
    latest_df = matched_df.groupBy("tp_partition", "file_path").agg(
        expr("max(struct(tp_run, place)).place AS place")
    )
    return create_local_df(rows.sparkSession, latest_df.collect(), latest_df.schema)


def fails_filter(partitions: Iterable[Partition]) -> Column:
    """Return whether the row filter of a request's ``tp_partition`` evaluates to false or null."""
    return any_of(
        when(
            col("tp_partition") == partition.name,
            ~expr(partition.row_filter).eqNullSafe(True),
        ).otherwise(False)
        for partition in partitions
        if partition.row_filter is not None
    )


def _produces_large_files(files: Sequence[Row]) -> bool:
    """Return whether large text files dominate. Their splits span few dates, so large output files need no shuffle."""
    text_sizes = [
        file.size - (file.unread or 0)
        for file in files
        if not file.uri.endswith(tasks.ARCHIVE_SUFFIXES)
    ]
    archive_sizes = [
        file.size for file in files if file.uri.endswith(tasks.ARCHIVE_SUFFIXES)
    ]
    return sum(size for size in text_sizes if size >= SMALL_FILE_BYTES) >= 0.9 * sum(
        text_sizes + archive_sizes
    )
