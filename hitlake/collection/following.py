"""Match listed files to known files across log renames, copies, truncation and compression.

A file whose path, size and modification time match its latest progress record is unchanged and is not opened. Any other
file *continues* a known file if it starts with all the content already ingested from that file. Candidates are selected
by their first line. Only those are hashed, split by split and no further than the length of the ingested content.
Matching is one-to-one, so identical files that exist at the same time are all ingested.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from hitlake.collection.progress import (
    FILE_KEY_COLUMNS,
    Run,
    has_pending_requests,
    get_known_files,
)
from hitlake.collection.traces import compute_prefix_digests, line_trace_columns
from hitlake.schema import TRACKED_FILES_SCHEMA
from hitlake.sources.reading import (
    with_first_line,
    is_archive,
    read_spans,
    extract_archives,
)
from hitlake.sources.stores import FileSystems
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized

_FILE_KEY_COLUMNS = ["tp_partition", "file_path"]
_FILE_VERSION_COLUMNS = [*_FILE_KEY_COLUMNS, "size", "modified"]
_CONTENT_KEY_COLUMNS = ["tp_partition", "taken"]


class TrackedFiles(NamedTuple):
    """The ``files`` that changed or have pending data for a run, and the archives already extracted (``unpacked``)."""

    files: DataFrame
    unpacked: DataFrame | None = None


def as_new_files(listing_df: DataFrame) -> DataFrame:
    """Mark listed files as new, to be read from offset 0."""
    return listing_df.withColumn("unread", lit(0)).to(TRACKED_FILES_SCHEMA)


def track_files(
    listing_df: DataFrame,
    progress_df: DataFrame,
    run: Run,
    file_systems: FileSystems,
    temp_dir: HadoopFolder,
) -> TrackedFiles:
    known_df = materialized(get_known_files(progress_df), temp_dir)
    listing_df = materialized(listing_df, temp_dir)
    unchanged_df = listing_df.join(
        known_df if run.live else known_df.filter("NOT has_rest"), _FILE_VERSION_COLUMNS
    )
    recency_rank = row_number().over(
        Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy(desc("tp_run"))
    )
    latest_df = unchanged_df.withColumn("recency", recency_rank).filter("recency = 1")
    pending_df = (
        latest_df.withColumn("is_due", has_pending_requests(run))
        .filter("is_due")
        .to(TRACKED_FILES_SCHEMA)
    )
    changed_df = materialized(
        listing_df.join(unchanged_df, _FILE_KEY_COLUMNS, "left_anti"), temp_dir
    )
    missing_df = known_df.filter("taken.stop > 0").join(
        unchanged_df.select(*FILE_KEY_COLUMNS), FILE_KEY_COLUMNS, "left_anti"
    )
    if (
        changed_df.isEmpty()
        or (missing_df := materialized(missing_df, temp_dir)).isEmpty()
    ):
        return TrackedFiles(as_new_files(changed_df).union(pending_df))

    candidates_df = materialized(
        _find_rename_candidates(changed_df, missing_df, file_systems), temp_dir
    )
    archives_df = (
        candidates_df.filter(is_archive())
        .dropDuplicates(["uri"])
        .withColumn("is_unpacked", lit(True))
    )
    extracted_df = (
        None
        if archives_df.isEmpty()
        else extract_archives(archives_df, file_systems, temp_dir)
    )
    matches_df = materialized(
        _find_prefix_matches(
            candidates_df, missing_df, file_systems, extracted_df, temp_dir
        ),
        temp_dir,
    )
    assignments_df = _assign_file_ids(
        matches_df,
        missing_df.select(*_CONTENT_KEY_COLUMNS, "file_path", "file_id"),
        temp_dir,
    )
    matched_progress_df = assignments_df.join(
        missing_df.drop("file_path", "size", "modified", "taken"), FILE_KEY_COLUMNS
    )
    files_df = changed_df.join(matched_progress_df, _FILE_KEY_COLUMNS, "left").join(
        archives_df.select("uri", "is_unpacked"), "uri", "left"
    )
    return TrackedFiles(
        _with_resume_state(files_df, run).union(pending_df), extracted_df
    )


def _with_resume_state(files_df: DataFrame, run: Run) -> DataFrame:
    """Add the columns that determine where to resume reading each file.

    A previously ingested partial line is read again once it ends in LF, or if it has grown and the run is not live.
    """
    needs_reread = expr("NOT is_open" + " OR has_grown" * (not run.live))
    rewound_prefix = (
        col("taken")
        .withField("stop", col("taken.complete"))
        .withField("rest", expr("bigint(NULL)"))
    )
    columns = {
        "taken": when(needs_reread, rewound_prefix).otherwise(col("taken")),
        "unread": when(
            isnull("half_line") | needs_reread, zeroifnull("taken.complete")
        ),
        "half_line": when(needs_reread, col("half_line")),
        "has_rest": col("has_grown") & ~needs_reread,
    }
    return (
        files_df.withColumns(columns)
        .withColumn("is_due", has_pending_requests(run))
        .to(TRACKED_FILES_SCHEMA)
    )


def _find_rename_candidates(
    changed_df: DataFrame, missing_df: DataFrame, file_systems: FileSystems
) -> DataFrame:
    """Return the changed files whose first-line hash (``head``) matches that of a missing file.

    ``stop`` is the maximum end offset of the complete lines in the matching missing files. A missing file that never
    contained an LF is compared with a first-line prefix of the same length.
    """
    partial_lengths_df = (
        missing_df.filter("taken.complete = 0")
        .groupBy("tp_partition")
        .agg(collect_set("taken.stop").alias("cuts"))
    )
    lengths_sql = "array_append(coalesce(filter(cuts, cut -> cut < length(line)), array()), bigint(length(line)))"
    head_hash = expr(
        f"explode(transform({lengths_sql}, cut -> xxhash64(left(line, int(cut)))))"
    )
    head_hashes_df = (
        with_first_line(changed_df, file_systems)
        .join(partial_lengths_df, "tp_partition", "left")
        .withColumn("head", head_hash)
    )
    max_offsets_df = missing_df.groupBy("tp_partition", "taken.head").agg(
        F.max("taken.complete").alias("stop")
    )
    return head_hashes_df.select(*_FILE_KEY_COLUMNS, "uri", "size", "head").join(
        max_offsets_df, ["tp_partition", "head"]
    )


def _find_prefix_matches(
    candidates_df: DataFrame,
    missing_df: DataFrame,
    file_systems: FileSystems,
    extracted_df: DataFrame | None,
    temp_dir: HadoopFolder,
) -> DataFrame:
    """Return one row per candidate file and distinct ingested prefix (``taken``) that it starts with.

    The candidate's digests at each line end are joined with the digests of the prefixes. If a prefix ends in a partial
    line (``half_line``), the candidate's next line must start with it. ``has_grown`` and ``is_open`` indicate whether
    that line is now longer and whether it is still unterminated.
    """
    prefixes_df = missing_df.select(
        *_CONTENT_KEY_COLUMNS, "taken.head", "taken.complete", "taken.digest"
    ).distinct()
    spans_df = candidates_df.groupBy("uri", "size").agg(
        expr("0L AS start"), F.max("stop").alias("stop")
    )
    traces_df = materialized(
        read_spans(spans_df, file_systems, extracted_df)
        .withColumns(line_trace_columns())
        .drop("line"),
        temp_dir,
    )
    line_ends_df = compute_prefix_digests(traces_df).join(
        prefixes_df, ["complete", "digest"], "left_semi"
    )
    offsets_df = line_ends_df.unionByName(
        spans_df.selectExpr("uri", "0L AS complete", "0L AS digest")
    )
    matches_df = candidates_df.join(offsets_df, "uri").join(
        prefixes_df, ["tp_partition", "head", "complete", "digest"]
    )
    matches_df = materialized(
        matches_df.selectExpr(
            *_FILE_KEY_COLUMNS, "taken", "uri", "size", "complete AS start"
        ),
        temp_dir,
    )

    partial_df = matches_df.filter("taken.stop > start")
    next_lines_df = read_spans(
        partial_df.selectExpr("uri", "size", "start", "start + 1 AS stop").distinct(),
        file_systems,
        extracted_df,
    )
    partial_lines_df = partial_df.join(next_lines_df, ["uri", "start"]).selectExpr(
        *_FILE_KEY_COLUMNS,
        "taken",
        "left(binary(line), int(taken.stop - start)) AS half_line",
        "octet_length(line) > taken.stop - start AS has_grown",
        "is_open",
    )
    complete_df = matches_df.filter("taken.stop = start").select(
        *_FILE_KEY_COLUMNS, "taken"
    )
    return partial_lines_df.filter("xxhash64(half_line) = taken.rest").unionByName(
        complete_df, allowMissingColumns=True
    )


def _assign_file_ids(
    matches_df: DataFrame, missing_df: DataFrame, temp_dir: HadoopFolder
) -> DataFrame:
    """Resolve prefix matches one-to-one and return the selected matches with their ``file_id``.

    Matches on the same path take priority, then longer prefixes, then path order. Each file without a same-path match
    proposes its longest matching prefix, and the n-th file to propose a prefix is assigned the n-th known file with
    that prefix. Unmatched files retry with their next-longest prefix and may displace other files. Retries are only
    needed where known prefixes are prefixes of one another, which bounds the number of iterations.
    """
    longest_first = Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy(desc("taken.stop"))
    same_path_rank = row_number().over(
        longest_first.orderBy(desc("taken.stop"), "file_id")
    )
    same_path_df = (
        matches_df.join(missing_df, [*_FILE_KEY_COLUMNS, "taken"])
        .withColumn("choice", same_path_rank)
        .filter("choice = 1")
    )
    same_path_df = materialized(same_path_df.drop("choice"), temp_dir)
    content_window = Window.partitionBy(*_CONTENT_KEY_COLUMNS)
    available_ids_df = missing_df.join(
        same_path_df, FILE_KEY_COLUMNS, "left_anti"
    ).select(
        *_CONTENT_KEY_COLUMNS,
        "file_id",
        row_number().over(content_window.orderBy("file_path", "file_id")).alias("turn"),
    )
    remaining_df = matches_df.join(same_path_df, _FILE_KEY_COLUMNS, "left_anti")
    preference_columns = {
        "choice": row_number().over(longest_first),
        "next": lead("taken").over(longest_first),
    }
    while True:
        proposals_df = remaining_df.withColumns(preference_columns).filter("choice = 1")
        proposals_df = proposals_df.withColumn(
            "turn", row_number().over(content_window.orderBy("file_path"))
        )
        assignments_df = materialized(
            proposals_df.join(
                available_ids_df, [*_CONTENT_KEY_COLUMNS, "turn"], "left"
            ),
            temp_dir,
        )
        unmatched_df = assignments_df.filter("file_id IS NULL")
        if unmatched_df.filter("next IS NOT NULL").isEmpty():
            return same_path_df.union(
                assignments_df.filter("file_id IS NOT NULL").select(
                    same_path_df.columns
                )
            )
        remaining_df = materialized(
            remaining_df.join(unmatched_df, [*_FILE_KEY_COLUMNS, "taken"], "left_anti"),
            temp_dir,
        )
