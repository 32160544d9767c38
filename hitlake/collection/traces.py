"""Compute byte offsets and digests from per-line metadata, without rereading the source files.

A line's *trace* holds its split or chunk (``piece``), its line number within it, its length and its hash. Running
totals over the traces give each line's byte offset. The digest of a range of lines is the XOR of their hashes, each
combined with its offset. It does not depend on how the text was split, decompressed or spread over runs, and can be
updated incrementally without the earlier text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from hitlake.collection.progress import Run
from hitlake.functions.times import timestamp
from hitlake.operators.timelines import running_totals

FILE_CHANGED_ERROR_SQL = "raise_error(concat(uri, ' changed while it was collected; collect it as a live file'))"

# Maximum lines per segment when computing offsets within a split.
_STRETCH_LINES = 10_000
# Approximate number of traces sorted per task, regardless of file size or the number of shuffle partitions.
_TASK_LINES = 200_000
_SEGMENT_KEYS = ["file", "piece", "stretch"]


def line_trace_columns() -> dict[str, Column]:
    """Return columns for the byte length and hash of a raw ``line``."""
    return {"bytes": octet_length("line"), "hash": xxhash64("line")}


def _byte_offset_within(*keys: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(col("bytes") + 1).over(preceding_window))


def compute_prefix_digests(traces_df: DataFrame) -> DataFrame:
    """For each ``uri`` and LF in its text, return the length (``complete``) and ``digest`` of the prefix ending there.

    ``piece`` must be an exact byte offset. A task handles the lines of one piece, or one row per piece of a whole file.
    """
    lines_df = traces_df.filter("NOT is_open").withColumn(
        "start", col("piece") + _byte_offset_within("uri", "piece")
    )
    hashed_df = lines_df.withColumn("mark", xxhash64("start", "hash"))
    cumulative_df = running_totals(
        hashed_df,
        ["uri"],
        col("piece"),
        ["line_no"],
        before={"before": (bit_xor, "mark")},
    )
    return cumulative_df.selectExpr(
        "uri", "start + bytes + 1 AS complete", "before ^ mark AS digest"
    )


def _with_line_offsets(traces_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add each line's ``start`` offset, and fill in ``is_open`` for lines read by Spark's text reader.

    That reader's splits are divided into segments, each starting where the previous one ends. Counting one LF per line,
    the file size exceeds the total length by 0, or by 3 with a byte order mark, and by one less without a final LF.
    Chunks are small and have a known start offset, so they are not divided.
    """
    task_count = max(
        traces_df.count() // _TASK_LINES + 1,
        traces_df.sparkSession.sparkContext.defaultParallelism,
    )
    traces_df = traces_df.withColumn(
        "stretch", expr(f"IF(is_open IS NULL, line_no DIV {_STRETCH_LINES}, 0)")
    )
    file_window = Window.partitionBy("file")
    segments_df = (
        traces_df.filter("is_open IS NULL")
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.sum(col("bytes") + 1).alias("length"))
        .withColumn(
            "origin",
            F.sum("length").over(file_window.orderBy("piece", "stretch"))
            - col("length"),
        )
        .withColumn("total", F.sum("length").over(file_window))
        .join(broadcast(files_df.select("file", "uri", "size")), "file")
    )
    lacks_final_lf = f"CASE WHEN size - total IN (0, 3) THEN false WHEN size - total IN (-1, 2) THEN true ELSE {FILE_CHANGED_ERROR_SQL} END"
    return (
        traces_df.repartition(task_count, *_SEGMENT_KEYS)
        .withColumn("start", _byte_offset_within(*_SEGMENT_KEYS))
        .join(
            segments_df.selectExpr(
                *_SEGMENT_KEYS,
                "origin",
                f"IF({lacks_final_lf}, total, NULL) AS open_end",
            ),
            _SEGMENT_KEYS,
            "left",
        )
        .withColumn("start", expr("coalesce(origin, piece) + start"))
        .withColumn(
            "is_open", expr("coalesce(is_open, start + bytes + 1 <=> open_end)")
        )
    )


def aggregate_blocks(traces_df: DataFrame, files_df: DataFrame, run: Run) -> DataFrame:
    """Aggregate traces per ``file`` and block of new text into byte range, time range and partial file progress.

    Previously ingested lines have no hash and only contribute to the filtered count. In a live run, an unterminated
    line is deferred.
    """
    is_ingested = "hash IS NOT NULL" + " AND NOT is_open" * run.live
    aggregations = {
        "start": "min(start)",
        "stop": "max(start + bytes + int(NOT is_open))",
        "complete": "max(IF(is_open, start, start + bytes + 1))",
        "first_time": "min(time)",
        "last_time": "max(time)",
        "head": "max(IF(start = 0, hash, NULL))",
        "digest": "bit_xor(IF(is_open, 0, xxhash64(start, hash)))",
        "rest": "max(IF(is_open, hash, NULL))",
    }
    return (
        _with_line_offsets(traces_df, files_df)
        .groupBy("file", expr(f"start DIV {run.block_bytes} AS block"))
        .agg(
            *(
                expr(f"{agg_sql} FILTER (WHERE {is_ingested}) AS {name}")
                for name, agg_sql in aggregations.items()
            ),
            expr(f"any(hash IS NOT NULL AND NOT ({is_ingested})) AS waits"),
            count_if("is_filtered").alias("filtered_lines"),
        )
    )


def build_progress_records(
    files_df: DataFrame, blocks_df: DataFrame, run: Run
) -> tuple[DataFrame, DataFrame]:
    """Return the updated file progress records and the block records for the output of ``aggregate_blocks``.

    A file with no ingested content cannot be fingerprinted, so it is identified only by its path. The files belong to
    a single batch, so DataFrames with one row per file are small enough to broadcast.
    """
    increments_df = blocks_df.groupBy("file").agg(
        *(
            F.max(name).alias(name)
            for name in ("stop", "complete", "head", "rest", "waits")
        ),
        bit_xor("digest").alias("digest"),
        F.min("first_time").alias("earliest"),
        F.max("last_time").alias("latest"),
        F.sum("filtered_lines").alias("filtered_lines"),
    )
    file_id = expr(
        f"coalesce(file_id, concat(IF(stop > 0, '{run.number}:', '0:'), file_path))"
    )
    checkpoint_sql = """struct(coalesce(stop, taken.stop, 0) AS stop, coalesce(complete, taken.complete, 0) AS complete,
                      coalesce(head, taken.head) AS head, zeroifnull(digest) ^ zeroifnull(taken.digest) AS digest,
                      coalesce(rest, taken.rest) AS rest)"""
    progress_df = files_df.join(broadcast(increments_df), "file", "left").withColumns(
        {
            "file_id": file_id,
            "tp_run": lit(run.number).cast("bigint"),
            "taken": expr(checkpoint_sql),
            "has_rest": expr("coalesce(waits, has_rest, false)"),
            "range_start": timestamp(run.wanted.start),
            "range_end": timestamp(run.wanted.end),
            "first_time": least("first_time", "earliest"),
            "last_time": greatest("last_time", "latest"),
            "filtered_lines": zeroifnull("filtered_lines"),
        }
    )
    file_keys_df = broadcast(
        files_df.select("file", "tp_partition", "file_id", "file_path")
    )
    return progress_df, blocks_df.filter("stop > 0").join(
        file_keys_df, "file"
    ).withColumn("file_id", file_id)
