"""Read raw lines from whole files with Spark's text reader, or from byte ranges and archives.

A file's text is its decompressed bytes, excluding any byte order mark. A *span* selects the lines that begin in the
byte range ``[start, stop)`` of the text of the file given by ``uri`` and ``size``. Text is read as Spark input splits
or as chunks, each identified by its approximate start offset in ``piece``. ``line_no`` increases within a ``piece``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr

from hitlake.functions.text import any_of
from hitlake.session import limit_listing_parallelism, create_local_df, using_settings
from hitlake.sources import tasks
from hitlake.sources.stores import FileSystems
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized

SPAN_COLUMNS = ["uri", "size", "start", "stop"]
FILES_PER_TASK = 500
MIN_TASK_BYTES = 64 << 10
MIN_SPLIT_BYTES = 4 << 20

# Small row groups let multiple tasks process one archive in parallel and keep chunk batches small.
_CHUNK_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 8,
    "parquet.enable.dictionary": "false",
}


def is_archive() -> Column:
    return any_of(col("uri").endswith(suffix) for suffix in tasks.ARCHIVE_SUFFIXES)


def text_reader(spark: SparkSession, options: Mapping[str, str]) -> DataFrameReader:
    return spark.read.options(lineSep="\n", **options)


def balanced_splits(
    spark: SparkSession, total_bytes: int = tasks.MAX_OFFSET
) -> AbstractContextManager[None]:
    """Temporarily size input splits to one core's share of ``total_bytes``, or ``FILES_PER_TASK`` files, per task.

    By default, Spark launches a task for every 32 small files, and parser setup takes longer than processing them.
    """
    split_size = _split_bytes(
        spark, max(total_bytes, MIN_SPLIT_BYTES * spark.sparkContext.defaultParallelism)
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.openCostInBytes": split_size // FILES_PER_TASK + 1,
    }
    return using_settings(spark, settings)


def input_file_uri() -> Column:
    """Return the URI of each row's input file, normalized to match file listings."""
    return expr("replace(replace(_metadata.file_path, '%20', ' '), ':///', ':/')")


def read_whole(
    spark: SparkSession, uris: Iterable[str], options: Mapping[str, str]
) -> DataFrame:
    """Read fully written, ordinary files in their entirety. Like ``read_spans``, but ``size`` comes from Spark's reader.

    That reader reports neither the offset of a split's first line nor whether a line ends in LF, so ``is_open`` is null.
    """
    with limit_listing_parallelism(spark):
        text_df = text_reader(spark, options).text(sorted(uris))
    return text_df.withColumn("uri", input_file_uri()).selectExpr(
        "uri",
        "_metadata.file_size AS size",
        "0L AS start",
        f"{tasks.MAX_OFFSET} AS stop",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        "boolean(NULL) AS is_open",
    )


def read_spans(
    spans_df: DataFrame,
    file_systems: FileSystems,
    extracted_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per line in each span; see ``explode_lines``. ``piece`` is the exact offset of a chunk's first line.

    For plain files, only the requested bytes are read, one split per task. Archives must be present in ``extracted_df``.
    """
    plain_spans_df = spans_df.filter(~is_archive())
    num_spans, total_bytes = plain_spans_df.selectExpr(
        "count(*)", "zeroifnull(sum(least(stop, size) - start))"
    ).first()
    chunk_dfs = [create_local_df(spans_df.sparkSession, [], _chunk_schema(spans_df))]
    if num_spans:
        chunk_dfs.append(
            _read_plain_chunks(plain_spans_df, file_systems, num_spans, total_bytes)
        )
    if extracted_df is not None:
        chunk_dfs.append(
            _read_archive_chunks(spans_df.filter(is_archive()), extracted_df)
        )
    return explode_lines(reduce(DataFrame.unionByName, chunk_dfs))


def _chunk_schema(df: DataFrame) -> str:
    return f"{df.schema.toNullable().toDDL()}, piece bigint, text binary"


def _split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the bytes per task: ``total_bytes`` divided evenly across cores, capped at Spark's maximum split size."""
    bytes_per_core = max(
        math.ceil(total_bytes / spark.sparkContext.defaultParallelism), MIN_TASK_BYTES
    )
    return min(
        bytes_per_core,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )


def _repartition_parts(
    parts_df: DataFrame, num_files: int, total_bytes: int
) -> DataFrame:
    """Repartition so that consecutive ``part`` values of each ``uri`` go to different tasks."""
    spark = parts_df.sparkSession
    num_partitions = max(
        math.ceil(total_bytes / _split_bytes(spark, total_bytes)),
        num_files // FILES_PER_TASK,
        1,
    )
    return parts_df.repartitionById(
        num_partitions, expr(f"int(pmod(bigint(hash(uri)) + part, {num_partitions}))")
    ).drop("part")


def _read_plain_chunks(
    spans_df: DataFrame, file_systems: FileSystems, num_spans: int, total_bytes: int
) -> DataFrame:
    def read_split(
        split_start: int,
        uri: str,
        listed_size: int,
        start: int,
        stop: int,
        *passthrough_values,
    ):
        with tasks.open_bounded_stream(file_systems.open(uri), listed_size) as stream:
            for chunk in tasks.iter_plain_chunks(
                stream, split_start, min(split_start + split_size, stop)
            ):
                yield uri, listed_size, start, stop, *passthrough_values, *chunk

    spans_df, split_size = spans_df.select(
        *SPAN_COLUMNS, *spans_df.drop(*SPAN_COLUMNS).columns
    ), _split_bytes(spans_df.sparkSession, total_bytes)
    splits_expr = f"posexplode(sequence(start, greatest(start, least(stop, size) - 1), {split_size}L)) AS (part, split_start)"
    return tasks.flat_map_rows(
        _repartition_parts(
            spans_df.selectExpr(splits_expr, "*"), num_spans, total_bytes
        ),
        read_split,
        _chunk_schema(spans_df),
    )


def extract_archives(
    archives_df: DataFrame,
    file_systems: FileSystems,
    folder: HadoopFolder | None = None,
    spans_df: DataFrame | None = None,
) -> DataFrame:
    """Materialize ``archives_df(uri, file_path, size)`` as text chunks, to extract each once and parse it in parallel.

    ZIP members are split across tasks using the central directory. Gzip files are not splittable.
    A task that detects corruption emits a row with a null ``piece``, which invalidates all chunks of that archive.

    With ``spans_df``, only chunks overlapping a span are stored. Other ZIP members are skipped, as is gzip data past the
    last span. Corruption in skipped data goes undetected, so only skip data that was valid when first extracted.
    """

    def split_zip(uri: str, file_path: str, listed_size: int, bounds: list):
        with tasks.open_bounded_stream(file_systems.open(uri), listed_size) as stream:
            member_ranges = tasks.split_zip_members(
                stream, split_size, tasks.ByteRanges(bounds)
            )
        return [
            (uri, file_path, listed_size, bounds, *member_range, part)
            for part, member_range in enumerate(member_ranges)
        ]

    def read_chunks(
        uri: str,
        file_path: str,
        listed_size: int,
        bounds: list,
        *member_range: int | None,
    ):
        byte_ranges = tasks.ByteRanges(bounds)
        with tasks.open_bounded_stream(
            file_systems.open(uri),
            listed_size,
            min(tasks.CHUNK_BYTES, split_size // 8 + 1),
        ) as stream:
            for offset, text in tasks.iter_file_chunks(
                stream, uri, slice(*member_range), byte_ranges.stop
            ):
                if text is None or byte_ranges.overlap(offset, offset + len(text)):
                    yield uri, file_path, offset, text

    spark = archives_df.sparkSession
    archives_df = archives_df.select("uri", "file_path", "size")
    is_zip = "uri LIKE '%.zip'"
    if spans_df is None:
        archives_df = archives_df.withColumn(
            "bounds", expr(f"array(array(0L, {tasks.MAX_OFFSET}))")
        )
    else:
        archives_df = archives_df.join(
            spans_df.groupBy("uri").agg(
                expr("collect_set(array(start, stop)) AS bounds")
            ),
            "uri",
        )
    num_archives, num_zips, total_bytes = archives_df.selectExpr(
        "count(*)", f"count_if({is_zip})", "zeroifnull(sum(size))"
    ).first()
    split_size = _split_bytes(spark, total_bytes)
    parts_df = archives_df.filter(f"NOT {is_zip}").selectExpr(
        "*", "int(NULL) AS first", "int(NULL) AS stop", "0 AS part"
    )
    if num_zips:
        zips_df = archives_df.filter(is_zip).repartition(
            min(num_zips, spark.sparkContext.defaultParallelism)
        )
        parts_df = parts_df.union(
            tasks.flat_map_rows(
                zips_df, split_zip, parts_df.schema.toNullable().toDDL()
            )
        )
    with using_settings(spark, _CHUNK_WRITE_OPTIONS):
        chunks_df = tasks.flat_map_rows(
            _repartition_parts(parts_df, num_archives, total_bytes),
            read_chunks,
            _chunk_schema(archives_df.drop("size", "bounds")),
        )
        return materialized(chunks_df, folder)


def mask_corrupt_archives(extracted_df: DataFrame) -> DataFrame:
    """Replace the chunks of each corrupt archive with a single null chunk, leaving valid archives unchanged."""
    corrupt_df = materialized(
        extracted_df.filter("piece IS NULL").drop("text").distinct()
    )
    return extracted_df.join(corrupt_df, "uri", "left_anti").unionByName(
        corrupt_df, allowMissingColumns=True
    )


def _read_archive_chunks(spans_df: DataFrame, extracted_df: DataFrame) -> DataFrame:
    """Trim each chunk to each span it overlaps. Spans must start on a line boundary."""
    corrupt_df = extracted_df.filter("piece IS NULL").select("uri")
    joined_df = extracted_df.select("uri", "piece", "text").join(
        spans_df.join(corrupt_df, "uri", "left_anti"), "uri"
    )
    line_end_expr = (
        r"nullif(locate('\n', decode(text, 'ISO-8859-1'), int(stop - piece)), 0)"
    )
    chunks_df = joined_df.filter(
        "piece < stop AND piece + length(text) > start"
    ).selectExpr(
        "*",
        "int(greatest(start - piece, 0)) AS first",
        f"coalesce(IF(stop - piece < length(text), {line_end_expr}, NULL), length(text)) AS end",
    )
    trimmed_df = chunks_df.selectExpr(
        *spans_df.columns,
        "piece + first AS piece",
        "substr(text, first + 1, end - first) AS text",
    )
    return trimmed_df.unionByName(
        spans_df.join(corrupt_df, "uri", "left_semi"), allowMissingColumns=True
    )


def with_first_line(files_df: DataFrame, file_systems: FileSystems) -> DataFrame:
    """Add each file's first ``line`` as bytes to ``files_df(uri, size, ...)``, dropping files that have none.

    Only the beginning of each file is read.
    """

    def read_first_line(uri: str, size: int, *passthrough_values):
        with tasks.open_bounded_stream(file_systems.open(uri), size) as stream:
            _, text = next(tasks.iter_file_chunks(stream, uri, stop=1), (0, None))
        return (
            [(uri, size, *passthrough_values, text.removesuffix(b"\n"))] if text else []
        )

    files_df = files_df.select("uri", "size", *files_df.drop("uri", "size").columns)
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    return tasks.flat_map_rows(
        repartitioned_df,
        read_first_line,
        f"{files_df.schema.toNullable().toDDL()}, line binary",
    )


def explode_lines(chunks_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per line, including blank lines. A null ``text`` yields a null ``line``.

    Text is split as Latin-1 to preserve the exact bytes. ``is_open`` is true for a line with no terminating LF.
    """
    split_df = chunks_df.withColumn(
        "text", expr(r"split(decode(text, 'ISO-8859-1'), '\n')")
    )
    exploded_df = split_df.selectExpr(
        "* EXCEPT (text)",
        "size(text) - 1 AS last",
        "posexplode_outer(text) AS (place, part)",
    )
    return exploded_df.filter("part IS NULL OR place < last OR part != ''").selectExpr(
        "* EXCEPT (last, place, part)",
        "bigint(place) AS line_no",
        "string(encode(part, 'ISO-8859-1')) AS line",
        "place = last AS is_open",
    )


def cleaned_line() -> Column:
    """Return the raw ``line`` with invalid UTF-8 replaced and one trailing CR stripped."""
    strip_cr_expr = (
        "CAST(substring(CAST(line AS BINARY), 1, octet_length(line) - 1) AS STRING)"
    )
    return expr(rf"make_valid_utf8(IF(endswith(line, '\r'), {strip_cr_expr}, line))")


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and apply ``cleaned_line`` to the rest."""
    return lines_df.filter(r"line IS NULL OR line NOT IN ('', '\r')").withColumn(
        "line", cleaned_line()
    )
