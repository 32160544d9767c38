"""Log files bundled into a ``(file_path, content)`` table, which log shippers use to avoid the small files problem."""

from __future__ import annotations

import io
from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    startswith,
    url_decode,
)

from hitlake.config import DEFAULT_LOCATIONS, Locations, Source
from hitlake.functions.text import any_of
from hitlake.functions.times import as_utc
from hitlake.session import using_settings
from hitlake.sources import tasks
from hitlake.sources.files import get_file_systems, root_folders
from hitlake.sources.reading import explode_lines, clean_lines
from hitlake.storage.folder import escape_glob


def bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder recursively as a bundle. Spark skips empty and hidden files and cannot load files over 2 GB."""
    files_df = spark.read.load(
        escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    uri_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    file_path = expr(
        f"regexp_replace(regexp_replace({uri_expr}, '^file:', ''), '^s3a:', 's3:') AS file_path"
    )
    return files_df.select(
        file_path, as_utc(col("modificationTime")).alias("modified_at"), "content"
    )


def explode_bundle_lines(files_df: DataFrame, rebalance: bool = True) -> DataFrame:
    """Explode each file's ``content`` into lines. With ``rebalance``, large files are distributed across tasks.

    Archives are extracted once. A corrupt archive yields a null ``line``, which invalidates all its other lines.
    """

    def extract_chunks(file_path: str, content: bytes, *passthrough_values):
        return (
            (*passthrough_values, text)
            for _, text in tasks.iter_file_chunks(io.BytesIO(content), file_path)
        )

    passthrough_schema = files_df.drop("content").schema
    contents_df = files_df.selectExpr(
        "file_path AS _name", "content", *passthrough_schema.names
    )
    chunks_df = tasks.flat_map_rows(
        contents_df,
        extract_chunks,
        f"{passthrough_schema.toNullable().toDDL()}, text binary",
    )
    return clean_lines(
        explode_lines(chunks_df.hint("rebalance") if rebalance else chunks_df).select(
            *passthrough_schema.names, "line"
        )
    )


def filter_by_source_folders(
    sources: Iterable[Source], files_df: DataFrame
) -> DataFrame:
    """Keep files under the sources' folders, ignoring file patterns. The path filter can be pushed down to Parquet."""
    return files_df.filter(
        any_of(startswith("file_path", lit(folder)) for folder in root_folders(sources))
    )


class RestoredLocations(Locations):
    """Mounts whose paths are encoded with ``tasks.to_safe_path``."""

    def stored_name(self, path: str) -> str:
        return tasks.to_safe_path(path).removesuffix(",f")

    def original_name(self, stored_path: Column) -> Column:
        return url_decode(
            replace(regexp_replace(stored_path, ",c/|,[df]", ""), lit("+"), lit("%2B"))
        )


def restored_locations(folder: str) -> Locations:
    """Return the mounts that map source paths to the files restored under ``folder``."""
    return RestoredLocations(
        {"/": f"{folder}/files/", "s3://": f"{folder}/buckets/", "": f"{folder}/other/"}
    )


def restore_files(files_df: DataFrame, folder: str) -> None:
    """Write a bundle out as individual files under a shared ``folder``, given as a full URI.

    Files are streamed in chunks, so worker memory stays bounded regardless of file size or count.
    """
    mounts = restored_locations(folder).mounts
    file_systems = get_file_systems(files_df.sparkSession, DEFAULT_LOCATIONS)

    def write_chunks(batches):
        with ExitStack() as stack:
            for file_path, offset, chunk in (
                row.values() for batch in batches for row in batch.to_pylist()
            ):
                if offset == 0:
                    stack.close()
                    prefix = max(
                        (prefix for prefix in mounts if file_path.startswith(prefix)),
                        key=len,
                    )
                    uri = mounts[prefix] + tasks.to_safe_path(
                        file_path.removeprefix(prefix)
                    )
                    stream = stack.enter_context(file_systems.create(uri))
                stream.write(chunk)
        yield from ()

    chunk_offsets = expr(
        f"explode(sequence(0, greatest(length(content) - 1, 0), {tasks.CHUNK_BYTES}))"
    )
    chunk_expr = f"substring(content, start + 1, {tasks.CHUNK_BYTES}) AS chunk"
    chunks_df = files_df.withColumn("start", chunk_offsets).selectExpr(
        "file_path", "start", chunk_expr
    )
    with using_settings(files_df.sparkSession, tasks.SMALL_BATCH_CONF):
        chunks_df.mapInArrow(write_chunks, "file_path string").write.format(
            "noop"
        ).mode("append").save()
