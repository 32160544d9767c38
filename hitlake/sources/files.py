"""List log files in folders and buckets, and scan their lines.

Lines end at LF or EOF, and one trailing CR is stripped. Text is decoded as UTF-8, with invalid bytes replaced by
U+FFFD. Blank lines are skipped. A corrupt archive yields a single row with a null ``line``.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exists, expr, lit, rlike, substr, when

from hitlake.config import (
    WILDCARD_PATTERN,
    DEFAULT_LOCATIONS,
    Locations,
    Partition,
    Source,
)
from hitlake.functions.text import matched_rule_names
from hitlake.session import limit_listing_parallelism, create_local_df
from hitlake.sources import reading, tasks
from hitlake.sources.stores import RELEVANT_SETTINGS_PATTERN, FileSystems
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized

# Folders and relative paths that Spark's text reader treats literally. It would skip, glob-expand, misread or
# decompress any others.
_NAME_CHAR_CLASS = r"[\w .=+@,~-]"
_ORDINARY_FOLDER_PATTERN = rf"\A[a-z0-9]+:(?://[\w.:@-]+)?(?:/{_NAME_CHAR_CLASS}+)*/\z"
_ORDINARY_PATH_PATTERN = (
    rf"\A(?:(?![_.]){_NAME_CHAR_CLASS}++(?<!\._COPYING_)(?:/|\z))++\z"
    r"(?i)(?<!\.gz|\.gzip|\.zip|\.bz2|\.deflate|\.lz4|\.snappy|\.zst|\.zstd)"
)


def get_file_systems(
    spark: SparkSession, locations: Locations = DEFAULT_LOCATIONS
) -> FileSystems:
    """Build file system access for tasks. ``locations.options`` override session settings, or replace them for a profile."""
    if locations.is_profile:
        return FileSystems(locations.options, own_credentials_only=True)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return FileSystems(
        {**hadoop_conf.getValByRegex(RELEVANT_SETTINGS_PATTERN), **locations.options}
    )


def folder_uri(spark: SparkSession, path: str, locations: Locations) -> str:
    """Return the fully qualified URI of a source folder, with a trailing slash."""
    location = locations.resolve(path)
    return (
        location if location.startswith("s3a://") else HadoopFolder(spark, location).uri
    ).rstrip("/") + "/"


def root_folders(sources: Iterable[Source]) -> list[str]:
    """Return the minimal set of non-nested folders that covers all files of the sources."""
    roots: list[str] = []
    for folder in sorted(
        prefix.rpartition("/")[0] + "/"
        for source in sources
        for prefix in source.prefixes
    ):
        if not roots or not folder.startswith(roots[-1]):
            roots.append(folder)
    return roots


def list_files(
    spark: SparkSession, sources: Sequence[Source], locations: Locations
) -> DataFrame:
    """Return one row per candidate file of the sources, with ``file_path``, ``uri``, ``size`` and ``modified``.

    Rows also include the file's ``root`` folder and ``is_ordinary``, which is true if Spark's text reader can read it.
    It is always false for a profile: Hadoop caches one client per bucket and would mix profile and session credentials.

    One task traverses each root breadth-first until there are enough subfolders to distribute across all cores. Spark's
    built-in listing skips empty files and names starting with ``_`` or a dot, and holds all paths in one process.
    """
    file_systems = get_file_systems(spark, locations)
    num_cores = spark.sparkContext.defaultParallelism
    roots = [
        (root, folder_uri(spark, root, locations)) for root in root_folders(sources)
    ]

    def list_top_levels(root: str, uri: str):
        pending_folders = deque([""])
        while 0 < len(pending_folders) <= num_cores:
            for entry in file_systems.walk(uri, pending_folders.popleft()):
                if entry.size is None:
                    pending_folders.append(entry.name)
                else:
                    yield root, uri, *entry
        yield from ((root, uri, name, None, None) for name in pending_folders)

    def list_recursively(
        root: str, uri: str, name: str, size: int | None, modified: int | None
    ):
        entries = (
            file_systems.walk(uri, name, recursive=True)
            if size is None
            else [(name, size, modified)]
        )
        return ((root, uri, *entry) for entry in entries)

    def to_source_path(name_expr: str) -> Column:
        return concat("root", locations.original_name(expr(name_expr)))

    # A key prefix may end partway through a name; prune the subfolders that cannot match it.
    entry_path = to_source_path("IF(size IS NULL, concat(name, '/'), name)")
    prefixes = lit([prefix for source in sources for prefix in source.prefixes]).cast(
        "array<string>"
    )
    matches_prefix = exists(
        prefixes,
        lambda prefix: entry_path.startswith(prefix) | prefix.startswith(entry_path),
    )

    schema = "root string, uri string, name string, size bigint, modified bigint"
    entries_df = tasks.flat_map_rows(
        create_local_df(spark, roots, "root string, uri string"),
        list_top_levels,
        schema,
    )
    entries_df = entries_df.filter(matches_prefix).repartition(num_cores, "uri", "name")
    files_df = tasks.flat_map_rows(entries_df, list_recursively, schema)
    is_ordinary = (
        files_df.uri.rlike(_ORDINARY_FOLDER_PATTERN)
        & files_df.name.rlike(_ORDINARY_PATH_PATTERN)
        & (not locations.is_profile)
    )
    path_columns = {
        "file_path": to_source_path("name"),
        "uri": concat("uri", "name"),
        "is_ordinary": is_ordinary,
    }
    return files_df.withColumns(path_columns).drop("name")


def matching_partitions(partitions: Iterable[Partition]) -> Column:
    """Return the names of the partitions whose source matches ``file_path``."""
    return matched_rule_names(
        {p.name: rlike("file_path", lit(p.source.path_regex())) for p in partitions}
    )


def scan_source(
    spark: SparkSession, source: Source, locations: Locations = DEFAULT_LOCATIONS
) -> DataFrame:
    """Return ``file_path`` and ``line`` for every line in a source's plain files and archives.

    Ordinary files are read by passing their folders to Spark's text reader. Archives are extracted eagerly, once each.
    """
    file_systems = get_file_systems(spark, locations)
    is_selected = col("file_path").rlike(source.path_regex())
    files_df = materialized(list_files(spark, [source], locations).filter(is_selected))
    scan_dfs = [
        _read_ordinary_files(
            spark, root, os.path.commonprefix(min_max_uris), locations
        ).filter(is_selected)
        for root, *min_max_uris in files_df.filter("is_ordinary")
        .groupBy("root")
        .agg(F.min("uri"), F.max("uri"))
        .collect()
    ]
    if not (archives_df := files_df.filter(reading.is_archive())).isEmpty():
        scan_dfs.append(
            reading.explode_lines(
                reading.mask_corrupt_archives(
                    reading.extract_archives(archives_df, file_systems)
                )
            )
        )
    if not (
        other_files_df := files_df.filter(~col("is_ordinary") & ~reading.is_archive())
    ).isEmpty():
        spans_df = other_files_df.selectExpr(
            "uri", "size", "0L AS start", "size AS stop", "file_path"
        )
        scan_dfs.append(reading.read_spans(spans_df, file_systems))
    line_dfs = [df.select("file_path", "line") for df in scan_dfs]
    return reading.clean_lines(
        reduce(
            DataFrame.union,
            line_dfs,
            create_local_df(spark, [], "file_path string, line string"),
        )
    )


def _read_ordinary_files(
    spark: SparkSession, root: str, uri_prefix: str, locations: Locations
) -> DataFrame:
    """Read lines from the ordinary files under the deepest folder in ``uri_prefix``. No other files are opened."""
    folder = uri_prefix[: uri_prefix.rindex("/") + 1]
    with limit_listing_parallelism(spark):
        text_df = reading.text_reader(spark, locations.options).text(
            folder, recursiveFileLookup=True
        )
    relative_path = substr(
        reading.input_file_uri(), lit(len(folder_uri(spark, root, locations)) + 1)
    )
    file_path = when(
        relative_path.rlike(_ORDINARY_PATH_PATTERN),
        concat(lit(root), locations.original_name(relative_path)),
    )
    return text_df.select(file_path.alias("file_path"), col("value").alias("line"))


def scan_lines(
    spark: SparkSession, folder: str, locations: Locations = DEFAULT_LOCATIONS
) -> DataFrame:
    """Read lines from all files under a folder."""
    return scan_multi_path(spark, [folder], locations)


def scan_multi_path(
    spark: SparkSession,
    folders: Sequence[str],
    locations: Locations = DEFAULT_LOCATIONS,
) -> DataFrame:
    """Read lines from all files under the given folders. Files in overlapping folders are read only once."""
    return scan_source(spark, Source.folders(folders), locations)


def scan_file_layout(
    spark: SparkSession,
    folders: Sequence[str],
    file_layout: str,
    locations: Locations = DEFAULT_LOCATIONS,
) -> DataFrame:
    """Read lines from files whose relative path matches a pattern such as ``%{DATA}.log``."""
    return scan_source(spark, Source.folders(folders, file_layout), locations)


def scan_gzip(
    spark: SparkSession,
    folders: Sequence[str],
    locations: Locations = DEFAULT_LOCATIONS,
) -> DataFrame:
    """Read lines from all members of the gzip files under the given folders."""
    return scan_file_layout(spark, folders, f"{WILDCARD_PATTERN}.gz", locations)


def scan_zip(
    spark: SparkSession,
    folders: Sequence[str],
    locations: Locations = DEFAULT_LOCATIONS,
) -> DataFrame:
    """Read lines from all members of the ZIP archives under the given folders."""
    return scan_file_layout(spark, folders, f"{WILDCARD_PATTERN}.zip", locations)


def scan_object_store(
    spark: SparkSession,
    bucket: str,
    prefix: str = "",
    locations: Locations = DEFAULT_LOCATIONS,
) -> DataFrame:
    """Read lines from the objects under a key prefix. ``locations`` can supply credentials or a different store."""
    return scan_source(spark, Source.bucket(bucket, prefix), locations)
