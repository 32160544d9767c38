"""Partitioned Parquet tables with atomic commits.

Spark's own ``append`` and ``overwrite`` make files visible one by one, so an interrupted job leaves duplicate or
missing rows. Here every write goes to a new ``load=<id>`` folder and becomes visible only once a small commit file
lists its partition folders, along with those that they replace::

    root/load=3f2a.../day=2025-03-07/part-....parquet
    root/_commits/0000000012.json

The active folders are those added by a commit and not replaced by any, computed with an anti-join. Replaced data is
left in place, so running queries are unaffected. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from hitlake.session import (
    adaptive_execution,
    limit_listing_parallelism,
    create_local_df,
    using_settings,
)
from hitlake.storage.folder import HadoopFolder, UniqueFolder, escape_glob

_COMMITS_DIR = "_commits"
_COMMIT_SCHEMA = (
    "number bigint, added array<string>, replaced array<string>, notes string"
)

# Opening a file costs more than writing a few rows, so even a small write should use all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
# Without concurrent writers, a task first sorts all its rows by partition, buffering them uncompressed. Beyond this
# many partitions, it falls back to sorting the remaining rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}
_COALESCED_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class StoredTable:
    """A snapshot of the table under ``root``, as of when it was opened or last committed through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._root = HadoopFolder(spark, root)
        self._own_loads: dict[str, UniqueFolder] = {}
        self._commits, self._folders = 0, set()
        # Commit metadata recorded by writers, such as the last batch applied.
        self.notes: dict[str, Any] = {}
        if self._root.exists(_COMMITS_DIR):
            commits_df = self._markers()
            self._commits, notes = commits_df.select("number", "notes").orderBy(
                desc("number")
            ).first() or (0, "{}")
            self._folders = {
                row.folder for row in _get_active_folders(commits_df).collect()
            }
            self.notes = json.loads(notes)
        elif self._root.exists("_versions"):
            raise ValueError(
                f"{self._root.uri} was written before version 0.3, and must not pass for an empty table"
            )

    def _markers(self) -> DataFrame:
        location = escape_glob(f"{self._root.uri}/{_COMMITS_DIR}")
        return self.spark.read.json(
            location, _COMMIT_SCHEMA, mode="FAILFAST", pathGlobFilter="*.json"
        )

    def folders(self, **partition_filters: Iterable[object]) -> list[str]:
        """Return the active partition folders, optionally filtered by allowed values per partition column."""
        allowed_values = {
            column: set(map(str, values))
            for column, values in partition_filters.items()
        }
        return [
            folder
            for folder in sorted(self._folders)
            if all(
                parse_partition_values(folder)[column] in values
                for column, values in allowed_values.items()
            )
        ]

    def read(
        self, folders: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given folders."""
        schema = schema or self.schema
        df = self._load(
            "parquet", schema, self.folders() if folders is None else folders
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def located(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read one or more folders, adding a ``place`` struct with each row's ``load``, file path and row index."""
        load_expr = f"element_at(split(_metadata.file_path, '/'), -{len(self.partition_by) + 2}) AS load"
        location_expr = (
            f"struct({load_expr}, _metadata.file_path, _metadata.row_index) AS place"
        )
        return self._load("parquet", schema, folders).selectExpr(
            *(f"`{name}`" for name in schema.names), location_expr
        )

    def files(self, folders: Sequence[str]) -> DataFrame:
        """Return each data file's ``folder``, ``length`` and partition values (as strings) without opening it."""
        partition_ddl = ", ".join(f"`{column}` string" for column in self.partition_by)
        schema = f"path string, modificationTime timestamp_ltz, length bigint, content binary, {partition_ddl}"
        depth = len(self.partition_by) + 1
        folder_expr = f"substring_index(substring_index(path, '/', -{depth + 1}), '/', {depth}) AS folder"
        return self._load("binaryFile", schema, folders).selectExpr(
            folder_expr, "length", *self.partition_by
        )

    def _load(
        self, file_format: str, schema: StructType | str, folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], schema)
        paths = [escape_glob(f"{self._root.uri}/{folder}") for folder in folders]
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                paths, file_format, schema, basePath=self._root.uri
            )

    def stage(self, rows: DataFrame, rebalance: bool = True) -> list[str]:
        """Write rows to a new, uncommitted load and return its partition folders.

        Rebalancing merges small partitions into a few files and splits large ones across tasks. Tasks write each row
        directly to its partition's file.
        """
        load_folder = UniqueFolder(self.spark, self._root.uri, "load=")
        self._own_loads[load_folder.name] = load_folder
        spark = rows.sparkSession
        with adaptive_execution(spark), using_settings(
            spark, _PARALLEL_WRITE_CONF | _CONCURRENT_WRITERS_CONF
        ):
            output_df = (
                rows.hint("rebalance", *self.partition_by) if rebalance else rows
            )
            output_df.write.partitionBy(*self.partition_by).parquet(load_folder.uri)
        return self._written(load_folder.name)

    def publish(
        self, added: Iterable[str], replaced: Iterable[str] = (), **notes: Any
    ) -> None:
        """Atomically commit staged folders, deactivate the ones they replace and record ``notes`` as commit metadata.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        added, replaced = set(added), set(replaced)
        if not replaced <= self._folders:
            raise ValueError(
                f"{min(replaced - self._folders)} is to be replaced, but is no part of the table"
            )
        version = self._commits + 1
        notes = self.notes | notes
        commit = {
            "number": version,
            "added": sorted(added),
            "replaced": sorted(replaced),
            "notes": json.dumps(notes),
        }
        self._root.create_text(_commit_path(version), json.dumps(commit))
        self._commits, self._folders, self.notes = (
            version,
            self._folders - replaced | added,
            notes,
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.publish(self.stage(rows), **notes)

    def overwrite_partitions(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        added = self.stage(rows)
        affected_partitions = set(map(partition_of, added))
        self.publish(
            added,
            [
                folder
                for folder in self.folders()
                if partition_of(folder) in affected_partitions
            ],
            **notes,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``updates_df`` with ``merge_func(existing_df, updates_df)``.

        Other partitions are neither read nor written. The table must have a single partition column.
        """
        if not self.folders():
            self.append(merge_func(self.read(), updates_df), **notes)
            return
        (column,) = self.partition_by
        with using_settings(updates_df.sparkSession, _COALESCED_CACHE_CONF):
            updates_df.persist()
        try:
            affected_folders = self.folders(
                **{
                    column: [
                        row[0] for row in updates_df.select(column).distinct().collect()
                    ]
                }
            )
            self.publish(
                self.stage(merge_func(self.read(affected_folders), updates_df)),
                affected_folders,
                **notes,
            )
        finally:
            updates_df.unpersist()

    def unused_folders(self) -> list[str]:
        """Return the URIs of replaced or uncommitted data, for a retention job to delete while no writer is running."""
        active_folders = set(self.folders())
        unused_loads = set(self._root.names("load=*")) - set(
            map(load_of, active_folders)
        )
        replaced = {
            folder
            for folder in self._written("load=*")
            if load_of(folder) not in unused_loads
        } - active_folders
        return [f"{self._root.uri}/{name}" for name in sorted(unused_loads | replaced)]

    def spent_markers(self) -> list[str]:
        """Return the URIs of commits before the oldest with active data. A retention job may delete them in order."""
        min_version = (
            _get_active_folders(self._markers()).agg(F.min("number")).first()[0]
            if self._folders
            else self._commits
        )
        commit_paths = self._root.names(f"{_COMMITS_DIR}/*.json")
        return [
            f"{self._root.uri}/{path}"
            for path in commit_paths
            if path < _commit_path(min_version)
        ]

    def discard(self, folders: Iterable[str]) -> None:
        """Delete the given folders unless they are active. They must have been staged through this instance."""
        for folder in set(folders) - self._folders:
            self._own_loads[load_of(folder)].remove(partition_of(folder))

    def discard_own_unused(self) -> None:
        """Delete all unused data written through this instance. Data from earlier runs is never deleted."""
        self.discard(
            folder
            for load_name in self._own_loads
            for folder in self._written(load_name)
        )

    def _written(self, load_pattern: str) -> list[str]:
        return self._root.names(
            "/".join([load_pattern, *(f"{column}=*" for column in self.partition_by)])
        )


def _commit_path(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:010d}.json"


def _get_active_folders(commits_df: DataFrame) -> DataFrame:
    """Return each active ``folder`` with the ``number`` of the commit that added it."""
    replaced_df = commits_df.selectExpr("explode(replaced) AS folder")
    return commits_df.selectExpr("number", "explode(added) AS folder").join(
        replaced_df, "folder", "left_anti"
    )


def load_of(folder: str) -> str:
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return a folder's path without the ``load=`` prefix, which is the same for all folders of a partition."""
    return folder.partition("/")[2]


def parse_partition_values(folder: str) -> dict[str, str]:
    pairs = (segment.split("=", 1) for segment in partition_of(folder).split("/"))
    return {column: unquote(value) for column, value in pairs}
