"""The request table: one row per HTTP request, partitioned by ``tp_partition``, ``tp_index`` and ``tp_date``.

Rejected lines, corrupt archives and collection progress are stored as other ``kind`` partitions of the same table, so
that they are committed atomically with the requests.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, collect_list, count, expr, lit
from pyspark.sql.types import StructType

from hitlake.functions.times import day_of, to_naive_utc
from hitlake.operators.selection import collect_time_range
from hitlake.schema import (
    BLOCKS_SCHEMA,
    DAMAGED_FILES_SCHEMA,
    LOG_COLUMNS,
    PROGRESS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    REQUESTS_SCHEMA,
    STRING,
    TRACE_SCHEMA,
)
from hitlake.session import CODEGEN_SETTINGS, create_local_df, using_settings
from hitlake.storage.table import StoredTable, partition_of, parse_partition_values

TABLE_NAME = "access_log"
SMALL_FILE_BYTES = 32 << 20
# Requests are about five times larger in a shuffle than in Parquet, so this produces files of roughly 100 MB.
_LARGE_FILE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m"}

# Requests and rejected lines are stored in a single write, which needs the union of both schemas.
_OUTPUT_FIELDS = {
    field.name: field for field in [*REQUESTS_SCHEMA, *REJECTED_LINES_SCHEMA]
}
STORED_LINES_SCHEMA = (
    StructType(list(_OUTPUT_FIELDS.values()))
    .add("kind", STRING)
    .add("trace", TRACE_SCHEMA)
)

_SCHEMAS = {
    "requests": REQUESTS_SCHEMA,
    "rejected": REJECTED_LINES_SCHEMA,
    "damaged": DAMAGED_FILES_SCHEMA,
    "progress": PROGRESS_SCHEMA,
    "blocks": BLOCKS_SCHEMA,
}

# Partition and index names that do not match, such as the empty string, are hex-encoded with a ~ prefix in paths.
_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]*"
_ESCAPED_PARTITION_COLUMNS = ("tp_partition", "tp_index")
_PARTITION_COLUMNS = (*_ESCAPED_PARTITION_COLUMNS, "tp_date")


class RequestTable:
    """The request table under ``root``. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stored = StoredTable(
            spark, root, REQUESTS_SCHEMA, ("kind", *_PARTITION_COLUMNS)
        )

    def requests(
        self,
        partitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
    ) -> DataFrame:
        """Return all requests, or only those of the given partitions and dates.

        Filters on ``tp_partition``, ``tp_index`` and ``tp_date`` benefit from partition pruning. Passing the arguments
        also avoids listing the other folders.
        """
        return self._read("requests", partitions, days)

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the requests in ``[start, end)``. Only the folders for those dates are listed."""
        first_date = date.min if start is None else to_naive_utc(start).date()
        last_date = (
            date.max
            if end is None
            else (to_naive_utc(end) - datetime.resolution).date()
        )
        return collect_time_range(
            self.rows_in("requests", self.dated_folders(first_date, last_date)),
            start,
            end,
        )

    def rejected_lines(self) -> DataFrame:
        return self._read("rejected")

    def damaged_files(self) -> DataFrame:
        return self._read("damaged")

    def progress(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return each file's collection progress: how far it has been read, and for which request time range."""
        return self._read("progress", partitions)

    def blocks(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the request time range covered by each block of each file."""
        return self._read("blocks", partitions)

    def folders(
        self,
        kind: str,
        partitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
    ) -> list[str]:
        partition_filters = {"kind": [kind]}
        if partitions is not None:
            partition_filters["tp_partition"] = [
                _escape_partition_value(name) for name in partitions
            ]
        if days is not None:
            partition_filters["tp_date"] = days
        return self.stored.folders(**partition_filters)

    def dated_folders(self, first: date = date.min, last: date = date.max) -> list[str]:
        """Return the request folders dated from ``first`` to ``last``, inclusive."""
        return [
            folder
            for folder in self.folders("requests")
            if first <= _parse_partition_date(folder) <= last
        ]

    def rows_in(self, kind: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, skipping those of a different ``kind``."""
        matching_folders = [
            folder
            for folder in folders
            if parse_partition_values(folder)["kind"] == kind
        ]
        return _unescape_partition_columns(
            self.stored.read(matching_folders, _SCHEMAS[kind])
        )

    def located_in(self, kind: str, folders: Sequence[str]) -> DataFrame:
        """Read folders of the given ``kind``, adding each row's physical location as ``place``."""
        return _unescape_partition_columns(self.stored.located(folders, _SCHEMAS[kind]))

    def next_run(self) -> int:
        """Allocate the next run number for a run that is about to add rows."""
        self.stored.publish([], runs=self.stored.notes.get("runs", 0) + 1)
        return self.stored.notes["runs"]

    def rebalanced(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Rebalance by the partition columns to avoid small files. Large partitions are split across tasks.

        ``extra_columns`` are added to the shuffle key.
        """
        return df.hint(
            "rebalance",
            *(column for column in self.stored.partition_by if column in df.columns),
            *extra_columns,
        )

    def stage_lines(self, lines_df: DataFrame) -> list[str]:
        """Stage requests and rejected lines in one uncommitted write. Rows need ``kind`` and provenance columns."""
        dated_df = (
            lines_df
            if "tp_date" in lines_df.columns
            else lines_df.withColumn("tp_date", lit(None).cast("date"))
        )
        with using_settings(lines_df.sparkSession, CODEGEN_SETTINGS):
            return self.stored.stage(
                _escape_partition_columns(_conform_to_schema(dated_df)), rebalance=False
            )

    def stage_progress(self, progress_df: DataFrame, blocks_df: DataFrame) -> list[str]:
        """Stage one batch's progress records and their new blocks without committing.

        The records are computed in parallel and then shuffled into a few files. Coalescing instead would make a single
        task run every partition of the upstream joins and sorts.
        """
        progress_df = progress_df.selectExpr(
            *PROGRESS_SCHEMA.names, "'progress' AS kind"
        )
        combined_df = progress_df.unionByName(
            blocks_df.selectExpr(*BLOCKS_SCHEMA.names, "'blocks' AS kind"),
            allowMissingColumns=True,
        )
        output_df = combined_df.selectExpr(
            "*", "string(NULL) AS tp_index", "date(NULL) AS tp_date"
        )
        return self.stored.stage(_escape_partition_columns(output_df))

    def append(self, log_df: DataFrame, rebalance: bool = True) -> None:
        """Append requests. ``tp_date`` is derived, and other columns missing from ``log_df`` read as null.

        Input that is already clustered by server and time produces large files without the ``rebalance`` shuffle.
        """
        requests_df = log_df.withColumns({"tp_date": day_of(), "kind": lit("requests")})
        self.stored.publish(
            self.stored.stage(
                _escape_partition_columns(_conform_to_schema(requests_df)), rebalance
            )
        )

    def sql(
        self,
        query: str,
        name: str = TABLE_NAME,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Run a Spark SQL query with the requests as temp view ``name``, optionally limited to ``[start, end)``."""
        self.between(start, end).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def describe(self) -> DataFrame:
        """Return the name, type and description of every column."""
        columns = [
            (
                field.name,
                field.dataType.simpleString().removesuffix("_ntz"),
                field.metadata["comment"],
            )
            for field in REQUESTS_SCHEMA
        ]
        return create_local_df(
            self.spark,
            columns,
            "column_name string, data_type string, description string",
        )

    def inspect(self) -> DataFrame:
        """Return non-null and null counts per log column and partition, showing which fields a log format omits."""
        count_exprs = (
            f"struct('{name}' AS column_name, count({name}) AS filled_rows)"
            for name in LOG_COLUMNS.names
        )
        counts_df = (
            self.requests()
            .groupBy("tp_partition")
            .agg(
                count("*").alias("all_rows"),
                expr(f"array({', '.join(count_exprs)}) AS counts"),
            )
            .selectExpr("tp_partition", "all_rows", "inline(counts)")
        )
        return counts_df.join(broadcast(self.describe()), "column_name").selectExpr(
            "tp_partition",
            "column_name",
            "data_type",
            "description",
            "filled_rows",
            "all_rows - filled_rows AS null_rows",
        )

    def file_counts(self) -> DataFrame:
        """Return the number of request data ``files`` per partition and date."""
        files_df = _unescape_partition_columns(
            self.stored.files(self.folders("requests"))
        )
        return files_df.groupBy("tp_partition", day_of("tp_date").alias("tp_date")).agg(
            count("*").alias("files")
        )

    def compact(
        self, small_file_bytes: int = SMALL_FILE_BYTES, partitions_per_step: int = 5000
    ) -> None:
        """Compact the small files left by repeated collections and late-arriving rows, without changing any data.

        Folders whose files are already large are not rewritten. Each batch of partitions is committed atomically, so an
        interrupted compaction loses no rows and the next one resumes where it stopped.
        """
        for kind, schema in _SCHEMAS.items():
            null_exprs = [
                f"CAST(NULL AS STRING) AS {column}"
                for column in _PARTITION_COLUMNS
                if column not in schema.names
            ]
            by_partition = groupby(
                sorted(self.folders(kind), key=partition_of), partition_of
            )
            for batch in batched(
                (list(folders) for _, folders in by_partition), partitions_per_step
            ):
                if folders := self._fragments(
                    [folder for group in batch for folder in group], small_file_bytes
                ):
                    df = self.stored.read(folders, schema).selectExpr(
                        "*", f"'{kind}' AS kind", *null_exprs
                    )
                    with using_settings(self.spark, _LARGE_FILE_CONF):
                        self.stored.publish(self.stored.stage(df), folders)

    def _fragments(self, folders: list[str], small_file_bytes: int) -> list[str]:
        """Return the folders with small files, for each partition, index and date that has more than one such file."""
        candidates_df = (
            self.stored.files(folders)
            .groupBy(*_PARTITION_COLUMNS, "folder")
            .agg(count("*").alias("files"), avg("length").alias("mean_length"))
            .filter(col("mean_length") < small_file_bytes)
            .groupBy(*_PARTITION_COLUMNS)
            .agg(collect_list("folder").alias("folders"), F.sum("files").alias("files"))
            .filter("files > 1")
        )
        return [
            folder
            for row in candidates_df.select("folders").collect()
            for folder in row.folders
        ]

    def _read(
        self,
        kind: str,
        partitions: Iterable[str] | None = None,
        days: Iterable[date] | None = None,
    ):
        return self.rows_in(kind, self.folders(kind, partitions, days))


def _parse_partition_date(folder: str) -> date:
    """Parse a folder's ``tp_date``, clamping dates that a time zone offset pushed outside Python's supported range."""
    date_str = parse_partition_values(folder)["tp_date"]
    return (
        date.max
        if date_str.startswith("+")
        else date.min if date_str < "0001" else date.fromisoformat(date_str)
    )


def _conform_to_schema(df: DataFrame) -> DataFrame:
    """Keep only the table's columns and apply their declared types and descriptions."""
    input_columns = set(df.columns)
    return df.to(
        StructType(
            [field for field in STORED_LINES_SCHEMA if field.name in input_columns]
        )
    )


def _escape_partition_columns(df: DataFrame) -> DataFrame:
    def escape_column(column: str) -> Column:
        return expr(
            rf"IF({column} RLIKE r'\A{_SAFE_NAME_PATTERN}\z', {column}, concat('~', hex({column})))"
        )

    return df.withColumns(
        {column: escape_column(column) for column in _ESCAPED_PARTITION_COLUMNS}
    )


def _unescape_partition_columns(df: DataFrame) -> DataFrame:
    """Unescape partition values and restore the partition columns' descriptions."""
    for column in (column for column in _PARTITION_COLUMNS if column in df.columns):
        unescape_expr = f"IF(startswith({column}, '~'), CAST(unhex(substr({column}, 2)) AS STRING), {column})"
        value = expr(unescape_expr if column in _ESCAPED_PARTITION_COLUMNS else column)
        df = df.withColumn(
            column, value.alias(column, metadata=REQUESTS_SCHEMA[column].metadata)
        )
    return df


def _escape_partition_value(name: str) -> str:
    return (
        name
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else "~" + name.encode().hex().upper()
    )


def with_kind(validated_df: DataFrame) -> DataFrame:
    """Add the ``kind`` partition column to validated lines. A null ``line`` indicates a corrupt archive.

    The raw text of accepted requests is set to null here, so that it is neither shuffled nor stored.
    """
    reject_only_columns = ("line", "missing_fields", "invalid_fields")
    return validated_df.selectExpr(
        "CASE WHEN line IS NULL THEN 'damaged' WHEN reason IS NULL THEN 'requests' ELSE 'rejected' END AS kind",
        f"* EXCEPT ({', '.join(reject_only_columns)})",
        *(
            f"IF(reason IS NULL, NULL, {name}) AS {name}"
            for name in reject_only_columns
        ),
    )


def write_log_table(log_df: DataFrame, root: str) -> RequestTable:
    """Append requests to the table under ``root`` and return the table."""
    table = RequestTable(log_df.sparkSession, root)
    table.append(log_df)
    return table


def query_log_table(
    spark: SparkSession,
    root: str,
    query: str,
    name: str = TABLE_NAME,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the table under ``root``, registered as view ``name``; see ``RequestTable.sql``."""
    return RequestTable(spark, root).sql(query, name, start, end)
