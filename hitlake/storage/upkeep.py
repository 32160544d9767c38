"""Request table maintenance: data retention and replay of rejected lines."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from hitlake.config import Partition
from hitlake.formats import LogFormat
from hitlake.operators.enrich import assess, enrich_provenance
from hitlake.operators.parse import parse_format
from hitlake.operators.shaping import filter_without_pushdown
from hitlake.storage.requests import RequestTable
from hitlake.storage.table import load_of

# Columns that identify a client, and columns whose query strings may contain identifiers.
CLIENT_IDENTIFIER_COLUMNS = (
    "remote_addr",
    "remote_user",
    "http_cookie",
    "ssl_session_id",
    "ssl_client_cert",
    "tp_source_ip",
    "tp_usernames",
)
QUERY_STRING_COLUMNS = ("request_uri", "http_referer")

logger = logging.getLogger(__name__)


def anonymize_requests(requests_df: DataFrame) -> DataFrame:
    """Remove client identifiers and query strings from stored requests."""
    non_client_ips = F.filter(
        "tp_ips", lambda address: ~address.eqNullSafe(col("remote_addr"))
    )
    return requests_df.withColumns(
        {
            **{
                name: lit(None).cast(requests_df.schema[name].dataType)
                for name in CLIENT_IDENTIFIER_COLUMNS
            },
            **{name: substring_index(name, "?", 1) for name in QUERY_STRING_COLUMNS},
            "tp_ips": when(size(non_client_ips) > 0, non_client_ips),
        }
    )


def apply_retention(
    table: RequestTable,
    delete_before: date,
    anonymize_before: date,
    folders_per_step: int = 5000,
) -> list[str]:
    """Drop requests dated before ``delete_before`` and anonymize the remaining ones dated before ``anonymize_before``.

    Later dates and already anonymized folders are neither read nor written. Rejected lines have no date and are kept.
    Each batch is committed atomically, so an interrupted call is safe to retry.

    Replaced files that were written through ``table`` in this run are deleted. The library never deletes older files:
    their locations are returned, and the data stays on disk until the table's owner deletes them.
    """
    one_day = timedelta(days=1)
    if expired_folders := table.dated_folders(last=delete_before - one_day):
        table.stored.publish([], expired_folders)
    anonymized_loads = set(table.stored.notes.get("anonymous_loads", ())) & set(
        map(load_of, table.folders("requests"))
    )
    pending_folders = [
        folder
        for folder in table.dated_folders(last=anonymize_before - one_day)
        if load_of(folder) not in anonymized_loads
    ]
    for folders in batched(pending_folders, folders_per_step):
        staged_folders = table.stage_lines(
            anonymize_requests(table.rows_in("requests", folders)).withColumn(
                "kind", lit("requests")
            )
        )
        anonymized_loads.update(map(load_of, staged_folders))
        table.stored.publish(
            staged_folders, folders, anonymous_loads=sorted(anonymized_loads)
        )
    table.stored.discard_own_unused()
    if unused_folders := table.stored.unused_folders():
        logger.warning(
            "%d folders of earlier runs still hold removed values; remove the returned locations",
            len(unused_folders),
        )
    return unused_folders


def replay_rejected(
    table: RequestTable, log_format: LogFormat, partition: Partition | None = None
) -> None:
    """Reparse the table's or one partition's rejected lines with ``log_format`` and store the valid ones as requests.

    No source files are read, and lines move from quarantine to their date partitions in a single commit. Each keeps its
    provenance and gets ``first_reason``. Valid lines that fail the given partition's row filter are dropped.
    """
    folders = table.folders("rejected", partition and [partition.name])
    row_filter = partition and partition.row_filter
    lines_df = table.rows_in("rejected", folders).select(
        "line", struct("*").alias("stored")
    )
    validated_df = assess(parse_format(lines_df, log_format))
    accepted_df = filter_without_pushdown(validated_df, isnull("reason"))
    if accepted_df.isEmpty():
        return
    requests_df = accepted_df.drop(
        "line", "missing_fields", "invalid_fields"
    ).withColumns(
        {
            "kind": lit("requests"),
            "format_name": lit(log_format.name),
            "first_reason": col("stored.reason"),
            "file_path": col("stored.tp_source_location"),
            **{
                name: col(f"stored.{name}")
                for name in ("line_id", "tp_partition", "tp_index")
            },
        }
    )
    provenance_args = col("tp_partition"), col("tp_index"), "replay"
    recovered_df = enrich_provenance(
        table.rebalanced(requests_df.drop("stored")),
        *provenance_args,
        run=table.next_run(),
    )
    rejected_df = filter_without_pushdown(validated_df, isnotnull("reason")).selectExpr(
        "stored.*", "'rejected' AS kind"
    )
    staged_folders = table.stage_lines(
        recovered_df.filter(row_filter or "true")
    ) + table.stage_lines(rejected_df)
    table.stored.publish(staged_folders, folders)
