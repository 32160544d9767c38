"""Streaming jobs over a feed of raw log lines with at-least-once delivery.

The feed has the columns ``line_id``, ``file_path``, ``format_name``, ``read_at`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from hitlake.formats import LogFormat
from hitlake.functions import signatures
from hitlake.functions.text import matched_rule_names
from hitlake.functions.times import as_instant
from hitlake.operators.enrich import accepted_rows, validate_lines, enrich_provenance
from hitlake.operators.parse import drop_blank_lines
from hitlake.storage.requests import RequestTable, with_kind
from hitlake.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    append_alerts,
    make_idempotent,
    read_alerts,
    start,
)

_ALERTS_SCHEMA = "line_id bigint, rule string, tp_timestamp timestamp_ntz, remote_addr string, request_uri string, status int"


def collect_lines(
    lines: DataFrame,
    root: str,
    formats: Sequence[LogFormat],
    partition: str = "live",
    compact_every: int = 500,
    lateness: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest the feed into a request table, storing each line exactly once as a request or a rejected line.

    As the table's only writer, the job also compacts its small files every ``compact_every`` batches.
    """
    table = open_collected_table(lines.sparkSession, root)

    def write_batch(batch_df: DataFrame, /, **metadata) -> None:
        df = table.rebalanced(with_kind(validate_lines(batch_df, formats)))
        df = enrich_provenance(df, partition, source_type="feed", run=metadata["batch"])
        table.stored.publish(table.stage_lines(df), **metadata)
        if (metadata["batch"] + 1) % compact_every == 0:
            table.compact()

    deduplicated_df = _deduplicate_deliveries(
        drop_blank_lines(lines), ["line_id"], lateness
    )
    writer = deduplicated_df.writeStream.foreachBatch(
        make_idempotent(table.stored, write_batch)
    )
    return start(lines.sparkSession, writer, root, trigger)


def open_collected_table(spark: SparkSession, root: str) -> RequestTable:
    """Open the table written by ``collect_lines``."""
    return RequestTable(spark, f"{root}/table")


def raise_threat_alerts(
    lines: DataFrame,
    root: str,
    formats: Sequence[LogFormat],
    lateness: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Write one alert per line and matching URI rule. Only alerts enter the state store, not benign lines."""
    requests = accepted_rows(validate_lines(lines, formats))
    rule = explode(matched_rule_names(signatures.uri_rules())).alias("rule")
    alerts = requests.select(
        "line_id",
        rule,
        "tp_timestamp",
        "remote_addr",
        "request_uri",
        "status",
        "read_at",
    )
    return append_alerts(
        _deduplicate_deliveries(alerts, ["line_id", "rule"], lateness).drop("read_at"),
        root,
        trigger,
    )


def read_threat_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the table written by ``raise_threat_alerts``."""
    return read_alerts(spark, root, _ALERTS_SCHEMA)


def _deduplicate_deliveries(
    df: DataFrame, keys: list[str], lateness: str | None
) -> DataFrame:
    if lateness is None:
        return df.dropDuplicates(keys)
    watermarked_df = df.withColumn("read_instant", as_instant("read_at")).withWatermark(
        "read_instant", lateness
    )
    return watermarked_df.dropDuplicatesWithinWatermark(keys).drop("read_instant")
