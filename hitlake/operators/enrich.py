"""Cast, validate and enrich raw log fields. Each step is a projection and supports both batch and streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from hitlake.formats import LogFormat
from hitlake.functions import conversions
from hitlake.functions.times import timestamp, whole_units_between
from hitlake.operators.parse import format_name, drop_blank_lines, parse_mixed
from hitlake.operators.shaping import filter_without_pushdown
from hitlake.schema import LOG_COLUMNS, PLACEHOLDER, STRING, TIMESTAMP

DEFAULT_INDEX = "default"

# Source fields for each identifier array, in element order.
ADDRESS_FIELDS = ("remote_addr", "server_addr", "upstream_addr")
DOMAIN_FIELDS = ("host", "http_host")
USER_FIELDS = ("remote_user",)

_TIME_FIELDS = ("time_iso8601", "time_local")


def source_ip(raw: DataFrame) -> DataFrame:
    """Add ``tp_source_ip``, the client's address."""
    address_sql = (
        f"nullif(remote_addr, '{PLACEHOLDER}')"
        if "remote_addr" in raw.columns
        else "CAST(NULL AS STRING)"
    )
    return raw.withColumn("tp_source_ip", F.expr(address_sql))


def enrich_ips(raw: DataFrame, drop_placeholders: bool = False) -> DataFrame:
    """Add ``tp_ips``: the client, server and backend addresses, keeping ports, duplicates and, by default, ``-``."""
    return raw.withColumn(
        "tp_ips", _collect_field_values(raw, ADDRESS_FIELDS, drop_placeholders)
    )


def enrich_domains(raw: DataFrame) -> DataFrame:
    """Add ``tp_domains`` and ``tp_akas``, which both list the host names."""
    return raw.withColumns(
        dict.fromkeys(
            ("tp_domains", "tp_akas"), _collect_field_values(raw, DOMAIN_FIELDS)
        )
    )


def enrich_usernames(raw: DataFrame) -> DataFrame:
    """Add ``tp_usernames``."""
    return raw.withColumn("tp_usernames", _collect_field_values(raw, USER_FIELDS))


def enrich_identifiers(raw: DataFrame) -> DataFrame:
    """Add all the common identifier columns used to search across log types."""
    return (
        raw.transform(source_ip)
        .transform(enrich_ips)
        .transform(enrich_domains)
        .transform(enrich_usernames)
    )


def _collect_field_values(
    raw: DataFrame, fields: Sequence[str], drop_placeholders: bool = True
) -> Column:
    """Return an array of the captured values of ``fields``, or null if there are none."""
    predicate = f"!= '{PLACEHOLDER}'" if drop_placeholders else "IS NOT NULL"
    conditions = {
        field: f"{field} {predicate}" for field in fields if field in raw.columns
    }
    if not conditions:
        return F.expr("CAST(NULL AS ARRAY<STRING>)")
    elements = ", ".join(
        f"IF({condition}, array({field}), array())"
        for field, condition in conditions.items()
    )
    return F.expr(f"IF({' OR '.join(conditions.values())}, concat({elements}), NULL)")


def cast_log_columns(raw: DataFrame) -> DataFrame:
    """Cast the raw fields to the full log schema, using null for ``-`` and for fields that were not captured.

    Also adds ``local_timestamp`` (``time_local`` parsed to UTC) and the ``claimed`` struct, which flags whether the
    line had a value for each time field and captured numeric field. A flagged value that is null was malformed.
    """
    captured_cols = [name for name in LOG_COLUMNS.names if name in raw.columns]
    cast_exprs = {
        field.name: (
            conversions.cast_field(field)
            if field.name in captured_cols
            else conversions.typed_null(field.dataType)
        )
        for field in LOG_COLUMNS
    }
    local_time_sql = (
        conversions.parse_local_time("time_local")
        if "time_local" in captured_cols
        else conversions.typed_null(TIMESTAMP)
    )
    validated_cols = sorted(
        {
            *_TIME_FIELDS,
            *(name for name in captured_cols if LOG_COLUMNS[name].dataType != STRING),
        }
    )
    presence_flags = (
        f"{conversions.has_value(name, empty_counts=name in _TIME_FIELDS) if name in captured_cols else 'false'} AS {name}"
        for name in validated_cols
    )
    return raw.selectExpr(
        *(f"`{name}`" for name in raw.columns if name not in captured_cols),
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"{local_time_sql} AS local_timestamp",
        f"struct({', '.join(presence_flags)}) AS claimed",
    )


def _is_malformed_sql(name: str) -> str:
    return f"claimed.{name} AND {'local_timestamp' if name == 'time_local' else name} IS NULL"


def add_event_time(typed_df: DataFrame) -> DataFrame:
    """Add ``tp_timestamp``, ``tp_date`` and ``time_source`` (the field used, or the reason there is no event time).

    The ISO timestamp takes precedence. If either time field is malformed, the event time is invalid even when the
    other field is valid.
    """
    has_malformed_time = " OR ".join(map(_is_malformed_sql, _TIME_FIELDS))
    event_time_sql = (
        f"IF({has_malformed_time}, NULL, coalesce(time_iso8601, local_timestamp))"
    )
    return typed_df.selectExpr(
        "*",
        f"""CASE WHEN {has_malformed_time} THEN 'invalid'
                 WHEN time_iso8601 IS NOT NULL THEN 'time_iso8601'
                 WHEN local_timestamp IS NOT NULL THEN 'time_local'
                 ELSE 'missing' END AS time_source""",
        f"{event_time_sql} AS tp_timestamp",
        f"CAST({event_time_sql} AS DATE) AS tp_date",
    )


def read_lag_millis() -> Column:
    """Return the lag in milliseconds between a request's event time and when its shipped log line was read."""
    return whole_units_between("tp_timestamp", "read_at", micros_per_unit=1000)


def assess(raw: DataFrame) -> DataFrame:
    """Enrich and cast parsed lines, add their event time, and validate each row.

    ``reason`` is null for a valid request, otherwise ``no_match``, ``invalid`` or ``missing``. The fields that failed
    validation are listed in ``invalid_fields`` and ``missing_fields``.
    """
    enriched_df = add_event_time(cast_log_columns(enrich_identifiers(raw)))
    validated_cols = enriched_df.schema["claimed"].dataType.names
    reason_sql = f"""CASE WHEN NOT matched THEN 'no_match'
                      WHEN {" OR ".join(map(_is_malformed_sql, validated_cols))} THEN 'invalid'
                      WHEN time_source = 'missing' THEN 'missing' END AS reason"""
    invalid_fields_sql = ", ".join(
        f"IF({_is_malformed_sql(name)}, '{name}', NULL)" for name in validated_cols
    )
    return enriched_df.selectExpr("*", reason_sql).selectExpr(
        "* EXCEPT (matched, claimed, local_timestamp, time_source)",
        "IF(reason = 'missing', array('tp_timestamp', 'tp_date'), array()) AS missing_fields",
        f"IF(reason = 'invalid', split(concat_ws(' ', {invalid_fields_sql}), ' '), array()) AS invalid_fields",
    )


def validate_lines(lines: DataFrame, formats: Iterable[LogFormat]) -> DataFrame:
    """Parse and validate each non-blank line using the format named in its ``format_name`` column."""
    return assess(
        parse_mixed(
            drop_blank_lines(lines).withColumn("format_name", format_name()), formats
        )
    )


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return filter_without_pushdown(validated_df, isnull("reason")).drop(
        "line", "reason", "missing_fields", "invalid_fields"
    )


def rejected_rows(validated_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return the rows that failed validation, with the ``source_cols`` that identify where each came from."""
    rejected_df = filter_without_pushdown(validated_df, isnotnull("reason"))
    return rejected_df.select(
        *source_cols, "line", "reason", "missing_fields", "invalid_fields"
    )


def enrich_provenance(
    df: DataFrame,
    partition: str | Column,
    index: str | Column = DEFAULT_INDEX,
    source_type: str | Column = "file",
    source_name: str | Column | None = None,
    run: int | None = None,
) -> DataFrame:
    """Add a row ID and ingestion metadata (timestamp, source and run). Requires a ``file_path`` column.

    IDs are random because identical lines are separate requests. Call this after the last shuffle before the write:
    a retried map task could assign the same IDs to different rows.
    """
    return df.withColumns(
        {
            "tp_id": F.expr("uuid()"),
            "tp_ingest_timestamp": timestamp(datetime.now(UTC)),
            "tp_run": lit(run).cast("bigint"),
            "tp_partition": lit(partition),
            "tp_index": lit(index),
            "tp_source_type": lit(source_type),
            "tp_source_name": lit(source_name).cast("string"),
            "tp_source_location": col("file_path"),
        }
    )
