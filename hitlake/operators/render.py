"""Render parsed requests as log lines and check that they round-trip through the parser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    struct,
    to_csv,
    when,
)

from hitlake.formats import FormatError, LogFormat
from hitlake.functions.text import any_of
from hitlake.layouts import Layout
from hitlake.operators.enrich import assess
from hitlake.operators.parse import parse_mixed
from hitlake.schema import DOUBLE, LOG_COLUMNS, PLACEHOLDER

# Request timestamp formats used by a server running in UTC.
_TIME_PATTERNS = {
    "time_iso8601": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "time_local": "dd/MMM/yyyy:HH:mm:ss '+0000'",
}

# Callback that takes a layout, a variable name and its rendered value, and returns the replacement value.
Substitution = Callable[[LogFormat, str, Column], Column]


def render_line(layout: LogFormat, substitute: Substitution | None = None) -> Column:
    """Render a request as a server log line.

    Nulls become ``-``, line feeds become spaces, timestamps are truncated to seconds, and nothing is escaped.
    Raises ``FormatError`` for an invalid layout or a regex format, which has no template to render.
    """
    layout.check()
    if layout.kind == "regex":
        raise FormatError(
            f"format {layout.name!r} is a regular expression, and lines cannot be written in it"
        )
    prefix, parts = Layout.of(layout.layout)
    segments = [lit(prefix)]
    for variable, suffix in parts:
        text = (
            substitute(layout, variable, _render_variable(variable))
            if substitute
            else _render_variable(variable)
        )
        segments += [text, lit(suffix)]
    return concat(*segments)


def _render_variable(variable: str) -> Column:
    if variable == "request":
        text = concat_ws(
            " ", _render_variable("request_method"), "request_uri", "server_protocol"
        )
    elif variable in _TIME_PATTERNS:
        # Unlike ``date_format``, ``to_csv`` is not affected by the session time zone.
        text = to_csv(
            struct("tp_timestamp"), {"timestampNTZFormat": _TIME_PATTERNS[variable]}
        )
    elif variable not in LOG_COLUMNS.names:
        text = lit(None)
    elif LOG_COLUMNS[variable].dataType == DOUBLE:
        # Cast to decimal to avoid scientific notation, then strip trailing zeros beyond millisecond precision.
        text = regexp_replace(
            col(variable).try_cast("decimal(38, 18)").cast("string"),
            r"(\..{3,}?)0*$",
            "$1",
        )
    else:
        text = col(variable)
    return coalesce(replace(text.cast("string"), lit("\n"), lit(" ")), lit(PLACEHOLDER))


def check_layout_round_trip(
    log: DataFrame,
    layouts: Sequence[LogFormat],
    substitute: Substitution | None = None,
    output_columns: Sequence[str] = ("remote_addr", "request_uri", "http_user_agent"),
) -> DataFrame:
    """Validate layouts before deployment by rendering each request and parsing it back as ingestion would.

    Returns one row per ``tp_id`` and ``layout``. ``outcome`` is the rejection reason if the line is rejected, ``same``
    if all non-timestamp fields of the layout are unchanged, and ``misread`` otherwise. ``output_columns`` hold the
    parsed values and are null for rejected lines. Use ``substitute`` to simulate malicious client input.
    """
    line_structs = [
        struct(lit(fmt.name), render_line(fmt, substitute)) for fmt in layouts
    ]
    lines = inline(
        array(*line_structs).cast("array<struct<format_name: string, line: string>>")
    )
    fields = {
        fmt.name: set(fmt.pattern().fields)
        & set(LOG_COLUMNS.names) - set(_TIME_PATTERNS)
        for fmt in layouts
    }
    original_cols = [
        col(name).alias(f"original_{name}")
        for name in sorted(set().union(*fields.values()))
    ]
    has_mismatch = any_of(
        (col("format_name") == layout)
        & any_of(expr(f"NOT {name} <=> original_{name}") for name in sorted(names))
        for layout, names in fields.items()
    )
    return assess(
        parse_mixed(log.select("tp_id", *original_cols, lines), layouts)
    ).select(
        "tp_id",
        col("format_name").alias("layout"),
        coalesce("reason", when(has_mismatch, "misread").otherwise("same")).alias(
            "outcome"
        ),
        *(when(isnull("reason"), col(name)).alias(name) for name in output_columns),
    )
