"""Parse the ``line`` column into raw, named string fields.

Each parser adds ``matched``, one string column per log column that the formats capture (null where a line did not
capture it), and an ``other_fields`` map for captures that have no column. All support both batch and streaming.

Each line is matched once, regardless of its field count: ``regexp_replace`` rewrites it as a delimited list of its
captures, and ``split`` turns that into an array. One ``regexp_extract`` per field would repeat the match for each.
Only lines that Java's regex engine cannot evaluate in linear time leave the JVM and fall back to RE2.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    elt,
    lit,
    regexp_replace,
    replace,
    rlike,
    sha2,
    size,
    split,
    when,
)

from hitlake.formats import COMBINED, LinePattern, LogFormat
from hitlake.functions.regexes import re2_captures, re2_matches
from hitlake.functions.text import any_of, matched_rule_names
from hitlake.operators.shaping import prevent_inlining
from hitlake.schema import LOG_COLUMNS

_FIELD_SEPARATOR = "\x1f"
# A capture group participated in the match if its guard element in ``_pieces`` is non-empty. Element 0 is never
# empty, so it is the guard for all required groups.
_ALWAYS_PRESENT = 0


def parse_format(lines: DataFrame, log_format: LogFormat) -> DataFrame:
    """Parse lines of a single format. An invalid format raises ``FormatError`` before any line is read."""
    return _extract_fields(lines, [log_format.pattern()], lit(0))


def parse_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Parse lines using a layout of ``$variables``."""
    return parse_format(lines, LogFormat(layout, layout))


def parse_combined(lines: DataFrame) -> DataFrame:
    """Parse lines using the standard combined log format."""
    return parse_format(lines, COMBINED)


def parse_request_line(lines: DataFrame, layout: str = "$request") -> DataFrame:
    """Split request lines into a method and, where present, a URI and a protocol."""
    return parse_layout(lines, layout).select(
        *lines.columns, "matched", "request_method", "request_uri", "server_protocol"
    )


def parse_regex(lines: DataFrame, pattern: str) -> DataFrame:
    """Parse lines using a regular expression whose named groups define the fields."""
    return parse_format(lines, LogFormat(pattern, pattern, kind="regex"))


def parse_mixed(lines: DataFrame, formats: Iterable[LogFormat]) -> DataFrame:
    """Parse each line using the format in its ``format_name`` (null means combined), in a single pass.

    A line whose format is invalid or not in ``formats`` does not match.
    """
    return _extract_fields(lines, *_index_patterns(formats))


def matches_format(formats: Iterable[LogFormat]) -> Column:
    """Compute only the ``matched`` flag of ``parse_mixed``, without the cost of extracting fields."""
    patterns, pattern_index = _index_patterns(formats)
    conditions = (
        _matches(when(pattern_index == i, col("line")), pattern)
        for i, pattern in enumerate(patterns)
    )
    return any_of(conditions).eqNullSafe(True)


def matching_formats(formats: Iterable[LogFormat]) -> Column:
    """Return the names of all valid formats that a line matches, regardless of its configured format."""
    return matched_rule_names(
        {
            fmt.name: _matches(col("line"), fmt.pattern())
            for fmt in formats
            if not fmt.problem
        }
    )


def _matches(line: Column, pattern: LinePattern) -> Column:
    if pattern.java is None:
        return re2_matches(line, pattern.re2)
    java_match = rlike(line, lit(pattern.java))
    return (
        java_match | re2_matches(when(~java_match, line), pattern.re2)
        if pattern.re2
        else java_match
    )


def format_name() -> Column:
    """Return the name of a line's configured format, defaulting to combined."""
    return coalesce("format_name", lit(COMBINED.name))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line") != "")


def captured_fields(parsed_df: DataFrame) -> Column:
    """Return a line's captured fields as ``name=value`` strings sorted by name, or null if it did not match."""
    column_entries = [
        f"named_struct('key', '{name}', 'value', {name})"
        for name in LOG_COLUMNS.names
        if name in parsed_df.columns
    ]
    all_entries = f"concat(array({', '.join(column_entries)}), coalesce(map_entries(other_fields), array()))"
    captured_entries = (
        f"sort_array(filter({all_entries}, field -> field.value IS NOT NULL))"
    )
    return F.expr(
        f"IF(matched, transform({captured_entries}, field -> concat(field.key, '=', field.value)), NULL)"
    )


def _index_patterns(formats: Iterable[LogFormat]) -> tuple[list[LinePattern], Column]:
    """Return the patterns of the valid formats and a column with each line's pattern index, or -1 if it has none."""
    valid_formats = [log_format for log_format in formats if not log_format.problem]
    names = lit([log_format.name for log_format in valid_formats]).cast("array<string>")
    return [log_format.pattern() for log_format in valid_formats], array_position(
        names, format_name()
    ).cast("int") - 1


def _extract_fields(
    lines: DataFrame, patterns: Sequence[LinePattern], pattern_index: Column
) -> DataFrame:
    line = col("line")
    # In the rare case that a line contains the separator, extend the separator with the line's hash to avoid collisions.
    separator = when(
        line.contains(_FIELD_SEPARATOR), concat(lit(_FIELD_SEPARATOR), sha2(line, 256))
    ).otherwise(_FIELD_SEPARATOR)
    is_default_separator = col("_separator") == _FIELD_SEPARATOR

    def delimit_captures(pattern: LinePattern) -> Column:
        template = lit(
            _FIELD_SEPARATOR.join(
                ["+", *(f"${n + 1}" for n in range(len(pattern.fields))), ""]
            )
        )
        replacement = when(is_default_separator, template).otherwise(
            replace(template, lit(_FIELD_SEPARATOR), "_separator")
        )
        return (
            regexp_replace(line, lit(pattern.java), replacement)
            if pattern.java
            else line
        )

    def extract_with_re2(index: int, regex: str) -> Column:
        unmatched_line = when((col("_pattern") == index) & (size("_pieces") == 1), line)
        return concat(lit(["+"]), re2_captures(unmatched_line, regex), lit([""]))

    # A line with no valid pattern has index -1 and is left unchanged, like a line that does not match.
    pieces = split(
        elt(col("_pattern") + 2, line, *map(delimit_captures, patterns)),
        col("_separator"),
    )
    split_df = lines.withColumns({"_pattern": pattern_index, "_separator": separator})
    split_df = split_df.withColumn("_pieces", prevent_inlining(pieces))
    if re2_fallbacks := [
        extract_with_re2(index, pattern.re2)
        for index, pattern in enumerate(patterns)
        if pattern.re2
    ]:
        split_df = split_df.withColumn(
            "_pieces", prevent_inlining(coalesce(*re2_fallbacks, "_pieces"))
        )

    position_maps = list(map(_capture_positions, patterns))
    field_exprs = {
        field: _field_sql(field, position_maps)
        for positions in position_maps
        for field in positions
    }
    column_exprs = [
        f"{field_exprs.pop(name)} AS {name}"
        for name in LOG_COLUMNS.names
        if name in field_exprs
    ]
    map_args = ", ".join(f"'{name}', {expr}" for name, expr in field_exprs.items())
    other_fields_sql = (
        f"IF(coalesce({', '.join(field_exprs.values())}) IS NULL, NULL, map({map_args}))"
        if field_exprs
        else "CAST(NULL AS MAP<STRING, STRING>)"
    )
    parsed_df = split_df.selectExpr(
        "*",
        "size(_pieces) > 1 AS matched",
        *column_exprs,
        f"{other_fields_sql} AS other_fields",
    )
    return parsed_df.drop("_pattern", "_separator", "_pieces")


def _capture_positions(pattern: LinePattern) -> dict[str, list[tuple[int, int]]]:
    """Map each field to the ``(value, guard)`` positions of its captures in ``_pieces``, last capture first."""
    positions = defaultdict(list)
    for index, field in enumerate(pattern.fields):
        positions[field].insert(
            0, (index + 1, index + 1 if index in pattern.optional else _ALWAYS_PRESENT)
        )
    return dict(positions)


def _field_sql(
    field: str, position_maps: Sequence[dict[str, list[tuple[int, int]]]]
) -> str:
    """Build SQL for the last capture of ``field`` that participated in the match."""
    candidates = []
    for captures in zip_longest(
        *(positions.get(field, []) for positions in position_maps),
        fillvalue=(-1, _ALWAYS_PRESENT),
    ):
        value_positions, guard_positions = zip(*captures, strict=True)
        is_optional = set(guard_positions) != {_ALWAYS_PRESENT}
        candidates.append(
            f"IF({_capture_sql(guard_positions)} != '', {_capture_sql(value_positions)}, NULL)"
            if is_optional
            else _capture_sql(value_positions)
        )
    return f"coalesce({', '.join(candidates)})"


def _capture_sql(position_by_pattern: Sequence[int]) -> str:
    """Build SQL for one element of ``_pieces``; it yields null at position -1 and for unmatched lines."""
    if len(set(position_by_pattern)) == 1:
        return f"get(_pieces, {position_by_pattern[0]})"
    return f"get(_pieces, get(array({', '.join(map(str, position_by_pattern))}), _pattern))"
