"""Strict conversion of captured text to numbers and timestamps.

Spark's casts are lenient: they trim whitespace and accept ``1e3``, ``1d`` or a bare year. Each value must therefore
first match the exact format that a web server writes. Malformed text converts to null and never fails the job.

The conversions take a column name and return a SQL string, so that all log columns can be projected in one call.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, StructField

from hitlake.schema import DOUBLE, PLACEHOLDER, STRING, TIMESTAMP

# Regex patterns for numbers and for the two timestamp formats in access logs.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_YEAR = "(?!0000)[0-9]{4}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_TIME_OF_DAY = f"{_HOUR}:[0-5][0-9]:[0-5][0-9]"
_INTEGER = "-?[0-9]+"
_DECIMAL_NUMBER = "-?[0-9]+(?:[.][0-9]+)?"
_LOCAL_TIME = f"[0-3][0-9]/(?:{_MONTHS})/{_YEAR}:{_TIME_OF_DAY} [+-]{_HOUR}[0-5][0-9]"
_ISO_TIME = f"{_YEAR}-[01][0-9]-[0-3][0-9]T{_TIME_OF_DAY}(?:Z|[+-]{_HOUR}:[0-5][0-9])"


def _if_matches(column: str, pattern: str, value: str) -> str:
    return rf"IF({column} RLIKE r'\A{pattern}\z', {value}, NULL)"


def _to_utc(local_time: str, offset: str) -> str:
    """Convert a local time to UTC. ``offset`` is the signed integer hhmm, where an hour counts as 100, not 60."""
    return f"try_cast({local_time} AS TIMESTAMP_NTZ) - ({offset} - 40 * ({offset} div 100)) * INTERVAL '1' MINUTE"


def parse_local_time(column: str) -> str:
    """Parse ``07/Mar/2025:14:05:09 -0330`` as a UTC timestamp."""
    month = f"CAST(instr('{_MONTHS}', substr({column}, 4, 3)) div 4 + 1 AS STRING)"
    local_time = f"concat(substr({column}, 8, 4), '-', {month}, '-', left({column}, 2), ' ', substr({column}, 13, 8))"
    return _if_matches(
        column,
        _LOCAL_TIME,
        _to_utc(local_time, f"try_cast(substr({column}, 22) AS INT)"),
    )


def parse_iso_time(column: str) -> str:
    """Parse ``2025-03-07T14:05:09-03:30`` or ``2025-03-07T17:35:09Z`` as a UTC timestamp."""
    offset = (
        f"try_cast(replace(replace(substr({column}, 20), ':', ''), 'Z', '0') AS INT)"
    )
    return _if_matches(column, _ISO_TIME, _to_utc(f"left({column}, 19)", offset))


def cast_field(field: StructField) -> str:
    """Cast the captured text of a log column to the column's data type."""
    column = field.name
    if field.dataType == STRING:
        return f"IF({column} = '{PLACEHOLDER}', NULL, {column})"
    if field.dataType == TIMESTAMP:
        return parse_iso_time(column)
    number = f"try_cast({column} AS {field.dataType.simpleString()})"
    if field.dataType == DOUBLE:
        is_finite = (
            f"octet_length({column}) < 300 OR abs({number}) < double('Infinity')"
        )
        return _if_matches(column, _DECIMAL_NUMBER, f"IF({is_finite}, {number}, NULL)")
    return _if_matches(column, _INTEGER, number)


def typed_null(data_type: DataType) -> str:
    return f"CAST(NULL AS {data_type.simpleString()})"


def has_value(column: str, empty_counts: bool) -> str:
    """Return a SQL predicate for whether the field has a value, well-formed or not."""
    null_markers = f"'{PLACEHOLDER}'" if empty_counts else f"'{PLACEHOLDER}', ''"
    return f"coalesce({column} NOT IN ({null_markers}), false)"
