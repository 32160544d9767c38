"""Request URI parsing. Unlike ``parse_url`` and ``str_to_map``, these functions tolerate malformed input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    instr,
    lit,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)


def extract_path(uri: Column) -> Column:
    return substring_index(uri, "?", 1)


def path_segments(path: Column) -> Column:
    """Split a path into its non-empty segments."""
    return array_remove(split(path, "/"), "")


def extract_extension(filename: Column) -> Column:
    """Return the text after the last dot, or null if there is no dot."""
    return when(filename.contains("."), substring_index(filename, ".", -1))


def query_parameters(uri: Column) -> Column:
    """Parse the query string into an array of ``(name, value)`` structs, sorted by name.

    Parameters without ``=`` are dropped, and duplicate names keep their last value. Nothing is URL-decoded.
    """
    query = split_part(uri, lit("?"), lit(2))
    pairs = F.filter(split(query, "&"), lambda pair: pair.contains("="))
    indexed_params = transform(
        pairs,
        lambda pair, position: struct(
            substring_index(pair, "=", 1).alias("name"),
            position.alias("position"),
            substr(pair, instr(pair, "=") + 1).alias("value"),
        ),
    )

    def keep_last_per_name(sorted_params: Column) -> Column:
        return F.filter(
            sorted_params,
            lambda param, i: ~param["name"].eqNullSafe(
                get(sorted_params, i + 1)["name"]
            ),
        )

    deduplicated = _evaluate_once(sort_array(indexed_params), keep_last_per_name)
    return transform(deduplicated, lambda param: param.dropFields("position"))


def decode_printable(uri: Column) -> Column:
    """Decode one layer of URL encoding for ``+`` and printable ASCII, leaving any other ``%`` unchanged."""
    escaped = regexp_replace(uri, "%(?![2-6][0-9A-Fa-f]|7[0-9A-Ea-e])", "%25")
    return when(uri.contains("%") | uri.contains("+"), url_decode(escaped)).otherwise(
        uri
    )


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(extract_path(url), "#", 1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable. Referenced directly in a lambda, it would be recomputed for every element."""
    return transform(array(value), func)[0]
