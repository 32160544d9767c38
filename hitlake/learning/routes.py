"""Infer URL templates from raw URIs, so that traffic can be aggregated per route rather than per ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
    xxhash64,
)

from hitlake.functions import uris
from hitlake.functions.measures import (
    error_count,
    percentage,
    request_count,
    sums,
    total_bytes_sent,
)
from hitlake.operators.joins import join_lookup
from hitlake.storage.scratch import materialized, temporary_folder

_EXTENSION = r"(?:\.[A-Za-z][A-Za-z0-9]{0,4}){1,2}"
# Matches a path segment that is a number, a UUID or a long hex token, ignoring any file extension.
_ID = rf"(?i)/(?:[0-9]+|[0-9a-f]{{8,}}(?:-[0-9a-f]{{4,}}){{0,4}})(?=(?:{_EXTENSION})?(?:/|\z))"
# Matches a hand-written segment: a version, or one or two words. Digits or more words suggest a generated slug.
_WORD = rf"\A(?:v[0-9.]+|\.*\p{{L}}*(?:[-_]\p{{L}}+)?)(?:{_EXTENSION})?\z"

_SUMS = (
    "request_count",
    "error_count",
    "total_bytes_sent",
    "timed_requests",
    "total_time",
)


def learn_url_templates(
    log: DataFrame,
    min_variety: int = 5,
    min_word_variety: int = 30,
    fixed_ratio: float = 20,
) -> DataFrame:
    """Traffic, errors and latency per route, such as ``/orders/{id}/parcels`` or ``/blog/{slug}.html``.

    Ids are known by their shape, slugs by their number. Among paths with the same parent, depth and extension, a
    position is a variable if it takes ``min_variety`` generated-looking names or ``min_word_variety`` plain words. Only
    requests that were served count for this, since scanners try any number of names that do not exist. A word stays
    fixed all the same if it is served ``fixed_ratio`` times as often as the median one, like ``me`` in ``/users/me``.

    Folding one variable merges the subtrees below it, which may reveal the next, so the step repeats until nothing
    changes. It works on one row per route, and those rows only get fewer. Every request with a URI counts once.
    """
    path = uris.extract_path(col("request_uri"))
    normalized_path = concat(lit("/"), concat_ws("/", uris.path_segments(path)))
    routes = (
        log.filter("request_uri IS NOT NULL")
        .groupBy(regexp_replace(normalized_path, _ID, "/{id}").alias("template"))
        .agg(
            request_count(),
            error_count(),
            total_bytes_sent(),
            count("request_time").alias("timed_requests"),
            F.sum("request_time").alias("total_time"),
            F.max("request_time").alias("max_request_time"),
        )
    )
    with temporary_folder(log.sparkSession, "routes") as temp_dir:
        routes = materialized(routes, temp_dir)
        while not (
            slugs := materialized(
                _find_slugs(routes, min_variety, min_word_variety, fixed_ratio),
                temp_dir,
            )
        ).isEmpty():
            routes = materialized(_merge_routes(routes, slugs), temp_dir)
        routes = materialized(routes)
    return routes.select(
        "template",
        "request_count",
        "error_count",
        percentage(col("error_count"), col("request_count"), decimals=2).alias(
            "error_rate"
        ),
        "total_bytes_sent",
        try_divide("total_time", "timed_requests").alias("avg_request_time"),
        "max_request_time",
    ).orderBy(desc("request_count"), "template")


def _explode_segments(routes: DataFrame) -> DataFrame:
    """Explode routes into one row per path segment. Candidate values of the same variable share a ``position`` key."""
    segments = routes.selectExpr(
        "*", "split(substr(template, 2), '/') AS names"
    ).selectExpr(
        "* EXCEPT (names)",
        "size(names) AS length",
        "posexplode(names) AS (depth, name)",
    )
    parent_path = expr("substring_index(template, '/', depth + 1)")
    return segments.withColumn("is_word", col("name").rlike(_WORD)).withColumn(
        "position",
        xxhash64(parent_path, "length", _extract_extension("template"), "is_word"),
    )


def _extract_extension(col_name: str) -> Column:
    return when(
        col(col_name).contains("."), regexp_extract(col_name, rf"{_EXTENSION}\z", 0)
    ).otherwise("")


def _find_slugs(
    routes: DataFrame, min_variety: int, min_word_variety: int, fixed_ratio: float
) -> DataFrame:
    """Return the ``(position, name)`` pairs that are values of a path variable, each with its placeholder."""
    segment_counts = (
        _explode_segments(routes)
        .filter(
            "name != '' AND NOT startswith(name, '{id}') AND NOT startswith(name, '{slug}')"
        )
        .groupBy("position", "is_word", "name")
        .agg(expr("sum(request_count - error_count) AS served"))
    )
    variable_positions = (
        segment_counts.filter("served > 0")
        .groupBy("position", "is_word")
        .agg(
            count("*").alias("variety"),
            (percentile_approx("served", 0.5) * fixed_ratio).alias("fixed_from"),
        )
        .filter(
            col("variety")
            >= when(col("is_word"), min_word_variety).otherwise(min_variety)
        )
    )
    candidates = join_lookup(
        segment_counts, variable_positions, ["position", "is_word"], spread_by=["name"]
    )
    placeholder = concat(lit("{slug}"), _extract_extension("name")).alias("variable")
    return candidates.filter("NOT is_word OR served < fixed_from").select(
        "position", "name", placeholder
    )


def _merge_routes(routes: DataFrame, slugs: DataFrame) -> DataFrame:
    """Replace slugs with placeholders and re-aggregate the routes that now share a template."""
    segments = join_lookup(
        _explode_segments(routes),
        slugs,
        ["position", "name"],
        spread_by=["template"],
        how="left",
    )
    ordered_names_sql = (
        "sort_array(collect_list(struct(depth, coalesce(variable, name) AS name))).name"
    )
    return (
        segments.groupBy(*routes.columns)
        .agg(expr(f"concat('/', concat_ws('/', {ordered_names_sql})) AS folded"))
        .groupBy(col("folded").alias("template"))
        .agg(*sums(*_SUMS), F.max("max_request_time").alias("max_request_time"))
    )
