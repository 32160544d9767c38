"""Analysis of requested content: URI components, the path hierarchy, query parameters and links between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    struct,
    try_element_at,
)

from hitlake.functions import uris
from hitlake.functions.measures import (
    client_count,
    error_count,
    most_frequent,
    request_count,
    sums,
    time_bounds,
    total_bytes_sent,
)
from hitlake.operators.graphs import page_rank
from hitlake.operators.joins import join_lookup


def request_details(log: DataFrame) -> DataFrame:
    """Add a ``request_details`` struct: method, URI, HTTP version, query parameter map, path segments and extension."""
    uri = col("request_uri")
    segments = expr(
        "IF(_segments IS NOT NULL AND size(_segments) = 0, array('/'), _segments)"
    )
    details = struct(
        col("request_method").alias("method"),
        uri.alias("uri"),
        regexp_replace("server_protocol", r"\AHTTP/", "").alias("http_version"),
        map_from_entries(uris.query_parameters(uri)).alias("query_params"),
        segments.alias("path_segments"),
        uris.extract_extension(try_element_at("_segments", lit(-1))).alias("extension"),
    )
    with_segments = log.withColumn(
        "_segments", uris.path_segments(uris.extract_path(uri))
    )
    return with_segments.withColumn("request_details", details).drop("_segments")


def path_tree_traffic(log: DataFrame) -> DataFrame:
    """Roll up requests, clients, 404s and bytes sent at every level of each host's path tree."""
    return (
        log.filter("request_uri IS NOT NULL")
        .withColumn(
            "segments", uris.path_segments(uris.extract_path(col("request_uri")))
        )
        .selectExpr("*", "explode(sequence(0, size(segments))) AS depth")
        .groupBy(
            "host",
            expr(
                "concat('/', concat_ws('/', slice(segments, 1, depth))) AS path_prefix"
            ),
            "depth",
        )
        .agg(
            request_count(),
            client_count(),
            expr("count_if(status = 404) AS not_found_count"),
            total_bytes_sent(),
        )
    )


def query_parameter_usage(log: DataFrame) -> DataFrame:
    """Aggregate request and error counts, value cardinality, maximum length and top value per path and parameter."""
    uri = col("request_uri")
    value_counts = (
        log.filter(uri.contains("?"))
        .select(
            uris.extract_path(uri).alias("path"),
            "status",
            inline(uris.query_parameters(uri)),
        )
        .groupBy("path", "name", "value")
        .agg(request_count(), error_count())
    )
    return value_counts.groupBy("path", "name").agg(
        *sums("request_count", "error_count"),
        count("*").alias("value_count"),
        F.max(length("value")).alias("longest_value"),
        most_frequent("value", "request_count").alias("top_value"),
    )


def broken_links(log: DataFrame) -> DataFrame:
    """Find links that lead to a 404, with the last time each target returned a 200."""
    # A struct join key makes the join null-safe on host.
    requests = log.filter("request_uri IS NOT NULL").withColumn(
        "target", struct("host", "request_uri")
    )
    links = (
        requests.filter("status = 404 AND http_referer != ''")
        .groupBy("target", "http_referer")
        .agg(
            count("*").alias("hits"),
            client_count(),
            *time_bounds("first_seen", "last_seen"),
        )
    )
    last_success = (
        requests.filter("status = 200")
        .groupBy("target")
        .agg(F.max("tp_timestamp").alias("last_ok"))
    )
    joined = join_lookup(
        links, last_success, ["target"], spread_by=["http_referer"], how="left"
    )
    return joined.selectExpr("target.*", "* EXCEPT (target)")


def page_links(log: DataFrame) -> DataFrame:
    """Count referrals from each ``source`` page to a different ``target`` page that returned a 200."""
    referrals = log.filter(
        "status = 200 AND host IS NOT NULL AND request_uri IS NOT NULL "
        "AND (startswith(http_referer, 'http://') OR startswith(http_referer, 'https://'))"
    )
    source = uris.strip_query_and_fragment(
        expr("substr(http_referer, instr(http_referer, '://') + 3)")
    )
    target = uris.strip_query_and_fragment(concat("host", "request_uri"))
    return (
        referrals.groupBy(source.alias("source"), target.alias("target"))
        .count()
        .filter("source != target")
    )


def page_importance(
    log: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank pages and referring sites by PageRank over the links that visitors actually followed."""
    return page_rank(page_links(log), iterations, damping)
