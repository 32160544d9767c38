"""Security detections that apply a single signature or threshold to the log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    startswith,
    when,
)

from hitlake.functions import signatures
from hitlake.functions.measures import (
    ranking_order,
    request_count,
    sorted_list,
    time_bounds,
)
from hitlake.functions.text import any_of, ascii_lower, contains_any, matched_rule_names
from hitlake.functions.times import to_naive_utc
from hitlake.functions.uris import decode_printable
from hitlake.operators.joins import join_lookup
from hitlake.operators.selection import collect_time_range
from hitlake.operators.shaping import (
    prevent_inlining,
    highest_first,
    sort_with_single_scan,
)
from hitlake.storage.scratch import materialized

PRIVATE_PREFIXES = ("192.", "10.", "172.16.")


def security_threats(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest ``k`` requests that probe for admin pages, dumps or repositories, or carry attack payloads."""
    columns = (
        "tp_timestamp",
        "remote_addr",
        "request_method",
        "request_uri",
        "status",
        "http_user_agent",
    )
    return (
        log.filter(signatures.is_probe())
        .select(*columns)
        .orderBy(*ranking_order(*columns))
        .limit(k)
    )


def sql_injection(log: DataFrame) -> DataFrame:
    """Return requests whose URI contains SQL keywords or always-true conditions, latest first."""
    return _filter_by_signature(log, signatures.is_sql_injection())


def directory_traversal(log: DataFrame) -> DataFrame:
    """Return requests whose URI matches a plain, encoded or backslash path traversal pattern, latest first."""
    return _filter_by_signature(log, signatures.is_traversal())


def _filter_by_signature(log: DataFrame, signature: Column) -> DataFrame:
    matches = log.filter(signature).select(
        "remote_addr", "request_uri", "status", "tp_timestamp", "http_user_agent"
    )
    return sort_with_single_scan(matches, desc("tp_timestamp"))


def decoded_attack_scan(log: DataFrame) -> DataFrame:
    """Return one row per request and attack family that its URI matches after double decoding and lowercasing.

    ``hidden`` flags attacks that the same signatures miss on the raw URI.
    """
    uri = col("request_uri")

    def match_families(text: Column) -> Column:
        return matched_rule_names(
            {
                family: contains_any(text, patterns)
                for family, patterns in signatures.DECODED_ATTACK_SIGNATURES.items()
            }
        )

    decoded = log.select("tp_id", "remote_addr", uri, uri.alias("decoded_uri"))
    for step in (decode_printable, decode_printable, ascii_lower):
        decoded = decoded.withColumn("decoded_uri", step(col("decoded_uri")))
    return (
        decoded.withColumn("decoded_uri", prevent_inlining(col("decoded_uri")))
        .withColumn("family", explode(match_families(col("decoded_uri"))))
        .withColumn("hidden", ~array_contains(match_families(uri), col("family")))
        .select("tp_id", "family", "remote_addr", "decoded_uri", "hidden")
    )


def weak_ssl(log: DataFrame) -> DataFrame:
    """Count requests that use deprecated SSL/TLS protocols, by cipher and protocol."""
    weak_requests = log.filter(signatures.uses_weak_protocol())
    return (
        weak_requests.groupBy("ssl_cipher", "ssl_protocol")
        .agg(request_count())
        .orderBy(desc("request_count"))
    )


def suspicious_methods(log: DataFrame) -> DataFrame:
    """Count requests for each HTTP method that is not used in normal browsing."""
    unusual_requests = log.filter(signatures.is_unusual_method())
    return highest_first(
        unusual_requests.groupBy("request_method").agg(request_count()),
        "request_count",
        "request_method",
    )


def rate_limit_offenders(
    log: DataFrame,
    as_of: datetime | None = None,
    minutes: int = 60,
    min_requests: int = 1000,
) -> DataFrame:
    """Return clients with more than ``min_requests`` requests in the lookback window.

    The window starts ``minutes`` before ``as_of`` (default: now), truncated to the minute. Requests timestamped after
    ``as_of`` also count, so a server clock that runs fast cannot hide an offender.
    """
    current_minute = to_naive_utc(as_of or datetime.now(UTC)).replace(
        second=0, microsecond=0
    )
    return (
        collect_time_range(log, start=current_minute - timedelta(minutes=minutes))
        .groupBy("remote_addr")
        .agg(
            request_count(),
            count_distinct("request_uri").alias("unique_urls"),
            *time_bounds("first_request", "last_request"),
        )
        .filter(col("request_count") > min_requests)
        .transform(highest_first, "request_count", "remote_addr")
    )


def failed_auth(log: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Return clients with more than ``min_attempts`` failed authentications, with the time range and URIs attempted."""
    return (
        _aggregate_by_client(
            _client_uri_counts(log.filter(signatures.is_failed_auth()))
        )
        .filter(col("request_count") > min_attempts)
        .selectExpr(
            "remote_addr",
            "request_count AS failed_attempts",
            "first_seen AS first_attempt",
            "last_seen AS last_attempt",
            "accessed_urls AS attempted_urls",
        )
        .transform(highest_first, "failed_attempts", "remote_addr")
    )


def ip_range_activity(
    log: DataFrame, prefixes: Sequence[str] = PRIVATE_PREFIXES
) -> DataFrame:
    """Summarize request count, URIs and time range for each client whose IP address starts with one of ``prefixes``."""
    in_range = log.filter(_has_ip_prefix(prefixes))
    return highest_first(
        _aggregate_by_client(_client_uri_counts(in_range)),
        "request_count",
        "remote_addr",
    )


def client_uris(
    log: DataFrame, min_attempts: int = 10, prefixes: Sequence[str] = PRIVATE_PREFIXES
) -> DataFrame:
    """Return one row per client and URI.

    This is the long format of ``failed_auth`` and ``ip_range_activity``, for URI arrays too large for a single row.
    ``over_auth_limit`` and ``in_address_range`` flag whether the client appears in those two reports.
    """
    is_failure = signatures.is_failed_auth()
    client_key = array("remote_addr").alias("client")
    failure_time = when(is_failure, col("tp_timestamp"))
    failure_aggs = (
        count_if(is_failure).alias("failed_attempts"),
        F.min(failure_time).alias("first_attempt"),
        F.max(failure_time).alias("last_attempt"),
    )
    # Wrapping the address in an array makes the join key null-safe.
    offenders = (
        log.filter(is_failure)
        .groupBy(client_key)
        .count()
        .filter(col("count") > min_attempts)
    )
    uri_counts = _client_uri_counts(log, *failure_aggs)
    return join_lookup(
        uri_counts.select("*", client_key),
        materialized(offenders),
        ["client"],
        ["request_uri"],
        "left",
    ).select(
        *uri_counts.columns,
        isnotnull("count").alias("over_auth_limit"),
        _has_ip_prefix(prefixes).eqNullSafe(True).alias("in_address_range"),
    )


def _has_ip_prefix(prefixes: Sequence[str]) -> Column:
    return any_of(startswith("remote_addr", lit(prefix)) for prefix in prefixes)


def _client_uri_counts(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    return log.groupBy("remote_addr", "request_uri").agg(
        request_count(), *time_bounds("first_seen", "last_seen"), *extra_aggs
    )


def _aggregate_by_client(uri_counts: DataFrame) -> DataFrame:
    return uri_counts.groupBy("remote_addr").agg(
        F.sum("request_count").alias("request_count"),
        sorted_list(col("request_uri")).alias("accessed_urls"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def suspicious_agents(log: DataFrame) -> DataFrame:
    """Count requests per suspicious user agent (tool, scanner or missing), with all its client IPs and URIs."""
    value = col("value")
    is_client = col("field") == "remote_addr"
    return (
        suspicious_agent_values(log)
        .groupBy("http_user_agent")
        .agg(
            F.sum(when(is_client, col("request_count"))).alias("request_count"),
            sorted_list(value, where=is_client).alias("source_ips"),
            sorted_list(value, where=~is_client).alias("requested_urls"),
        )
        .transform(highest_first, "request_count", "http_user_agent")
    )


def suspicious_agent_values(log: DataFrame) -> DataFrame:
    """Return one row per suspicious user agent and client IP or URI.

    This is the long format of ``suspicious_agents``, for arrays too large for a single row.
    """
    suspicious_requests = log.filter(signatures.is_tool_agent())
    unpivoted = suspicious_requests.unpivot(
        "http_user_agent", ["remote_addr", "request_uri"], "field", "value"
    )
    return unpivoted.groupBy("http_user_agent", "field", "value").agg(request_count())
