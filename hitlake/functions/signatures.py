"""Signatures of attacks, tools and crawlers, shared by batch reports and streaming alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from hitlake.functions.text import (
    any_of,
    contains_any,
    contains_any_ignoring_case,
    contains_any_sequence,
)

# URI substrings for admin page, dump and repository probes (case-insensitive) and attack payloads (case-sensitive).
PROBE_TARGETS = ("wp-admin", "/admin", ".sql", ".git")
PROBE_PAYLOADS = ("/../", "<script>", "union select")

# SQL keywords and always-true conditions in a URI.
SQL_FRAGMENTS = ("SELECT", "UNION", "INSERT", "UPDATE", "DELETE", "DROP", "1=1", "'='")

# Literal path traversal substrings, and ordered substring sequences that match the percent-encoded forms.
TRAVERSAL_FRAGMENTS = ("../", "/./", "...", "\\\\..\\\\")
TRAVERSAL_SEQUENCES = (
    ("..", "2f"),
    ("..", "2F"),
    ("2e", "2e", "2f"),
    ("2E", "2E", "2F"),
    ("2e", "2e/"),
    ("2E", "2E/"),
    ("5c..", "5c"),
    ("5C..", "5C"),
    ("25", "32", "65", "25", "32", "65", "25", "32", "66"),
)

# Signatures per attack family, matched against the decoded, lowercased URI.
DECODED_ATTACK_SIGNATURES = {
    "path_traversal": ("../", "..\\"),
    "sql_injection": ("union select", "union all select", "1=1", "'='"),
    "script_injection": ("<script>",),
    "lookup_injection": ("${jndi:", "${${"),
}

# User agent keywords for command-line tools and scanners, crawlers, and browser families (in order of precedence).
TOOL_KEYWORDS = ("curl", "wget", "python", "sqlmap", "nikto")
CRAWLER_KEYWORDS = ("bot", "crawler", "spider")
BROWSER_KEYWORDS = {
    "Chrome": ("Chrome",),
    "Firefox": ("Firefox",),
    "Safari": ("Safari",),
    "Internet Explorer": ("MSIE", "Trident"),
    "Edge": ("Edge",),
    "Bot": ("bot", "Bot", "spider"),
}

# HTTP methods used in normal browsing, and insecure SSL/TLS versions.
COMMON_METHODS = ("GET", "POST", "HEAD", "OPTIONS")
WEAK_PROTOCOLS = ("TLSv1.1", "TLSv1", "SSLv3", "SSLv2")


def is_probe() -> Column:
    uri = col("request_uri")
    return contains_any_ignoring_case(uri, PROBE_TARGETS) | contains_any(
        uri, PROBE_PAYLOADS
    )


def is_sql_injection() -> Column:
    return contains_any(col("request_uri"), SQL_FRAGMENTS)


def is_traversal() -> Column:
    """Detect path traversal. Encoded forms match without their percent signs, so false positives are possible."""
    uri = col("request_uri")
    return contains_any(uri, TRAVERSAL_FRAGMENTS) | contains_any_sequence(
        uri, TRAVERSAL_SEQUENCES
    )


def is_unusual_method() -> Column:
    return ~col("request_method").isin(*COMMON_METHODS)


def is_tool_agent() -> Column:
    """Check whether the user agent is missing or belongs to a known tool or scanner."""
    user_agent = col("http_user_agent")
    return (
        user_agent.isNull()
        | (user_agent == "-")
        | contains_any(user_agent, TOOL_KEYWORDS)
    )


def is_crawler() -> Column:
    return contains_any_ignoring_case(col("http_user_agent"), CRAWLER_KEYWORDS)


def is_failed_auth() -> Column:
    return col("status") == 401


def uses_weak_protocol() -> Column:
    return col("ssl_protocol").isin(*WEAK_PROTOCOLS)


def browser_family() -> Column:
    user_agent = col("http_user_agent")
    families = (
        when(contains_any(user_agent, keywords), family)
        for family, keywords in BROWSER_KEYWORDS.items()
    )
    return coalesce(*families, lit("Other"))


def uri_rules() -> dict[str, Column]:
    """Return the detection rules that depend only on the URI, keyed by report name."""
    return {
        "security_threats": is_probe(),
        "sql_injection": is_sql_injection(),
        "directory_traversal": is_traversal(),
    }


def request_rules() -> dict[str, Column]:
    """Return all detection rules that apply to a single request."""
    return {
        **uri_rules(),
        "suspicious_methods": is_unusual_method(),
        "suspicious_agents": is_tool_agent(),
        "failed_auth": is_failed_auth(),
    }


def is_attack() -> Column:
    return any_of(uri_rules().values())
