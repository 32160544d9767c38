"""DuckDB equivalents of the ``functions.signatures`` predicates, used in the jobs' reference SQL queries."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from hitlake.functions import signatures


def _quote_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def contains_any(expr: str, substrings: Iterable[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"contains({expr}, {_quote_literal(substring)})" for substring in substrings
        )
        + ")"
    )


_CONTAINS_PROBE_TARGET = contains_any(
    ascii_lower("request_uri"), signatures.PROBE_TARGETS
)
_CONTAINS_TRAVERSAL_SEQUENCE = " OR ".join(
    f"request_uri LIKE '%{'%'.join(fragments)}%'"
    for fragments in signatures.TRAVERSAL_SEQUENCES
)

IS_PROBE = f"({_CONTAINS_PROBE_TARGET} OR {contains_any('request_uri', signatures.PROBE_PAYLOADS)})"
IS_SQL_INJECTION = contains_any("request_uri", signatures.SQL_FRAGMENTS)
IS_TRAVERSAL = f"({contains_any('request_uri', signatures.TRAVERSAL_FRAGMENTS)} OR {_CONTAINS_TRAVERSAL_SEQUENCE})"
IS_ATTACK = f"({IS_PROBE} OR {IS_SQL_INJECTION} OR {IS_TRAVERSAL})"
IS_UNUSUAL_METHOD = f"request_method NOT IN {signatures.COMMON_METHODS}"
IS_TOOL_AGENT = f"(coalesce(http_user_agent, '-') = '-' OR {contains_any('http_user_agent', signatures.TOOL_KEYWORDS)})"
IS_CRAWLER = contains_any(ascii_lower("http_user_agent"), signatures.CRAWLER_KEYWORDS)
IS_WEAKLY_ENCRYPTED = f"ssl_protocol IN {signatures.WEAK_PROTOCOLS}"
