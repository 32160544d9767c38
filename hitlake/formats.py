"""Log format definitions and the patterns Spark uses to parse their lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from hitlake.functions.regexes import (
    group_names,
    is_valid,
    to_possessive_java_regex,
    rewrite_capture_groups,
)
from hitlake.layouts import VARIABLE_PATTERN, KNOWN_VARIABLES, Layout

# The standard layout of web-server access logs.
COMBINED_LAYOUT = '$remote_addr - $remote_user [$time_local] "$request" $status $body_bytes_sent "$http_referer" "$http_user_agent"'

_FORMAT_ERROR_MESSAGES = {
    "empty": "it is empty",
    "bad_regex": "it is not a valid regular expression in RE2 notation",
    "touching": "two variables have nothing between them; a regex format can describe such lines",
    "unknown": "it uses unknown variables",
}


class FormatError(ValueError):
    """Raised when a log format is invalid or undefined."""


class LinePattern(NamedTuple):
    """Patterns that match a line in linear time, and the ``fields`` of their capture groups from left to right.

    The ``java`` pattern consumes a whole line. Lines that it does not match fall back to the ``re2`` pattern. Either
    may be None. Groups whose indexes are in ``optional`` are treated as unmatched when they are empty.
    """

    fields: tuple[str, ...]
    java: str | None
    re2: str | None
    optional: frozenset[int] = frozenset()


@dataclass(frozen=True)
class LogFormat:
    """A named layout of ``$variables`` or, with ``kind="regex"``, a regex with ``(?P<field>...)`` groups."""

    name: str
    layout: str
    kind: str = "layout"
    description: str | None = None

    @cached_property
    def problem(self) -> str | None:
        """The validation error code (``empty``, ``bad_regex``, ``touching`` or ``unknown``), or None if valid."""
        if not self.layout:
            return "empty"
        if self.kind == "regex":
            return None if is_valid(self.layout) else "bad_regex"
        parts = Layout.of(self.layout).parts
        if not all(part.following for part in parts[:-1]):
            return "touching"
        return (
            None
            if KNOWN_VARIABLES.issuperset(part.variable for part in parts)
            else "unknown"
        )

    @property
    def unknown_variables(self) -> list[str]:
        """The unrecognized variables when ``problem`` is ``unknown``."""
        names = (
            VARIABLE_PATTERN.findall(self.layout) if self.problem == "unknown" else []
        )
        return [f"${name}" for name in names if name not in KNOWN_VARIABLES]

    def check(self) -> None:
        """Raise ``FormatError`` if the format is invalid."""
        if self.problem:
            reason = " ".join(
                [_FORMAT_ERROR_MESSAGES[self.problem], *self.unknown_variables]
            )
            raise FormatError(f"format {self.name!r} is refused: {reason}")

    def pattern(self) -> LinePattern:
        """Return the pattern for lines of this format. Raises ``FormatError`` if the format is invalid."""
        self.check()
        return (
            _compile_regex_pattern(self.layout)
            if self.kind == "regex"
            else _compile_layout_pattern(Layout.of(self.layout))
        )


COMBINED = LogFormat(
    "combined", COMBINED_LAYOUT, description="The standard access-log layout"
)


def _full_line_pattern(pattern: str) -> str:
    """Anchor the pattern at the start of the line and consume any trailing text."""
    return rf"\A(?:{pattern})(?s:.*)"


def _compile_regex_pattern(expression: str) -> LinePattern:
    if (java_regex := to_possessive_java_regex(expression)) is None:
        return LinePattern(group_names(expression), None, expression)
    return LinePattern(group_names(expression), _full_line_pattern(java_regex), None)


def _compile_layout_pattern(layout: Layout) -> LinePattern:
    expression = layout.expression()
    complete_pattern = layout.complete_pattern()
    java_regex = _full_line_pattern(
        rewrite_capture_groups(complete_pattern or layout.committed_pattern())
    )
    positions_in_part = (
        position
        for part in layout.parts
        for position, _ in enumerate(group_names(part.capture()))
    )
    optional_groups = frozenset(
        index for index, position in enumerate(positions_in_part) if position
    )
    return LinePattern(
        group_names(expression),
        java_regex,
        None if complete_pattern else expression,
        optional_groups,
    )
