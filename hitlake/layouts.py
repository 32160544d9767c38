"""Compile log layouts with ``$variables`` into regexes that avoid catastrophic backtracking in the JVM.

Variables match from left to right and are greedy unless marked lazy. With a naive regex, Java would try every way of
splitting an adversarial line among the variables. Two strategies avoid this:

- Most layouts have a *complete* pattern, which handles every line and in which no capture makes another backtrack.
- The rest, such as those whose delimiter can occur inside a variable, have a *committed* pattern. It matches each
  literal at its first occurrence and accepts only unambiguous lines. The few remaining lines fall back to RE2.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from hitlake.functions.regexes import java_char_class
from hitlake.schema import LOG_COLUMNS

VARIABLE_PATTERN = re.compile(r"\$([A-Za-z0-9_]+)")
KNOWN_VARIABLES = frozenset([*LOG_COLUMNS.names, "request", "ssl_session_reused"])

# Variables that match lazily, and variables that must match at least one character.
_LAZY_VARIABLES = ("request_uri", "http_referer", "http_user_agent")
_NON_EMPTY_VARIABLES = ("request_method", "server_protocol")
# Characters that each variable cannot contain. Unlisted variables stop at a space.
_WHITESPACE = " \t\n\f\r"
_STOP_CHARS = {
    "time_local": "]",
    **dict.fromkeys(_LAZY_VARIABLES, "\n"),
    **dict.fromkeys(_NON_EMPTY_VARIABLES, _WHITESPACE),
}


class LayoutPart(NamedTuple):
    """A layout variable and the literal text between it and the next variable."""

    variable: str
    following: str

    @property
    def stops(self) -> str:
        return _STOP_CHARS.get(self.variable, " ")

    @property
    def is_lazy(self) -> bool:
        return self.variable in _LAZY_VARIABLES

    @property
    def is_word(self) -> bool:
        return " " in self.stops and self.variable != "request"

    @property
    def is_closed(self) -> bool:
        """Whether the variable cannot contain its trailing literal, so it has one possible end (three for ``$request``)."""
        return not self.following or not set(self.stops).isdisjoint(self.following)

    def capture(self, excluded_chars: str = "") -> str:
        """Build the variable's named capture groups, excluding ``excluded_chars`` as well as its stop characters."""

        def named_group(field: str, stop_chars: str, quantifier: str) -> str:
            return f"(?P<{field}>{java_char_class(stop_chars + excluded_chars, negated=True)}{quantifier})"

        if self.variable != "request":
            quantifier = (
                "+"
                if self.variable in _NON_EMPTY_VARIABLES
                else "*?" if self.is_lazy and not excluded_chars else "*"
            )
            return named_group(self.variable, self.stops, quantifier)
        separator = "(?!)" if " " in excluded_chars else " +"
        uri = named_group("request_uri", " ", "+")
        protocol = named_group("server_protocol", _WHITESPACE, "+")
        return (
            named_group("request_method", _WHITESPACE, "+")
            + f"(?:{separator}{uri})?(?:{separator}{protocol})?"
        )


class Layout(NamedTuple):
    """A parsed layout: the literal prefix before the first variable, followed by one part per variable."""

    opening: str
    parts: tuple[LayoutPart, ...]

    @classmethod
    def of(cls, text: str) -> Layout:
        prefix, *tokens = VARIABLE_PATTERN.split(text)
        return cls(prefix, tuple(map(LayoutPart, tokens[::2], tokens[1::2])))

    def expression(self) -> str:
        """Return the RE2 pattern that defines the layout's matching semantics."""
        return re.escape(self.opening) + _simple_pattern(self.parts)

    def committed_pattern(self) -> str:
        """Build a Java regex that matches only lines where the literals' positions are unambiguous.

        A literal cannot start earlier if the preceding capture excludes its first character, and cannot end later if
        the text after it excludes its last character.
        """
        pattern, last_char = re.escape(self.opening), ""
        delimited = [part for part in self.parts if part.following]
        for part in delimited:
            pattern += part.capture(last_char + part.following[0]) + re.escape(
                part.following
            )
            last_char = part.following[-1]
        negative_lookahead = f"(?!(?s:.*?){re.escape(last_char)})" if last_char else ""
        return (
            pattern + negative_lookahead + _simple_pattern(self.parts[len(delimited) :])
        )

    def complete_pattern(self) -> str | None:
        """Build a Java regex that accepts or rejects any line in linear time, or return None if there is none.

        A part that is not closed is retried at each occurrence of its literal. This stays linear if each attempt ends
        within a few words by failing, matching the line, or reaching a lazy capture that a retry could not improve on.
        """
        pattern, parts = re.escape(self.opening), self.parts
        if any("\n" in part.following for part in parts):
            return None
        while parts and not _has_only_space_separators(parts):
            part, remaining = parts[0], parts[1:]
            is_space_delimited = " " in part.following
            is_bounded = all(
                is_space_delimited and " " in p.stops for p in remaining if p.following
            )
            words = list(
                takewhile(
                    lambda p: p.is_word and p.is_closed,
                    remaining if is_space_delimited else (),
                )
            )
            if part.is_lazy and (is_bounded or remaining[len(words)].is_lazy):
                lazy_pattern = (
                    _unrolled_lazy_pattern(part)
                    if is_bounded
                    else _atomic_lazy_pattern(part, words)
                )
                pattern += (
                    f"(?P<{part.variable}>{lazy_pattern}){re.escape(part.following)}"
                )
            elif part.is_closed or is_bounded:
                pattern += _simple_pattern([part])
            elif (
                part.is_word
                and remaining[0].is_word
                and remaining[0].is_closed
                and remaining[0].variable not in _NON_EMPTY_VARIABLES
            ):
                pattern, remaining = (
                    pattern + _joined_words_pattern(parts[:2]),
                    remaining[1:],
                )
            else:
                return None
            parts = remaining
        return pattern + _simple_pattern(parts)


def _simple_pattern(parts: Sequence[LayoutPart]) -> str:
    return "".join(part.capture() + re.escape(part.following) for part in parts)


def _has_only_space_separators(parts: Sequence[LayoutPart]) -> bool:
    """Check that the parts are space-separated and that every variable after the first accepts any word.

    If so, a match attempt can only fail within a few words of a line end.
    """
    accepts_any_word = (
        part.variable not in ("request", "time_local", *_NON_EMPTY_VARIABLES)
        for part in parts[1:]
    )
    return all(accepts_any_word) and all(part.following in (" ", "") for part in parts)


def _joined_words_pattern(pair: Sequence[LayoutPart]) -> str:
    """Build the pattern for two variables with no space between them, such as ``$host:$server_port ``.

    Every split of the text before the trailing space ends at the same position. A lookahead therefore checks that the
    literals occur in order, and an atomic group commits to the first valid split.
    """
    ordered_literals = "".join(
        f"(?>[^ ]*?{re.escape(part.following)})" for part in pair
    )
    return f"(?={ordered_literals})(?>{_simple_pattern(pair)})"


def _unrolled_lazy_pattern(part: LayoutPart) -> str:
    """Build a lazy capture pattern that skips possessively to the first character of its trailing literal."""
    return java_char_class(part.stops + part.following[0], negated=True) + r"*+[^\n]*?"


def _atomic_lazy_pattern(part: LayoutPart, words: Sequence[LayoutPart]) -> str:
    """Build an atomic pattern for a lazy capture that is separated from the next lazy capture only by ``words``.

    Extending past the first valid end only narrows the next capture's options, unless the words then cross a newline.
    """
    literal = re.escape(part.following)
    lookahead = literal + re.sub(r"\(\?P<\w+>", "(?:", _simple_pattern(words))
    space_count = sum(word.following.count(" ") for word in words)
    newline_fallback = (
        rf"(?:[^\n]+?(?={literal}(?:[^ \n]*+ ){{0,{space_count}}}+[^ \n]*+\n))??"
        if words
        else ""
    )
    return f"(?>{_unrolled_lazy_pattern(part)}(?={lookahead})){newline_fallback}"
