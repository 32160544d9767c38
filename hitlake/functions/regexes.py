"""Regular expression matching that runs in linear time in the line length.

Patterns use RE2 syntax. Spark's built-in functions use Java's backtracking engine, which can take polynomial or
exponential time and recurses on each iteration of a repeated group. Patterns are therefore analyzed before any job
starts. A pattern runs in the JVM only if it is deterministic with one character of lookahead. All others are evaluated
in batches by the RE2 library bundled with Arrow.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

_CHAR_CLASS = r"\[\^?+\]?+(?:\[:\^?[a-z]+:\]|\\.|[^\]\\])*+\]"
_GROUP_OPENING = re.compile(
    rf"\\Q.*?\\E|\\.|{_CHAR_CLASS}|(?P<opening>\((?:\?P?<(?P<name>\w+)>|(?!\?)))",
    re.DOTALL,
)

# The syntax subset eligible for the JVM: single characters and alternations of character sequences, both optionally
# quantified, and unquantified groups.
_CHAR_PATTERN = re.compile(rf"{_CHAR_CLASS}|\\[dDsSwWtnrf]|\\\W|[^\\\[(){{|*+?^$]")
_TOKEN_PATTERN = re.compile(
    rf"""(?: (?P<choice>{_CHAR_PATTERN.pattern}) | \(\?:(?P<choices>(?:{_CHAR_PATTERN.pattern}|\|)++)\) )
         (?P<repeat>[*+?]|\{{(?:0|[1-9][0-9]*)(?:,(?:[1-9][0-9]*)?)?\}}|)
       | \((?!\?) | \)""",
    re.VERBOSE,
)
# An ASCII pattern without Unicode classes treats all non-ASCII characters the same, so one sample represents them all.
_NON_ASCII_SAMPLE = "é"
_ALPHABET = [*map(chr, range(128)), _NON_ASCII_SAMPLE]


def is_valid(pattern: str) -> bool:
    try:
        for variant in (pattern, _to_anchored_re2(pattern)):
            pc.match_substring_regex("", variant)
    except pa.ArrowInvalid:
        return False
    return True


def group_names(pattern: str) -> tuple[str, ...]:
    """Return the capture group names from left to right. Unnamed groups are treated as non-capturing."""
    return tuple(
        match["name"] for match in _GROUP_OPENING.finditer(pattern) if match["name"]
    )


def rewrite_capture_groups(
    pattern: str, group_prefix: Callable[[int], str] = lambda _: "("
) -> str:
    """Make unnamed groups non-capturing and open each named group with ``group_prefix(index)``."""
    group_indices = count()

    def rewrite_group(match: re.Match) -> str:
        return (
            group_prefix(next(group_indices))
            if match["name"]
            else "(?:" if match["opening"] else match[0]
        )

    return _GROUP_OPENING.sub(rewrite_group, pattern)


def java_char_class(characters: str | frozenset[str], negated: bool = False) -> str:
    escaped = [rf"\x{{{ord(char):X}}}" for char in sorted(set(characters))]
    return (
        escaped[0]
        if len(escaped) == 1 and not negated
        else f"[{'^' * negated}{''.join(escaped)}]"
    )


def to_possessive_java_regex(pattern: str) -> str | None:
    """Translate an RE2 pattern to an equivalent Java regex, or return None if it may need backtracking.

    No backtracking is needed if no character can start two alternatives, or both continue a repetition and start the
    next token. Quantifiers are then made possessive, which avoids recursion. Flags, lazy quantifiers and nested
    quantifiers are not supported.
    """
    body = rewrite_capture_groups(pattern).removeprefix("^")
    tokens = list(_TOKEN_PATTERN.finditer(body))
    parsed = "".join(token[0] for token in tokens)
    if (
        body not in (parsed, parsed + "$")
        or not body.isascii()
        or re.search(r"\\[pPx0-9]", body)
    ):
        return None
    consuming_tokens = [token for token in tokens if token["repeat"] is not None]
    for token, next_token in pairwise([*consuming_tokens, None]):
        branches = _parse_alternatives(token)
        if next_token and not re.fullmatch(r"|\{[0-9]+\}", token["repeat"]):
            branches += (
                _parse_alternatives(next_token)
                if re.match(r"\Z|\+|\{[1-9]", next_token["repeat"])
                else [[]]
            )
        if not all(branches) or any(
            left[0] & right[0] for left, right in combinations(branches, 2)
        ):
            return None
    end_anchor = "" if body == parsed else r"\z"
    return (
        "".join(
            token[0] if token["repeat"] is None else _to_possessive(token)
            for token in tokens
        )
        + end_anchor
    )


def _parse_alternatives(token: re.Match) -> list[list[frozenset[str]]]:
    """Return the set of allowed characters at each position of each of the token's alternatives."""
    alternatives = [[]]
    for atom in re.findall(
        rf"{_CHAR_PATTERN.pattern}|\|", token["choice"] or token["choices"]
    ):
        if atom == "|":
            alternatives.append([])
        else:
            alternatives[-1].append(_expand_char_class(atom))
    return alternatives


@cache
def _expand_char_class(character: str) -> frozenset[str]:
    return frozenset(
        pc.filter(_ALPHABET, pc.match_substring_regex(_ALPHABET, character)).to_pylist()
    )


def _to_possessive(token: re.Match) -> str:
    """Render a token as a possessive Java regex, expanding character classes because RE2 and Java disagree on some."""

    def render_char_class(chars: frozenset[str]) -> str:
        if _NON_ASCII_SAMPLE not in chars:
            return java_char_class(chars) if chars else "(?!)"
        return (
            java_char_class(frozenset(_ALPHABET) - chars, negated=True)
            if len(chars) < len(_ALPHABET)
            else "(?s:.)"
        )

    alternation = "|".join(
        "".join(map(render_char_class, alternative))
        for alternative in _parse_alternatives(token)
    )
    return (alternation if token["choice"] else f"(?:{alternation})") + (
        token["repeat"] and token["repeat"] + "+"
    )


def _to_anchored_re2(pattern: str) -> str:
    return (
        rf"\A(?:{rewrite_capture_groups(pattern, lambda index: f'(?P<group{index}>')})"
    )


def re2_matches(line: Column, pattern: str) -> Column:
    """Check whether the pattern matches at the start of the line."""
    anchored = _to_anchored_re2(pattern)

    @arrow_udf("boolean")
    def matches(lines: pa.Array) -> pa.Array:
        return pc.match_substring_regex(lines, anchored)

    return matches(make_valid_utf8(line))


def re2_captures(line: Column, pattern: str) -> Column:
    """Extract named groups from the start of the line. Unmatched groups are null; a non-matching line yields null."""
    anchored = _to_anchored_re2(pattern)

    def extract_spans(lines: pa.Array, spans: pa.Array) -> pa.Array:
        """Slice the string buffer into alternating spans and gaps, then take every other slice."""
        _, offsets, data = lines.buffers()
        starts, lengths = spans.fill_null([0, 0]).flatten().to_numpy().reshape(-1, 2).T
        starts = starts + np.frombuffer(offsets, np.int32, len(lines))
        slice_offsets = np.append(
            np.column_stack([starts, starts + lengths]), np.int32(data.size)
        )
        slices = pa.StringArray.from_buffers(
            2 * len(lines), pa.py_buffer(slice_offsets), data
        )
        return slices.take(
            pc.if_else(spans.is_valid(), 2 * np.arange(len(lines)), None)
        )

    @arrow_udf("array<string>")
    def captures(lines: pa.Array) -> pa.Array:
        # Filter first: testing for a match is much faster than extracting capture groups.
        is_match = pc.match_substring_regex(lines, anchored).fill_null(False)
        matched = lines.cast(pa.string()).take(pc.indices_nonzero(is_match))
        groups = [
            extract_spans(matched, spans)
            for spans in pc.extract_regex_span(matched, anchored).flatten()
        ]
        row_major_indices = (
            np.arange(len(groups) * len(matched))
            .reshape(len(groups), len(matched))
            .T.ravel()
        )
        list_offsets = len(groups) * np.cumsum(
            np.append(False, is_match), dtype=np.int32
        )
        values = pa.concat_arrays([matched[:0], *groups]).take(row_major_indices)
        return pa.ListArray.from_arrays(list_offsets, values, mask=pc.invert(is_match))

    return captures(make_valid_utf8(line))
