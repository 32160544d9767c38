"""String predicates that run in linear time, even on adversarial input."""

from __future__ import annotations

import operator
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    contains,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def matched_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return an array of the names of the rules that a row matches, in the given order."""
    empty = array().cast("array<string>")
    return concat(
        empty,
        *(
            when(rule, array(lit(name))).otherwise(empty)
            for name, rule in rules.items()
        ),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only; ``lower`` would also map look-alikes such as the Kelvin sign to ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return any_of(contains(text, lit(substring)) for substring in substrings)


def contains_any_ignoring_case(text: Column, substrings: Sequence[str]) -> Column:
    """Like ``contains_any``, but case-insensitive for ASCII letters."""
    first_chars = re.escape("".join(sorted({substring[0] for substring in substrings})))
    return text.rlike(
        f"(?i)(?=[{first_chars}])(?:{'|'.join(map(re.escape, substrings))})"
    )


def contains_any_sequence(text: Column, sequences: Sequence[Sequence[str]]) -> Column:
    """Check whether all substrings of any sequence occur in order, with arbitrary text between them.

    An atomic group pins each substring to its first occurrence. The equivalent LIKE pattern tries every combination
    of occurrences, which can take hours on crafted input.
    """
    patterns = (
        "".join(f"(?>.*?{re.escape(substring)})" for substring in sequence)
        for sequence in sequences
    )
    prefilter = contains_any(text, sorted({sequence[-1] for sequence in sequences}))
    return prefilter & text.rlike(rf"(?s)\A(?:{'|'.join(patterns)})")
