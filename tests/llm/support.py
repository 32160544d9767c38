"""Synthetic corpus builders and naive reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hitlake.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row node root score count line removed digest length key a.b size draw copies weight target term cluster point
""".split()


def make_df(spark, rows, schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra, conflicting column names that must not affect results."""
    return (
        create_local_df(spark, list(rows), schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
        .repartition(3)
    )


def make_docs_df(spark, rows) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def query_duckdb(data_dir: str, table: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randrange(2, 12)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def word_shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def jaccard(left: frozenset, right: frozenset) -> Fraction:
    intersection_size = len(left & right)
    return Fraction(
        intersection_size, max(len(left) + len(right) - intersection_size, 1)
    )


def brute_force_components(
    items: Mapping[Hashable, object], are_linked: Callable
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs of items."""
    roots = {key: key for key in items}
    for left, right in combinations(items, 2):
        if roots[left] != roots[right] and are_linked(items[left], items[right]):
            new_root, old_root = sorted([roots[left], roots[right]])
            roots = {
                key: new_root if root == old_root else root
                for key, root in roots.items()
            }
    return roots
