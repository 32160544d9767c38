"""Test source targets against exact water-filling, and the documents sampled for them. All test texts are synthetic."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from hitlake.llm import jobs
from hitlake.llm.mixing import (
    MixSettings,
    allocate_documents,
    mix_documents,
    round_robin_weights,
)
from tests.llm.support import make_df
from tests.support.frames import assert_rows_equal, get_executed_plan, read_rows


def make_corpus_df(spark, rows):
    return make_df(spark, rows, "doc_id long, text string, source string")


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def water_filling_targets(sizes: Counter, weights: dict, settings: MixSettings) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        remaining_budget = Fraction(settings.budget) * sizes.total() - sum(
            targets[source] for source in set(sizes) - uncapped
        )
        targets |= {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        caps = {
            source: cap
            for source in uncapped
            if targets[source] > (cap := settings.max_epochs * sizes[source])
        }
        targets, uncapped = targets | caps, uncapped - set(caps) if caps else ()
    return targets


def assert_valid_mix(allocation_df, rows, weights: dict, settings: MixSettings) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    targets = water_filling_targets(sizes, weights, settings)
    actual_rows = allocation_df.collect()
    assert_rows_equal(
        allocation_df.select("doc_id", "size", "source_size", "target"),
        [
            (doc_id, count_words(text), sizes[source], float(targets[source]))
            for doc_id, text, source in rows
        ],
    )
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in actual_rows if row.source == source
        ], Fraction(target) / max(sizes[source], 1)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }
        assert all(row.taken == row.copies * row.size for row in source_rows)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(
        [f"s{n}" for n in range(12)], [2**n for n in range(12)], k=3000
    )
    return [
        (doc_id, "word " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "settings",
    [MixSettings(), MixSettings(budget=1.75, max_epochs=2), MixSettings(budget=9)],
)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, large_scale_plans, settings
):
    rows = make_skewed_rows()
    weights = {f"s{n}": 1 + n % 4 for n in range(12) if n != 8}
    assert_valid_mix(
        allocate_documents(make_corpus_df(spark, rows), weights, settings),
        rows,
        weights,
        settings,
    )


def test_mix_is_deterministic_per_seed_and_matches_allocated_copies(spark):
    docs_df = make_corpus_df(spark, make_skewed_rows())
    weights = {"s9": 1, "s10": 1, "s11": 1}

    def expand_copies(allocation_df) -> set:
        return {
            (row.doc_id, epoch)
            for row in allocation_df.collect()
            for epoch in range(row.copies)
        }

    expected = expand_copies(allocate_documents(docs_df, weights))
    mixed_df = mix_documents(docs_df.repartition(7), weights)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert_rows_equal(mixed_df.select("doc_id", "epoch"), expected)
    assert (
        expand_copies(allocate_documents(docs_df, weights, MixSettings(seed=1)))
        != expected
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(
    spark, large_scale_plans
):
    names = ["", "B", "a", *(f"n{n:03d}" for n in range(200)), "é", "～", "🌱", None]
    docs_df = make_corpus_df(spark, [(1, "", name) for name in names[::-1] * 2])
    assert_rows_equal(
        round_robin_weights(docs_df, (1, 2, 3)),
        [(name, n % 3 + 1.0) for n, name in enumerate(names)],
    )


def test_edge_cases(spark):
    rows = [
        (1, None, "empty"),
        (2, " \t\n\x0b", "empty"),
        (None, "a b c", None),
        (3, "long " * 200_000, "long"),
    ]
    rows += [(n, "same size", "ties") for n in range(10, 60)] + [
        (4, "no weight", "unlisted"),
        (5, "bad one", "bad"),
    ]
    weights = {"empty": 5, None: 1, "long": 5000, "ties": 1}
    allocation_df = allocate_documents(
        make_corpus_df(spark, rows), {**weights, "bad": math.nan, "absent": 7}
    )
    assert_valid_mix(allocation_df, rows, weights, MixSettings())


@pytest.mark.parametrize(("budget", "copies"), [(0, 0), (1.4, 1), (1.6, 2)])
def test_duplicate_rows_count_toward_source_size_and_are_sampled_together(
    spark, budget, copies
):
    allocation_df = allocate_documents(
        make_corpus_df(spark, [(1, "a b", "s")] * 5), {"s": 1}, MixSettings(budget)
    )
    assert_rows_equal(allocation_df.select("source_size", "copies"), [(10, copies)] * 5)


def test_empty_input(spark):
    docs_df = make_corpus_df(spark, [])
    assert_rows_equal(
        allocate_documents(docs_df, round_robin_weights(docs_df, (1, 2))), []
    )


def test_job_meets_all_targets_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    sources = sorted(
        {source for *_, source in rows}, key=lambda source: (source is None, source)
    )
    allocation_df = jobs.mix_sources(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(allocation_df))
    assert_valid_mix(
        allocation_df,
        rows,
        {source: n % 3 + 1 for n, source in enumerate(sources)},
        MixSettings(),
    )
