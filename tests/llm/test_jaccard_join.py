"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All test texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hitlake.llm import jaccard_join, jobs
from hitlake.llm.jaccard_join import (
    jaccard_components,
    jaccard_links,
    remove_near_duplicates,
)
from hitlake.llm.parity_sketch import ShingleSimilarity
from hitlake.llm.sketch_screen import find_isolated_documents
from tests.llm.support import (
    brute_force_components,
    make_docs_df,
    apply_random_edits,
    jaccard,
    word_shingles,
    words,
)
from tests.support.frames import assert_rows_equal, read_rows


def brute_force_clusters(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = {doc_id: word_shingles(text, width) for doc_id, text in rows}
    roots = brute_force_components(
        shingle_sets, lambda a, b: not a.isdisjoint(b) and jaccard(a, b) >= threshold
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def make_near_duplicates(rng):
    """Yield copies on both sides of the threshold and size bands, a chain of edits, and texts sharing one passage."""
    for length in (1, 4, 6, 8, 12, 20, 36, 68, 130, 260, 3000):
        original = words(rng, length)
        yield from (
            apply_random_edits(rng, original, rng.randrange(2 + length // 20))
            for _ in range(12)
        )
        yield from (original[: int(length * fraction)] for fraction in (0.7, 0.76, 0.8))
    revision, shared_passage = words(rng, 100), words(rng, 80)
    yield from (revision := apply_random_edits(rng, revision, 2) for _ in range(30))
    yield from (shared_passage + words(rng, rng.randrange(5, 40)) for _ in range(120))


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.4)])
def test_components_match_brute_force_with_small_tiles_and_sketch_batches(
    spark, large_scale_plans, monkeypatch, width, threshold
):
    monkeypatch.setattr("hitlake.llm.jaccard_join.TILE_SHINGLES", 3000)
    monkeypatch.setattr("hitlake.llm.sketch_screen.PARCEL_SKETCHES", 7)
    rng = random.Random(width)
    texts = [" ".join(text) for text in make_near_duplicates(rng)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    expected = brute_force_clusters(rows, width, Fraction(str(threshold)))
    assert_rows_equal(
        jaccard_components(make_docs_df(spark, rows), width, threshold), expected
    )


def test_returns_all_links_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr("hitlake.llm.jaccard_join.TILE_SHINGLES", 10_000)
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in enumerate(make_near_duplicates(random.Random(6)))
        if text
    ]
    min_doc_ids = {word_shingles(text): doc_id for doc_id, text in reversed(rows)}
    pairs = [
        (*sorted([min_doc_ids[a], min_doc_ids[b]]), jaccard(a, b))
        for a, b in combinations(min_doc_ids, 2)
    ]
    members, links = jaccard_links(make_docs_df(spark, rows))
    assert_rows_equal(
        members.drop("n_shingles"),
        [(doc_id, min_doc_ids[word_shingles(text)]) for doc_id, text in rows],
    )
    assert_rows_equal(
        links,
        [
            (left, right, float(score))
            for left, right, score in pairs
            if score >= Fraction(3, 4)
        ],
    )


def test_nearly_empty_sketches_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("hitlake.llm.parity_sketch.CELL_FACTOR", 0.5)
    monkeypatch.setattr("hitlake.llm.parity_sketch.EXTRA_CELLS", 1)
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in enumerate(make_near_duplicates(random.Random(1)))
        if len(text) < 40
    ]
    assert_rows_equal(
        jaccard_components(make_docs_df(spark, rows)), brute_force_clusters(rows)
    )


def test_sketch_difference_is_bounded_by_shingle_symmetric_difference():
    rng = random.Random(2)
    similarity = ShingleSimilarity()
    for _ in range(50):
        original = words(rng, 180)
        texts = [" ".join(original), " ".join(apply_random_edits(rng, original, 6))]
        sketches, keys = similarity.sketches(
            *similarity.sets([text.encode() for text in texts]), np.arange(2)
        )
        left, right = map(set, np.split(keys, sketches["key_count"][:1]))
        assert max(len(left - right), len(right - left)) <= len(
            word_shingles(texts[0]) ^ word_shingles(texts[1])
        )


def test_prefilter_isolates_unrelated_documents_but_not_duplicates(spark):
    rng = random.Random(3)
    texts = [" ".join(words(rng, rng.randrange(20, 900))) for _ in range(200)]
    docs = make_docs_df(spark, enumerate(texts + texts[:10] * 3)).select(
        "doc_id", "text"
    )
    assert {
        row.doc_id
        for row in find_isolated_documents(docs, ShingleSimilarity()).collect()
    } == set(range(10, 200))


def test_prunes_most_tile_assignments_for_texts_with_shared_passages(
    spark, monkeypatch
):
    def spy_filter(tiles, *args):
        candidates = original_filter(tiles, *args)
        counts.extend([candidates.count(), tiles.count()])
        return candidates

    rng = random.Random(7)
    counts = []
    original_filter = jaccard_join._hopeful
    monkeypatch.setattr(jaccard_join, "_hopeful", spy_filter)
    passages = [" ".join(words(rng, 40)) for _ in range(20)]
    rows = [(doc_id, " ".join(rng.sample(passages, 6))) for doc_id in range(300)]
    assert_rows_equal(
        jaccard_components(make_docs_df(spark, rows)), brute_force_clusters(rows)
    )
    assert counts[0] < counts[1] / 20


def test_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(4), 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "A b"),
        (5, "a\x0bB "),
        (6, "É"),
        (7, "é"),
        (8, "a\xa0b"),
        (None, "a b"),
    ]
    rows += [
        (10, "a b c d e f g"),
        (11, "a b c d e f g h"),
        (12, "a b c d e f"),
        (13, "x"),
        (13, "x"),
        (13, None),
    ]
    rows += [(20, long_text), (21, long_text + " more")]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
    ]
    expected += [
        (10, 3, 10),
        (11, 4, 10),
        (12, 2, 12),
        (13, 1, 13),
        (20, 199_996, 20),
        (21, 199_997, 20),
    ]
    assert_rows_equal(jaccard_components(make_docs_df(spark, rows)), expected)


def test_empty_input_preserves_columns(spark):
    deduplicated_df = remove_near_duplicates(make_docs_df(spark, []))
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        make_docs_df(spark, []).columns,
        0,
    )


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    assert_rows_equal(jobs.group_near_duplicates(spark, sample_dir), expected)
