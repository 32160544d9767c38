"""Test detection of injected benchmark copies, and alignment against Smith-Waterman. All test texts are synthetic."""

import random
import re

import numpy as np

from hitlake.llm import decontamination, jobs
from hitlake.llm.alignment import align
from hitlake.llm.decontamination import find_contamination, without_contaminated
from tests.llm.support import make_docs_df, apply_random_edits, make_df, words
from tests.support.frames import assert_rows_equal, read_rows


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def smith_waterman(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignments_match_reference_smith_waterman(monkeypatch):
    monkeypatch.setattr("hitlake.llm.alignment.ROW_CELLS", 500)
    rng = np.random.default_rng(1)
    items, passages = (
        [rng.integers(0, 4, rng.integers(1, 40)) for _ in range(300)] for _ in range(2)
    )
    for item, passage, (score, start, end) in zip(
        items, passages, align(items, passages), strict=True
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_edited_copy_scores_match_all_pairs_alignment(spark, large_scale_plans):
    rng = random.Random(2)
    items = [words(rng, rng.randrange(15, 50)) for _ in range(8)]
    texts = [
        words(rng, rng.randrange(100))
        + apply_random_edits(rng, item, rng.randrange(len(item) // 2))
        + words(rng, 30)
        for item in items * 8
    ]
    texts += [item[:5] + words(rng, 40) + item[-5:] for item in items] + [
        rng.sample(item, len(item)) for item in items
    ]
    scores = [
        (d, i, smith_waterman(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    expected = [
        (d, i, score)
        for d, i, score in scores
        if score >= min(26, max(len(items[i]), 16))
    ]
    docs, benchmark = (
        enumerate(" ".join(text) for text in corpus) for corpus in (texts, items)
    )
    assert len(expected) > 50
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, docs), make_benchmark_df(spark, benchmark)
        ).select("doc_id", "item_id", "score"),
        expected,
    )


def test_detects_frequently_leaked_item_and_reports_template_as_one_uncertain_match(
    spark,
):
    rng = random.Random(3)
    template = " ".join(words(rng, 15))
    items = [
        (item_id, f"{template} {' '.join(words(rng, 20 + item_id % 9))}")
        for item_id in range(300)
    ]
    docs = make_docs_df(
        spark,
        [(doc_id, items[7][1] if doc_id % 3 else template) for doc_id in range(3000)],
    )
    matches = find_contamination(docs, make_benchmark_df(spark, items))
    summary = matches.groupBy(
        matches.item_id == 7, "similarity", "items", "certain"
    ).count()
    assert_rows_equal(summary.filter("certain"), [(True, 1.0, 1, True, 2000)])
    assert_rows_equal(
        summary.filter("NOT certain"), [(False, 15 / 35, 300, False, 3000)]
    )
    assert_rows_equal(
        without_contaminated(docs, make_benchmark_df(spark, items)).select("doc_id"),
        zip(range(0, 3000, 3)),
    )


def test_reports_shared_passage_once_and_ignores_short_excerpt(
    spark, large_scale_plans
):
    rng = random.Random(4)
    passage = words(rng, 150)
    items = [passage + words(rng, 12 + item_id) for item_id in range(12)]
    copies = [
        passage,
        apply_random_edits(rng, passage, 20),
        passage[60:73],
        items[3],
        passage[-12:] + items[5][150:152],
    ]
    texts = [
        words(rng, 20) + excerpt + words(rng, 20)
        for excerpt in [*copies, passage[60:72]]
    ]
    docs = make_docs_df(spark, enumerate(map(" ".join, texts)))
    matches = find_contamination(
        docs, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    expected = [(0, 0, 12), (1, 0, 12), (2, 0, 12), (3, 0, 12), (3, 3, 1), (4, 5, 1)]
    assert_rows_equal(
        matches.select("doc_id", "item_id", "items", "score", "certain"),
        [
            (d, i, count, smith_waterman(items[i], texts[d]), True)
            for d, i, count in expected
        ],
    )


def test_detects_every_minimum_length_span_regardless_of_word_frequency(spark):
    rng = random.Random(5)
    common_words = words(rng, 30)
    items = [
        (item_id, " ".join(common_words + words(rng, 12 + item_id)))
        for item_id in range(11)
    ]
    docs = [(start, " ".join(common_words[start : start + 13])) for start in range(18)]
    filler = " ".join(word for word in common_words for _ in range(10_000))
    matches = find_contamination(
        make_docs_df(spark, [*docs, (99, filler)]), make_benchmark_df(spark, items)
    )
    assert_rows_equal(
        matches.select("doc_id", "item_id", "items", "score", "certain"),
        [(d, 0, 11, 26, True) for d, _ in docs],
    )


def test_detects_item_whose_ngrams_all_occur_in_shorter_items_and_marks_short_phrase_uncertain(
    spark,
):
    long_item = words(random.Random(6), 9)
    items = [
        (9, long_item),
        *((i, [*long_item[i : i + 3], "other"]) for i in range(7)),
        (20, ["none", "of", "these"]),
    ]
    docs = make_docs_df(
        spark, [(1, " ".join(long_item)), (2, "We liked none of these hotels.")]
    )
    matches = find_contamination(
        docs,
        make_benchmark_df(
            spark, [(item_id, " ".join(text)) for item_id, text in items]
        ),
    )
    assert_rows_equal(
        matches.select("doc_id", "item_id", "items", "certain"),
        [(1, 9, 1, True), (2, 20, 1, False)],
    )


def test_long_item_does_not_widen_windows_around_short_item(spark, monkeypatch):
    def spy_windows(passages_df, seeds):
        passages.extend(passages_df.collect())
        return original_windows(passages_df, seeds)

    rng = random.Random(7)
    passages = []
    original_windows = decontamination._windows
    monkeypatch.setattr(decontamination, "_windows", spy_windows)
    short_item = " ".join(words(rng, 20))
    long_item = " ".join(words(rng, 5000))
    docs = make_docs_df(
        spark, [(1, " ".join([*words(rng, 3000), short_item, *words(rng, 3000)]))]
    )
    assert_rows_equal(
        find_contamination(
            docs, make_benchmark_df(spark, enumerate([short_item, long_item]))
        ).select("item_id"),
        [(0,)],
    )
    assert sum(len(passage.words) for passage in passages) < 100


def test_edge_case_rows(spark):
    item = "Which river flows through Übelheim?"
    filler = "lorem ipsum " * 100_000
    benchmark = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (3, None),
        (4, "too short"),
        (None, item),
    ]
    benchmark += [(6, "Yes"), (7, "?"), (5, "哪条河流经这座城市")]
    docs = [
        (1, None),
        (2, ""),
        (3, "yes, too short"),
        (None, item),
        (4, "🌱 which “river”\nflows through ÜBELHEIM"),
        (7, "请问哪条河流经这座城市呢"),
    ]
    docs += [(5, f"{item} {filler}{item}")] * 2 + [(6, filler + item)]
    spans = {4: (2, 38), 5: (0, 34), 6: (len(filler), len(filler) + 34)}
    expected = [
        (doc_id, item_id, 10, 1.0, *span, 1, True)
        for doc_id, span in spans.items()
        for item_id in (1, 2)
    ]
    expected += [
        (7, 5, 18, 1.0, 2, 11, 1, True),
        (3, 4, 4, 1.0, 5, 14, 1, False),
        (3, 6, 2, 1.0, 0, 3, 1, False),
    ]
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, docs), make_benchmark_df(spark, benchmark)
        ),
        expected,
    )


def test_empty_tables(spark):
    docs = make_docs_df(spark, [(1, "some words here"), (None, None)])
    assert_rows_equal(
        without_contaminated(docs, make_benchmark_df(spark, [])), docs.collect()
    )
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "some words here")])
        ),
        [],
    )


def test_job_finds_all_exact_copies_with_few_extra_matches(spark, sample_dir):
    def read_normalized_texts(table, id_col):
        return {
            row[id_col]: " ".join(
                ["", *re.findall(r"[^\W_]+", (row["text"] or "").lower()), ""]
            )
            for row in read_rows(sample_dir, table)
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    exact_pairs = {
        (doc_id, item_id)
        for doc_id, text in docs.items()
        for item_id, item in items.items()
        if item in text
    }
    matches = {
        (row.doc_id, row.item_id): row.similarity
        for row in jobs.find_benchmark_copies(spark, sample_dir).collect()
    }
    assert {
        pair for pair, similarity in matches.items() if similarity == 1
    } == exact_pairs
    assert 0 < len(matches) <= 1.2 * len(exact_pairs)
