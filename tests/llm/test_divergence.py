"""Test the sparse audit against a dense comparison of all source pairs on all terms. All test texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

from hitlake.llm import divergence, jobs
from hitlake.llm.divergence import AuditSettings, audit_sources
from tests.llm.support import make_df, query_duckdb, words
from tests.support.frames import assert_rows_equal


def make_corpus_df(spark, rows):
    return make_df(spark, rows, "text string, lang string, source string")


def reference_audit(rows, settings: AuditSettings) -> tuple[list[tuple], list[tuple]]:
    docs = [
        (
            re.findall(rb"[a-z\x80-\xff]+", (t or "").encode().lower()),
            lang or "",
            s or "",
        )
        for t, lang, s in rows
    ]
    pairs, terms = [], []
    for lang in {lang for _, lang, _ in docs}:
        lang_docs = [
            (tokens, source) for tokens, doc_lang, source in docs if doc_lang == lang
        ]
        doc_freq = Counter(term for tokens, _ in lang_docs for term in set(tokens))
        vocabulary = {
            term for term, count in doc_freq.items() if count >= settings.min_documents
        }

        def to_distribution(counts: Counter) -> dict:
            smoothed = {term: counts[term] + settings.smoothing for term in vocabulary}
            total = sum(smoothed.values())
            return {
                term: 1 + settings.resolution * count // total
                for term, count in smoothed.items()
            }

        counts = {
            name: Counter(
                term
                for tokens, source in lang_docs
                if source == name
                for term in tokens
            )
            for _, name in lang_docs
        }
        by_source = {
            name: to_distribution(term_counts) for name, term_counts in counts.items()
        }
        overall = to_distribution(sum(counts.values(), Counter()))
        for source, p in by_source.items():
            distances = [
                (-sum(abs(p[t] - q[t]) for t in p), name)
                for name, q in by_source.items()
                if name != source
            ]
            excess = [
                (overall[t] - p[t], t.decode())
                for t in p
                if counts[source][t] and p[t] > overall[t]
            ]
            for output, ranked in (
                (pairs, sorted(distances)),
                (terms, sorted(excess)[: settings.top_terms]),
            ):
                output += [
                    (lang, source, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return pairs, terms


def assert_audit_matches(spark, rows, settings: AuditSettings) -> None:
    audit = audit_sources(make_corpus_df(spark, rows), settings)
    for actual, expected in zip(audit, reference_audit(rows, settings), strict=True):
        assert_rows_equal(actual, expected)


def test_matches_dense_reference_with_many_tiles_and_skew(
    spark, large_scale_plans, monkeypatch
):
    for name, value in {
        "TILE_SOURCES": 3,
        "TILE_TERMS": 7,
        "SOURCES_PER_TEXT": 4,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(1)
    vocabulary = words(rng, 80)
    texts = [
        " ".join(rng.choices(vocabulary, range(1, 81), k=rng.randrange(12)))
        for _ in range(300)
    ]
    rows = [
        (rng.choice([texts[0], text, text]), rng.choice("ab"), f"s{rng.randrange(11)}")
        for text in texts * 2
    ]
    assert_audit_matches(spark, rows, AuditSettings(min_documents=8, top_terms=5))


def test_edge_case_rows(spark):
    rows = [
        (None, None, None),
        ("", "", "only blanks"),
        ("Ärger ärger ÄRGER K k x_y x1y\x00z 🌱 🌱", None, "～"),
        ("ärger ÄRGER K x y z 🌱 🌱", "", "🌱"),
        *[("tie one two", "", "twin a"), ("tie one two", "", "twin b")] * 2,
        ("long " * 300_000 + "tie", "", ""),
        ("alone", "single", "a"),
        ("no term is", "sparse", "a"),
        ("held twice here", "sparse", "b"),
    ]
    assert_audit_matches(spark, rows, AuditSettings(min_documents=2))


def test_term_frequencies_stay_exact_beyond_int64_range(spark):
    rows = [("a " * 100 + "b", "x", "one"), ("a b b", "x", "two")]
    assert_audit_matches(
        spark, rows, AuditSettings(min_documents=1, resolution=10**18 - 1)
    )


def test_empty_corpus(spark):
    assert_audit_matches(spark, [], AuditSettings())


def test_deduplicates_identical_texts_per_language(spark):
    docs = make_corpus_df(
        spark, [("x", "a", "s")] * 3 + [("x", "a", "t"), ("x", "b", "s")]
    ).select("text", "lang", "source")
    copy_counts = docs.groupBy("lang", "source", divergence._digest()).agg(
        F.count("*").alias("copies")
    )
    deduplicated_df = divergence.deduplicate_texts(docs, copy_counts).withColumn(
        "holders", sort_array("holders")
    )
    assert_rows_equal(
        deduplicated_df, [("a", "x", [("s", 3), ("t", 1)]), ("b", "x", [("s", 1)])]
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, "documents", jobs.SOURCE_DIVERGENCE_SQL)
    assert {row[2] for row in expected} == {"pair", "term"}
    assert_rows_equal(jobs.audit_source_divergence(spark, sample_dir), expected)
