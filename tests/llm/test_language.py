import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from hitlake.llm import jobs
from hitlake.llm.language import train_language_model
from tests.llm.support import make_docs_df, make_df
from tests.support.frames import assert_rows_equal, read_rows

# Synthetic training data.
EXAMPLES = [
    ("the cat and the hat", "en"),
    ("that is it", "en"),
    ("der Hund und die Kuh", "de"),
    ("кот и дом", "ru"),
]


def predict_languages(spark, examples, texts):
    model = train_language_model(make_df(spark, examples, "text string, lang string"))
    predictions_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", model.predict(col("text")).alias("guess")
    )
    return [tuple(row.guess) for row in sorted(predictions_df.collect())]


def count_ngrams(text: str) -> Counter:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + order]
        for word in padded_words
        for order in (1, 2, 3, 4)
        for i in range(len(word) - order + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_posteriors_match_naive_bayes_without_hashing(spark):
    counts_by_lang = {
        lang: count_ngrams(" ".join(text for text, label in EXAMPLES if label == lang))
        for _, lang in EXAMPLES
    }
    vocabulary = set().union(*counts_by_lang.values())
    texts = ["an", "Hut 42", "и и t", "zzz"]
    for text, (lang, score) in zip(
        texts, predict_languages(spark, EXAMPLES, texts), strict=True
    ):
        joint_scores = {
            candidate: sum(label == candidate for _, label in EXAMPLES)
            * math.prod(
                (ngram_counts[ngram] + 0.1)
                / (ngram_counts.total() + 0.1 * len(vocabulary))
                for ngram in count_ngrams(text).elements()
                if ngram in vocabulary
            )
            for candidate, ngram_counts in counts_by_lang.items()
        }
        assert (lang, score) == (
            max(joint_scores, key=joint_scores.get),
            pytest.approx(
                max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
            ),
        )


def test_edge_cases(spark):
    examples = [*EXAMPLES, *EXAMPLES, (None, "xx"), ("", "yy"), ("the", None)]
    texts = [
        None,
        "",
        "12 + 3 🌱",
        "the cat " * 20_000 + "der Hund und die Kuh " * 60_000,
    ]
    assert predict_languages(spark, examples, texts) == [("und", 0.0)] * 3 + [
        ("de", 1.0)
    ]
    assert predict_languages(spark, [("same", "b"), ("same", "a")], ["same"]) == [
        ("a", 0.5)
    ]
    assert predict_languages(spark, [], ["text"]) == [("und", 0.0)]
    assert predict_languages(spark, EXAMPLES, []) == []


def test_many_languages_preserve_bucket_bits_and_broadcast_only_observed_buckets(
    spark, monkeypatch
):
    examples_df = make_df(
        spark,
        [(chr(0x4E00 + n) * 3, f"l{n}") for n in range(176)],
        "text string, lang string",
    )
    model = train_language_model(examples_df)
    observed_buckets, matrix = model.log_likelihoods.value
    assert (model.bucket_bits, matrix.shape) == (18, (176, len(observed_buckets) + 1))
    assert len(observed_buckets) <= 176 * 9 and observed_buckets.max() > 1 << 17
    assert examples_df.filter(model.predict(col("text")).lang != col("lang")).isEmpty()
    monkeypatch.setattr("hitlake.llm.language.MAX_MATRIX_BYTES", 1000)
    with pytest.raises(ValueError, match="fewer bucket_bits"):
        train_language_model(examples_df)


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    result = jobs.identify_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert len(result) == len(true_labels)
    assert sum(is_correct) >= 0.97 * len(is_correct) > 100

    docs_df = jobs.read_table(spark, sample_dir, "documents")
    docs_df.withColumn(
        "lang", when(jobs.held_out(), "xx").otherwise(col("lang"))
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(jobs.identify_languages(spark, str(tmp_path)), result)
