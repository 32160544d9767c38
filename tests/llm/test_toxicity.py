"""Test the toxicity classifier. The toxic words and all test texts are synthetic."""

import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hitlake.llm import jobs, toxicity
from hitlake.llm.subword_bags import (
    SubwordModelSettings,
    TrainingExamples,
    ModelParameters,
    TextScorer,
    fit,
)
from hitlake.llm.texts import CharacterNormalizer, ngram_buckets
from hitlake.llm.toxicity import (
    ToxicitySettings,
    train_toxicity_model,
    filter_toxic_documents,
)
from tests.llm.support import make_docs_df, make_df, words
from tests.support.frames import assert_rows_equal, read_rows

TOXIC_WORDS = ["grumblefritz", "snarklewump", "blortface"]
BENIGN_WORDS = words(random.Random(0), 300)


def random_sentence(rng, *extra_words):
    sentence_words = [*rng.choices(BENIGN_WORDS, k=40), *extra_words]
    return " ".join(rng.sample(sentence_words, len(sentence_words)))


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    return [
        score
        for _, score in sorted(
            make_docs_df(spark, enumerate(texts))
            .select("doc_id", model.score(col("text")))
            .collect()
        )
    ]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    docs = [
        (n, random_sentence(rng, *rng.choices(TOXIC_WORDS, k=2 * (n % 5 == 0))))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    return (
        make_docs_df(spark, [*docs, docs[0], (300, None), (None, "x")]),
        make_labels_df(spark, [*labels, (300, 1), (1, None), (None, 1)]),
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_flags_unseen_misspellings_but_not_unseen_benign_words(spark, model):
    rng = random.Random(2)
    obfuscated_texts = [
        random_sentence(rng, "GRUMBLEFR1TZ", "snarrklewump"),
        random_sentence(rng, "blortfaces", "grumbelfritz", "xsnarklewmp"),
    ]
    benign_texts = [random_sentence(rng, *words(rng, 5)) for _ in range(50)]
    scores = score_texts(spark, model, obfuscated_texts + benign_texts)
    assert min(scores[:2]) > 0.3 > max(scores[2:])


def get_hash_buckets(word: str, settings: SubwordModelSettings) -> list[int]:
    buckets_by_order = ngram_buckets(
        CharacterNormalizer("L").fold([word.encode()])[0],
        settings.orders,
        settings.bucket_bits,
    )
    return [
        bucket for buckets in buckets_by_order for bucket in buckets.tolist() if bucket
    ]


def reference_probability(
    bags: list[list[int]], parameters: ModelParameters, settings: SubwordModelSettings
) -> float:
    embeddings = dict(zip(parameters.buckets, parameters.embeddings))
    stride = settings.stride_words
    window_probabilities = []
    for start in range(0, max(len(bags) - stride, 1), stride):
        vectors = [
            embeddings[bucket]
            for bag in bags[start : start + 2 * stride]
            for bucket in bag
        ]
        mean_embedding = np.mean(
            [*vectors, *np.zeros((settings.padding, settings.dimensions))], axis=0
        )
        exp_logits = np.exp(mean_embedding @ parameters.weights + parameters.biases)
        window_probabilities.append(exp_logits[1] / exp_logits.sum())
    return max(window_probabilities)


def test_scores_and_gradients_match_reference_and_all_ngrams_are_trained():
    rng = np.random.default_rng(1)
    settings = SubwordModelSettings(
        bucket_bits=6, dimensions=2, stride_words=3, padding=2
    )
    buckets_by_word = {
        word: get_hash_buckets(word, settings) for word in BENIGN_WORDS[:12]
    }
    texts = [
        rng.choice(BENIGN_WORDS[:12], count).tolist()
        for count in (0, 1, 3, 4, 6, 7, 20)
    ]
    labels = np.arange(len(texts)) % 2
    joined_texts = pa.array(map(" ".join, texts))
    examples = TrainingExamples(joined_texts, labels, settings)
    tensors = [
        rng.normal(size=shape) for shape in [(len(examples.buckets), 2), (2, 2), 2]
    ]
    parameters = ModelParameters(examples.buckets, *tensors)

    def compute_probabilities() -> list[float]:
        return [
            reference_probability(
                [buckets_by_word[word] for word in text], parameters, settings
            )
            for text in texts
        ]

    def compute_loss() -> float:
        return -np.mean(
            [
                math.log(p if label else 1 - p)
                for p, label in zip(compute_probabilities(), labels, strict=True)
            ]
        )

    assert TextScorer(parameters, settings).probabilities(
        joined_texts
    ) == pytest.approx(compute_probabilities(), abs=1e-6)
    baseline_loss = compute_loss()
    for tensor, gradient in zip(tensors, examples.gradients(*tensors), strict=True):
        for index in np.ndindex(tensor.shape):
            tensor[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - baseline_loss) / 1e-7, abs=1e-5
            )
            tensor[index] -= 1e-7
    fitted_parameters = fit(examples, settings)
    assert set(fitted_parameters.buckets) == {
        bucket for text in texts for word in text for bucket in buckets_by_word[word]
    }
    assert fitted_parameters.embeddings.any(axis=1).mean() > 0.9


def test_detects_toxic_passage_within_long_benign_text(spark, model):
    rng = random.Random(4)
    toxic_text = " ".join(random_sentence(rng, *TOXIC_WORDS) for _ in range(4))
    benign_text = " ".join(random_sentence(rng) for _ in range(2000))
    mixed_score, benign_score = score_texts(
        spark, model, [f"{benign_text} {toxic_text} {benign_text}", benign_text]
    )
    assert mixed_score > 0.3 > benign_score


def test_edge_cases(spark, model):
    rng = random.Random(3)
    text_with_toxic_suffix = " ".join(
        [random_sentence(rng)] * 5000 + TOXIC_WORDS * 5000
    )
    null_score, empty_score, no_words_score, long_score = score_texts(
        spark, model, [None, "", "?! 🌱", text_with_toxic_suffix]
    )
    assert 0 <= null_score == empty_score == no_words_score < 0.3 < long_score <= 1
    assert score_texts(spark, model, []) == []

    docs_df = make_docs_df(
        spark,
        [(1, random_sentence(rng, *TOXIC_WORDS)), (2, None), (2, None), (None, "fine")],
    )
    assert filter_toxic_documents(docs_df, model).columns == docs_df.columns
    assert_rows_equal(
        filter_toxic_documents(docs_df, model).select("doc_id"), [(2,), (2,), (None,)]
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_when_trained_without_toxic_examples(spark, examples, labels):
    assert (
        max(
            score_texts(
                spark,
                train_toxicity_model(examples[0], make_labels_df(spark, labels)),
                TOXIC_WORDS,
            )
        )
        < 0.05
    )


def test_training_sample_respects_row_and_byte_limits_regardless_of_partitioning(
    examples,
):
    docs_df, labels_df = examples
    assert len(
        toxicity._sample_training_data(
            docs_df, labels_df, ToxicitySettings(max_sample_rows=50)
        )
    ) in (49, 50)
    samples = [
        toxicity._sample_training_data(
            df, labels_df, ToxicitySettings(max_sample_bytes=5000)
        )
        for df in (docs_df, docs_df.coalesce(1))
    ]
    assert samples[0].to_pylist() == samples[1].to_pylist()
    assert 4000 < sum(samples[0]["bytes"].to_pylist()) <= 5000


def test_job_meets_f1_target_on_held_out_documents(spark, sample_dir):
    # Use the larger dataset: the default sample has only about a dozen held-out toxic documents.
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    result = jobs.score_toxicity(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.3) for row in result)
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(case) for case in [(1, 1), (0, 1), (1, 0)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.95
    )
