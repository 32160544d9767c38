"""Toxicity scoring with a bag-of-subwords classifier.

Subword features handle obfuscated spellings, which share most of their n-grams with the original word. The model is
trained on a bounded sample. Scoring is a single pass over the full texts and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, xxhash64

from hitlake.llm.subword_bags import (
    SubwordModelSettings,
    TrainingExamples,
    ModelParameters,
    TextScorer,
    fit,
)
from hitlake.llm.workers import limit_arrow_batch_size, release_memory, releasing_memory
from hitlake.storage.scratch import materialized, temporary_folder

DEFAULT_THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicitySettings(SubwordModelSettings):
    """Model settings plus limits on the hash-sampled training set: ``max_sample_rows``, total ``max_sample_bytes``."""

    max_sample_rows: int = 10_000
    max_sample_bytes: int = 32 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. The broadcast ``parameters`` hold at most one embedding per bucket."""

    settings: ToxicitySettings
    parameters: Broadcast

    def score(self, text: Column) -> Column:
        """Return the probability that the text contains a toxic passage. Texts with no words use only the bias."""

        @arrow_udf("double")
        @releasing_memory
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = TextScorer(ModelParameters(*self.parameters.value), self.settings)
            return (pa.array(scorer.probabilities(texts)) for texts in batches)

        return probability(text.cast("string"))


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below ``threshold``, preserving all columns.

    Each score depends only on the row's text. Null text is treated as empty, and there is no length limit. Empty input
    returns an empty result.
    """
    return docs.filter(model.score(col("text")) < threshold)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on ``docs(doc_id, text)`` joined with the 0/1 ``labels(doc_id, toxic)``. Texts are not truncated.

    Rows with a null ID, text or label are skipped. Identical texts are deduplicated and treated as toxic if any of
    their labels is toxic. With no training examples, every text scores near 0. Extra columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    parameters = fit(
        _build_examples(_sample_training_data(docs, labels, settings), settings),
        settings,
    )
    release_memory()
    return ToxicityModel(
        settings, docs.sparkSession.sparkContext.broadcast(tuple(parameters))
    )


def _build_examples(sample: pa.Table, settings: ToxicitySettings) -> TrainingExamples:
    # After collecting the sample, the allocators still hold the memory of several intermediate copies.
    release_memory()
    return TrainingExamples(
        sample["text"], sample["toxic"].to_numpy().astype(np.int64), settings
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Collect a bounded training sample. Sampling labels first allows a broadcast join, avoiding a corpus shuffle."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(boolean(toxic)) AS toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_sample_rows
    )
    labelled_docs = docs.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = examples.selectExpr(
        "*", "xxhash64(text) AS draw", "octet_length(text) AS bytes"
    )
    with temporary_folder(docs.sparkSession, "toxicity") as folder:
        examples = materialized(
            examples.filter(col("bytes") <= settings.max_sample_bytes), folder
        )
        sizes = (
            examples.select("draw", "bytes")
            .orderBy("draw")
            .limit(settings.max_sample_rows)
            .toArrow()
        )
        hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) <= settings.max_sample_bytes
        ]
        return (
            examples.filter(col("draw") <= (int(hashes[-1]) if len(hashes) else None))
            .orderBy("draw")
            .toArrow()
        )
