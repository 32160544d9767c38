"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training makes one pass over the labelled texts and pre-aggregates the sparse counts before the shuffle. Prediction
makes one shuffle-free pass using a broadcast matrix of log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, struct, when

from hitlake.llm.texts import CharacterNormalizer, ngram_buckets, iter_split_chunks
from hitlake.llm.workers import limit_arrow_batch_size
from hitlake.storage.scratch import materialized, temporary_folder

UNDETERMINED = "und"
# Training fails above this limit instead of shrinking the matrix. It fits 512 languages with all 2 ** 18 buckets used.
MAX_MATRIX_BYTES = 512 << 20

_WORD_UNICODE_CATEGORIES = "LM"


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes language classifier.

    ``log_likelihoods`` holds the hash buckets seen in training and a matrix with one row for each of the sorted
    ``languages`` and one column per seen bucket. All unseen buckets map to an extra column of zeros.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: Broadcast
    orders: tuple[int, ...]
    bucket_bits: int

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang``, the most likely language of the full text, and ``score``, its posterior.

        Ties resolve to the first language. Null texts and texts without letters return ``und`` with score 0, as do all
        texts if the model has no languages. There is no limit on text length.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined

        @arrow_udf("lang string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            normalizer, (seen_buckets, matrix) = (
                CharacterNormalizer(_WORD_UNICODE_CATEGORIES),
                self.log_likelihoods.value,
            )
            bucket_to_column = np.full((1 << self.bucket_bits) + 1, len(seen_buckets))
            bucket_to_column[seen_buckets] = np.arange(len(seen_buckets))
            for texts in batches:
                log_joint = self._log_joint(texts, normalizer, bucket_to_column, matrix)
                posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
                predicted_langs = pa.array(self.languages).take(
                    log_joint.argmax(axis=0)
                )
                yield pa.StructArray.from_arrays(
                    [predicted_langs, pa.array(posterior)], ["lang", "score"]
                )

        return when(
            text.rlike(r"\p{L}"), predict_language(text.cast("string"))
        ).otherwise(undetermined)

    def _log_joint(
        self,
        texts: pa.Array,
        normalizer: CharacterNormalizer,
        bucket_to_column: np.ndarray,
        matrix: np.ndarray,
    ) -> np.ndarray:
        """Compute the joint log-probabilities, with shape (languages, texts).

        Adds the log priors to the product of ``matrix`` and the sparse n-gram counts, which are represented as one
        contiguous slice of bucket ids per text.
        """
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for text_indices, chunk in iter_split_chunks(texts):
            characters, offsets = normalizer.fold(chunk)
            for buckets in ngram_buckets(characters, self.orders, self.bucket_bits):
                column_indices = bucket_to_column.take(buckets[:-1])
                for lang_index, weights in enumerate(matrix):
                    log_joint[lang_index, text_indices] += np.add.reduceat(
                        weights.take(column_indices), offsets[:-1]
                    )
        return log_joint


def train_language_model(
    examples: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 4),
    bucket_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on ``examples(text, lang)``.

    Rows with a null or empty text or a null language are skipped, and duplicate rows count each time. Extra columns are
    ignored. N-grams not seen in training do not contribute to any language's score.
    """
    spark = examples.sparkSession
    orders = tuple(orders)
    limit_arrow_batch_size(spark)
    examples = examples.filter("lang IS NOT NULL").selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    )
    doc_counts = dict(
        sorted(examples.filter("text != ''").groupBy("lang").count().collect())
    )
    lang_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    indexed_examples = examples.select("text", lang_index.alias("row")).filter(
        "row >= 0"
    )
    with temporary_folder(spark, "language") as folder:
        ngram_counts = materialized(
            _count_ngrams(indexed_examples, orders, bucket_bits), folder
        )
        if (
            4 * len(doc_counts) * ngram_counts.select("bucket").distinct().count()
            > MAX_MATRIX_BYTES
        ):
            raise ValueError(
                f"{len(doc_counts)} languages need too large a matrix; ask for fewer bucket_bits"
            )
        row_indices, buckets, counts = (
            column.to_numpy() for column in ngram_counts.toArrow().columns
        )

    seen_buckets, column_indices = np.unique(buckets, return_inverse=True)
    matrix = np.zeros((len(doc_counts), len(seen_buckets) + 1), np.float32)
    matrix[row_indices, column_indices] = counts
    for lang_row in matrix[:, :-1]:
        lang_row[:] = np.log(
            (lang_row + smoothing)
            / (lang_row.sum(dtype=float) + smoothing * len(seen_buckets))
        )
    log_likelihoods = spark.sparkContext.broadcast((seen_buckets, matrix))
    return LanguageModel(
        tuple(doc_counts),
        np.log(list(doc_counts.values())),
        log_likelihoods,
        orders,
        bucket_bits,
    )


def _count_ngrams(
    examples: DataFrame, orders: tuple[int, ...], bucket_bits: int
) -> DataFrame:
    """Return the n-gram ``count`` for each observed pair of language index (``row``) and hash ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = CharacterNormalizer(_WORD_UNICODE_CATEGORIES)
        counts = np.zeros((1 << bucket_bits) + 1, np.int64)
        for batch in batches:
            lang_indices = batch["row"].to_numpy()
            for lang_index in np.unique(lang_indices):
                for _, chunk in iter_split_chunks(
                    batch["text"].filter(lang_indices == lang_index)
                ):
                    for buckets in ngram_buckets(
                        normalizer.fold(chunk)[0], orders, bucket_bits
                    ):
                        np.add.at(counts, buckets, 1)
                seen_buckets = np.flatnonzero(counts[1:] > 0) + 1
                yield pa.record_batch(
                    {
                        "row": np.full(len(seen_buckets), lang_index),
                        "bucket": seen_buckets,
                        "count": counts[seen_buckets],
                    }
                )
                counts[seen_buckets] = 0

    partial_counts = examples.mapInArrow(
        count_partition, "row long, bucket long, count long"
    )
    return partial_counts.groupBy("row", "bucket").agg(F.sum("count").alias("count"))
