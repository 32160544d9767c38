"""NumPy training and inference for a bag-of-subwords text classifier.

Each character n-gram of each word is hashed to an embedding. The embeddings are averaged over a sliding window of
words and passed to a linear softmax classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2017). Window scores are max-pooled per text, so a positive passage is not diluted by the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hitlake.llm.texts import (
    CharacterNormalizer,
    hash_spans,
    ngram_buckets,
    offsets,
    iter_split_chunks,
    concat_ranges,
    run_starts,
    word_spans,
)

_WORD_CATEGORIES = "LMN"
# With two classes, the softmax and its gradient depend only on the difference between the logits.
_SIGNS = np.array([-1, 1], np.float32)
# Additive smoothing for the log-count ratios: pseudo-count of texts per n-gram, split in proportion to class size.
_PRIOR_TEXTS = 8


@dataclass(frozen=True)
class SubwordModelSettings:
    """Model architecture and training hyperparameters.

    Each window spans two strides of ``stride_words`` words and advances by one stride. ``padding`` zero vectors are
    included in each average so that a single n-gram cannot dominate a very short text. Each embedding is scaled during
    training by ``least_unit + evidence_unit * max(evidence, 0) ** 2``, where ``evidence`` is the n-gram's log-count
    ratio for the positive class.
    """

    orders: tuple[int, ...] = (3, 4, 5)
    bucket_bits: int = 21
    dimensions: int = 8
    stride_words: int = 128
    padding: int = 200
    least_unit: float = 0.04
    evidence_unit: float = 20.0
    epochs: int = 60
    learning_rate: float = 0.1
    weight_decay: float = 1e-5

    def __post_init__(self):
        if not 1 <= min(self.orders) <= 3:
            raise ValueError(
                "one order must be at most 3, so that every word has an n-gram"
            )

    @property
    def buckets(self) -> int:
        return (1 << self.bucket_bits) + 1


class ModelParameters(NamedTuple):
    """Learned parameters. Only ``buckets`` seen in training have embeddings; weight decay leaves the rest at zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


class _TokenizedTexts(NamedTuple):
    """Normalized ``characters``, the word spans within them, and each stride's first word index and text index."""

    characters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stride_starts: np.ndarray
    stride_texts: np.ndarray


def _words(
    texts: pa.Array | pa.ChunkedArray,
    normalizer: CharacterNormalizer,
    stride_words: int,
) -> Iterator[_TokenizedTexts]:
    for rows, chunk in iter_split_chunks(texts):
        characters, bounds = normalizer.fold(chunk)
        starts, ends = word_spans(characters != 0)
        word_counts = np.diff(np.searchsorted(starts, bounds))
        stride_starts = np.flatnonzero(
            concat_ranges(np.zeros_like(word_counts), word_counts) % stride_words == 0
        )
        yield _TokenizedTexts(
            characters,
            starts,
            ends,
            stride_starts,
            np.repeat(rows, word_counts)[stride_starts],
        )


class _Windows:
    """Sliding windows built from each stride's text index and n-gram count, stored as first and last ``strides``."""

    def __init__(self, texts: np.ndarray, ngram_counts: np.ndarray, padding: int):
        has_next = np.diff(texts, append=-1) == 0
        first = np.flatnonzero(has_next | (np.diff(texts, prepend=-1) != 0))
        self.strides = np.stack([first, first + has_next[first]])
        self.texts = texts[first]
        self.sizes = np.maximum(self._sums(ngram_counts) + padding, 1)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        first, last = self.strides
        return values[first] + (last > first) * values[last]

    def highest(self, stride_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and average of each text's highest-scoring window, omitting texts with no windows."""
        averages = self._sums(stride_sums) / self.sizes
        best = np.lexsort([-averages, self.texts])[run_starts(self.texts)]
        return best, averages[best]


class TextScorer:
    """Predicts the positive-class probability of each text. Null texts and texts with no words use only the bias."""

    def __init__(self, parameters: ModelParameters, settings: SubwordModelSettings):
        self._settings = settings
        self._alphabet = CharacterNormalizer(_WORD_CATEGORIES)
        self._bias = parameters.biases @ _SIGNS
        # Averaging commutes with the linear layer, so each embedding is projected just once.
        self._log_odds = np.zeros(settings.buckets, np.float32)
        self._log_odds[parameters.buckets] = parameters.embeddings @ (
            parameters.weights @ _SIGNS
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self._bias, float)
        if strides := list(
            map(
                self._stride_sums,
                _words(texts, self._alphabet, self._settings.stride_words),
            )
        ):
            text_indices, counts, sums = map(np.concatenate, zip(*strides, strict=True))
            windows = _Windows(text_indices, counts, self._settings.padding)
            best, averages = windows.highest(sums)
            margins[windows.texts[best]] += averages
        return _sigmoid(margins)

    def _stride_sums(
        self, words: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts, sums = np.zeros((2, len(words.stride_starts)))
        stride_offsets = words.starts[words.stride_starts] - 1
        for buckets in ngram_buckets(
            words.characters, self._settings.orders, self._settings.bucket_bits
        ):
            counts += np.add.reduceat(np.sign(buckets), stride_offsets)
            sums += np.add.reduceat(self._log_odds.take(buckets), stride_offsets)
        return words.stride_texts, counts, sums


class _SparseMatrix:
    """A sparse matrix whose rows are non-empty lists of column indices, multiplied in blocks to bound memory use."""

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]], num_columns: int):
        self._parts, self._width = blocks, num_columns
        self._bounds = offsets([len(sizes) for _, sizes in blocks])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product: for each row, the sum of ``values`` at its column indices."""
        block_sums = (
            np.add.reduceat(values.take(indices), offsets(sizes)[:-1])
            for indices, sizes in self._parts
        )
        return np.concatenate([values[:0], *block_sums])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Return the transposed product: for each column, the sum of ``values`` over the rows that contain it."""
        totals = np.zeros(self._width, values.dtype)
        for (indices, sizes), start in zip(self._parts, self._bounds, strict=False):
            np.add.at(
                totals, indices, np.repeat(values[start : start + len(sizes)], sizes)
            )
        return totals


class TrainingExamples:
    """Labelled texts stored as sparse stride-by-word and word-by-n-gram matrices.

    This way each distinct word's n-grams are stored and summed once, regardless of its frequency. ``evidence`` holds
    the log-count ratio for each of the observed ``buckets``: the log of its relative document frequency in positive
    versus negative texts.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        labels: np.ndarray,
        settings: SubwordModelSettings,
    ):
        self.labels, empty = labels, np.zeros(0, np.int64)
        vocab = {}
        stride_blocks = []
        word_blocks = []
        text_indices = [empty]
        doc_freqs = np.zeros((settings.buckets, 2), np.int32)
        for words in _words(
            texts, CharacterNormalizer(_WORD_CATEGORIES), settings.stride_words
        ):
            prev_vocab_size, hashes = (
                len(vocab),
                hash_spans(words.characters, words.starts, words.ends).tolist(),
            )
            word_ids = np.array(
                [vocab.setdefault(word_hash, len(vocab)) for word_hash in hashes],
                np.int32,
            )
            stride_sizes = np.diff(words.stride_starts, append=len(word_ids))
            stride_blocks.append((word_ids, stride_sizes))
            text_indices.append(words.stride_texts)

            by_position = np.stack(
                list(
                    ngram_buckets(
                        words.characters, settings.orders, settings.bucket_bits
                    )
                ),
                axis=1,
            )
            buckets = by_position[by_position > 0]
            word_index = (
                np.searchsorted(
                    words.starts - 1, np.nonzero(by_position)[0], side="right"
                )
                - 1
            )
            is_new = (
                np.diff(np.maximum.accumulate(np.r_[prev_vocab_size - 1, word_ids])) > 0
            )
            word_blocks.append(
                (
                    buckets[is_new[word_index]].astype(np.int32),
                    np.bincount(word_index)[is_new],
                )
            )
            text_buckets = np.sort(
                np.repeat(words.stride_texts, stride_sizes)[word_index] << 32 | buckets
            )
            text_buckets = text_buckets[run_starts(text_buckets)]
            np.add.at(
                doc_freqs.reshape(-1),
                2 * (text_buckets & 0xFFFFFFFF) + labels[text_buckets >> 32],
                np.int32(1),
            )

        is_seen = doc_freqs.any(axis=1)
        self.buckets = np.flatnonzero(is_seen)
        bucket_to_column = np.cumsum(is_seen, dtype=np.int32) - 1
        for buckets, _ in word_blocks:
            buckets[:] = bucket_to_column[buckets]
        self._words = _SparseMatrix(word_blocks, len(self.buckets))
        self._strides = _SparseMatrix(stride_blocks, len(vocab))
        self._windows = _Windows(
            np.concatenate(text_indices),
            self._sums(np.ones(len(self.buckets))),
            settings.padding,
        )
        class_sizes = np.bincount(labels, minlength=2) + 1
        rates = doc_freqs[is_seen] / class_sizes + _PRIOR_TEXTS / class_sizes.sum()
        self.evidence = np.log(rates[:, 1] / rates[:, 0])

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return self._strides.sums(self._words.sums(values))

    def gradients(
        self, embeddings: np.ndarray, weights: np.ndarray, biases: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the embeddings, weights and biases."""
        projection = weights @ _SIGNS
        windows = self._windows
        stride_sums = self._sums(embeddings @ projection)
        best, averages = windows.highest(stride_sums)
        margins = np.full(len(self.labels), biases @ _SIGNS, float)
        margins[windows.texts[best]] += averages
        errors = (_sigmoid(margins) - self.labels) / max(len(self.labels), 1)
        stride_grads = np.zeros_like(stride_sums)
        stride_grads[windows.strides[:, best]] = (
            errors[windows.texts[best]] / windows.sizes[best]
        )
        bucket_grads = self._words.spread(self._strides.spread(stride_grads))
        return [
            np.outer(bucket_grads, projection),
            np.outer(bucket_grads @ embeddings, _SIGNS),
            errors.sum() * _SIGNS,
        ]


def fit(examples: TrainingExamples, settings: SubwordModelSettings) -> ModelParameters:
    """Jointly train the embeddings, weights and biases by minimizing cross-entropy with full-batch Adam.

    Weight decay is weaker for n-grams with a higher log-count ratio (after Wang and Manning, "Baselines and Bigrams",
    2012). Without this, a model trained on a small sample can overfit to the topics of its positive texts.
    """
    scales = (
        settings.least_unit
        + settings.evidence_unit
        * np.maximum(examples.evidence, 0, dtype=np.float32) ** 2
    )
    scales = scales[:, None]
    rng = np.random.default_rng(0)
    raw_embeddings = np.zeros((len(scales), settings.dimensions), np.float32)
    weights = rng.standard_normal((settings.dimensions, 2), np.float32)
    biases = np.log(np.bincount(examples.labels, minlength=2) + [1, 0.01])
    params = (raw_embeddings, weights, biases)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for epoch in range(1, settings.epochs + 1):
        gradients = examples.gradients(raw_embeddings * scales, weights, biases)
        gradients[0] *= scales
        gradients[0] += settings.weight_decay * raw_embeddings
        gradients[1] += settings.weight_decay * weights
        for param, gradient, (mean, mean_sq) in zip(
            params, gradients, moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                settings.learning_rate
                * mean
                / (1 - 0.9**epoch)
                / (np.sqrt(mean_sq / (1 - 0.99**epoch)) + 1e-8)
            )
    return ModelParameters(examples.buckets, raw_embeddings * scales, weights, biases)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
