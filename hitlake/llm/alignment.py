"""Batched Smith-Waterman local alignment of word sequence pairs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Batch size budget: the number of cells in one row, summed over all scoring matrices in the batch.
ROW_CELLS = 1 << 16


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row per pair with the best local alignment score and its start and end offsets in the passage."""
    results = np.zeros((len(items), 3), np.int64)
    pending = np.argsort(
        [
            -max(len(item), len(passage))
            for item, passage in zip(items, passages, strict=True)
        ]
    )
    while len(pending):
        max_length = max(len(items[pending[0]]), len(passages[pending[0]]), 1)
        batch, pending = np.split(pending, [max(1, ROW_CELLS // max_length)])
        results[batch] = _align_batch(
            [items[i] for i in batch], [passages[i] for i in batch]
        )
    return results


def _pad_sequences(sequences: Sequence[np.ndarray], filler: int) -> np.ndarray:
    matrix = np.full((len(sequences), max(map(len, sequences))), filler, np.int64)
    for row, sequence in zip(matrix, sequences, strict=True):
        row[: len(sequence)] = sequence
    return matrix


def _align_batch(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Align a batch of pairs by filling their scoring matrices row by row.

    Each cell packs its score into the upper 32 bits and its alignment's start offset into the lower 32, so no traceback
    is needed. Horizontal gaps reduce to a cumulative maximum after adding each cell's gap cost from the row's start.
    """
    passage_words = _pad_sequences(passages, filler=-1)
    starts = np.arange(passage_words.shape[1] + 1)
    gap_costs = -GAP * starts << 32
    pair_indices = np.arange(len(items))
    row = np.tile(starts, (len(items), 1))
    best = np.zeros(len(items), np.int64)
    best_end = np.zeros(len(items), np.int64)
    for item_words in _pad_sequences(items, filler=-2).T:
        diagonal = row[:, :-1] + np.where(
            passage_words == item_words[:, None], MATCH << 32, MISMATCH << 32
        )
        row = np.maximum(row + (GAP << 32), starts)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row + gap_costs, axis=1) - gap_costs
        end = row.argmax(axis=1)
        is_better = row[pair_indices, end] >> 32 > best >> 32
        best = np.where(is_better, row[pair_indices, end], best)
        best_end = np.where(is_better, end, best_end)
    return np.stack([best >> 32, best & 0xFFFFFFFF, best_end], axis=1)
