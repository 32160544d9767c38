"""Shingle sets and their parity sketches, computed on the executors during the Jaccard similarity join.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash. A shingle present in only
one of two sets changes one cell, so the Hamming distance between their sketches is a lower bound on the size of their
symmetric difference. Similar sets therefore differ in a bounded number of cells (the *allowance*), and by the
pigeonhole principle any larger selection of cells contains a match.

A batch of sets is stored as a flat array of 64-bit shingle hashes, sorted within each set, and an array of set sizes.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np

from hitlake.llm.texts import (
    hash_spans,
    hash_windows,
    mix64,
    offsets,
    concat_ranges,
    run_starts,
    word_spans,
)

# Multiplicative and additive headroom over the cell count required by the pigeonhole principle. The extra cells let a
# sketch skip its most frequent cells, and reduce collisions between the few shingles of a short text.
CELL_FACTOR = 1.5
EXTRA_CELLS = 64

SKETCH_DTYPE = np.dtype(
    [
        ("owner", "<i8"),
        ("size", "<i8"),
        ("band", "<i8"),
        ("allowance", "<i8"),
        ("key_count", "<i8"),
    ]
)


class ShingleSimilarity:
    """Matches shingle sets with a Jaccard similarity of at least ``threshold``, using ``words`` words per shingle."""

    def __init__(self, words: int = 5, threshold: float = 0.75):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word at least, and the threshold must be above 0 and at most 1"
            )
        self.words = words
        self._shared, self._whole = (
            Fraction(str(threshold)).limit_denominator().as_integer_ratio()
        )

    def allowance(self, size_sum):
        """Return the maximum symmetric difference of two similar sets, given their total size (numeric or a Column)."""
        numerator = size_sum * (self._whole - self._shared)
        denominator = self._whole + self._shared
        return (numerator - numerator % denominator) / denominator

    def sets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text as one flat array, and the size of each set."""
        data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
        starts, ends = word_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        word_counts = np.diff(
            np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
        )
        # Zero-pad each text's words so that a text shorter than the shingle length still produces one shingle.
        padded_offsets = offsets(word_counts + self.words)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
            data, starts, ends
        )
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        shingles = hash_windows(word_hashes, self.words)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        bounds = offsets(shingle_counts)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[run_starts(shingles)] = is_first[bounds] = True
        unique_idx = np.flatnonzero(is_first[:-1])
        return shingles[unique_idx], np.diff(np.searchsorted(unique_idx, bounds))

    def sketches(
        self, shingles: np.ndarray, sizes: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``SKETCH_DTYPE`` records for the non-empty sets, and a join key for each of their non-empty cells.

        Set sizes are grouped into bands ending at powers of two, and the band determines the number of cells. Two sets
        are compared in the larger set's band, so each set gets a sketch for its own band and for every higher band that
        could contain a similar set.
        """
        max_match_size = sizes * self._whole // self._shared
        band_counts = np.where(
            sizes > 0, _size_band(max_match_size) - _size_band(sizes) + 1, 0
        )
        set_idx = np.repeat(np.arange(len(sizes)), band_counts)
        sketches = np.zeros(len(set_idx), SKETCH_DTYPE)
        sketches["owner"], sketches["size"] = owners[set_idx], sizes[set_idx]
        sketches["band"] = concat_ranges(_size_band(sizes), band_counts)
        band_end = 1 << sketches["band"]
        sketches["allowance"] = self.allowance(
            sizes[set_idx] + np.minimum(band_end, max_match_size[set_idx])
        )
        cell_counts = (CELL_FACTOR * self.allowance(2 * band_end)).astype(
            np.int64
        ) + EXTRA_CELLS

        hashes = shingles[concat_ranges(offsets(sizes)[set_idx], sizes[set_idx])]
        sketch_idx = np.repeat(np.arange(len(set_idx)), sizes[set_idx])
        cell_idx = (hashes >> 32).view(np.int64) * cell_counts[sketch_idx] >> 32
        cell_starts = run_starts(sketch_idx << 32 | cell_idx)
        sketches["key_count"] = np.bincount(
            sketch_idx[cell_starts], minlength=len(set_idx)
        )
        position = (
            cell_idx[cell_starts] << 6 | sketches["band"][sketch_idx[cell_starts]]
        )
        return sketches, mix64(
            np.bitwise_xor.reduceat(hashes, cell_starts) + position.view(np.uint64)
        )

    def hopeful(
        self,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the sets that pass the bitmap filter with a differently labelled set on the other side."""
        is_candidate = np.zeros(len(sizes), bool)
        for row in left_rows:
            candidates, _ = self._possible_partners(
                bitmaps, sizes, row, right_rows[labels[right_rows] != labels[row]]
            )
            is_candidate[candidates] = True
            is_candidate[row] |= len(candidates) > 0
        return is_candidate

    def _possible_partners(
        self, bitmaps: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` within the allowed bitmap Hamming distance of ``row``, and their allowances."""
        allowances = self.allowance(sizes[candidates] + sizes[row])
        is_within_bound = (
            np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(axis=1)
            <= allowances
        )
        return candidates[is_within_bound], allowances[is_within_bound]

    def links(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
        merge_labels: bool,
    ) -> list[tuple[int, int]]:
        """Return an edge between the ``labels`` of each similar left-right pair of sets whose labels differ.

        One-bit sketches prune most pairs before exact verification. With ``merge_labels``, each edge merges its two
        components, so pairs that are already connected are neither verified nor returned.
        """
        sets = np.split(shingles, offsets(sizes)[1:-1])
        bitmaps = fold_sketches(*build_bit_sketches(shingles, sizes))
        labels, edges = labels.copy(), []
        for row in left_rows:
            candidates, allowances = self._possible_partners(
                bitmaps, sizes, row, right_rows[labels[right_rows] != labels[row]]
            )
            for candidate, allowance in zip(
                candidates.tolist(), allowances.tolist(), strict=True
            ):
                if (
                    labels[candidate] != labels[row]
                    and len(np.setxor1d(sets[row], sets[candidate], True)) <= allowance
                ):
                    edges.append((int(labels[row]), int(labels[candidate])))
                    if merge_labels:
                        labels[labels == labels[candidate]] = labels[row]
        return edges


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the exponent of the smallest power of two greater than or equal to each size."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


def build_bit_sketches(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build sketches with four to eight bits per shingle. Return their 64-bit words and each set's width in words."""
    widths = 1 << _size_band(sizes // 16 + 1)
    bounds = offsets(widths)
    word_idx = np.repeat(bounds[:-1], sizes) + (shingles >> 6).view(
        np.int64
    ) % np.repeat(widths, sizes)
    words = np.zeros(bounds[-1], np.uint64)
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << (shingles & 63))
    return words, widths


def fold_sketches(words: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """XOR-fold each sketch to one row of the minimum width. Widths are powers of two, so they divide evenly."""
    min_width = widths.min()
    return np.bitwise_xor.reduceat(
        words.reshape(-1, min_width), offsets(widths // min_width)[:-1]
    )
