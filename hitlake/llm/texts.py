"""Vectorized hashing of words and character n-grams for batches of texts within a Spark task."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 128 << 10

# SplitMix64 constants and two MurmurHash3 multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_64 = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_MIX_32 = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

_WHITE_SPACE = re.compile(rb"\s|\Z")

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield row slices and their UTF-8 bytes in chunks of about ``CHUNK_BYTES``.

    Texts are never split, and nulls are treated as empty.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(pc.binary_length(raw).to_numpy() + 1)
    for start, stop in pairwise([*run_starts(ends // CHUNK_BYTES).tolist(), len(raw)]):
        yield slice(start, stop), raw[start:stop].to_pylist()


def iter_split_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Like ``iter_chunks``, but yield row indices and split long texts at whitespace across multiple chunks.

    This bounds memory use, since processing a text takes many times its size. A row appears at most once per chunk.
    """
    for rows, chunk in iter_chunks(texts):
        first_text, start = chunk[0], 0
        while (
            stop := _WHITE_SPACE.search(first_text, start + CHUNK_BYTES).start()
        ) < len(first_text):
            yield np.array([rows.start]), [first_text[start:stop]]
            start = stop
        yield np.arange(rows.start, rows.stop), [first_text[start:], *chunk[1:]]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` by ``sizes`` into an Arrow list array. Views uint64 as int64, as Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), signed)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_64[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_64[1]
    mixed ^= mixed >> 31
    return mixed


def word_spans(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values. The first and last values must be false."""
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return edges[0::2], edges[1::2]


def hash_spans(
    code_units: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span ``code_units[start:end]``, reading eight bytes at a time."""
    data = code_units.tobytes() + bytes(8)
    unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    byte_lengths = (ends - starts) * code_units.itemsize
    block_counts = (byte_lengths + 7) >> 3
    first_block = offsets(block_counts)[:-1]
    span_ids = np.repeat(np.arange(len(starts)), block_counts)
    byte_offsets = (np.arange(len(span_ids)) - first_block[span_ids]) << 3
    remaining = byte_lengths[span_ids] - byte_offsets
    blocks = (
        unaligned_view[starts[span_ids] * code_units.itemsize + byte_offsets]
        & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)), first_block
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = hashes.copy()
    for step in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += padded[step : step + len(hashes)]
    return mix64(combined)


class CharacterNormalizer:
    """Lowercases word characters and maps all other characters to 0.

    ``categories`` lists the major Unicode categories of word characters: L for letters, M for marks, N for numbers.
    """

    def __init__(self, categories: str):
        self._categories = categories
        self._folded = np.full(sys.maxunicode + 1, -1, np.int32)

    def fold(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, normalized code points of all texts and the offsets of their separators.

        A 0 separator precedes each text and follows the last one.
        """
        decoded = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), "<i4"
        )
        normalized = self._folded.take(code_points)
        if normalized.min() < 0:
            for code_point in np.unique(code_points[normalized < 0]).tolist():
                is_word_char = (
                    unicodedata.category(chr(code_point))[0] in self._categories
                )
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_word_char else 0
                )
            normalized = self._folded.take(code_points)
        return normalized.view(np.uint32), offsets([len(text) + 1 for text in decoded])


def ngram_buckets(
    characters: np.ndarray, orders: Sequence[int], bits: int
) -> Iterator[np.ndarray]:
    """For each order, yield the hash bucket (1 to ``2 ** bits``) of the n-gram at each position, or 0 if there is none.

    ``characters`` must come from ``CharacterNormalizer.fold``. An n-gram lies within a single word and may include the
    boundary on either side.
    """
    size = len(characters)
    padded = np.concatenate([characters, np.zeros(max(orders), np.uint32)])
    in_word = padded != 0
    state = np.full(size, _MIX_32[1])
    for order in range(1, max(orders) + 1):
        state ^= padded[order - 1 :][:size]
        state *= _MIX_32[0]
        if order <= 2:
            valid = in_word[:size] | in_word[order - 1 :][:size]
        else:
            valid &= in_word[order - 2 :][:size]
        state ^= state >> 15
        if order in orders:
            yield ((((state * _MIX_32[1]) >> (32 - bits)) + 1) * valid).astype(np.intp)
