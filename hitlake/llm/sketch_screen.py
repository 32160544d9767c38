"""Prefilter for the Jaccard similarity join: use sketches to prune documents that cannot match any other.

A cell that is unique to one sketch differs from every other sketch, so a sketch with more unique cells than its
allowance has no match. A corpus has nearly as many cells as words, too many to shuffle as individual rows with a
document ID. Instead, tasks pack their sketches into batches (identified by the ``parcel`` column) and emit one row per
batch and key range, using six bytes per key. Each key range finds the keys that occur exactly once, and these are then
counted per sketch within each batch.

A collision between truncated keys, or a retried task that batches its sketches differently, can only prevent a
document from being pruned. That document then goes through the full join, so the result is unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from hitlake.llm.frames import get_shuffle_partitions
from hitlake.llm.parity_sketch import SKETCH_DTYPE, ShingleSimilarity
from hitlake.llm.texts import iter_chunks, offsets, run_starts

# Approximate amount of input text whose keys are counted in one key range.
TEXT_BYTES_PER_RANGE = 64 << 20
KEYS_PER_BATCH = 1 << 20
# Maximum sketches per batch, since each is addressed by a 16-bit index.
PARCEL_SKETCHES = 1 << 16


def find_isolated_documents(
    docs: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for documents that are guaranteed to have no similar document."""
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    range_count = max(
        get_shuffle_partitions(docs.sparkSession), text_bytes // TEXT_BYTES_PER_RANGE
    )
    emit_batches = partial(
        _emit_sketch_batches, similarity=similarity, range_count=range_count
    )
    return (
        docs.mapInArrow(
            emit_batches,
            "key_range long, parcel binary, keys binary, senders binary, contents binary",
        )
        .groupBy("key_range")
        .applyInArrow(
            _find_unique_keys, "parcel binary, senders binary, contents binary"
        )
        .groupBy("parcel")
        .applyInArrow(_select_isolated_documents, "doc_id long, n_shingles long")
    )


def _emit_sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity, range_count: int
):
    buffered, key_count = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        for rows, texts in iter_chunks(batch["text"]):
            sketches, keys = similarity.sketches(*similarity.sets(texts), doc_ids[rows])
            buffered.append((sketches, keys))
            key_count += len(keys)
            if key_count >= KEYS_PER_BATCH:
                yield from _split_into_batches(buffered, range_count)
                buffered, key_count = [], 0
    if key_count:
        yield from _split_into_batches(buffered, range_count)


def _split_into_batches(
    buffered: list[tuple[np.ndarray, np.ndarray]], range_count: int
) -> Iterator[pa.RecordBatch]:
    """Split sketches and their keys into batches, keeping each document's sketches (in ascending band) together."""
    sketches, keys = map(np.concatenate, zip(*buffered, strict=True))
    same_doc = (np.diff(sketches["owner"]) == 0) & (np.diff(sketches["band"]) > 0)
    doc_bounds = np.flatnonzero(np.r_[True, ~same_doc, True])
    key_bounds = offsets(sketches["key_count"])
    start = 0
    while start < len(sketches):
        stop = doc_bounds[
            np.searchsorted(doc_bounds, start + PARCEL_SKETCHES, side="right") - 1
        ]
        yield _partition_by_key_range(
            sketches[start:stop],
            keys[key_bounds[start] : key_bounds[stop]],
            range_count,
        )
        start = stop


def _partition_by_key_range(
    sketches: np.ndarray, keys: np.ndarray, range_count: int
) -> pa.RecordBatch:
    """Return one row per key range, emitting each key at most twice. One row also holds the serialized sketches."""
    packed = keys << 16
    packed |= np.repeat(
        np.arange(len(sketches), dtype=np.uint16), sketches["key_count"]
    )
    packed.sort()
    batch_id = hashlib.sha256(
        sketches.tobytes() + hashlib.sha256(packed).digest()
    ).digest()[:16]
    keep_mask = np.ones(len(packed), bool)
    keep_mask[2:] = (packed[2:] ^ packed[:-2]) >> 16 != 0
    packed = packed[keep_mask]
    key_ranges = ((packed >> 32) * range_count >> 32).view(np.int64)
    starts = run_starts(key_ranges)
    parts = np.split(packed, starts[1:])
    payload_row = int.from_bytes(batch_id) % len(parts)
    return pa.record_batch(
        {
            "key_range": key_ranges[starts],
            "parcel": [batch_id] * len(parts),
            "keys": [(part >> 16).astype("<u4").tobytes() for part in parts],
            "senders": [part.astype("<u2").tobytes() for part in parts],
            "contents": [
                sketches.tobytes() if row == payload_row else b""
                for row in range(len(parts))
            ],
        }
    )


def _find_unique_keys(rows: pa.Table) -> pa.Table:
    """Filter each row's sketch indices (``senders``) to those whose key occurs exactly once in the key range."""
    index_buffers = rows["senders"].to_pylist()
    keys = np.frombuffer(b"".join(rows["keys"].to_pylist()), "<u4")
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    starts = run_starts(sorted_keys >> 32)
    is_unique = np.zeros(len(keys), bool)
    is_unique[
        sorted_keys[starts[np.diff(starts, append=len(keys)) == 1]].astype(np.uint32)
    ] = True
    row_masks = np.split(
        is_unique, offsets([len(buf) // 2 for buf in index_buffers])[1:-1]
    )
    answers = [
        np.frombuffer(buf, "<u2")[mask].tobytes()
        for buf, mask in zip(index_buffers, row_masks, strict=True)
    ]
    return pa.table(
        {"parcel": rows["parcel"], "senders": answers, "contents": rows["contents"]}
    )


def _select_isolated_documents(answers: pa.Table) -> pa.Table:
    sketches = np.frombuffer(max(answers["contents"].to_pylist()), SKETCH_DTYPE)
    sketch_indices = np.frombuffer(b"".join(answers["senders"].to_pylist()), "<u2")
    exceeds_allowance = (
        np.bincount(sketch_indices, minlength=len(sketches))[: len(sketches)]
        > sketches["allowance"]
    )
    doc_starts = run_starts(sketches["owner"])
    isolated = doc_starts[np.logical_and.reduceat(exceeds_allowance, doc_starts)]
    return pa.table(
        {
            "doc_id": sketches["owner"][isolated],
            "n_shingles": sketches["size"][isolated],
        }
    )
