"""Pack documents into fixed-length training sequences with few splits and little padding.

Text is tokenized once. The bin-packing plan needs only a histogram of piece lengths, whose size is bounded by the
sequence length. Pieces of equal length are then ranked across the cluster, and each rank maps to a sequence and offset.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from hitlake.llm.bin_plan import BinGroup, plan_bins
from hitlake.llm.frames import broadcasting
from hitlake.llm.texts import offsets, concat_ranges, run_starts
from hitlake.llm.tokens import BatchEncoder
from hitlake.llm.workers import limit_arrow_batch_size, releasing_memory
from hitlake.session import create_local_df
from hitlake.storage.scratch import materialized

# Bytes of text to encode per batch. Encoding needs about ten times as much memory.
TEXT_BYTES_PER_BATCH = 4 << 20
# Minimum number of hash buckets (lanes) for ranking pieces of one length, and the bucket size at which more are added.
MIN_LANES, PIECES_PER_LANE = 64, 100_000

_RUN_SCHEMA = "length long, first_rank long, stop_rank long, per_sequence long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int = 1024,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack the pieces into sequences of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with ``end_id``. Only
    documents longer than the capacity are split; every piece but the first is full length. Returns one row per piece:
    ``doc_id``, a zero-based ``piece``, ``start`` within the document, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` within that sequence. ``with_ids`` adds ``ids``, the token ids as little-endian uint32 values.

    Null or empty text encodes to just ``end_id``, and text length is unlimited. All rows are packed, including
    duplicates and rows with a null id. The order of equal-length pieces does not depend on partitioning. Empty input
    returns no rows, and extra columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with broadcasting(
        docs.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8")
    ) as tokenizer_json:
        pieces = materialized(
            _tokenize_and_split(docs, tokenizer_json, end_id, capacity, with_ids)
        )
    return place_pieces(pieces, capacity)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized ``pieces(doc_id, piece, length, ids_crc32)``."""
    histogram = dict(pieces.groupBy("length").count().collect())
    runs = create_local_df(
        pieces.sparkSession,
        list(_iter_placement_runs(plan_bins(histogram, capacity))),
        _RUN_SCHEMA,
    )
    bucket_count = max(MIN_LANES, max(histogram.values(), default=0) // PIECES_PER_LANE)
    # The plan is safe to broadcast because its size depends only on the capacity.
    placed = (
        _rank_within_length(pieces, bucket_count)
        .join(broadcast(runs), "length")
        .filter("rank >= first_rank AND rank < stop_rank")
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces with ``ids`` into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _tokenize_and_split(
    docs: DataFrame,
    tokenizer_json: Broadcast,
    end_id: int,
    capacity: int,
    with_ids: bool,
) -> DataFrame:
    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray
    ) -> pa.RecordBatch:
        token_ids = np.insert(token_ids, offsets(sizes)[1:], end_id).astype(
            "<u4", copy=False
        )
        sizes = sizes.astype(np.int64) + 1
        piece_counts = -(-sizes // capacity)
        doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stop = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        start = np.maximum(stop - capacity, 0)
        pieces = np.split(token_ids, offsets(stop - start)[1:-1])
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
        }
        columns["ids_crc32"] = [zlib.crc32(piece) for piece in pieces]
        return pa.record_batch(
            columns
            | ({"ids": [piece.tobytes() for piece in pieces]} if with_ids else {})
        )

    @releasing_memory
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_json.value)
            chunk_ids = (
                np.cumsum(batch["bytes"].to_numpy(), dtype=np.int64)
                // TEXT_BYTES_PER_BATCH
            )
            for start, stop in pairwise([*run_starts(chunk_ids).tolist(), len(batch)]):
                yield split_into_pieces(
                    batch["doc_id"][start:stop],
                    *encoder.encode(batch["text"][start:stop]),
                )

    texts = docs.selectExpr(
        "doc_id", "make_valid_utf8(coalesce(string(text), '')) AS text"
    )
    schema = f"{docs.select('doc_id').schema.toDDL()}, piece int, start long, length long, ids_crc32 long"
    return texts.withColumn("bytes", octet_length("text")).mapInArrow(
        tokenize, schema + ", ids binary" * with_ids
    )


def _rank_within_length(pieces: DataFrame, bucket_count: int) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and zero-based ``rank`` among pieces of that length.

    Lengths can be heavily skewed, so pieces are numbered within hash buckets (``lane``) and then offset by the total
    count of the preceding buckets.
    """
    bucket = pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(bucket_count)).alias(
        "lane"
    )
    bucketed = pieces.select(struct("*").alias("row"), "length", bucket)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "row.doc_id", "row.piece", "row.ids_crc32"
        )
    )
    numbered = bucketed.withColumn("number", row_number).join(
        bucket_offsets, ["length", "lane"]
    )
    return numbered.selectExpr("row", "length", "before + number - 1 AS rank")


def _iter_placement_runs(bin_groups: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield ``_RUN_SCHEMA`` rows, each mapping a rank range of one length to fixed offsets in consecutive sequences."""
    next_rank, sequence_id = Counter(), 0
    for lengths, bin_count in bin_groups:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * bin_count, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * bin_count
            offset += per_sequence * length
        sequence_id += bin_count
