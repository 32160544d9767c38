"""Test token ids against the reference tokenizer, bin plans against known optima, and round trips of synthetic texts."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hitlake.llm import jobs
from hitlake.llm.bin_plan import plan_bins
from hitlake.llm.packing import assemble_sequences, pack_documents
from hitlake.llm.tokens import BatchEncoder
from tests.llm.support import make_docs_df, words
from tests.support.brute_force import group_rows
from tests.support.frames import assert_rows_equal, read_rows


def tokenizer_file(name: str = jobs.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name: str = jobs.TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(text for _, text in rows), strict=True
    ):
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids) + 1, 0, -capacity))
        ):
            start = max(0, stop - capacity)
            yield doc_id, piece_index, start, stop - start, zlib.crc32(
                np.array([*token_ids, 2][start:stop], "<u4")
            )


def validate_and_count_sequences(pieces, capacity) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = group_rows(
        sorted(pieces, key=lambda row: row.offset), "sequence_id"
    ).values()
    for sequence in sequences:
        *offsets, end = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_whole_text_tokenization(name):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r.,:!?'\xa0\x85\u2003\u3000\x1c\0",
        "  ",
        " ",
        "'s",
        "'ll",
        "word",
        "Übel",
        "слово",
        "×",
        "12",
        "中",
        "🌱",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)),
    ]
    token_ids, token_counts = BatchEncoder(
        tokenizer_file(name).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(token_counts)[:-1])
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("seed", range(30))
def test_plan_packs_every_item_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 1024])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, 10 ** rng.randrange(12))
        for _ in range(rng.randrange(80))
    }
    packed_counts = Counter()
    for lengths, count in plan_bins(
        histogram, capacity, groups=rng.choice([1, 10, 256])
    ):
        assert 0 < sum(lengths) <= capacity and count > 0
        packed_counts.update(
            {
                length: items_per_bin * count
                for length, items_per_bin in Counter(lengths).items()
            }
        )
    assert packed_counts == histogram


def test_bin_configurations_are_optimal_on_best_fit_worst_case():
    assert (
        sum(
            count
            for _, count in plan_bins(
                {51: 600, 27: 600, 26: 600, 23: 1200}, 100, groups=50
            )
        )
        == 900
    )


def test_plan_is_near_optimal_for_billions_of_items():
    histogram = {
        length: 10**10 // (200 + abs(length - 400)) for length in range(1, 1024)
    }
    lower_bound = sum(length * count for length, count in histogram.items()) / 1024
    assert sum(count for _, count in plan_bins(histogram, 1024)) <= 1.005 * lower_bound


def test_edge_cases_round_trip_through_packed_sequences(spark, large_scale_plans):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, " ".join(words(random.Random(2), 5000))),
    ]
    rows += [(6, "the same row")] * 300
    packed_df = pack_documents(
        make_docs_df(spark, rows), tokenizer_file(), end_id=2, capacity=16
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"),
        expected_pieces(rows, 16),
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(sequences) == list(range(validate_and_count_sequences(pieces, 16)))
    assert all(
        zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        == row.ids_crc32
        for row in pieces
    )
    assert_rows_equal(
        pack_documents(
            make_docs_df(spark, rows[::-1]).repartition(5), tokenizer_file(), 2, 16
        ),
        pieces,
    )
    assert_rows_equal(
        pack_documents(make_docs_df(spark, []), tokenizer_file(), end_id=2), []
    )


def test_job_packs_all_documents_near_optimally(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    packed_df = jobs.pack_sequences(spark, sample_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 1024)
    )
    pieces = packed_df.collect()
    assert validate_and_count_sequences(pieces, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in pieces) / 1024
    )
