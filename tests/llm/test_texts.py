import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hitlake.llm import texts


def test_chunks_contain_each_text_once_without_splitting():
    values = ["a" * texts.CHUNK_BYTES * 2, None, "", *["é" * 999] * 300]
    chunks = list(texts.iter_chunks(pa.array(values)))
    assert [text for _, chunk in chunks for text in chunk] == [
        (value or "").encode() for value in values
    ]
    assert [row for rows, _ in chunks for row in range(rows.start, rows.stop)] == list(
        range(len(values))
    )
    assert list(texts.iter_chunks(pa.array([], pa.string()))) == []


def test_long_texts_are_split_into_small_pieces_at_word_boundaries():
    values = [
        "short",
        "word é\n" * texts.CHUNK_BYTES,
        None,
        "x" * 3 * texts.CHUNK_BYTES + " y",
        "z",
    ]
    pieces = [
        (row, piece)
        for rows, chunk in texts.iter_split_chunks(pa.array(values))
        for row, piece in zip(rows, chunk)
    ]
    for row, value in enumerate(values):
        assert [
            word
            for piece_row, piece in pieces
            if piece_row == row
            for word in piece.decode().split()
        ] == (value or "").split()
    assert max(len(piece) for row, piece in pieces if row == 1) < texts.CHUNK_BYTES + 10


@settings(database=None, deadline=None)
@given(st.lists(st.text("\0ab", min_size=1, max_size=20).map(str.encode)))
def test_span_hashes_are_equal_iff_spans_are_equal(spans):
    offsets = texts.offsets([len(span) for span in spans])
    hashes = texts.hash_spans(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert (
        len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans, strict=True)))
    )


def test_ngrams_include_but_do_not_cross_word_boundaries():
    def get_buckets(text: str, order: int) -> list[int]:
        (buckets,) = texts.ngram_buckets(
            texts.CharacterNormalizer("L").fold([text.encode()])[0], [order], 20
        )
        return sorted(buckets[buckets > 0])

    assert [len(get_buckets("ab, c", order)) for order in (1, 2, 3, 4, 5)] == [
        3,
        5,
        3,
        1,
        0,
    ]
    assert (
        get_buckets("ÉTÉ 12 ab", 3)
        == get_buckets("ab été!", 3)
        != get_buckets("ab ete", 3)
    )


def test_invalid_utf8_bytes_are_word_separators():
    code_points, offsets = texts.CharacterNormalizer("L").fold([b"a\xffB", b""])
    assert (code_points.tolist(), offsets.tolist()) == ([0, 97, 0, 98, 0, 0], [0, 4, 5])
