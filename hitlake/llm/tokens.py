"""Token ids for many texts at once, inside a task."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hitlake.llm.texts import to_list_array, offsets

# Segments that are held as Python objects at a time.
SEGMENTS_PER_STEP = 256
# The segments that are remembered from call to call, and their ids, take at most about this much.
CACHE_BYTES = 24 << 20

# A word of Latin, Greek or Cyrillic letters with its leading space, which every version of Unicode keeps in one piece.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
_PUNCTUATION = ".,;:!?\n"


class BatchEncoder:
    """Gives exactly the ids of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE never merges across the words that its pattern finds. So texts are cut where that pattern is
    certain to cut, and a segment that was met recently is not encoded again. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(self._tokenizer)
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._byte_spelling = [spell(chr(point))[0][0] for point in range(0x500)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as one array, and the number that each text has. Null is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        is_cut = (
            _find_word_boundaries(data)
            if self._splits_words
            else np.zeros(len(data) + 1, bool)
        )
        # A space at the end of a text does not belong to the first word of the next.
        is_cut[bounds - 1] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, buffers
        ).dictionary_encode()
        ids = self._recalled(segments.dictionary).take(segments.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)]
        )

    def _recalled(self, segments: pa.Array) -> pa.Array:
        """The ids of some different segments. A full memory keeps its older half, which has the frequent words."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        needed_at = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        positions = np.full(len(segments), -1)
        positions[needed_at[needed_at >= 0]] = np.flatnonzero(needed_at >= 0)
        new = segments.filter(positions < 0)
        positions[positions < 0] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_arrays([self._known, new])
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode_each(new)])
        return self._known_ids.take(positions)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.uint32)], []
        for start in range(0, len(segments), SEGMENTS_PER_STEP):
            encoded = self._ids(segments.slice(start, SEGMENTS_PER_STEP).to_pylist())
            values.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            sizes += map(len, encoded)
        return to_list_array(np.concatenate(values), sizes)

    def _ids(self, segments: list[str]) -> list[list[int]]:
        """A plain word goes straight to the tokenizer's model, which takes a third of the time."""
        merge = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        return [
            (
                [token.id for token in merge(segment.translate(self._byte_spelling))]
                if self._splits_words and _PLAIN_WORD.fullmatch(segment)
                else encode(segment, add_special_tokens=False).ids
            )
            for segment in segments
        ]


def _splits_words(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer cuts by the byte-level pattern alone, and no added token reaches across such a cut."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" " + _PUNCTUATION)
            for token in added
        )
        and not any(_PLAIN_WORD.fullmatch(token.content) for token in added)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Marks the spaces before words and the punctuation after them, among the positions of UTF-8 ``data``."""
    is_cut = np.zeros(len(data) + 1, bool)
    visible, letter, punctuation = np.zeros((3, 256), bool)
    # All first bytes but those of control characters and of some white space.
    visible[0x21:0x7F] = visible[0xC3:0xE1] = visible[0xE4:] = True
    letter[ord("A") : ord("Z") + 1] = letter[ord("a") : ord("z") + 1] = True
    punctuation[list(_PUNCTUATION.encode())] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_cut[spaces[visible[data[spaces + 1]]]] = True
    marks = np.flatnonzero(punctuation[data[1:]]) + 1
    is_cut[marks[letter[data[marks - 1]]]] = True
    return is_cut
