"""Detect benchmark items in a training corpus, including edited or reworded copies.

1. A first pass counts the corpus frequency of each benchmark word.
2. Item n-grams that are unlikely to occur by chance, given those frequencies, are selected as seeds. A seed's own
   corpus frequency is ignored, so an item that leaked a million times is detected like any other. Text shared by
   several items maps only to the shortest one, which represents them all.
3. A second pass extracts the passages around candidate seeds and joins them to the items.
4. Smith-Waterman alignment scores each item against the words around its seeds.

The corpus is never shuffled, and the benchmark can be of any size: tasks hold only a Bloom filter of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hitlake.llm.alignment import MATCH, align
from hitlake.llm.frames import aggregate_for_skew_join, exclude_doc_ids
from hitlake.llm.texts import (
    CharacterNormalizer,
    iter_chunks,
    hash_spans,
    hash_windows,
    to_list_array,
    flatten_list_array,
    offsets,
    concat_ranges,
    run_starts,
    word_spans,
)
from hitlake.llm.workers import limit_arrow_batch_size
from hitlake.storage.scratch import materialized, temporary_folder

# Code points of kana and ideographs. They are written without spaces, so each is tokenized as a word.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)
# Sort order for an item's n-grams, most selective first.
_SELECTIVITY_ORDER = ("holders", "log_chance", "item_position")
# Multiplier that spreads a context radius across the hash bits used by the Bloom filter.
_RADIUS_SALT = 0x9E3779B1


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for benchmark matching and seed selection.

    An alignment scores 2 per matching word and -1 per substitution, insertion or deletion. It is a match if its score
    is equivalent to at least ``certain_words`` matching words. It is also a match if it reaches ``min_similarity`` of
    the item's maximum score and is equivalent to at least ``min_words`` words, or all words of a shorter item.

    Two kinds of match are reported as uncertain: matches of items shorter than ``min_item_words``, which may be common
    phrases, and matches that reach ``certain_words`` only because of template text. Template text consists of runs of
    ``min_words`` words shared with other items, such as an instruction, unless they make up at least ``min_similarity``
    of the item.

    An n-gram of ``seed_words`` words is a seed if its probability, assuming independent words, is at most
    ``max_seed_probability``. Seeds also include up to ``min_seeds`` of each item's most selective n-grams, and one from
    every window long enough to be a match. Verbatim copies are therefore always found, and edited copies are found if
    they retain a seed.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    certain_words: int = 13
    min_item_words: int = 5
    seed_words: int = 3
    max_seed_probability: float = 1e-7
    min_seeds: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per matching pair from ``docs(doc_id, text)`` and ``benchmark(item_id, text)``.

    Columns: ``doc_id``, ``item_id``, the best alignment's ``score``, its ``similarity`` (1 for a verbatim copy of the
    whole item), its ``start`` and ``end`` code point offsets in the document, ``items`` and ``certain``. Ties go to the
    earliest match. Text shared by different items produces one row, attributed to the shortest item, with ``items`` set
    to the number of items sharing it; otherwise ``items`` is 1.

    Words are case-insensitive runs of letters and digits. Texts that are null or have no words match nothing, and there
    is no minimum or maximum length. Rows with a null id are dropped, and rows with the same id share their matches. If
    either input is empty, the result is empty. Extra columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "string(text) AS text"
    )
    benchmark = benchmark.filter("item_id IS NOT NULL").selectExpr(
        "item_id", "string(text) AS text"
    )
    with temporary_folder(docs.sparkSession, "decontamination") as folder:
        tokenized_items = materialized(
            _tokenize_items(benchmark, settings.seed_words), folder
        )
        items = materialized(
            tokenized_items.drop("item_id").dropDuplicates(["item"]), folder
        )
        grams = materialized(
            _build_item_ngrams(
                items, materialized(_count_corpus_words(docs, items), folder), settings
            ),
            folder,
        )
        seeds = materialized(_select_seeds(grams, settings), folder)
        passages = materialized(
            _extract_candidate_passages(docs, seeds, settings.seed_words), folder
        )
        item_words = items.selectExpr("item", "words AS item_words").join(
            _find_non_template_words(grams, settings), "item", "left"
        )
        alignments = _align_windows(
            _windows(passages, seeds).join(materialized(item_words, folder), "item")
        )
        return materialized(
            _filter_and_rank_matches(alignments, settings)
            .join(tokenized_items.select("item", "item_id"), "item")
            .groupBy("doc_id", "item_id")
            .agg(F.min("copy").alias("copy"))
            .selectExpr("doc_id", "item_id", "copy.* EXCEPT (order)")
        )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` with no ``certain`` match in ``find_contamination``, preserving all columns."""
    return exclude_doc_ids(
        docs, find_contamination(docs, benchmark, settings).filter("certain")
    )


class _TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: word hashes, word spans within each text, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], normalizer: CharacterNormalizer) -> _TokenizedTexts:
        characters, text_bounds = normalizer.fold(texts)
        starts, ends = word_spans(characters != 0)
        if characters.max() >= _CJK_CODE_POINTS.start:
            is_cjk = (characters >= _CJK_CODE_POINTS.start) & (
                characters < _CJK_CODE_POINTS.stop
            )
            split_points = (
                np.flatnonzero(
                    (is_cjk[1:] | is_cjk[:-1])
                    & (characters[1:] != 0)
                    & (characters[:-1] != 0)
                )
                + 1
            )
            starts = np.sort(np.r_[starts, split_points])
            ends = np.sort(np.r_[ends, split_points])
        bounds = np.searchsorted(starts, text_bounds)
        text_offsets = np.repeat(text_bounds[:-1] + 1, np.diff(bounds))
        return cls(
            hash_spans(characters, starts, ends),
            starts - text_offsets,
            ends - text_offsets,
            bounds,
        )


def _tokenize_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, _TokenizedTexts]]:
    """Yield the ids and tokenized texts for each chunk of ``(id, text)`` rows."""
    normalizer = CharacterNormalizer("LMN")
    for batch in batches:
        for rows, texts in iter_chunks(batch["text"]):
            yield batch.column(0)[rows], _TokenizedTexts.of(texts, normalizer)


class _BloomFilter:
    """A broadcast Bloom filter over a single-column DataFrame of 64-bit hashes. Uses 512 KiB to 64 MiB."""

    _BIT_SHIFTS = (0, 6, 12, 18)

    def __init__(self, hashes: DataFrame):
        self._shift = 64 - min(max(hashes.count().bit_length(), 16), 23)
        mask = " | ".join(
            f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in self._BIT_SHIFTS
        )
        slot = shiftrightunsigned("hash", self._shift)
        slots, masks = (
            hashes.toDF("hash")
            .groupBy(slot)
            .agg(expr(f"bit_or({mask})"))
            .toArrow()
            .columns
        )
        table = np.zeros(1 << 64 - self._shift, np.uint64)
        table[slots.to_numpy()] = masks.to_numpy().view(np.uint64)
        self._table = hashes.sparkSession.sparkContext.broadcast(table)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of ``hashes`` that pass the filter, which may include false positives."""
        masks = self._table.value.take((hashes >> self._shift).view(np.int64))
        candidates = np.flatnonzero(masks)
        for shift in self._BIT_SHIFTS:
            candidates = candidates[
                masks[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _tokenize_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Tokenize each item into ``words`` and the ``grams`` starting at each word, with a content hash as ``item``.

    An item shorter than ``seed_words`` has a single n-gram covering the whole item.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _tokenize_chunks(batches):
            sizes = np.diff(words.bounds)
            grams = hash_windows(words.hashes, seed_words)
            for size in range(1, seed_words):
                item_starts = words.bounds[:-1][sizes == size]
                grams[item_starts] = hash_windows(words.hashes, size)[item_starts]
            yield pa.record_batch(
                {
                    "item_id": ids,
                    "words": to_list_array(words.hashes, sizes),
                    "grams": to_list_array(grams, sizes),
                }
            )

    schema = f"{benchmark.select('item_id').schema.toDDL()}, words array<long>, grams array<long>"
    return benchmark.mapInArrow(tokenize, schema).withColumn("item", xxhash64("words"))


def _count_corpus_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count the corpus occurrences of each benchmark ``word``. All other words are counted under word 0."""
    word_filter = _BloomFilter(items.select(explode("words")))

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for _, words in _tokenize_chunks(batches):
            matched_hashes = np.sort(
                words.hashes[word_filter.positions(words.hashes)]
            ).view(np.int64)
            starts = run_starts(matched_hashes)
            counts = np.diff(np.r_[starts, len(matched_hashes), len(words.hashes)])
            partial_counts.append(
                pa.table({"word": np.r_[matched_hashes[starts], 0], "count": counts})
            )
            if len(partial_counts) > 100:
                partial_counts = [merge_counts(partial_counts)]
        yield from merge_counts(partial_counts).to_batches() if partial_counts else ()

    return (
        docs.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _build_item_ngrams(
    items: DataFrame, word_counts: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return one row per ``word`` of each item, with the ``gram`` starting at that position, if any.

    Each n-gram has its log probability (``log_chance``), the number of items containing it (``holders``), and the
    ``shortest`` of those items.
    """
    # Pad the total word count so that words in a small corpus do not all appear common.
    smoothed_total = (word_counts.agg(F.sum("count")).first()[0] or 0) + 1_000_000
    gram_expr = f"IF(item_position <= greatest(item_size - {settings.seed_words}, 0), at.grams, NULL) AS gram"
    positions = items.selectExpr(
        "item",
        "size(words) AS item_size",
        "posexplode(arrays_zip(words, grams)) AS (item_position, at)",
    ).selectExpr("item", "item_size", "item_position", "at.words AS word", gram_expr)
    gram_window = (
        Window.partitionBy("item")
        .orderBy("item_position")
        .rowsBetween(0, settings.seed_words - 1)
    )
    log_probability = F.sum(
        expr(f"ln((coalesce(count, 0) + 1) / {smoothed_total})")
    ).over(gram_window)
    shortest_item = expr("min(struct(item_size, item)).item AS shortest")
    distinct_item_grams = (
        positions.select("gram", "item", "item_size").dropna().distinct()
    )
    gram_stats = aggregate_for_skew_join(
        distinct_item_grams, ["gram"], count("*").alias("holders"), shortest_item
    )
    grams = positions.join(word_counts, "word", "left").withColumn(
        "log_chance", log_probability
    )
    return grams.join(gram_stats, "gram", "left")


def _select_seeds(grams: DataFrame, settings: MatchSettings) -> DataFrame:
    """Select the seed n-grams, returning ``gram``, ``item``, ``item_position``, ``item_size`` and ``holders``."""
    grams = grams.filter("gram IS NOT NULL")
    selectivity_window = Window.partitionBy("item").orderBy(*_SELECTIVITY_ORDER)
    is_selective = (row_number().over(selectivity_window) <= settings.min_seeds) & (
        col("holders") == first("holders").over(selectivity_window)
    )
    is_rare = f"log_chance <= {math.log(settings.max_seed_probability)}"
    seeds = grams.withColumn("distinctive", is_selective).filter(
        f"distinctive OR {is_rare} AND item = shortest"
    )
    columns = ["gram", "item", "item_position", "item_size", "holders"]
    return (
        seeds.select(*columns)
        .union(_select_window_minimizers(grams, settings).select(*columns))
        .distinct()
    )


def _select_window_minimizers(grams: DataFrame, settings: MatchSettings) -> DataFrame:
    """Select the most selective n-gram from each distinct word window of the item's minimum match length."""
    window_size = greatest(ceil(_min_match_words(settings)), lit(settings.seed_words))
    position = col("item_position")
    starts = sequence(position + settings.seed_words - window_size, position)
    window_grams = grams.withColumn("start", explode(starts)).filter(
        col("start").between(0, grams.item_size - window_size)
    )
    minimizers = window_grams.groupBy("item", "start").agg(
        expr("bit_xor(xxhash64(item_position - start, gram)) AS stretch"),
        F.min(struct("item_size", "item", *_SELECTIVITY_ORDER, "gram")).alias("seed"),
    )
    return (
        minimizers.groupBy("stretch").agg(F.min("seed").alias("seed")).select("seed.*")
    )


def _find_non_template_words(grams: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the non-template words (``own_words``) of each ``item`` that contains template text."""
    item_window = Window.partitionBy("item").orderBy("item_position")
    run_length = max(settings.min_words, settings.seed_words)
    begins_run = (
        F.min(zeroifnull("holders")).over(
            item_window.rowsBetween(0, run_length - settings.seed_words)
        )
        > 1
    )
    flagged_words = grams.withColumn("begins_run", begins_run).withColumn(
        "is_shared",
        F.max("begins_run").over(item_window.rowsBetween(1 - run_length, 0)),
    )
    non_template_words = expr(
        "sort_array(collect_list(struct(item_position, word))).word AS own_words"
    )
    items = (
        flagged_words.filter("NOT is_shared")
        .groupBy("item", "item_size")
        .agg(non_template_words)
    )
    template_size = col("item_size") - F.size("own_words")
    return items.filter(
        (template_size > 0)
        & (template_size < settings.min_similarity * col("item_size"))
    ).drop("item_size")


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Extract the passages around candidate seeds, along with those seeds' ``grams`` and ``positions``.

    A seed's context radius (``reach``) is what its item requires, rounded up by at most a factor of two. Each seed is
    added to the Bloom filter twice: once as is, and once salted with its radius.
    """
    seeds = seeds.withColumn(
        "reach", expr("shiftleft(1L, length(bin(item_size + item_size DIV 2))) - 1")
    )
    width = least("item_size", lit(seed_words))
    widths, distinct_radii = map(
        sorted, seeds.agg(collect_set(width), collect_set("reach")).first()
    )
    seed_filter = _BloomFilter(
        seeds.selectExpr(f"explode(array(gram, gram ^ (reach * {_RADIUS_SALT})))")
    )

    def find_seed_hits(
        words: _TokenizedTexts,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, n-gram hash and context radius of each candidate seed."""
        grams = np.concatenate(
            [hash_windows(words.hashes, width) for width in widths or [seed_words]]
        )
        hits = seed_filter.positions(grams)
        grams = grams[hits]
        radii = np.zeros(len(hits), np.int64)
        for radius in distinct_radii:
            radii[seed_filter.positions(grams ^ np.uint64(radius * _RADIUS_SALT))] = (
                radius
            )
        return (
            hits[radii > 0] % max(len(words.hashes), 1),
            grams[radii > 0],
            radii[radii > 0],
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _tokenize_chunks(batches):
            hits, grams, radii = find_seed_hits(words)
            if not len(hits):
                continue
            doc_indices = np.searchsorted(words.bounds, hits, side="right") - 1
            lows = np.maximum(hits - radii, words.bounds[doc_indices])
            highs = np.minimum(hits + radii, words.bounds[doc_indices + 1])
            order = np.argsort(lows, kind="stable")
            hits = hits[order]
            grams = grams[order]
            doc_indices = doc_indices[order]
            lows = lows[order]
            highs = np.maximum.accumulate(highs[order])
            first_hits = np.flatnonzero(np.r_[True, lows[1:] >= highs[:-1]])
            hit_counts = np.diff(first_hits, append=len(hits))
            sizes = highs[first_hits + hit_counts - 1] - lows[first_hits]
            word_indices = concat_ranges(lows[first_hits], sizes)
            yield pa.record_batch(
                {
                    "doc_id": ids.take(doc_indices[first_hits]),
                    "words": to_list_array(words.hashes[word_indices], sizes),
                    "starts": to_list_array(
                        words.starts[word_indices].astype(np.int32), sizes
                    ),
                    "ends": to_list_array(
                        words.ends[word_indices].astype(np.int32), sizes
                    ),
                    "grams": to_list_array(grams, hit_counts),
                    "positions": to_list_array(
                        (hits - np.repeat(lows[first_hits], hit_counts)).astype(
                            np.int32
                        ),
                        hit_counts,
                    ),
                }
            )

    array_fields = "words array<long>, starts array<int>, ends array<int>, grams array<long>, positions array<int>"
    passages = docs.mapInArrow(
        extract_passages, f"{docs.select('doc_id').schema.toDDL()}, {array_fields}"
    )
    return passages.withColumn("passage", xxhash64("words", "starts")).dropDuplicates(
        ["doc_id", "passage"]
    )


def _windows(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the words at each candidate item location, padded by half the item's length on each side."""
    hits = passages.selectExpr(
        "doc_id", "passage", "inline(arrays_zip(grams, positions)) AS (gram, position)"
    )
    seed_matches = hits.join(seeds, "gram").withColumn(
        "origin", expr("position - item_position")
    )
    window_bounds = seed_matches.groupBy(
        "doc_id", "passage", "item", expr("floor(origin / item_size)")
    ).agg(
        expr("int(greatest(min(origin - item_size DIV 2), 0)) AS low"),
        expr("int(max(origin + item_size + item_size DIV 2)) AS high"),
        F.min("holders").alias("items"),
    )
    slice_exprs = (
        f"slice({name}, low + 1, high - low) AS {name}"
        for name in ("words", "starts", "ends")
    )
    return window_bounds.join(passages, ["doc_id", "passage"]).selectExpr(
        "doc_id", "item", "items", *slice_exprs
    )


def _align_windows(windows: DataFrame) -> DataFrame:
    """Compute the ``score``, ``start`` and ``end`` of each window's best alignment, and its non-template ``own_score``."""

    def to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
        values, sizes = flatten_list_array(list_array)
        return np.split(values, offsets(sizes)[1:])[:-1]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, start, stop = align(
                to_numpy_arrays(batch["item_words"]), to_numpy_arrays(batch["words"])
            ).T
            non_template_scores, template_rows = scores.copy(), np.flatnonzero(
                batch["own_words"].is_valid()
            )
            non_template_scores[template_rows] = align(
                *(
                    to_numpy_arrays(batch[name].take(template_rows))
                    for name in ("own_words", "words")
                )
            )[:, 0]
            word_starts, sizes = flatten_list_array(batch["starts"])
            bounds = offsets(sizes)[:-1]
            span = (
                word_starts[bounds + start],
                flatten_list_array(batch["ends"])[0][bounds + stop - 1],
            )
            yield pa.record_batch(
                [
                    *batch.select(passthrough_columns).columns,
                    scores,
                    non_template_scores,
                    *span,
                ],
                [*passthrough_columns, *result_fields],
            )

    windows = windows.withColumn("item_size", F.size("item_words"))
    passthrough_columns = ["doc_id", "item", "items", "item_size"]
    result_fields = {"score": "long", "own_score": "long", "start": "int", "end": "int"}
    return windows.mapInArrow(
        score_batches,
        ", ".join(
            [
                windows.select(passthrough_columns).schema.toDDL(),
                *map(" ".join, result_fields.items()),
            ]
        ),
    )


def _similarity_threshold_words(settings: MatchSettings) -> Column:
    """Return the minimum score, in matching words, for an alignment to resemble a whole item of ``item_size`` words."""
    size = col("item_size")
    return greatest(
        settings.min_similarity * size, least(size, lit(settings.min_words))
    )


def _min_match_words(settings: MatchSettings) -> Column:
    return least(_similarity_threshold_words(settings), lit(settings.certain_words))


def _filter_and_rank_matches(
    alignments: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the qualifying alignments, each as a ``copy`` struct whose first field sorts the best match first."""
    score_in_words = col("score") / MATCH
    size = col("item_size")
    is_item_specific = (score_in_words >= _similarity_threshold_words(settings)) | (
        col("own_score") >= MATCH * settings.certain_words
    )
    matches = alignments.filter(
        score_in_words >= _min_match_words(settings)
    ).withColumns(
        {
            "similarity": score_in_words / size,
            "items": when(score_in_words == size, 1).otherwise(col("items")),
            "certain": is_item_specific & (size >= settings.min_item_words),
        }
    )
    match_struct = "struct(struct(NOT certain, -score, start) AS order, score, similarity, start, end, items, certain) AS copy"
    # Shared text can match several of the items containing it, so deduplicate those alignments by their common start.
    dedup_key = expr("IF(items > 1, start, item)")
    best_match = expr(
        f"min(struct(NOT certain, -similarity, item, {match_struct})) AS best"
    )
    return (
        matches.groupBy("doc_id", dedup_key)
        .agg(best_match)
        .select("doc_id", "best.item", "best.copy")
    )
