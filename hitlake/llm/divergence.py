"""Measure vocabulary divergence between sources and find each source's overrepresented terms.

1. Identical texts are deduplicated within each language, keeping the number of copies per source.
2. Each distinct text is tokenized once, and its term counts and document frequencies are weighted by those copy counts.
3. Counts are converted to smoothed, integer-scaled frequencies so that all results are exact.
4. Two sources are compared only on terms that occur in at least one of them. On all other terms they differ by a
   constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from hitlake.llm.frames import aggregate_for_skew_join
from hitlake.llm.texts import offsets
from hitlake.llm.workers import limit_arrow_batch_size
from hitlake.storage.scratch import materialized, temporary_folder

# A term is a run of ASCII letters and non-ASCII characters. Lowercase ASCII letters and map other ASCII bytes to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

# Maximum sources per deduplicated row. A text with more sources is split across rows and tokenized once per row.
SOURCES_PER_TEXT = 1000
# Approximate sources per block and terms per shard. Each task compares two blocks on one shard.
TILE_SOURCES, TILE_TERMS = 64, 2048

_GROUP_KEYS = ["lang", "source"]


@dataclass(frozen=True)
class AuditSettings:
    """Vocabulary and smoothing settings for a source audit.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its documents. A term that
    accounts for ``count`` of the N occurrences of vocabulary terms has a scaled frequency of
    ``1 + floor(resolution * (count + smoothing) / (N + smoothing * V))``.
    """

    min_documents: int = 30
    smoothing: int = 5
    resolution: int = 1_000_000_000
    top_terms: int = 50


class SourceAudit(NamedTuple):
    """Audit results as two DataFrames with columns ``lang``, ``source``, ``item``, ``value`` and ``rank``.

    ``pairs`` holds the L1 distance between a source's term frequencies and those of each other source in the language.
    ``terms`` holds the source's ``top_terms`` terms whose frequency most exceeds the language-wide frequency.
    Ranks start at 1 and are ordered by ``value`` descending, then by ``item``.
    """

    pairs: DataFrame
    terms: DataFrame


def audit_sources(
    docs: DataFrame, settings: AuditSettings = AuditSettings()
) -> SourceAudit:
    """Compare the sources of ``docs(text, lang, source)`` within each language.

    A null text, language or source is treated as an empty string. Only A to Z are lowercased, and there is no length
    limit. Every row is counted, including duplicates. Sources with no terms still appear in ``pairs``, and all pairs in
    a language with an empty vocabulary have value 0. Empty input returns no rows, and extra columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in ("text", *_GROUP_KEYS))
    )
    with temporary_folder(docs.sparkSession, "divergence") as folder:
        copy_counts = materialized(
            docs.groupBy(*_GROUP_KEYS, _digest()).agg(F.count("*").alias("copies")),
            folder,
        )
        term_counts = materialized(
            _count_terms(deduplicate_texts(docs, copy_counts)), folder
        )
        vocabulary = materialized(_build_vocabulary(term_counts, settings), folder)
        term_counts = materialized(
            term_counts.drop("documents").join(vocabulary, ["lang", "term"]), folder
        )
        groups = materialized(
            _compute_group_totals(copy_counts, term_counts, vocabulary), folder
        )
        frequencies = term_counts.join(groups, _GROUP_KEYS).withColumn(
            "share", _term_frequency("count", "total", settings)
        )
        return SourceAudit(
            materialized(
                _rank_items(_compute_pairwise_distances(frequencies, groups, settings))
            ),
            materialized(
                _rank_items(_find_overrepresented_terms(frequencies, settings)).filter(
                    col("rank") <= settings.top_terms
                )
            ),
        )


def _digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def deduplicate_texts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Return each distinct ``text`` per ``lang`` with ``holders``, an array of ``(source, copies)`` structs.

    Duplicates are counted by digest and dropped before the shuffle, so even a text that makes up a third of the corpus
    causes no skew.
    """
    dedup_keys = ["lang", "digest"]
    source_index = (
        row_number().over(Window.partitionBy(*dedup_keys).orderBy("source")) - 1
    )
    source_lists = (
        copy_counts.withColumn("parcel", floor(source_index / SOURCES_PER_TEXT))
        .groupBy(*dedup_keys, "parcel")
        .agg(collect_list(struct("source", "copies")).alias("holders"))
    )
    texts = docs.select("lang", _digest(), "text").dropDuplicates(dedup_keys)
    return texts.join(source_lists, dedup_keys).select("lang", "text", "holders")


def _count_terms(texts: DataFrame) -> DataFrame:
    """Compute the occurrence ``count`` and document frequency (``documents``) per language, source and term."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = [
                text.translate(_TERM_TRANSLATION_TABLE)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            words = pc.ascii_split_whitespace(
                pa.array(normalized, pa.binary()).view(pa.string())
            )
            terms = words.flatten().dictionary_encode()
            row_indices = words.value_parent_indices().to_numpy().astype(np.int64)
            pairs, counts = np.unique(
                row_indices << 32 | terms.indices.to_numpy(), return_counts=True
            )
            bounds = offsets(np.bincount(pairs >> 32, minlength=len(batch)))
            list_arrays = (
                pa.ListArray.from_arrays(bounds, values)
                for values in (terms.dictionary.take(pairs & 0xFFFFFFFF), counts)
            )
            yield pa.record_batch(
                [batch["lang"], batch["holders"], *list_arrays],
                ["lang", "holders", "terms", "counts"],
            )

    tokenized = texts.mapInArrow(
        tokenize,
        f"{texts.drop('text').schema.toDDL()}, terms array<string>, counts array<long>",
    )
    text_terms = tokenized.selectExpr(
        "lang", "holders", "counts", "posexplode(terms) AS (place, term)"
    ).filter("term != ''")
    source_terms = text_terms.selectExpr(
        "lang", "term", "counts[place] AS count", "inline_outer(holders)"
    )
    aggregates = expr("sum(count * copies) AS count"), F.sum("copies").alias(
        "documents"
    )
    return source_terms.groupBy(*_GROUP_KEYS, "term").agg(*aggregates)


def _build_vocabulary(term_counts: DataFrame, settings: AuditSettings) -> DataFrame:
    """Return each ``term`` per ``lang`` that meets the minimum document frequency, with its total ``lang_count``."""
    totals = term_counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("holding")
    )
    return totals.filter(col("holding") >= settings.min_documents).drop("holding")


def _compute_group_totals(
    copy_counts: DataFrame, term_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute the ``total`` per language and source, with the language's ``lang_total``, ``terms`` and ``sources``."""
    rows = term_counts.unionByName(
        copy_counts.select(*_GROUP_KEYS), allowMissingColumns=True
    )
    groups = rows.groupBy(*_GROUP_KEYS).agg(expr("zeroifnull(sum(count)) AS total"))
    aggregates = (
        F.sum("total").alias("lang_total"),
        F.count("term").alias("terms"),
        F.count("source").alias("sources"),
    )
    return groups.join(
        aggregate_for_skew_join(
            groups.unionByName(vocabulary, allowMissingColumns=True),
            ["lang"],
            *aggregates,
        ),
        "lang",
    )


def _term_frequency(count: str, total: str, settings: AuditSettings) -> Column:
    """Return the smoothed, scaled frequency. Uses decimals, as common terms in a large corpus would overflow 64 bits."""
    scaled = f"CAST({count} + {settings.smoothing} AS DECIMAL(19)) * CAST({settings.resolution} AS DECIMAL(18))"
    return expr(f"1 + {scaled} DIV greatest({total} + {settings.smoothing} * terms, 1)")


def _find_overrepresented_terms(
    frequencies: DataFrame, settings: AuditSettings
) -> DataFrame:
    excess = col("share") - _term_frequency("lang_count", "lang_total", settings)
    return frequencies.select(
        *_GROUP_KEYS, col("term").alias("item"), excess.alias("value")
    ).filter("value > 0")


def _rank_items(items: DataFrame) -> DataFrame:
    return items.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
        ),
    )


def _compute_pairwise_distances(
    frequencies: DataFrame, groups: DataFrame, settings: AuditSettings
) -> DataFrame:
    """Hash-partition terms into shards and sources into blocks, then sum the partial distances of each block pair.

    Every shard includes one null-term row per source, which holds that source's default frequency for absent terms.
    """
    num_shards = greatest(ceil(col("terms") / TILE_TERMS), lit(1))
    num_blocks = ceil(col("sources") / TILE_SOURCES)
    observed = frequencies.withColumn("shard", pmod(xxhash64("term"), num_shards))
    defaults = groups.withColumns(
        {
            "term": lit(None).cast("string"),
            "share": _term_frequency("0", "total", settings),
        }
    )
    defaults = defaults.withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    columns = [*_GROUP_KEYS, "term", "share", "shard", "terms", "sources"]
    tiles = (
        observed.select(columns)
        .union(defaults.select(columns))
        .withColumn("block", pmod(xxhash64("source"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("sources", "other")
    )
    schema = "lang string, source string, item string, value long"
    partial_distances = tiles.groupBy("lang", "shard", "low", "high").applyInArrow(
        _compute_tile_distances, schema
    )
    return partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute one shard's contribution to a tile's distances. Shard 0 also adds the baseline with all terms absent."""
    lang, shard, low_block, high_block = (part.as_py() for part in key)
    sources = tile.filter(pc.is_null(tile["term"]))
    term_rows = tile.filter(pc.is_valid(tile["term"]))
    defaults = sources["share"].to_numpy()
    terms = pc.unique(term_rows["term"])
    indices = (
        pc.index_in(term_rows["term"], terms).to_numpy(),
        pc.index_in(term_rows["source"], sources["source"]).to_numpy(),
    )
    frequencies = np.tile(defaults, (len(terms), 1))
    is_present = np.zeros((len(terms), len(sources)), bool)
    frequencies[indices], is_present[indices] = term_rows["share"].to_numpy(), True

    baseline = np.abs(defaults[:, None] - defaults)
    corrections = np.zeros_like(baseline)
    for source, term_mask in enumerate(is_present.T):
        deltas = (
            np.abs(frequencies[term_mask] - frequencies[term_mask, source, None])
            - baseline[source]
        )
        # Count a term present in both sources only for the earlier source, to avoid double counting.
        deltas[:, :source][is_present[term_mask, :source]] = 0
        corrections[source] = deltas.sum(axis=0)
    distances = (
        corrections
        + corrections.T
        + (shard == 0) * sources["terms"][0].as_py() * baseline
    )

    group_ids = (
        np.arange(len(sources))
        if low_block == high_block
        else sources["block"].to_numpy()
    )
    left, right = np.nonzero(group_ids[:, None] != group_ids)
    names = sources["source"]
    langs = pa.repeat(pa.scalar(lang), len(left))
    return pa.table(
        {
            "lang": langs,
            "source": names.take(left),
            "item": names.take(right),
            "value": distances[left, right],
        }
    )
