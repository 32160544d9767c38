"""Mix the sources of a corpus to target weights, using only built-in Spark functions.

1. Split a word budget across the sources by weight. A source that would exceed the maximum number of epochs is capped,
   and its excess is redistributed to the others by weight until no source is above its cap (water-filling).
2. Repeat every document of a source once for each full epoch in the source's target.
3. Fill the remainder by sampling the source's documents in a seeded order, without replacement, up to the target.

Text is never shuffled. Neither the list of sources nor the documents of one source are collected on a single node.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hitlake.operators.joins import null_safe_join
from hitlake.operators.timelines import running_totals
from hitlake.session import create_local_df
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized, temporary_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_KEY_BITS = 62

# A mapping from source name to weight, or a DataFrame with ``source`` and ``weight`` columns.
Weights = Mapping[str | None, float] | DataFrame


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is the mix size as a multiple of the corpus word count; ``max_epochs`` caps copies per document."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.budget < math.inf or self.max_epochs < 0:
            raise ValueError(
                "the budget must be finite, and neither it nor the epochs may be negative"
            )


def allocate_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many copies of each row of ``docs(doc_id, text, source)`` go into the mix.

    Returns ``doc_id``, ``source``, the row's ``size`` in words, its source's ``source_size`` and ``target``, the number
    of ``copies``, and ``taken``, the total words in those copies. Each source's allocation is within half a document of
    its target. If the budget exceeds the sum of all caps, every source stays at its cap.

    A null source is treated as a regular source. Sources without a positive, finite weight get no allocation, and
    multiple weights for one source are summed. Null text has size 0, and text length is unlimited. All rows are
    included, even those with a null id; rows with the same id and text are sampled together as one document. The result
    is deterministic for a given seed, regardless of row order or partitioning. Empty input returns no rows, and extra
    columns are ignored.
    """
    doc_sizes = materialized(_with_size_and_sample_key(docs, settings, "doc_id"))
    allocated = _with_copy_counts(doc_sizes, plan_mixture(doc_sizes, weights, settings))
    return allocated.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, with all its columns, repeated per ``allocate_documents``.

    Adds ``epoch``, the zero-based index of each copy, replacing any existing column of that name.
    """
    with temporary_folder(docs.sparkSession, "mixing") as folder:
        plan = plan_mixture(
            materialized(_with_size_and_sample_key(docs, settings), folder),
            weights,
            settings,
        )
    allocated = _with_copy_counts(
        _with_size_and_sample_key(docs, settings, struct("*").alias("row")), plan
    ).filter("copies > 0")
    repeated = allocated.select(
        "row", explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    )
    return repeated.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    sources = docs.selectExpr(
        "source IS NULL AS unnamed", "string(source) AS source"
    ).distinct()
    partitioned = sources.repartitionByRange(*sources.columns).selectExpr(
        "*", "spark_partition_id() AS part", "1L AS one"
    )
    numbered = running_totals(
        materialized(partitioned),
        [],
        col("part"),
        sources.columns,
        {"place": (F.sum, "one")},
    )
    weight_index = (col("place") % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def plan_mixture(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Build the per-source sampling plan from materialized ``doc_sizes(source, size, draw)``.

    Returns ``source``, ``source_size``, ``target``, ``epochs`` and ``last_draw``. A document gets ``epochs`` copies,
    plus one more if its sample key (``draw``) is at most the cutoff (``last_draw``).
    """
    spark = doc_sizes.sparkSession
    if not isinstance(weights, DataFrame):
        weights = create_local_df(
            spark, list(weights.items()), "source string, weight double"
        )
    valid_weights = weights.selectExpr("string(source)", "double(weight)").filter(
        "weight > 0 AND weight < double('infinity')"
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weighted = null_safe_join(
        totals,
        valid_weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    with temporary_folder(spark, "mixing") as folder:
        sources = _water_fill_targets(
            materialized(weighted.fillna(0, "weight"), folder), settings
        ).selectExpr(
            "*",
            "int(target / greatest(source_size, 1)) AS epochs",
            "target - epochs * source_size AS rest",
        )
        plan = null_safe_join(
            sources,
            _find_sampling_cutoffs(doc_sizes, sources, folder),
            ["source"],
            "left",
        )
        return materialized(
            plan.select("source", "source_size", "target", "epochs", "last_draw")
        )


def _with_size_and_sample_key(
    docs: DataFrame, settings: MixSettings, *passthrough_cols: Column | str
) -> DataFrame:
    text = col("text").cast("string")
    word_count = zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")
    sample_key = shiftrightunsigned(
        xxhash64(lit(settings.seed), "doc_id", text), 64 - _SAMPLE_KEY_BITS
    )
    return docs.select(
        *passthrough_cols,
        col("source").cast("string"),
        word_count.alias("size"),
        sample_key.alias("draw"),
    )


def _with_copy_counts(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    joined = null_safe_join(doc_sizes, plan, ["source"])
    return joined.withColumn("copies", expr("epochs + IF(draw <= last_draw, 1, 0)"))


def _water_fill_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` by iteratively splitting the remaining budget across uncapped sources by weight.

    Shares only increase, so a capped source stays capped. This is Newton's method and converges in a few iterations.
    """
    cap = settings.max_epochs * col("source_size")
    weight = col("weight")
    budget = settings.budget * zeroifnull(F.sum("source_size"))
    share, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = share > cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget - zeroifnull(F.sum(when(is_capped, cap))),
            zeroifnull(F.sum(when(~is_capped, weight))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(share, cap.cast("double")))
        share = weight * remaining_budget / uncapped_weight
        prev_capped_count = capped_count


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, folder: HadoopFolder
) -> DataFrame:
    """Find each source's sample key cutoff, at which the cumulative size is closest to its remainder (``rest``).

    The key range is split into buckets (``lane``). Bucket totals identify the bucket containing the cutoff, and only
    that bucket is sorted. The bucket count is about the square root of the largest source's document count, so neither
    step sorts much more than that many rows per source.
    """
    bucket_bits = math.isqrt(
        sources.agg(F.max("documents")).first()[0] or 0
    ).bit_length()
    bucket_start = (
        col("draw").bitwiseAND(-1 << _SAMPLE_KEY_BITS - bucket_bits).alias("lane")
    )
    bucket_sizes = materialized(
        doc_sizes.groupBy("source", bucket_start).agg(F.sum("size").alias("size")),
        folder,
    )
    cutoff_buckets = _find_cutoff_part(
        null_safe_join(bucket_sizes, sources.select("source", "rest"), ["source"]),
        "lane",
    )
    cutoff_buckets = materialized(
        cutoff_buckets.select("source", "lane", "rest"), folder
    )
    candidates = null_safe_join(
        doc_sizes.select("*", bucket_start), cutoff_buckets, ["source", "lane"]
    )
    cutoff_docs = _find_cutoff_part(
        candidates.groupBy("source", "draw", "rest").agg(F.sum("size").alias("size")),
        "draw",
    )
    return cutoff_docs.selectExpr(
        "source", "IF(2 * rest >= size, draw, draw - 1) AS last_draw"
    )


def _find_cutoff_part(parts: DataFrame, order_col: str) -> DataFrame:
    """Return each source's row at which the running total of ``size``, ordered by ``order_col``, reaches ``rest``.

    The returned ``rest`` is reduced by the total size of the preceding rows.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - col("size")
    return parts.withColumn("rest", col("rest") - preceding_size).filter(
        "rest > 0 AND rest <= size"
    )
