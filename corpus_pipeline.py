"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus's Parquet tables, and
processes the full output of the previous stage. All stages but the last return the columns of ``documents`` plus any
extra input columns, regardless of name. Every stage returns an empty result for empty input and has no text size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hitlake.llm.decontamination import without_contaminated
from hitlake.llm.jaccard_join import remove_near_duplicates
from hitlake.llm.jobs import read_table, build_sequence_layout, build_toxicity_model
from hitlake.llm.line_dedup import remove_duplicate_lines
from hitlake.llm.toxicity import filter_toxic_documents
from hitlake.storage.scratch import materialized, temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled examples.

    If there are no toxic examples, all documents are kept. Each row is classified by its text alone, with null text
    treated as empty. A long text is dropped if any of its passages is toxic.
    """
    return filter_toxic_documents(docs, build_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    A document is dropped if all of its non-blank lines are removed. Documents that were already null, empty or blank
    are kept. Ties are broken by lowest id, nulls last. Rows with the same id and text are kept or dropped together.
    """
    deduped_df = remove_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep all rows of the lowest id in each near-duplicate cluster. Documents with no words or a null id are kept."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are confirmed to contain a ``benchmark`` item.

    Rows with the same id are kept or dropped together. Rows with a null id or no words are kept.
    """
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and its position in a sequence.

    Null text is treated as empty. ``assemble_sequences`` aggregates the result into one row per sequence.
    """
    return build_sequence_layout(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing the corpus in the shared directory between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark, "corpus") as temp_dir:
        for stage in filter_stages:
            docs = materialized(stage(spark, docs, sf_dir), temp_dir)
        return materialized(final_stage(spark, docs, sf_dir))
