"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

1. All documents are prefiltered by their sketches, and those that cannot have a match skip the join.
2. The remaining documents are deduplicated by shingle set, keeping one representative per set.
3. Sketches are joined on their cells within each size band. By the pigeonhole principle, similar sets share one of the
   ``allowance + 1`` rarest cells of each, so the cells of very common passages can be skipped (prefix filtering).
4. Sketches with one-bit cells prune most candidates. The rest are verified against their shingle sets and merged into
   connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    size,
)

from hitlake.llm.frames import aggregate_for_skew_join, exclude_doc_ids
from hitlake.llm.linking import TILE_KEYS, in_tiles, find_connected_components
from hitlake.llm.parity_sketch import (
    ShingleSimilarity,
    build_bit_sketches,
    fold_sketches,
)
from hitlake.llm.sketch_screen import find_isolated_documents
from hitlake.llm.texts import iter_chunks, to_list_array, flatten_list_array
from hitlake.llm.workers import limit_arrow_batch_size
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized, temporary_folder

# Shingles per block of a tile. Short texts are given a minimum weight, which also bounds the number of texts per block.
TILE_SHINGLES = 200_000
MIN_SET_WEIGHT = 250
# Number of shingle sets sketched per batch.
SETS_PER_BATCH = 64


def jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document in ``docs(doc_id, text)``.

    Words are split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its set of distinct
    shingles, as 64-bit hashes; a text with too few words forms a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold``, and ``component_id`` is the minimum id in the connected component.

    Null, empty or blank texts have no shingles and no links, and there is no length limit. Ids must be integers. Rows
    with a null id are dropped, and for duplicate ids the row with the most shingles is used. Empty input returns no
    rows, and extra columns are ignored.
    """
    similarity = ShingleSimilarity(shingle_words, threshold)
    with temporary_folder(docs.sparkSession, "jaccard-join") as folder:
        doc_nodes, nodes, candidate_groups = _generate_candidates(
            docs, similarity, folder
        )
        components = find_connected_components(
            candidate_groups.select("node", "group"),
            candidate_groups,
            lambda pairs: _verify_pairs(pairs, nodes, similarity).drop("jaccard"),
            lambda tiles: _verify_tiles(tiles, nodes, similarity, unite=True),
            TILE_SHINGLES,
            folder,
        )
        joined = doc_nodes.join(components, "node", "left")
        return materialized(
            joined.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, node) AS component_id"
            )
        )


def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return all links underlying ``jaccard_components`` as two DataFrames, using the same rules.

    The first has each ``doc_id`` with ``n_shingles`` and ``representative_id``, the minimum id with an identical,
    non-empty shingle set. The second has each linked pair of representatives: ``left_id``, the larger ``right_id`` and
    their ``jaccard`` similarity. Unlike the components, it can grow quadratically with the size of a near-duplicate
    cluster.
    """
    similarity = ShingleSimilarity(shingle_words, threshold)
    with temporary_folder(docs.sparkSession, "jaccard-join") as folder:
        doc_nodes, nodes, candidate_groups = _generate_candidates(
            docs, similarity, folder
        )
        tiles = in_tiles(
            candidate_groups.selectExpr("*", "node AS root", "true AS seeks"),
            TILE_SHINGLES,
        )
        pairs = _verify_tiles(tiles, nodes, similarity, unite=False).union(
            candidate_groups.select("node", "group")
        )
        links = _verify_pairs(
            pairs.select(least("a", "b"), greatest("a", "b")).distinct(),
            nodes,
            similarity,
        )
        doc_nodes = doc_nodes.withColumnRenamed("node", "representative_id")
        return materialized(doc_nodes), materialized(
            links.toDF("left_id", "right_id", "jaccard")
        )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the minimum id in each ``jaccard_components`` component and all null-id rows."""
    return exclude_doc_ids(
        docs,
        jaccard_components(docs, shingle_words, threshold).filter(
            "component_id != doc_id"
        ),
    )


def _generate_candidates(
    docs: DataFrame, similarity: ShingleSimilarity, folder: HadoopFolder
) -> tuple[DataFrame, ...]:
    """Return all documents with their representative ``node``, the nodes' shingles, and the candidate groups."""
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    )
    prefiltered = materialized(_prefilter_documents(docs, similarity), folder)
    # Candidate ids grow in proportion to the corpus, so use a sort-merge join and never broadcast them.
    candidate_ids = (
        prefiltered.filter("n_shingles IS NULL").select("doc_id").hint("merge")
    )
    shingle_sets = materialized(
        _build_shingle_sets(
            docs.join(candidate_ids, "doc_id", "left_semi"), similarity
        ),
        folder,
    )
    doc_nodes = materialized(_with_representative(shingle_sets), folder)
    representatives = doc_nodes.filter("doc_id = node AND n_shingles > 0").select(
        "node"
    )
    nodes = shingle_sets.selectExpr("doc_id AS node", "shingles")
    candidate_groups = _build_candidate_groups(
        nodes.join(representatives, "node", "left_semi"), similarity, folder
    )
    isolated = prefiltered.filter("n_shingles IS NOT NULL").withColumn(
        "node", col("doc_id")
    )
    return isolated.unionByName(doc_nodes), nodes, candidate_groups


def _prefilter_documents(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return one row per id, with ``n_shingles`` set only if the id is unique and its text is known to have no match."""
    rows = docs.selectExpr("doc_id", "bigint(NULL) AS n_shingles").union(
        find_isolated_documents(docs, similarity)
    )
    return rows.groupBy("doc_id").agg(
        expr(
            "IF(count_if(n_shingles IS NULL) = 1, max(n_shingles), NULL) AS n_shingles"
        )
    )


def _build_shingle_sets(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compute each document's ``shingles``, their count, and a 128-bit digest split into ``high`` and ``low``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "shingles": to_list_array(*similarity.sets(texts)),
                    }
                )

    shingle_sets = docs.mapInArrow(
        compute_shingles, "doc_id long, shingles array<long>"
    )
    largest_sets = shingle_sets.groupBy("doc_id").agg(
        expr("max(struct(size(shingles), shingles)).shingles AS shingles")
    )
    return largest_sets.selectExpr(
        "*",
        "bigint(size(shingles)) AS n_shingles",
        "xxhash64(0, shingles) AS high",
        "xxhash64(1, shingles) AS low",
    )


def _with_representative(shingle_sets: DataFrame) -> DataFrame:
    """Assign each document a ``node``: the minimum id among documents with an identical, non-empty shingle set."""
    min_ids = aggregate_for_skew_join(
        shingle_sets, ["high", "low"], F.min("doc_id").alias("least")
    )
    return shingle_sets.join(min_ids, ["high", "low"]).selectExpr(
        "doc_id", "n_shingles", "IF(n_shingles > 0, least, doc_id) AS node"
    )


def _build_candidate_groups(
    nodes: DataFrame, similarity: ShingleSimilarity, folder: HadoopFolder
) -> DataFrame:
    """Build candidate groups, identified by their leader, such that any two similar sets share at least one group.

    Among the sets that have a key in their prefix (their rarest keys), the leader is the one with the fewest rarer
    keys, as it is closest to their common content. All keys with the same leader form a single group, so long texts are
    not compared once per key.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SETS_PER_BATCH):
                chunk = batch.slice(start, SETS_PER_BATCH)
                shingles, sizes = flatten_list_array(chunk["shingles"])
                sketches, keys = similarity.sketches(
                    shingles.view(np.uint64), sizes, chunk["node"].to_numpy()
                )
                columns = {
                    name: sketches[name].copy()
                    for name in ("owner", "size", "band", "allowance")
                }
                yield pa.record_batch(
                    {**columns, "keys": to_list_array(keys, sketches["key_count"])}
                )

    sketches = nodes.mapInArrow(
        compute_sketches,
        "owner long, size long, band long, allowance long, keys array<long>",
    )
    # Sparse sketches may agree only in empty cells, so add the band number as a fallback join key for them.
    padded_sketches = sketches.withColumn(
        "keys", expr("IF(size(keys) > allowance, keys, array_append(keys, band))")
    )
    postings = materialized(
        padded_sketches.withColumn("key_count", size("keys")), folder
    ).selectExpr(
        "owner AS node",
        "size",
        "band",
        "allowance",
        "key_count",
        "explode(keys) AS key",
    )
    shared_keys = aggregate_for_skew_join(
        postings, ["key"], count("*").alias("holders")
    ).filter("holders > 1")
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "key"
    )
    ranked = postings.join(shared_keys, "key").withColumn(
        "rarer", col("key_count") - row_number().over(frequency_window)
    )
    prefix_keys = materialized(
        ranked.filter("rarer <= allowance").select("key", "node", "size", "rarer"),
        folder,
    )
    leaders = aggregate_for_skew_join(
        prefix_keys, ["key"], expr("min(struct(rarer, node)).node AS leader")
    )
    members = prefix_keys.join(leaders, "key").filter("node != leader")
    weighted = members.selectExpr(
        "leader AS group", "node", f"greatest(size, {MIN_SET_WEIGHT}) AS weight"
    )
    return materialized(weighted.distinct(), folder)


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    pair_shingles = (
        pairs.toDF("a", "b")
        .join(nodes.toDF("a", "x"), "a")
        .join(nodes.toDF("b", "y"), "b")
    )
    total_size = size("x").cast("long") + size("y")
    intersection_size = size(array_intersect("x", "y"))
    similar_pairs = pair_shingles.filter(
        total_size - 2 * intersection_size <= similarity.allowance(total_size)
    )
    return similar_pairs.select(
        "a",
        "b",
        (intersection_size / (total_size - intersection_size)).alias("jaccard"),
    )


def _split_tile_blocks(tile: pa.Table) -> list[np.ndarray]:
    """Return the row indices for each of a tile's two blocks."""
    return [
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low_block", "high_block")
    ]


def _hopeful(
    tiles: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Keep the rows that may have a match in their tile. A text is in many tiles, so only its sketch is sent to all."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, sizes = flatten_list_array(batch["shingles"])
            bits = to_list_array(*build_bit_sketches(shingles.view(np.uint64), sizes))
            yield pa.record_batch({"node": batch["node"], "size": sizes, "bits": bits})

    def filter_tile(tile: pa.Table) -> pa.Table:
        words, widths = flatten_list_array(tile["bits"])
        bitmaps = fold_sketches(words.view(np.uint64), widths)
        is_candidate = similarity.hopeful(
            bitmaps,
            tile["size"].to_numpy(),
            tile["root"].to_numpy(),
            *_split_tile_blocks(tile),
        )
        return tile.drop_columns(["size", "bits"]).filter(is_candidate)

    sketches = nodes.join(tiles, "node", "left_semi").mapInArrow(
        compute_sketches, "node long, size long, bits array<long>"
    )
    return (
        tiles.join(sketches, "node")
        .groupBy(*TILE_KEYS)
        .applyInArrow(filter_tile, tiles.schema.toNullable())
    )


def _verify_tiles(
    tiles: DataFrame, nodes: DataFrame, similarity: ShingleSimilarity, unite: bool
) -> DataFrame:
    def find_links(tile: pa.Table) -> pa.Table:
        shingles, sizes = flatten_list_array(tile["shingles"])
        links = similarity.links(
            shingles.view(np.uint64),
            sizes,
            tile["root"].to_numpy(),
            *_split_tile_blocks(tile),
            unite,
        )
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    candidates = _hopeful(tiles, nodes, similarity).join(nodes, "node")
    return candidates.groupBy(*TILE_KEYS).applyInArrow(find_links, "a long, b long")
