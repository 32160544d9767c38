"""Approximate maximum inner product search over balanced posting lists.

The design follows Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search", 2021.
Centroids are fitted on a bounded sample. Each vector is assigned to its nearest list, and boundary vectors are
replicated to several. A query searches a centroid graph and probes the lists within a distance ratio of the nearest.

The beam width and distance ratio are tuned against brute-force results for a sample of the queries.
Neighbouring lists are grouped into *blocks* of bounded size, and a query visits each block at most once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from hitlake.llm.centroid_graph import (
    CentroidGraph,
    augment_queries,
    augment_vectors,
    batch_slices,
)
from hitlake.llm.texts import (
    to_list_array,
    flatten_list_array,
    offsets,
    concat_ranges,
    run_starts,
)
from hitlake.session import create_local_df
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized, temporary_folder

# Minimum number of blocks, so that even a small index is searched in parallel.
MIN_BLOCKS = 16

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Centroids are fitted on a sample of at most ``max_sample_values`` vector components in total. A vector is assigned
    to at most ``max_replicas`` lists, each within ``closure`` times the squared distance of the nearest. A task holds
    about ``block_values`` vector components and as many query components. The search is widened until a sample of
    ``trial_queries`` queries reaches ``target_recall``.
    """

    max_sample_values: int = 8_000_000
    max_replicas: int = 8
    closure: float = 2.5
    block_values: int = 4_000_000
    trial_queries: int = 200
    target_recall: float = 0.96


class ProbeSettings(NamedTuple):
    """Of its ``beam`` nearest lists, a query probes those within ``ratio``, and always the nearest ``least``."""

    beam: int
    ratio: float
    least: int


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product. Ties are
    broken by the smaller id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    Rows are dropped if the id is null, or if the embedding is null, empty, all zeros, or has a null or non-finite
    component. Shorter embeddings are zero-padded. Duplicate ids keep their best score. The result is empty if either
    input is empty. Extra columns are ignored.
    """
    with temporary_folder(vectors.sparkSession, "neighbours") as folder:
        return materialized(
            VectorIndex.build(vectors, settings, folder).search(queries, k, folder)
        )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index. ``postings`` holds each valid vector and its ``lists``; ``graph`` is None if it is empty."""

    postings: DataFrame
    graph: Broadcast | None
    dimensions: int
    settings: IndexSettings

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: IndexSettings = IndexSettings(),
        folder: HadoopFolder | None = None,
    ) -> VectorIndex:
        valid_vectors = _filter_valid_vectors(vectors)
        max_norm_expr = expr(
            "max(sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value)))"
        )
        count, dimensions, max_norm = valid_vectors.agg(
            F.count("*"), F.max(size("embedding")), max_norm_expr
        ).first()
        if not count:
            return cls(valid_vectors, None, 0, settings)
        sampled_rows = _sample_vectors(
            valid_vectors, count, max(1, settings.max_sample_values // dimensions)
        )
        sample = np.unique(
            augment_vectors(
                _to_matrix(sampled_rows["embedding"], dimensions), max_norm
            ),
            axis=0,
        )
        list_count = max(1, min(32 * math.isqrt(count), len(sample) // 8))
        graph = vectors.sparkSession.sparkContext.broadcast(
            vars(CentroidGraph.fit(sample, list_count))
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = augment_vectors(
                    _to_matrix(batch["embedding"], dimensions), max_norm
                )
                list_ids, is_assigned = CentroidGraph(**graph.value).assign(
                    points, settings.max_replicas, settings.closure
                )
                yield batch.append_column(
                    "lists",
                    to_list_array(
                        list_ids[is_assigned].astype(np.int32), is_assigned.sum(axis=1)
                    ),
                )

        postings = valid_vectors.mapInArrow(
            assign_lists, f"{valid_vectors.schema.toDDL()}, lists array<int>"
        )
        return cls(materialized(postings, folder), graph, dimensions, settings)

    def search(
        self, queries: DataFrame, k: int, folder: HadoopFolder | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query. See ``nearest_neighbours`` for details."""
        queries = materialized(_filter_valid_vectors(queries), folder)
        query_count = queries.count()
        if self.graph is None or not query_count:
            return _rank_top_k(
                create_local_df(queries.sparkSession, [], _CANDIDATE_SCHEMA), k
            )
        probe_settings = self._tuned(
            _sample_vectors(queries, query_count, self.settings.trial_queries), k
        )
        block_rows = max(1, self.settings.block_values // self.dimensions)
        layout = self._layout(block_rows)
        probes = materialized(
            _explode_by_block(self._with_lists(queries, probe_settings), *layout),
            folder,
        )

        # Salt both sides to handle skew: long lists are split into ``parts`` and a hot block's queries into ``turns``.
        # Each side is replicated across the other's salt values, so every query-vector pair is still compared.
        salt_counts = materialized(
            probes.groupBy("block").agg(ceil(F.count("*") / block_rows).alias("turns")),
            folder,
        )
        base_cols = ("block", "vec_id", "embedding", "lists")
        salted_queries = probes.join(salt_counts, "block").selectExpr(
            *base_cols,
            "pmod(xxhash64(vec_id), turns) AS turn",
            "explode(sequence(0, parts - 1)) AS part",
        )
        salted_postings = (
            _explode_by_block(self.postings, *layout)
            .join(salt_counts, "block")
            .selectExpr(
                *base_cols,
                "explode(sequence(0, turns - 1)) AS turn",
                "pmod(xxhash64(vec_id), parts) AS part",
            )
        )
        dimensions = self.dimensions
        group_keys = ("block", "part", "turn")
        candidates = (
            salted_queries.groupBy(*group_keys)
            .cogroup(salted_postings.groupBy(*group_keys))
            .applyInArrow(
                lambda queries, vectors: _search_block(queries, vectors, dimensions, k),
                _CANDIDATE_SCHEMA,
            )
        )
        return _rank_top_k(candidates, k)

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact top ``k`` neighbours of a small set of valid queries by brute force."""
        dimensions = self.dimensions
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = _to_matrix(queries["embedding"], dimensions)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopK(query_ids, query_matrix, k)
            for batch in batches:
                top_k.offer(
                    np.arange(len(query_ids)),
                    batch["vec_id"].to_numpy(),
                    _to_matrix(batch["embedding"], dimensions),
                )
            yield from top_k.table().to_batches()

        return _rank_top_k(
            self.postings.drop("lists").mapInArrow(scan_partition, _CANDIDATE_SCHEMA), k
        )

    def _tuned(self, trial_queries: pa.Table, k: int) -> ProbeSettings:
        """Return the narrowest probe settings that reach the target recall on the trial queries."""
        graph = CentroidGraph(**self.graph.value)
        query_ids, unique_rows = np.unique(
            trial_queries["vec_id"].to_numpy(), return_index=True
        )
        trial_queries = trial_queries.take(unique_rows)
        ground_truth = broadcast(self.exact_neighbours(trial_queries, k))
        ground_truth = (
            self.postings.join(ground_truth, "vec_id")
            .dropDuplicates(["query_id", "vec_id"])
            .select("query_id", "lists")
            .toArrow()
        )
        # Probe at least k + 1 lists so that a query has enough candidates after excluding itself.
        min_probes = beam = k + 1
        if not len(ground_truth):
            return ProbeSettings(beam, math.inf, min_probes)
        list_ids, list_counts = flatten_list_array(ground_truth["lists"])
        query_idx = np.repeat(
            np.searchsorted(query_ids, ground_truth["query_id"].to_numpy()), list_counts
        )
        points = augment_queries(
            _to_matrix(trial_queries["embedding"], self.dimensions)
        )
        ratio = math.inf
        while ratio == math.inf:
            beam *= 2
            nearest_lists, ratios = graph.search(points, beam)
            ratios[:, :min_probes] = 1
            ratio_by_list = np.full((len(query_ids), len(graph.centroids)), np.inf)
            np.put_along_axis(ratio_by_list, nearest_lists, ratios, axis=1)
            required_ratios = np.minimum.reduceat(
                ratio_by_list[query_idx, list_ids], offsets(list_counts)[:-1]
            )
            ratio = float(
                np.quantile(
                    required_ratios, self.settings.target_recall, method="higher"
                )
            )
        logger.info(
            "beam %d of %d lists, ratio %.3f: recall %.3f",
            beam,
            len(graph.centroids),
            ratio,
            np.mean(required_ratios <= ratio),
        )
        return ProbeSettings(beam, ratio, min_probes)

    def _with_lists(
        self, queries: DataFrame, probe_settings: ProbeSettings
    ) -> DataFrame:
        graph, dimensions = self.graph, self.dimensions

        def select_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in batch_slices(len(batch), probe_settings.beam)
            ):
                points = augment_queries(_to_matrix(chunk["embedding"], dimensions))
                list_ids, ratios = CentroidGraph(**graph.value).search(
                    points, probe_settings.beam
                )
                is_probed = (ratios <= probe_settings.ratio) | (
                    np.arange(list_ids.shape[1]) < probe_settings.least
                )
                yield chunk.append_column(
                    "lists",
                    to_list_array(
                        list_ids[is_probed].astype(np.int32), is_probed.sum(axis=1)
                    ),
                )

        return queries.mapInArrow(
            select_lists, f"{queries.schema.toDDL()}, lists array<int>"
        )

    def _layout(self, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting list's block id and the number of parts that block is split into."""
        list_ids, counts = (
            self.postings.select(explode("lists"))
            .groupBy("col")
            .count()
            .toArrow()
            .columns
        )
        sizes = np.bincount(
            list_ids.to_numpy(), counts.to_numpy(), len(self.graph.value["centroids"])
        ).astype(np.int64)
        block_rows = min(block_rows, -(-sizes.sum() // MIN_BLOCKS))
        block_ids = offsets(sizes)[:-1] // block_rows
        return (
            block_ids,
            np.maximum(np.rint(np.bincount(block_ids, sizes) / block_rows), 1).astype(
                np.int64
            )[block_ids],
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a non-zero embedding whose components are all non-null and finite.

    Spark orders NaN above every number, so checking the minimum and maximum is enough to detect non-finite values.
    """
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND size(array_compact(embedding)) = size(embedding)"
        " AND greatest(abs(array_min(embedding)), abs(array_max(embedding))) > 0"
        " AND greatest(abs(array_min(embedding)), abs(array_max(embedding))) < double('inf')"
    )


def _sample_vectors(vectors: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` of the ``row_count`` rows by id hash, filtering first to keep the sort small."""
    sample_key = pmod(xxhash64("vec_id"), lit(row_count))
    sample = (
        vectors.filter(sample_key < 2 * sample_size + 20)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample if len(sample) else vectors.orderBy("vec_id").limit(1).toArrow()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a matrix, zero-padded or truncated to the index's ``dimensions``.

    Truncation does not affect scores, since the extra components would only be multiplied by zero.
    """
    values, sizes = flatten_list_array(embeddings)
    matrix = np.zeros((len(sizes), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimensions]


def _explode_by_block(
    vectors: DataFrame, block_ids: np.ndarray, part_counts: np.ndarray
) -> DataFrame:
    """Explode to one row per vector and ``block``, with the vector's ``lists`` in that block and its ``parts``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells_per_row = (
                flatten_list_array(batch["lists"])[1].max()
                * flatten_list_array(batch["embedding"])[1].max()
            )
            for chunk in (
                batch[rows] for rows in batch_slices(len(batch), cells_per_row)
            ):
                list_ids, list_counts = flatten_list_array(chunk["lists"])
                row_idx = np.repeat(np.arange(len(chunk)), list_counts)
                list_ids = list_ids[np.lexsort([list_ids, row_idx])]
                starts = run_starts(row_idx << 32 | block_ids[list_ids])
                first_lists = list_ids[starts]
                block_cols = (
                    to_list_array(list_ids, np.diff(starts, append=len(list_ids))),
                    block_ids[first_lists],
                    part_counts[first_lists],
                )
                vector_cols = (
                    chunk.select(["vec_id", "embedding"]).take(row_idx[starts]).columns
                )
                yield pa.record_batch(
                    [*vector_cols, *block_cols], [*chunk.schema.names, "block", "parts"]
                )

    return vectors.mapInArrow(
        explode_batches, f"{vectors.schema.toDDL()}, block long, parts long"
    )


def _search_block(
    queries: pa.Table, vectors: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Score each posting list's vectors against the queries that probe it, and return the top ``k`` per query."""

    def group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
        list_ids, list_counts = flatten_list_array(table["lists"])
        order = np.argsort(list_ids, kind="stable")
        starts = run_starts(list_ids[order])
        rows = np.split(
            np.repeat(np.arange(len(table)), list_counts)[order], starts[1:]
        )
        return dict(zip(list_ids[order][starts].tolist(), rows, strict=False))

    top_k = _TopK(
        queries["vec_id"].to_numpy(), _to_matrix(queries["embedding"], dimensions), k
    )
    vec_ids = vectors["vec_id"].to_numpy()
    matrix = _to_matrix(vectors["embedding"], dimensions)
    vector_rows = group_rows_by_list(vectors)
    for list_id, query_rows in group_rows_by_list(queries).items():
        if list_id in vector_rows:
            top_k.offer(
                query_rows, vec_ids[vector_rows[list_id]], matrix[vector_rows[list_id]]
            )
    return top_k.table()


class _TopK:
    """Accumulates the ``k`` highest-scoring vectors for each query in a batch."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._bars = np.full(len(queries), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._waiting = 0

    def offer(
        self, query_rows: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` as candidates for the queries at positions ``query_rows``.

        Rounding in a matrix product varies from cell to cell, so it is only used to shortlist candidates. Final scores
        are summed in component order so that identical vectors tie exactly.
        """
        for rows in (
            query_rows[chunk] for chunk in batch_slices(len(query_rows), len(vec_ids))
        ):
            queries = self._queries[rows]
            approx_scores = queries @ vectors.T
            is_not_self = self._query_ids[rows, None] != vec_ids
            thresholds = self._bars[rows]
            if len(vec_ids) > self._k + 1 and len(np.unique(vec_ids)) == len(vec_ids):
                thresholds = np.maximum(
                    thresholds,
                    np.partition(approx_scores, -self._k - 1, axis=1)[:, -self._k - 1],
                )
            tolerance = 1e-9 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
            query_idx, vector_idx = np.nonzero(
                (approx_scores >= (thresholds - tolerance)[:, None]) & is_not_self
            )
            for pairs in batch_slices(len(query_idx), queries.shape[1]):
                scores = np.cumsum(
                    queries[query_idx[pairs]] * vectors[vector_idx[pairs]], axis=1
                )[:, -1].copy()
                self._found.append(
                    (rows[query_idx[pairs]], vec_ids[vector_idx[pairs]], scores)
                )
            self._waiting += len(query_idx)
            if self._waiting > self._k * len(self._bars):
                self._prune()

    def _prune(self) -> None:
        rows, vec_ids, scores = map(np.concatenate, zip(*self._found, strict=True))
        order = np.lexsort([-scores, vec_ids, rows])
        order = order[np.union1d(run_starts(rows[order]), run_starts(vec_ids[order]))]
        order = order[np.lexsort([-scores[order], rows[order]])]
        starts = run_starts(rows[order])
        ranks = concat_ranges(np.ones_like(starts), np.diff(starts, append=len(order)))
        self._bars[rows[order[ranks == self._k]]] = scores[order[ranks == self._k]]
        top_idx = order[ranks <= self._k]
        self._found, self._waiting = [
            (rows[top_idx], vec_ids[top_idx], scores[top_idx])
        ], 0

    def table(self) -> pa.Table:
        self._prune()
        rows, vec_ids, scores = self._found[0]
        return pa.table(
            {"query_id": self._query_ids[rows], "vec_id": vec_ids, "score": scores}
        )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` candidates per query, first deduplicating vectors that were found in multiple lists."""
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
