"""Deterministic k-means clustering of embeddings. Integer arithmetic makes results independent of aggregation order.

Vectors are quantized once. Each iteration of Lloyd's algorithm is then a single pass over the data: tasks find the
nearest centroids with Orchard's algorithm and pre-aggregate their own vectors. Only these partial sums are shuffled, so
skewed cluster sizes add no cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, count, expr, lit, sha2

from hitlake.llm.frames import broadcasting
from hitlake.llm.orchard import NeighbourLists, to_overflow_safe
from hitlake.llm.texts import flatten_list_array, run_starts
from hitlake.session import create_local_df
from hitlake.storage.scratch import materialized, temporary_folder

# The broadcast neighbour lists take 12 bytes per pair of centroids, or about 200 MB at this limit.
MAX_CLUSTERS = 4096

_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ClusterSettings:
    """Settings for grouping vectors of length ``dimensions``, quantized as ``floor(scale * x)``, into ``clusters``.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. They are updated for at most
    ``rounds`` iterations.
    """

    dimensions: int
    clusters: int = 8
    rounds: int = 10
    scale: int = 1024
    seed: int = 3

    def __post_init__(self):
        if self.dimensions < 1 or not 1 <= self.clusters <= MAX_CLUSTERS:
            raise ValueError(
                f"there must be at least one dimension, and from 1 to {MAX_CLUSTERS} clusters"
            )


class ClusteringResult(NamedTuple):
    """Holds ``members(vec_id, cluster, distance)`` and ``clusters(cluster, centroid, size, cluster_inertia, inertia)``.

    Distances are squared. ``cluster_inertia`` is their sum within a cluster, and ``inertia`` their overall sum.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(vectors: DataFrame, settings: ClusterSettings) -> ClusteringResult:
    """Cluster ``vectors(vec_id, embedding)`` with k-means.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster index. Each centroid is
    then updated to the floored mean of its vectors; an empty cluster keeps its centroid. The returned assignments are
    computed from the final centroids.

    Vectors that are null, have the wrong length or contain a null or non-finite component are dropped. Every other row
    is assigned a cluster, including duplicates and rows with a null ID; null IDs are chosen last as initial centroids.
    With fewer vectors than clusters there is one cluster per vector, so empty input yields no clusters. Components are
    clamped to the int64 range, and a distance or inertia that overflows it is null. Extra columns are ignored.
    """
    spark = vectors.sparkSession
    with temporary_folder(spark, "clustering") as temp_dir:
        points = materialized(_quantize(vectors, settings), temp_dir)
        centroids = _init_centroids(points, settings)
        if not len(centroids):
            members = create_local_df(spark, [], _member_schema(points))
            return ClusteringResult(members, _summarize_clusters(members, centroids))
        for _ in range(settings.rounds):
            previous_centroids, centroids = centroids, _update_centroids(
                points, centroids
            )
            if np.array_equal(previous_centroids, centroids):
                break
        with broadcasting(spark, tuple(NeighbourLists.of(centroids))) as neighbours_bc:
            members = materialized(_assign_clusters(points, neighbours_bc))
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def _quantize(vectors: DataFrame, settings: ClusterSettings) -> DataFrame:
    is_finite_sql = "forall(embedding, x -> abs(x) < double('infinity'))"
    cast_df = vectors.selectExpr(
        "vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    valid_df = cast_df.filter(
        f"array_size(embedding) = {settings.dimensions} AND {is_finite_sql}"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({settings.scale} * x)) AS point"
    )


def _init_centroids(points: DataFrame, settings: ClusterSettings) -> np.ndarray:
    seeded_hash = sha2(
        concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256
    )
    sorted_df = points.select(seeded_hash.alias("draw"), "point").orderBy(
        asc_nulls_last("draw"), "point"
    )
    return np.array([row.point for row in sorted_df.take(settings.clusters)], np.int64)


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_list_array(batch["point"])[0].reshape(len(batch), -1)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. Each cluster's count is accumulated as an extra column of its sums."""
    shape = len(centroids), centroids.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in filter(len, batches):
            matrix = to_overflow_safe(_to_matrix(batch))
            clusters = NeighbourLists(*neighbours_bc.value).nearest(matrix).cluster
            order = np.argsort(clusters)
            starts = run_starts(clusters[order])
            points_with_count = np.column_stack(
                [matrix[order], np.ones(len(matrix), np.int64)]
            )
            totals[clusters[order[starts]]] += np.add.reduceat(
                points_with_count, starts
            ).astype(object)
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "cell": nonzero_cells,
                "total": pa.array(
                    totals.flat[nonzero_cells].tolist(), pa.decimal128(38)
                ),
            }
        )

    totals = np.zeros(shape, object)
    with broadcasting(
        points.sparkSession, tuple(NeighbourLists.of(centroids))
    ) as neighbours_bc:
        partial_sums = points.select("point").mapInArrow(
            compute_partial_sums, "cell long, total decimal(38)"
        )
        for cell, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
            totals.flat[cell] = int(total)
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )


def _member_schema(points: DataFrame) -> str:
    return f"{points.select('vec_id').schema.toDDL()}, cluster int, distance long"


def _assign_clusters(points: DataFrame, neighbours_bc: Broadcast) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            clusters, distances, _ = NeighbourLists(*neighbours_bc.value).nearest(
                _to_matrix(batch)
            )
            distances = pa.array(
                np.minimum(distances, _INT64_MAX).astype(np.int64),
                mask=distances > _INT64_MAX,
            )
            yield pa.record_batch(
                [batch["vec_id"], clusters.astype(np.int32), distances], column_names
            )

    column_names = ["vec_id", "cluster", "distance"]
    return points.mapInArrow(assign_batches, _member_schema(points))


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    distance = expr(f"coalesce(CAST(distance AS DECIMAL(28)), {_INT64_MAX + 1})")
    cluster_stats = (
        members.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
    )
    sizes = {cluster: size for cluster, size, _ in cluster_stats}
    inertias = {cluster: int(inertia) for cluster, _, inertia in cluster_stats}

    def null_on_overflow(total: int) -> int | None:
        return total if total <= _INT64_MAX else None

    total_inertia = null_on_overflow(sum(inertias.values()))
    rows = [
        (
            cluster,
            centroid,
            sizes.get(cluster, 0),
            null_on_overflow(inertias.get(cluster, 0)),
            total_inertia,
        )
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
    return create_local_df(members.sparkSession, rows, schema)
