"""Test Orchard's algorithm and k-means clustering against brute-force centroid search. All vectors are synthetic."""

import hashlib
import math
import random

import numpy as np
import pytest

from hitlake.llm import jobs
from hitlake.llm.clustering import ClusterSettings, cluster_vectors
from hitlake.llm.orchard import NeighbourLists
from tests.llm.support import make_df, query_duckdb
from tests.support.frames import assert_rows_equal


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def nearest(point, centroids) -> tuple[int, int]:
    distance, cluster = min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )
    return cluster, distance


def reference_kmeans(
    rows, settings: ClusterSettings
) -> tuple[list[tuple], list[list[int]]]:
    points = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    hashed_points = (
        (n is None, hashlib.sha256(f"{settings.seed}:{n}".encode()).hexdigest(), point)
        for n, point in points
    )
    centroids = [point for *_, point in sorted(hashed_points)[: settings.clusters]]
    for _ in range(settings.rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(xs) // len(members) for xs in zip(*members)] or old
            for members, old in zip(clusters, centroids)
        ]
    return [(vec_id, *nearest(point, centroids)) for vec_id, point in points], centroids


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 6), (2, 3), (5, 1000), (3, 1 << 40)]
)
def test_search_returns_lowest_index_nearest_centroid(dimensions, spread, monkeypatch):
    monkeypatch.setattr("hitlake.llm.orchard.VISITED_CELLS", 3000)
    rng = np.random.default_rng(dimensions)
    points, centroids = (
        rng.integers(-spread, spread, (count, dimensions)) for count in (500, 25)
    )
    result = NeighbourLists.of(centroids).nearest(points)
    assert list(zip(result.cluster, result.distance)) == [
        nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_centroid_at_exactly_twice_the_distance_wins_tie():
    assert NeighbourLists.of(np.array([[0], [10]])).nearest(
        np.array([[5]])
    ).cluster.tolist() == [0]


def test_search_prunes_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (256, 3))
    points = centroids.repeat(10, axis=0) + rng.integers(-10, 10, (2560, 3))
    assert NeighbourLists.of(centroids).nearest(points).computed.mean() < 256 / 10


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters_match_reference_lloyd_with_ties_and_skew(
    spark, large_scale_plans, rounds
):
    rng = random.Random(2)
    settings = ClusterSettings(dimensions=3, clusters=6, rounds=rounds, scale=4)
    rows = [
        (n, [rng.uniform(-2, 2) for _ in range(3)] if n % 2 else [0.3, -0.3, 0.0])
        for n in range(-20, 300)
    ]
    expected, centroids = reference_kmeans(rows, settings)
    members, clusters = cluster_vectors(make_vectors_df(spark, rows), settings)
    assert_rows_equal(members, expected)
    distances = [
        [distance for _, label, distance in expected if label == cluster]
        for cluster in range(6)
    ]
    inertia = sum(map(sum, distances))
    assert_rows_equal(
        clusters,
        [
            (n, centroids[n], len(dists), sum(dists), inertia)
            for n, dists in enumerate(distances)
        ],
    )


def test_edge_case_rows(spark):
    settings = ClusterSettings(dimensions=2, clusters=3)
    valid_rows = [
        (1, [0.0, -0.0]),
        (1, [0.0, -0.0]),
        (None, [0.5, 1.0]),
        (2, [-1e-9, 0.25]),
        (3, [1e6, -1e6]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    members, _ = cluster_vectors(
        make_vectors_df(spark, [*valid_rows, *enumerate(invalid_vectors, 10)]), settings
    )
    assert_rows_equal(members, reference_kmeans(valid_rows, settings)[0])


def test_distance_is_null_on_int64_overflow(spark):
    members, clusters = cluster_vectors(
        make_vectors_df(spark, [(1, [1e300]), (2, [-1e300])]), ClusterSettings(1, 1)
    )
    assert_rows_equal(members, [(1, 0, None), (2, 0, None)])
    assert_rows_equal(clusters, [(0, [-1], 2, None, None)])


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_vectors_than_clusters(spark, count):
    members, clusters = cluster_vectors(
        make_vectors_df(spark, [(n, [n / 2]) for n in range(count)]), ClusterSettings(1)
    )
    assert_rows_equal(
        members.select("cluster", "distance"), [(n, 0) for n in range(count)]
    )
    assert clusters.count() == count


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, "embeddings", jobs.EMBEDDING_CLUSTERS_SQL)
    assert expected
    assert_rows_equal(jobs.cluster_embeddings(spark, sample_dir), expected)
