"""Test nearest-neighbour recall and scores against brute-force search."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from hitlake.llm import jobs
from hitlake.llm.centroid_graph import CentroidGraph
from hitlake.llm.neighbours import IndexSettings, VectorIndex, nearest_neighbours
from tests.llm.support import make_df
from tests.support.brute_force import group_rows
from tests.support.frames import assert_rows_equal, read_rows


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def make_clustered_vectors(count: int, dimensions: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(40, dimensions))[
        rng.integers(0, 40, count)
    ] + 0.3 * rng.normal(size=(count, dimensions))


def recall(results, matrix: np.ndarray, k: int = 20) -> float:
    """Return recall@k after validating query ids, ranks, order and scores. Vector ids are row indices in `matrix`."""
    results_by_query = group_rows(sorted(results), "query_id")
    hits = 0
    assert list(results_by_query) == [
        (query_id,) for query_id in range(0, len(matrix), 20)
    ]
    for (query_id,), rows in results_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        retrieved_ids = {row.vec_id for row in rows}
        expected_order = [vec_id for vec_id in exact_ranking if vec_id in retrieved_ids]
        assert [row[1:] for row in rows] == [
            (rank, vec_id, scores[vec_id])
            for rank, vec_id in zip(range(1, k + 1), expected_order, strict=True)
        ]
        hits += len(retrieved_ids.intersection(exact_ranking[:k]))
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize("case", ["uneven norms", "a third are copies"])
def test_recall_with_small_blocks_and_small_sample(spark, large_scale_plans, case):
    matrix = make_clustered_vectors(6000) * np.random.default_rng(2).lognormal(
        0, 0.3, (6000, 1)
    )
    if case == "a third are copies":
        matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    settings = IndexSettings(
        max_sample_values=16 * 2000, block_values=16 * 90, trial_queries=100
    )
    assert (
        recall(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, settings
            ).collect(),
            matrix,
        )
        >= 0.9
    )


def test_posting_lists_are_balanced_cover_all_vectors_and_are_mostly_pruned(spark):
    matrix = make_clustered_vectors(5000)
    vectors_df = make_vectors_df(
        spark,
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()),
    )
    index = VectorIndex.build(vectors_df)
    assignments = [row.lists for row in index.postings.collect()]
    list_sizes = Counter(list_id for list_ids in assignments for list_id in list_ids)
    assert len(assignments) == 5000
    assert (
        min(map(len, assignments))
        == 1
        < max(map(len, assignments))
        <= index.settings.max_replicas
    )
    assert max(list_sizes.values()) <= 4 * list_sizes.total() / len(list_sizes)
    queries_df = vectors_df.select("vec_id", "embedding").filter("vec_id < 50")
    probes = index._with_lists(
        queries_df, index._tuned(queries_df.toArrow(), 5)
    ).collect()
    assert np.mean([len(row.lists) for row in probes]) < 0.2 * len(list_sizes)


def test_sample_vectors_are_replicated_and_scan_fraction_shrinks_with_table_size(
    spark, sample_dir
):
    scan_fractions = []
    for data_dir in (sample_dir, str(Path(sample_dir).with_name("sf0.1"))):
        vectors_df = jobs.read_table(spark, data_dir, "embeddings").select(
            "vec_id", "embedding"
        )
        index, queries_df = VectorIndex.build(vectors_df), vectors_df.filter(
            "vec_id < 25"
        )
        assignments = [set(row.lists) for row in index.postings.collect()]
        probes = index._with_lists(
            queries_df, index._tuned(queries_df.toArrow(), 20)
        ).collect()
        assert np.mean(list(map(len, assignments))) > 4
        scan_fractions.append(
            np.mean(
                [
                    not list_ids.isdisjoint(query.lists)
                    for query in probes
                    for list_ids in assignments
                ]
            )
        )
    assert scan_fractions[1] < min(0.6, scan_fractions[0])


def test_graph_search_finds_nearest_centroids_and_is_exhaustive_with_full_beam():
    points = np.random.default_rng(3).normal(size=(8000, 12)).astype(np.float32)
    graph = CentroidGraph.fit(points, 500)
    nearest = np.linalg.norm(points[:100, None] - graph.centroids, axis=2).argsort(
        axis=1
    )
    assert np.mean(graph.search(points[:100], 20)[0][:, :5] == nearest[:, :5]) > 0.98
    assert sorted(graph.search(points[:1], 10_000)[0][0]) == list(
        range(len(graph.centroids))
    )


def test_edge_cases(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [2.0]),
        (4, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, *enumerate(invalid_embeddings, start=10)]
    )
    queries_df = vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    assert_rows_equal(
        nearest_neighbours(vectors_df, queries_df),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
    )
    assert_rows_equal(nearest_neighbours(queries_df, queries_df), [])
    assert_rows_equal(nearest_neighbours(make_vectors_df(spark, []), queries_df), [])
    assert_rows_equal(nearest_neighbours(vectors_df, make_vectors_df(spark, [])), [])


def test_job_meets_recall_target(spark, sample_dir):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(
                read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
            )
        ]
    )
    assert recall(jobs.search_embeddings(spark, sample_dir).collect(), matrix) >= 0.9
