"""Iterative graph algorithms built from joins and aggregations that handle skew from high-degree nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from hitlake.operators.joins import HotKeys, join_lookup
from hitlake.storage.scratch import materialized, temporary_folder

# Iterations between checkpoints, which truncate the lineage and limit recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5

# Sentinel node representing all dangling pages (no outgoing links). It cannot collide, as page hashes are never empty.
_DANGLING_POOL_NODE = b""


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given two-column undirected ``edges``.

    Root nodes are omitted. Large-star and small-star steps alternate until every component is a star (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014). The edge count never increases, and n nodes take at
    most O(log^2 n) steps, regardless of graph diameter.
    """
    src, dst = map(col, edges.columns)
    links = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        links = materialized(links.distinct(), temp_dir)
        while not _has_converged(links):
            links = materialized(_small_star(_large_star(links)), temp_dir)
        return materialized(links)


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _min_neighbours(links).withColumnRenamed("node", "root")
    joined_df = join_lookup(
        links, min_neighbours_df, ["root"], spread_by=["node"], how="left"
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of those neighbours."""
    joined_df = join_lookup(links, _min_neighbours(links), ["node"], spread_by=["root"])
    return joined_df.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every component is a star, i.e. every node with a smaller neighbour has exactly one edge."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_lower)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(has_lower) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank and in/out link counts of each ``page``, given weighted links ``(source, target, count)``.

    Dangling pages (no outgoing links) distribute their score across all pages. One extra pool node tracks their total
    (Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007), so each iteration is a
    single join and sum, with no global aggregation in between.
    """
    with temporary_folder(links.sparkSession, "page-rank") as temp_dir:
        links = materialized(links, temp_dir)
        pages = materialized(
            links.selectExpr(
                "stack(2, source, 0L, count, target, count, 0L) AS (page, links_in, links_out)"
            )
            .groupBy("page")
            .agg(
                F.sum("links_in").alias("links_in"),
                F.sum("links_out").alias("links_out"),
            )
            .withColumn("node", _node_id("page"))
        )
        page_count, dangling_count = pages.agg(
            count("*"), expr("count_if(links_out = 0)")
        ).first()
        uniform_score = 1 / max(page_count, 1)
        pool_df = links.sparkSession.range(1).select(
            lit(_DANGLING_POOL_NODE).alias("node"),
            lit(dangling_count * uniform_score).alias("score"),
        )
        initial_scores = pages.select(
            "node", lit(uniform_score).alias("score")
        ).unionByName(pool_df)

        transitions = materialized(
            _build_transitions(links, pages, initial_scores, damping), temp_dir
        )
        hot_keys = HotKeys(transitions, ["node"])
        transitions = hot_keys.scatter(transitions, spread_by=["target"])
        scores = initial_scores
        for iteration in range(1, iterations + 1):
            contributions = hot_keys.join(transitions, scores).groupBy(
                col("target").alias("node")
            )
            scores = contributions.agg(expr("sum(base + weight * score) AS score"))
            if iteration == iterations or iteration % CHECKPOINT_INTERVAL == 0:
                scores = materialized(
                    scores, None if iteration == iterations else temp_dir
                )
    return pages.join(scores, "node").drop("node")


def _node_id(page_col: str) -> Column:
    """Hash a page URL to a 128-bit node ID to avoid shuffling long strings in each iteration."""
    return expr(f"unhex(left(sha2({page_col}, 256), 32))")


def _build_transitions(
    links: DataFrame, pages: DataFrame, initial_scores: DataFrame, damping: float
) -> DataFrame:
    """Build ``(node, target, weight, base)`` rows; each iteration gives the target ``base + weight * score(node)``."""
    edges = links.select(
        _node_id("source").alias("node"), _node_id("target").alias("target"), "count"
    )
    edges = join_lookup(
        edges, pages.select("node", "links_out"), ["node"], spread_by=["target"]
    ).select(
        "node", "target", (col("count") / col("links_out") * damping).alias("weight")
    )
    dangling_nodes = pages.filter("links_out = 0").selectExpr("node AS target")
    pool_in_edges = (
        join_lookup(
            edges, dangling_nodes, ["target"], spread_by=["node"], how="left_semi"
        )
        .groupBy("node", lit(_DANGLING_POOL_NODE).alias("target"))
        .agg(F.sum("weight").alias("weight"))
    )
    pool_out_edges = initial_scores.select(
        lit(_DANGLING_POOL_NODE).alias("node"),
        col("node").alias("target"),
        (col("score") * damping).alias("weight"),
        (col("score") * (1 - damping)).alias("base"),
    )
    return (
        edges.unionByName(pool_in_edges)
        .withColumn("base", lit(0.0))
        .unionByName(pool_out_edges)
    )
