"""Build connected components of duplicates from candidate groups, without enumerating all pairs within a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from hitlake.llm.frames import aggregate_for_skew_join
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized

TILE_KEYS = ("group", "low_block", "high_block")


def union_find(edges: DataFrame, folder: HadoopFolder) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots have no row.

    In each iteration, every node takes its smallest neighbour as its parent and then shortcuts to its grandparent,
    while its other edges are rewired to the parents of both endpoints (Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components", 2019). The edge count never grows, and n nodes need O(log^2 n) iterations in
    the worst case.
    """
    forest = materialized(
        _normalize_edges(edges.toDF("one", "other").withColumn("moved", lit(True))),
        folder,
    )
    while not forest.filter("moved").isEmpty():
        parents = aggregate_for_skew_join(forest, ["node"], F.min("root"))
        joined = forest.join(parents.toDF("node", "parent"), "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        updated_edges = joined.selectExpr(
            "IF(root = parent, node, parent) AS one",
            "coalesce(above, root) AS other",
            "root != parent OR above IS NOT NULL AS moved",
        )
        forest = materialized(_normalize_edges(updated_edges), folder)
    return forest.drop("moved")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    return (
        edges.filter("one != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


def find_connected_components(
    leader_pairs: DataFrame,
    non_leaders: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    verify_tiles: Callable[[DataFrame], DataFrame],
    tile_weight: int,
    folder: HadoopFolder,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the components that verifying all pairs within each group would produce, in ``union_find`` format.

    Each member is first compared only with its group's leader (``leader_pairs``), which merges a group of duplicates in
    linear time. Of the ``non_leaders(group, node, weight)``, only the minority members, those still outside their
    group's largest component, must then be compared with all others. These comparisons run in tiles: pairs of blocks
    with a weight of about ``tile_weight`` each.

    ``verify_pairs`` filters node pairs to those that are edges. ``verify_tiles`` receives each ``node`` with its
    ``root``, ``block`` and ``TILE_KEYS``, and returns edges that connect all similar nodes across a tile's two blocks.

    When the minority members exceed one block, the tile count grows quadratically with group size. ``regroup`` receives
    each ``node`` of these oversized groups with its ``root`` and ``weight``, and returns finer groups for ``in_tiles``
    without losing any edge between those nodes.
    """
    components = union_find(verify_pairs(leader_pairs.distinct()), folder)
    with_roots = non_leaders.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = materialized(
        with_minority_weight(materialized(with_roots, folder)), folder
    )
    oversized_groups = members.filter(col("strays") > tile_weight)
    if regroup and not oversized_groups.isEmpty():
        regrouped = regroup(
            materialized(
                oversized_groups.select("node", "root", "weight").distinct(), folder
            )
        )
        members = regrouped.unionByName(
            members.filter(col("strays") <= tile_weight).select(regrouped.columns)
        )
    tiles = materialized(in_tiles(members, tile_weight), folder)
    if tiles.isEmpty():
        return components
    tile_edges = materialized(verify_tiles(tiles), folder).toDF("one", "other")
    if tile_edges.isEmpty():
        return components
    merged_roots = union_find(
        _resolve_roots(
            _resolve_roots(tile_edges, "one", components), "other", components
        ),
        folder,
    )
    return materialized(
        _resolve_roots(components, "root", merged_roots).unionByName(merged_roots),
        folder,
    )


def _resolve_roots(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF(column, "found"), column, "left")
    return joined.withColumn(column, coalesce("found", column)).drop("found")


def with_minority_weight(members: DataFrame) -> DataFrame:
    """Filter ``members(group, root, weight)`` to groups with multiple components, and add ``seeks`` and ``strays``.

    ``seeks`` flags members outside their group's largest component. ``strays`` is their total weight in the group.
    """
    component_weights = members.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    largest_root = expr("max(struct(weight, root)).root")
    minority_weight = expr("sum(weight) - max(weight)")
    groups = aggregate_for_skew_join(
        component_weights,
        ["group"],
        largest_root.alias("main_root"),
        minority_weight.alias("strays"),
    ).filter("strays > 0")
    return (
        members.join(groups, "group")
        .withColumn("seeks", expr("root != main_root"))
        .drop("main_root")
    )


def in_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Hash-partition each group into blocks and replicate every member to the tiles that include its block.

    Probe members (``seeks``) go into the group's first blocks, which are paired with every block. The remaining blocks
    are paired only with the probe blocks.
    """
    block_counts = (
        expr(f"ceil(sum(IF(seeks, weight, 0)) / {tile_weight}) AS first_blocks"),
        expr(f"ceil(sum(IF(seeks, 0, weight)) / {tile_weight}) AS later_blocks"),
    )
    groups = aggregate_for_skew_join(members, ["group"], *block_counts).filter(
        "first_blocks > 0"
    )
    block_assignments = members.join(groups, "group").selectExpr(
        "group",
        "node",
        "root",
        "IF(seeks, pmod(hash(node), first_blocks), first_blocks + pmod(hash(node), later_blocks)) AS block",
        "explode(sequence(0, first_blocks - 1 + IF(seeks, later_blocks, 0))) AS other",
    )
    return block_assignments.selectExpr(
        "group",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "block",
        "node",
        "root",
    )
