"""Connected components, shortest distances and node heights, computed with iterative joins and aggregations.

No step collects a node's adjacency list, so high-degree nodes are safe. Every iteration is materialized
to the shared scratch directory, which truncates the lineage and tolerates executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    stack,
    struct,
    xxhash64,
    zeroifnull,
)

from meterbook.operators.joins import fan_out_join, spread_join, with_group_aggregates
from meterbook.operators.unions import union_all
from meterbook.sources.scratch import materialize

# Most searches converge within this many iterations, and shortcut edges would only slow them down.
PASSES_WITHOUT_SHORTCUTS = 8
_MAX_DOUBLINGS = 20

# Compact the accumulated frontiers into one DataFrame once there are more than this, to keep query plans small.
_MAX_FRONTIERS = 16


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of nodes linked, directly or transitively, by shared ``tie`` values.

    Each iteration contracts every node into the one with the lowest random priority within two hops
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions"), so the
    number of iterations is logarithmic in a component's size, regardless of its diameter.

    Args:
        links: Rows of (node, tie), of any orderable types. Nodes with the same ``tie`` are connected.

    Returns:
        (node, component) for each node that has a neighbour. A component's ID is one of its nodes,
        so an isolated node can be used as its own component ID.
    """
    # Linking each node to its tie's minimum node gives the same connectivity as linking all pairs.
    star_edges = with_group_aggregates(links, ["tie"], F.min("node").alias("other"))
    edges = _build_undirected_edges(star_edges)
    contractions = []
    for seed in count():
        if edges.isEmpty():
            break
        contraction = materialize(_min_priority_within_two_hops(edges, seed))
        contractions.append(contraction)
        for _ in range(2):
            labeled_edges = spread_join(edges, contraction, ["node"])
            edges = labeled_edges.select(
                col("other").alias("node"), col("component").alias("other")
            )
        edges = _build_undirected_edges(edges)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved = spread_join(
            contraction, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _build_undirected_edges(pairs: DataFrame) -> DataFrame:
    """Return distinct (node, other) edges in both directions, without self-loops."""
    both_directions = stack(lit(2), "node", "other", "other", "node").alias(
        "node", "other"
    )
    return materialize(pairs.filter("node != other").select(both_directions).distinct())


def _min_priority_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    min_priority_node = min_by(
        "component", struct(xxhash64(lit(seed), "component"), "component")
    )
    one_hop_labels = (
        edges.select("node", explode(array("node", "other")).alias("component"))
        .groupBy("node")
        .agg(min_priority_node.alias("component"))
    )
    labeled_edges = spread_join(edges, one_hop_labels, ["node"])
    return labeled_edges.groupBy(col("other").alias("node")).agg(
        min_priority_node.alias("component")
    )


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over nodes linked by shared ``tie`` values.

    Each iteration propagates distances from the frontier to its neighbours, until no distance improves.
    Deep searches also use shortcut edges that double in length each iteration, so long chains converge
    quickly. Every shortcut corresponds to a real walk, so distances stay exact. Each iteration writes
    only the nodes that improved.

    Args:
        links: Distinct rows of (node, tie).
        origins: Rows of (tie, origin), giving each starting ``tie`` and its label.

    Returns:
        (node, hops, origin) for each reachable node. A node with a starting ``tie`` is one hop
        away. Among equidistant origins, the smallest is chosen.
    """
    shared_links = materialize(
        spread_join(
            links,
            links.groupBy("tie").count().filter("count > 1"),
            ["tie"],
            "left_semi",
        )
    )
    start_nodes = spread_join(links, origins, ["tie"]).selectExpr(
        "node", "1 AS hops", "origin", "true AS is_fresh"
    )
    frontier = materialize(_select_nearest_candidates(start_nodes, "node"))
    visited = []
    shortcuts = []
    for iteration in count(1):
        visited.append(frontier.withColumn("is_fresh", lit(False)))
        if frontier.isEmpty():
            return _select_nearest_candidates(union_all(visited), "node").drop(
                "is_fresh"
            )
        if len(visited) > _MAX_FRONTIERS:
            visited = [
                materialize(_select_nearest_candidates(union_all(visited), "node"))
            ]
        link_distances = _select_nearest_candidates(
            spread_join(shared_links, frontier, ["node"]), "tie"
        )
        candidate_dfs = [
            spread_join(shared_links, link_distances, ["tie"]).withColumn(
                "length", lit(1)
            )
        ]
        if iteration > PASSES_WITHOUT_SHORTCUTS:
            if len(shortcuts) < _MAX_DOUBLINGS:
                shortcuts.append(
                    _build_shortcut_edges(
                        shortcuts[-1] if shortcuts else shared_links,
                        length=2 ** len(shortcuts),
                    )
                )
            frontier_shortcuts = spread_join(union_all(shortcuts), frontier, ["node"])
            candidate_dfs.append(frontier_shortcuts.withColumn("node", col("tie")))
        candidates = union_all(df.drop("tie") for df in candidate_dfs).withColumn(
            "hops", expr("hops + length")
        )
        frontier = materialize(
            _select_nearest_candidates(
                union_all([*visited, candidates]), "node"
            ).filter("is_fresh")
        )


def _select_nearest_candidates(candidates: DataFrame, key: str) -> DataFrame:
    """Select the nearest candidate per ``key``. If it only equals a known result, ``is_fresh`` is false."""
    return (
        candidates.groupBy(key)
        .agg(F.min(struct("hops", "origin", "is_fresh")).alias("best"))
        .select(key, "best.*")
    )


def _build_shortcut_edges(links: DataFrame, length: int) -> DataFrame:
    """Build one bidirectional shortcut edge per ``tie``, between its minimum and maximum nodes.

    Shortcuts are returned as (node, tie) with the destination in ``tie``, so applying this function to
    its own output doubles their length.
    """
    endpoints = links.groupBy("tie").agg(
        F.min("node").alias("node"), F.max("node").alias("other")
    )
    return (
        _build_undirected_edges(endpoints)
        .toDF("node", "tie")
        .withColumn("length", lit(length))
    )


def compute_node_heights(edges: DataFrame) -> DataFrame:
    """Compute the length of the longest path from each parent to a leaf in a (parent, child) DAG.

    The lowest levels are removed one at a time, which is sufficient for most graphs. Any remaining
    levels are handled by path doubling, so the number of iterations is logarithmic in the depth.
    Returns (node, height), excluding leaf nodes.
    """
    levels = []
    for _ in range(PASSES_WITHOUT_SHORTCUTS):
        levels.append(
            edges.select(
                col("parent").alias("child"), lit(1).alias("height")
            ).distinct()
        )
        edges = materialize(spread_join(edges, levels[-1], ["child"], "left_semi"))
        if edges.isEmpty():
            break
    else:
        levels.append(_compute_heights_by_doubling(edges))
    return (
        union_all(levels)
        .groupBy(col("child").alias("node"))
        .agg(F.sum("height").cast("int").alias("height"))
    )


def _compute_heights_by_doubling(paths: DataFrame) -> DataFrame:
    """Return (child, height) for each parent. Paths of length n extend the known heights from below n to below 2n."""
    heights = paths.select("child", lit(0).alias("height")).limit(0)
    length = 1
    while not paths.isEmpty():
        extended_heights = spread_join(paths, heights, ["child"], "left").select(
            "parent", zeroifnull("height") + length
        )
        heights = materialize(
            heights.union(extended_heights)
            .groupBy("child")
            .agg(F.max("height").alias("height"))
        )
        incoming = paths.withColumnRenamed("child", "middle")
        outgoing = paths.withColumnRenamed("parent", "middle")
        paths = materialize(
            fan_out_join(incoming, outgoing, ["middle"]).drop("middle").distinct()
        )
        length = 2 * length
    return heights
