"""Shortest paths and bridges in the graph of link groups.

Both use breadth-first search (BFS). Clusters of up to ``MAX_CLUSTER_IN_TASK`` nodes are searched
in memory, many per task, at the cost of a single shuffle. Larger clusters are never collected
into one task: they are searched with distributed joins, one iteration per BFS level.

``members`` is the output of ``build_link_groups`` plus each node's ``root`` (the minimum node in
its cluster) and the ``cluster_size``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.operators import in_task
from kinledger.operators.skew import lookup_join
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import get_shuffle_partitions

MAX_CLUSTER_IN_TASK = 50_000
ROWS_PER_BUNDLE = 200_000
# The distributed BFS prunes visited nodes each time it completes this many iterations.
STEPS_BETWEEN_SWEEPS = 4


def find_shortest_paths(members: DataFrame, is_source: Column) -> DataFrame:
    """Return ``node, hops, source`` for each reachable node's nearest source (smallest on ties)."""
    flagged = members.withColumn("is_source", is_source)
    paths = _dispatch_by_cluster_size(
        flagged.select("node", "group", "is_source", "root", "cluster_size"),
        in_task.PATH_COLUMNS,
        in_task.shortest_paths,
        lambda large_clusters: reduce(
            DataFrame.union, _compute_bfs_levels(large_clusters)
        ),
    )
    return paths.select("node", F.col("hops").cast("int"), "source")


def find_bridges(members: DataFrame) -> DataFrame:
    """Find the links whose removal would disconnect a cluster.

    Each bridge is a ``node`` and its ``parent`` in the BFS tree, with the ``rules`` that link
    them, the ``branch_size`` on the node's side and the ``cluster_size``.

    Each group membership gets a pseudorandom tag, which is XOR-ed into its node and the group's
    hub. In the XOR over a subtree, groups entirely inside or outside it cancel out. If the
    result equals the tag of the two-node group above the subtree, that link is a bridge
    (Pritchard and Thurimella, "Fast computation of small cuts via cycle space sampling",
    2011). An incorrect result requires a 64-bit hash collision.
    """
    flagged = members.withColumn("is_source", F.col("node") == F.col("root"))
    subtrees = _dispatch_by_cluster_size(
        flagged.select("node", "group", "hub", "is_source", "root", "cluster_size"),
        in_task.BRANCH_COLUMNS,
        in_task.loose_branches,
        _find_bridge_subtrees,
    )
    links = members.filter("size = 2").withColumnRenamed("group", "via")
    return subtrees.join(links, ["node", "via"]).select(
        "node", "parent", "rules", "branch_size", "cluster_size"
    )


def _dispatch_by_cluster_size(
    members: DataFrame,
    columns: Sequence[str],
    in_task_fn: Callable[[pa.Table], pa.Table],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    is_small = F.col("cluster_size") <= MAX_CLUSTER_IN_TASK
    small_row_count, large_row_count = members.agg(
        F.count_if(is_small), F.count_if(~is_small)
    ).first()
    num_buckets = max(
        get_shuffle_partitions(members), small_row_count // ROWS_PER_BUNDLE
    )
    result = (
        members.filter(is_small)
        .groupBy(F.pmod(F.xxhash64("root"), F.lit(num_buckets)))
        .applyInArrow(in_task_fn, ", ".join(f"{name} bigint" for name in columns))
    )
    if large_row_count:
        result = result.union(
            distributed_fn(materialize(members.filter(~is_small))).select(*columns)
        )
    return result


def _compute_bfs_levels(members: DataFrame) -> list[DataFrame]:
    """Return one DataFrame of nodes per distance from the sources, with their parent pointers."""
    sources = members.filter("is_source").selectExpr(
        "node",
        "bigint(NULL) AS parent",
        "bigint(NULL) AS via",
        "0L AS hops",
        "node AS source",
    )
    levels = [materialize(sources.distinct())]
    members = members.select("node", F.col("group").alias("via"))
    while not levels[-1].isEmpty():
        frontier_groups = (
            members.join(levels[-1].select("node", "source"), "node")
            .groupBy("via")
            .agg(
                F.min(F.struct("source", F.col("node").alias("parent"), "via")).alias(
                    "way"
                )
            )
        )
        # The graph is undirected, so a neighbour is either unvisited or in the last two levels.
        recently_visited = reduce(DataFrame.union, levels[-2:])
        next_level = (
            lookup_join(members, frontier_groups, ["via"], ["node"])
            .groupBy("node")
            .agg(F.min("way").alias("way"))
            .join(recently_visited, "node", "left_anti")
            .selectExpr(
                "node", "way.parent", "way.via", f"{len(levels)}L AS hops", "way.source"
            )
        )
        levels.append(materialize(next_level))
        if (len(levels) - 1) % STEPS_BETWEEN_SWEEPS == 0:
            visited = reduce(DataFrame.union, levels[-STEPS_BETWEEN_SWEEPS - 1 : -1])
            members = materialize(members.join(visited, "node", "left_anti"))
    return levels


def _find_bridge_subtrees(members: DataFrame) -> DataFrame:
    tagged_endpoints = members.select(
        F.xxhash64("node", "group").alias("tag"),
        F.explode(F.array("node", "hub")).alias("node"),
    )
    tags = materialize(
        tagged_endpoints.groupBy("node").agg(F.bit_xor("tag").alias("tag"))
    )
    subtrees: list[DataFrame] = []
    for level in reversed(_compute_bfs_levels(members)[1:]):
        totals = level.join(tags, "node").withColumn(
            "branch_size", F.lit(1).cast("bigint")
        )
        if subtrees:
            children = subtrees[-1].groupBy(F.col("parent").alias("node"))
            child_totals = children.agg(
                F.bit_xor("tag").alias("tags"), F.sum("branch_size").alias("nodes")
            )
            totals = totals.join(child_totals, "node", "left").selectExpr(
                *level.columns,
                "tag ^ coalesce(tags, 0) AS tag",
                "branch_size + coalesce(nodes, 0) AS branch_size",
            )
        subtrees.append(materialize(totals))
    link_tag = F.xxhash64(F.greatest("node", "parent"), "via")
    return reduce(DataFrame.union, subtrees).filter(F.col("tag") == link_tag)
