"""Cluster records with clerical review overrides that add or remove individual links.

A link group is an implicit clique, so there is no edge list to drop a removed link from. Instead,
each group is spanned from several hubs: the member with the fewest removed links, and the members
unlinked from it. If that member has d removed links, the group has at least d / 2 overrides per
member, so the edge count is linear in members and overrides rather than in member pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.pairs import LEFT_RECORD, PAIR_KEY, RIGHT_RECORD
from kinledger.operators.record_graph import RecordGraph
from kinledger.operators.skew import prefix_columns, lookup_join, skew_join
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize

_BIDIRECTIONAL_EDGES_EXPR = (
    "stack(2, left_node, right_node, right_node, left_node) AS (node, hub)"
)
_ROOT_KEY = ["root_batch", "root_id"]


def apply_cluster_overrides(
    graph: RecordGraph, overrides: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each record's customer, and the pairs marked as non-matches that still share one.

    ``overrides`` has one ``same_person`` value per pair. Pairs with an unknown record are ignored.
    """
    pairs = materialize(
        _join_pair_records(overrides, graph.records.select("node", *RECORD_KEY))
    )
    non_matches = pairs.filter("NOT same_person")
    links = _build_spanning_edges(
        graph.groups.select("group", "node"),
        non_matches.selectExpr(_BIDIRECTIONAL_EDGES_EXPR),
    )
    clusters = graph.cluster_by(
        links.union(pairs.filter("same_person")["left_node", "right_node"])
    )

    clustered_pairs = _join_pair_records(
        non_matches, clusters.select(*RECORD_KEY, "root", *_ROOT_KEY)
    )
    conflicts = materialize(clustered_pairs.filter("left_root = right_root"))
    conflict_counts = (
        conflicts.selectExpr(_BIDIRECTIONAL_EDGES_EXPR).groupBy("node").count()
    )
    customers = clusters.join(conflict_counts, "node", "left").selectExpr(
        *RECORD_KEY,
        *_ROOT_KEY,
        "cluster_size AS customer_size",
        "nvl(count, 0) AS conflicts",
    )
    return customers, conflicts.selectExpr(
        *PAIR_KEY, *[f"left_{name} AS {name}" for name in _ROOT_KEY]
    )


def _join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    pairs = lookup_join(
        pairs, prefix_columns(records, "left"), LEFT_RECORD, RIGHT_RECORD
    )
    return lookup_join(
        pairs, prefix_columns(records, "right"), RIGHT_RECORD, LEFT_RECORD
    )


def _build_spanning_edges(members: DataFrame, removed_edges: DataFrame) -> DataFrame:
    """Build ``node, hub`` edges with the connectivity of the groups minus ``removed_edges``."""
    removals = lookup_join(removed_edges, members, ["node"], ["hub"])
    removals = materialize(
        lookup_join(removals, members.toDF("group", "hub"), ["group", "hub"], ["node"])
    )
    centre_node = F.min(F.struct(F.coalesce("count", F.lit(0)), "node"))["node"].alias(
        "node"
    )
    removal_counts = members.join(
        removals.groupBy("group", "node").count(), ["group", "node"], "left"
    )
    centres = removal_counts.groupBy("group").agg(centre_node)
    unlinked_nodes = removals.join(centres, ["group", "node"], "left_semi").select(
        "group", "hub"
    )
    hubs = materialize(unlinked_nodes.union(centres))
    edges = skew_join(members, hubs, ["group"], ["node"], ["hub"]).select("node", "hub")
    return (
        edges.filter("node != hub")
        .distinct()
        .join(removed_edges, ["node", "hub"], "left_anti")
    )
