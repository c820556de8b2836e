"""The crosswalk maps each entity to its survivor, the minimum id in its connected component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.operators.components import connected_components, with_component
from kinledger.operators.links import build_star_edges
from kinledger.operators.master_rows import get_max_id
from kinledger.operators.matching import MATCH_KEY, build_rule_keys
from kinledger.operators.skew import lookup_join, with_group_totals
from kinledger.rules import STANDARD_RULES, Rules
from kinledger.sources.scratch import materialize


def build_crosswalk(master: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return ``entityid, survivor_id, group_size`` for every entity in the master."""
    nodes = master.withColumnRenamed("entityid", "node")
    edges = build_star_edges(build_rule_keys(nodes, rules, ["node"]).distinct())
    labelled = with_component(nodes.select("node").distinct(), edges)
    aggregations = {"survivor_id": F.min("node"), "group_size": F.count("*")}
    grouped = with_group_totals(labelled, ["component"], ["node"], aggregations)
    return grouped.select(F.col("node").alias("entityid"), *aggregations)


def get_changes_from_master(
    crosswalk: DataFrame, master: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return ``entityid, old_survivor_id, new_survivor_id`` to sync the crosswalk with the master.

    ``old_survivor_id`` is null for new entities. Groups can merge but never split.
    """
    nodes, crosswalk_nodes = (
        df.withColumnRenamed("entityid", "node") for df in (master, crosswalk)
    )
    match_edges = build_star_edges(build_rule_keys(nodes, rules, ["node"]).distinct())
    edges = match_edges.union(crosswalk_nodes.filter("node != survivor_id"))
    labelled = with_component(
        nodes.select("node").distinct().join(crosswalk_nodes, "node", "full"), edges
    )
    merged = with_group_totals(
        labelled, ["component"], ["node"], {"least": F.min("node")}
    )
    return merged.filter("survivor_id IS DISTINCT FROM least").selectExpr(
        "node AS entityid", "survivor_id AS old_survivor_id", "least AS new_survivor_id"
    )


def get_changes_from_records(
    crosswalk: DataFrame,
    master: DataFrame,
    records: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return ``entityid, old_survivor_id, new_survivor_id`` where new records merge groups.

    The graph covers only the records and the survivors they link to. One entity represents
    each stored key, because all entities that share a key are already in the same group.
    """
    record_node_id = F.monotonically_increasing_id() + get_max_id(master) + 1
    new_nodes = materialize(records.withColumn("node", record_node_id))
    stored_keys = build_rule_keys(master, rules, ["entityid"]).groupBy(MATCH_KEY)
    keys = build_rule_keys(new_nodes, rules, ["node"]).unionByName(
        stored_keys.agg(F.min("entityid").alias("node"))
    )
    match_edges = materialize(build_star_edges(keys))
    survivor_edges = crosswalk.selectExpr("survivor_id AS node", "entityid AS hub")
    edges = match_edges.unionByName(
        survivor_edges.join(match_edges.select("hub").distinct(), "hub")
    )

    aggregations = {"new_survivor_id": F.min("node")}
    merged = with_group_totals(
        connected_components(edges), ["component"], ["node"], aggregations
    )
    survivor_changes = merged.filter("node != new_survivor_id").withColumnRenamed(
        "node", "survivor_id"
    )
    return lookup_join(
        crosswalk, survivor_changes, ["survivor_id"], ["entityid"]
    ).selectExpr("entityid", "survivor_id AS old_survivor_id", "new_survivor_id")
