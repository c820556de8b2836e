"""Model feed records as a graph, with edges between records that match on a rule."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dial_plans import DialPlans
from kinledger.functions.keys import bit_at, has_all_bits
from kinledger.operators.cleansing import cleanse, prepare_for_cleansing
from kinledger.operators.components import connected_components, with_component
from kinledger.operators.links import build_link_groups
from kinledger.operators.matching import explode_rule_numbers
from kinledger.operators.numbering import ORDINAL, distinct_with_ordinal
from kinledger.operators.pair_patterns import count_linked_pairs
from kinledger.operators.skew import prefix_columns, lookup_join, with_group_totals
from kinledger.rules import STANDARD_RULES, Rules, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize


class RecordGraph:
    """Lazily computed, cached views of a record graph.

    Records are numbered by batch and id, so graph operations run on integer node IDs and the
    smallest ``node`` is the earliest record. ``records`` holds the cleansed fields that the rules
    compare, plus any additional ``fields``.
    """

    def __init__(
        self,
        feed: DataFrame,
        plans: DialPlans,
        fields: Sequence[str] = (),
        rules: Rules = STANDARD_RULES,
    ):
        required_fields = list(dict.fromkeys([*fields, *get_rule_fields(rules)]))
        rows = feed.select(prepare_for_cleansing(feed, required_fields).columns)
        numbered = distinct_with_ordinal(rows, RECORD_KEY)
        self.rules = rules
        self.records = materialize(
            cleanse(numbered, plans).withColumnRenamed(ORDINAL, "node")
        )

    @cached_property
    def groups(self) -> DataFrame:
        """The link group memberships of each node."""
        return materialize(build_link_groups(self.records, self.rules))

    @cached_property
    def clusters(self) -> DataFrame:
        """The cluster assignment of each record, with the same schema as ``cluster_by``."""
        return self.cluster_by(
            self.groups.filter("node != hub").select("node", "hub").distinct()
        )

    @cached_property
    def members(self) -> DataFrame:
        """``groups`` joined with the ``root`` and ``cluster_size`` needed for graph traversal."""
        return materialize(
            self.groups.join(self.clusters["node", "root", "cluster_size"], "node")
        )

    def cluster_by(self, edges: DataFrame) -> DataFrame:
        """Return ``node, batch, id`` with each record's connected component under ``edges``.

        Each cluster has its earliest record (``root, root_batch, root_id``) and ``cluster_size``.
        """
        labelled = with_component(self.records.select("node", *RECORD_KEY), edges)
        aggregations = {
            "least": F.min(F.struct("node", *RECORD_KEY)),
            "cluster_size": F.count("*"),
        }
        return materialize(
            with_group_totals(labelled, ["component"], ["node"], aggregations)
            .select("node", *RECORD_KEY, "least.*", "cluster_size")
            .toDF("node", *RECORD_KEY, "root", "root_batch", "root_id", "cluster_size")
        )

    def clusters_without_each_rule(self) -> DataFrame:
        """Return ``rule_no, cluster_size`` for each multi-record cluster with that rule disabled.

        Edges backed by several rules remain when any one is disabled, so their components are
        first contracted into cores. Only the edges between cores are replicated per rule, and a
        single connected components run covers all rules.
        """
        num_rules = len(self.rules)
        is_multi_rule = F.bit_count("rules") > 1
        links = materialize(_merge_links(self.groups))
        nodes = self.groups.select("node").distinct()
        cores = materialize(
            with_component(nodes, links.filter(is_multi_rule).select("node", "hub"))
        )
        core_sizes = materialize(
            cores.groupBy(F.col("component").alias("core")).count()
        )

        single_rule_links = links.filter(~is_multi_rule)
        for endpoint, other in (("hub", "node"), ("node", "hub")):
            single_rule_links = lookup_join(
                single_rule_links,
                cores.withColumnRenamed("node", endpoint),
                [endpoint],
                [other],
            )
            single_rule_links = single_rule_links.selectExpr(
                f"component AS {endpoint}", other, "rules"
            )
        edges = (
            _merge_links(single_rule_links)
            .select("*", explode_rule_numbers(self.rules))
            .filter(F.col("rules") != bit_at("rule_no"))
            .selectExpr(
                *[
                    f"{endpoint} * {num_rules} + rule_no AS {endpoint}"
                    for endpoint in ("node", "hub")
                ]
            )
        )
        components = connected_components(edges).selectExpr(
            f"node div {num_rules} AS core",
            f"int(node % {num_rules}) AS rule_no",
            "component",
        )
        grouped_cores = components.join(core_sizes, "core").groupBy(
            "rule_no", "component"
        )
        membership_masks = components.groupBy("core").agg(
            F.bit_or(bit_at("rule_no")).alias("copies")
        )
        isolated_cores = (
            core_sizes.filter("count > 1")
            .join(membership_masks, "core", "left")
            .select("*", explode_rule_numbers(self.rules))
            .filter(
                F.isnull("copies") | ~has_all_bits(F.col("copies"), bit_at("rule_no"))
            )
        )
        cluster_sizes = grouped_cores.agg(F.sum("count").alias("cluster_size")).drop(
            "component"
        )
        return cluster_sizes.union(isolated_cores.select("rule_no", "count"))

    def linked_pairs(
        self, fields: Sequence[str], per_cluster: bool = False
    ) -> DataFrame:
        """Count directly linked pairs by agreement on ``fields``, and optionally by ``root``."""
        members, group_by = (
            (self.members, ["root"]) if per_cluster else (self.groups, [])
        )
        with_fields = materialize(
            members.join(self.records.select("node", *fields), "node")
        )
        return count_linked_pairs(with_fields, self.rules, fields, group_by)

    def name_records(
        self, rows: DataFrame, side: str, row_id: Sequence[str]
    ) -> DataFrame:
        """Add ``<side>_batch`` and ``<side>_id`` for the node in the column ``<side>_node``."""
        record_keys = prefix_columns(self.records.select("node", *RECORD_KEY), side)
        return lookup_join(rows, record_keys, [f"{side}_node"], row_id)


def _merge_links(links: DataFrame) -> DataFrame:
    """Drop self-loops and return one row per ``node, hub`` with the combined ``rules`` bitmask."""
    return (
        links.filter("node != hub")
        .groupBy("node", "hub")
        .agg(F.bit_or("rules").alias("rules"))
    )
