"""Compute the result of loading batches sequentially, for all batches at once.

In a sequential load, a record is assigned to every entity that holds a linked record from an
earlier batch. Propagating entity ids along those chains on narrow rows gives the same master as
one load per batch, but reads and writes the wide tables only once. The number of iterations
depends on the longest chain rather than on the number of batches.

Entity ids propagate between link groups, not between individual records. A group of ``k``
records therefore contributes ``k`` rows to the loop, and its members are joined to the
entities only once, at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.operators.links import build_link_groups
from kinledger.operators.skew import lookup_join, skew_join, prefilter_by_keys
from kinledger.rules import Rules
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import fits_one_task


class Succession:
    """Directed links from earlier to later batches. A batch's ``turn`` is its load order."""

    def __init__(self, groups: DataFrame):
        self._givers = groups.filter("turn < last_turn").select("node", "group", "turn")
        self._takers = groups.filter("turn > first_turn").select(
            "node", "group", "turn"
        )

    @classmethod
    def among(cls, records: DataFrame, rules: Rules) -> "Succession | None":
        """Link records whose ``node`` increases with their batch; return None for one batch."""
        batch_order = materialize(
            records.groupBy("batch").agg(F.min("node").alias("turn"))
        )
        if len(batch_order.take(2)) < 2:
            return None
        return cls.by_turn(
            lookup_join(records, batch_order, ["batch"], ["node"]), rules
        )

    @classmethod
    def by_turn(cls, rows: DataFrame, rules: Rules) -> "Succession":
        """Link rows that each have a unique ``node`` and a ``turn``."""
        turn_bounds = {"first_turn": F.min("turn"), "last_turn": F.max("turn")}
        groups = build_link_groups(rows, rules, ["turn"], turn_bounds)
        return cls(materialize(groups.filter("first_turn < last_turn")))

    def successors(self) -> DataFrame:
        """Return the nodes linked to a record from an earlier batch."""
        return self._takers.select("node").distinct()

    def inherited(self, assignments: DataFrame) -> DataFrame:
        """Propagate ``assignments`` forward, returning ``node, entityid`` (not deduplicated)."""
        group_entities = self._offers(assignments)
        candidates = skew_join(
            self._takers, group_entities, ["group"], ["node"], ["entityid"]
        )
        return candidates.filter("turn > since").select("node", "entityid")

    def _offers(self, assignments: DataFrame) -> DataFrame:
        """Return ``group, entityid, since``: the turn from which a member belongs to the entity."""
        group_edges = materialize(self._crossings())
        seeds = lookup_join(assignments, self._givers, ["node"], ["entityid"]).groupBy(
            "group", "entityid"
        )
        known = frontier = materialize(seeds.agg(F.min("turn").alias("since")))
        while True:
            active_edges = group_edges
            if not fits_one_task(group_edges):
                active_edges = prefilter_by_keys(group_edges, frontier.select("group"))
            candidates = (
                skew_join(
                    frontier, active_edges, ["group"], ["entityid"], ["onward", "turn"]
                )
                .filter("turn > since")
                .groupBy(F.col("onward").alias("group"), "entityid")
                .agg(F.min("turn").alias("since"))
            )
            frontier = materialize(_filter_earlier_candidates(candidates, known))
            if frontier.isEmpty():
                return known
            known = known.unionByName(frontier)

    def _crossings(self) -> DataFrame:
        """Return ``group, onward, turn`` edges where a record propagates ids between two groups.

        A record belongs to at most one group per rule, which bounds the join's fan-out.
        """
        target_groups = self._givers.select("node", F.col("group").alias("onward"))
        return (
            self._takers.join(target_groups, "node")
            .filter("group != onward")
            .drop("node")
            .distinct()
        )


def _filter_earlier_candidates(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Keep candidates that are new or earlier than ``known``, prefiltering it to shuffle less."""
    if not fits_one_task(known):
        candidates = materialize(candidates)
        known = prefilter_by_keys(known, candidates.select("group"))
    known = known.toDF("known_group", "known_entityid", "known_since").hint("merge")
    is_known = F.expr(
        "group = known_group AND entityid = known_entityid AND since >= known_since"
    )
    return candidates.join(known, is_known, "left_anti")
