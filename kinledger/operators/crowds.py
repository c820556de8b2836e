"""Exact match aggregates that avoid enumerating the matches of hot keys.

A key shared by a million records and a million entities produces a trillion matches, but a
report on them has at most one row per record. Records with the same set of hot keys form a
group, called a *crowd*. The entities matching those keys are stored once per crowd instead of
once per record, and each record adds only the matches from its other keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import bit_at
from kinledger.operators.matching import (
    MATCH_KEY,
    build_entity_keys,
    aggregate_rule_hits,
    find_rule_hits,
    build_rule_keys,
)
from kinledger.operators.skew import (
    prefix_columns,
    find_hot_keys,
    lookup_join,
    skew_join,
    self_join_pairs,
)
from kinledger.rules import STANDARD_RULES, Rules
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize
from kinledger.sources.tables import empty_frame

# A key with more entities than this is hot, and its records are grouped into crowds.
CROWDED_KEY_ENTITIES = 256
# Pairing is quadratic in a record's entity count, so grouping pays off at a lower threshold.
CROWDED_FOR_PAIRING = 24


@dataclass(frozen=True)
class FactoredMatches:
    """All record-entity matches, factored into three compact tables.

    members: ``batch, id, crowd`` for each record that belongs to a crowd.
    shared: ``crowd, records, entityid, rules``, hot-key matches that apply to every member.
    own: ``batch, id, crowd, entityid, rules, shared_rules``, direct matches on a record's other
        keys. ``rules`` is the full bitmask; ``shared_rules`` is set if ``shared`` also has the match.
    """

    members: DataFrame
    shared: DataFrame
    own: DataFrame

    def per_record(self) -> DataFrame:
        """Count matching entities per record and exact rule mask, as ``batch, id, rules, pairs``.

        ``least_entityid`` is their minimum id, guaranteed only on a record's rows with most rules.
        """
        crowd_counts = self.shared.groupBy("crowd", "rules").agg(
            F.count("*").alias("pairs"), F.min("entityid").alias("entityid")
        )
        shared_counts = lookup_join(
            self.members, crowd_counts, ["crowd"], RECORD_KEY
        ).drop("crowd")
        return (
            shared_counts.unionByName(self._corrections())
            .groupBy(*RECORD_KEY, "rules")
            .agg(
                F.sum("pairs").alias("pairs"), F.min("entityid").alias("least_entityid")
            )
            .filter("pairs > 0")
        )

    def per_entity(self) -> DataFrame:
        """Count matching records per entity and exact rule mask, as ``entityid, rules, pairs``."""
        shared_counts = self.shared.select(
            "entityid", "rules", F.col("records").alias("pairs")
        )
        return (
            shared_counts.unionByName(self._corrections().drop(*RECORD_KEY))
            .groupBy("entityid", "rules")
            .agg(F.sum("pairs").alias("pairs"))
            .filter("pairs > 0")
        )

    def bridged_entities(self) -> DataFrame:
        """Return each pair of entities that have at least one matching record in common.

        ``shared_records`` counts those records. ``strength`` is the maximum, over those records,
        of the number of rules matched on the weaker side.
        """
        direct_matches = materialize(
            self.own.withColumn("strength", F.bit_count("rules"))
        )
        shared_matches = self.shared.withColumn("strength", F.bit_count("rules"))
        is_direct_only = F.col("shared_rules").isNull()

        # Pairs with an endpoint in a crowd's shared matches. Two shared entities join in both orders
        # but count once. A shared entity that a record also matches directly only affects strength.
        member_matches = direct_matches.filter(F.col("crowd").isNotNull()).groupBy(
            "crowd", "entityid"
        )
        endpoints = member_matches.agg(
            F.count_if(is_direct_only).alias("records"),
            F.max("strength").alias("strength"),
            F.lit(False).alias("is_listed"),
        ).unionByName(shared_matches.drop("rules").withColumn("is_listed", F.lit(True)))
        should_count = ~F.col("left_is_listed") | (
            F.col("left_entityid") < F.col("right_entityid")
        )
        crowd_pairs = skew_join(
            prefix_columns(endpoints, "left", keep=["crowd"]),
            prefix_columns(shared_matches, "right", keep=["crowd"]),
            ["crowd"],
            ["left_entityid"],
            ["right_entityid"],
        ).withColumn(
            "records", F.when(should_count, F.col("left_records")).otherwise(0)
        )

        # Count pairs among a record's direct matches unless they were already counted above.
        direct_endpoints = direct_matches.select(
            *RECORD_KEY, "entityid", "strength", is_direct_only.alias("is_extra")
        )
        direct_pairs = self_join_pairs(
            direct_endpoints, RECORD_KEY, ["entityid"]
        ).withColumn(
            "records", (F.col("left_is_extra") & F.col("right_is_extra")).cast("bigint")
        )

        columns = [
            "left_entityid",
            "right_entityid",
            "left_strength",
            "right_strength",
            "records",
        ]
        return (
            crowd_pairs.select(columns)
            .union(direct_pairs.select(columns))
            .filter("left_entityid != right_entityid")
            .groupBy(
                F.least("left_entityid", "right_entityid").alias("left_entityid"),
                F.greatest("left_entityid", "right_entityid").alias("right_entityid"),
            )
            .agg(
                F.sum("records").alias("shared_records"),
                F.max(F.least("left_strength", "right_strength")).alias("strength"),
            )
        )

    def _corrections(self) -> DataFrame:
        """Return count deltas per direct match: +1 for its full mask, -1 for any shared mask."""
        one = F.lit(1).cast("bigint")
        deltas = F.stack(F.lit(2), "rules", one, "shared_rules", -one).alias(
            "rules", "pairs"
        )
        return self.own.select(*RECORD_KEY, "entityid", deltas).filter(
            F.col("rules").isNotNull()
        )


def factor_matches(
    records: DataFrame,
    master: DataFrame,
    rules: Rules = STANDARD_RULES,
    for_pairing: bool = False,
) -> FactoredMatches:
    """Match deduplicated, cleansed ``records`` to the master and return the factored result."""
    record_keys = build_rule_keys(records, rules, RECORD_KEY)
    entity_keys = build_entity_keys(master, rules)
    threshold = CROWDED_FOR_PAIRING if for_pairing else CROWDED_KEY_ENTITIES
    hot_keys = find_hot_keys(
        MATCH_KEY, (entity_keys, ["entityid"]), threshold=threshold
    )
    if hot_keys is None:
        return _wrap_unfactored_matches(
            aggregate_rule_hits(find_rule_hits(record_keys, entity_keys))
        )

    # A record has at most one key per rule, which bounds the size of the collected list.
    key_list = F.sort_array(F.collect_list(F.struct(*MATCH_KEY)))
    members = materialize(
        hot_keys.only(record_keys)
        .groupBy(RECORD_KEY)
        .agg(key_list.alias("keys"))
        .withColumn("crowd", F.unhex(F.sha2(F.to_json("keys"), 224)))
    )
    crowd_keys = (
        members.groupBy("crowd", "keys")
        .agg(F.count("*").alias("records"))
        .select("crowd", "records", F.inline("keys"))
    )
    shared_matches = materialize(
        find_rule_hits(crowd_keys, hot_keys.only(entity_keys), ["crowd"])
        .groupBy("crowd", "records", "entityid")
        .agg(F.bit_or(bit_at("rule_no")).alias("rules"))
    )
    members = members.drop("keys")
    direct_matches = aggregate_rule_hits(
        find_rule_hits(hot_keys.without(record_keys), hot_keys.without(entity_keys))
    )
    direct_matches = materialize(direct_matches.join(members, RECORD_KEY, "left"))
    shared_rules = shared_matches.select(
        "crowd", "entityid", F.col("rules").alias("shared_rules")
    )
    enriched_matches = lookup_join(
        direct_matches, shared_rules, ["crowd", "entityid"], RECORD_KEY, "left"
    )
    all_rules = F.col("rules").bitwiseOR(F.coalesce("shared_rules", F.lit(0)))
    return FactoredMatches(
        members, shared_matches, enriched_matches.withColumn("rules", all_rules)
    )


def _wrap_unfactored_matches(matches: DataFrame) -> FactoredMatches:
    spark = matches.sparkSession
    null_col = F.lit(None)
    return FactoredMatches(
        members=empty_frame(spark, "batch string, id bigint, crowd binary"),
        shared=empty_frame(
            spark, "crowd binary, records bigint, entityid bigint, rules bigint"
        ),
        own=matches.withColumns(
            {"crowd": null_col.cast("binary"), "shared_rules": null_col.cast("bigint")}
        ),
    )
