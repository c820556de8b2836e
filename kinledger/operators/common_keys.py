"""Matching and scoring based on the frequency of the matched values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.operators.matching import (
    MATCH_KEY,
    build_entity_keys,
    aggregate_rule_hits,
    match_entities,
    build_rule_keys,
)
from kinledger.operators.skew import lookup_join, with_group_totals
from kinledger.rules import STANDARD_RULES, Rules
from kinledger.schema import IDENTITY_FIELDS, RECORD_KEY
from kinledger.sources.scratch import materialize


def match_by_rare_keys(
    records: DataFrame,
    master: DataFrame,
    max_entities: int,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Match records on keys shared by at most ``max_entities`` entities.

    In the result, ``rules`` is the bitmask of rules that match on a rare key, and ``cut_rules``
    of those that match on a common key. Common keys are only checked for pairs that already
    match, which avoids a many-to-many join between their records and entities.
    """
    aggregations = {"entities": F.count("*")}
    entity_keys = materialize(
        with_group_totals(
            build_entity_keys(master, rules), MATCH_KEY, ["entityid"], aggregations
        )
    )
    is_common = F.col("entities") > max_entities
    common_keys = entity_keys.filter(is_common).select(*MATCH_KEY, "entityid")

    # Collapse each common key to a single lookup row with a null entity id.
    key_lookup = entity_keys.select(
        *MATCH_KEY, F.when(~is_common, F.col("entityid")).alias("entityid")
    )
    record_keys = build_rule_keys(records, rules, RECORD_KEY)
    hits = materialize(
        lookup_join(record_keys, key_lookup.distinct(), MATCH_KEY, RECORD_KEY)
    )
    matches = aggregate_rule_hits(hits.filter(F.col("entityid").isNotNull()))

    common_key_hits = hits.filter(F.col("entityid").isNull()).drop("entityid")
    candidates = matches.join(common_key_hits, RECORD_KEY)
    common_matches = aggregate_rule_hits(
        lookup_join(
            candidates, common_keys, [*MATCH_KEY, "entityid"], RECORD_KEY, "left_semi"
        )
    )
    return matches.join(
        common_matches.withColumnRenamed("rules", "cut_rules"),
        [*RECORD_KEY, "entityid"],
        "left",
    ).fillna(0, "cut_rules")


def score_by_rarity(
    records: DataFrame, master: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return every match with its ``agreeing_fields`` count and a surprisal ``score`` in bits.

    Each agreeing field adds ``log2(N / n)``, where ``n`` of all ``N`` entities have its value.
    """
    records = materialize(records)
    value_cols = ["field_no", "value"]
    exploded_fields = F.posexplode(F.array(*IDENTITY_FIELDS)).alias(*value_cols)
    entity_values = (
        master.select("entityid", exploded_fields).dropna(subset="value").distinct()
    )
    entity_count = master.agg(F.count_distinct("entityid")).scalar()
    weights = with_group_totals(
        entity_values, value_cols, ["entityid"], {"holders": F.count("*")}
    ).select(
        "entityid", *value_cols, F.log2(entity_count / F.col("holders")).alias("weight")
    )

    matches = materialize(match_entities(records, master, rules).drop("rules"))
    record_values = lookup_join(matches, records, RECORD_KEY, ["entityid"]).select(
        *matches.columns, exploded_fields
    )
    matched_values = lookup_join(
        record_values.dropna(subset="value"),
        weights,
        ["entityid", *value_cols],
        RECORD_KEY,
    )
    return matched_values.groupBy(*RECORD_KEY, "entityid").agg(
        F.count("*").cast("int").alias("agreeing_fields"),
        F.sum("weight").alias("score"),
    )
