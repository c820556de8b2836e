"""Count linked record pairs by field agreement pattern.

Pairwise comparison is limited to groups of up to ``MAX_COMPARED_GROUP`` records. Larger groups
are counted exactly without generating all pairs. Within such a group, a value is *common* if its
frequency exceeds that threshold, and *rare* otherwise:

1. For each subset of a record's common values, an aggregation counts the pairs that agree on at
   least that subset, and inclusion-exclusion converts these to counts per exact pattern.
2. The few pairs that also share a rare value are compared and reassigned to their true pattern.

Both steps produce a bounded number of rows per record, regardless of group size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import bit_at, has_all_bits, build_bitmask
from kinledger.functions.pairs import agreement_mask, comparable_mask, satisfies_rule
from kinledger.operators.skew import prefix_columns, with_group_totals
from kinledger.rules import Rules, mask_of
from kinledger.sources.scratch import materialize

MAX_COMPARED_GROUP = 256

# The pair count for a group of several billion records overflows 64 bits.
_COUNT_TYPE = "decimal(38, 0)"


def count_linked_pairs(
    members: DataFrame,
    rules: Rules,
    fields: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count ``pairs`` by ``group_by`` and the ``agreeing`` and ``comparable`` field bitmasks.

    ``members`` is the output of ``build_link_groups`` with each node's ``fields``, which must
    include all rule fields. A pair in several groups is counted once, under its first rule.
    """
    is_small = F.col("size") <= MAX_COMPARED_GROUP
    shared = [*group_by, "rules"]
    pair_counts = _compare_member_pairs(
        members.filter(is_small), ["group"], fields, shared
    )
    pair_counts = pair_counts.withColumn("pairs", F.lit(1))
    if not members.filter(~is_small).isEmpty():
        large_groups = materialize(_with_value_masks(members.filter(~is_small), fields))
        pair_counts = pair_counts.union(
            _count_by_common_values(large_groups, rules, fields, shared)
        )
        pair_counts = pair_counts.union(
            _correct_for_rare_values(large_groups, fields, shared)
        )
    first_rule_bit = F.coalesce(
        *[
            F.when(satisfies_rule(F.col("agreeing"), rule, fields), 1 << rule_no)
            for rule_no, rule in enumerate(rules.values())
        ]
    )
    return (
        pair_counts.filter(has_all_bits(F.col("rules"), first_rule_bit))
        .groupBy(*group_by, "agreeing", "comparable")
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
    )


def _compare_member_pairs(
    members: DataFrame,
    join_keys: Sequence[str],
    fields: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Self-join on ``join_keys`` and return each pair's bitmasks and left-side ``keep`` columns."""
    left = prefix_columns(members, "left", keep=[*join_keys, *keep])
    right = prefix_columns(
        members.select(*join_keys, "node", *fields), "right", keep=join_keys
    )
    return (
        left.join(right, list(join_keys))
        .filter("left_node < right_node")
        .select(*keep, agreement_mask(fields), comparable_mask(fields))
    )


def _with_value_masks(members: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add bitmasks of each member's ``common`` values and non-unique ``rare`` values."""
    values = members.select("group", "node", _explode_field_values(fields)).dropna()
    aggregations = {"holders": F.count("*")}
    value_counts = with_group_totals(
        values, ["group", "field_no", "value"], ["node"], aggregations
    )
    is_common = F.col("holders") > MAX_COMPARED_GROUP
    masks = (
        value_counts.filter("holders > 1")
        .groupBy("group", "node")
        .agg(
            F.bit_or(F.when(is_common, bit_at("field_no")).otherwise(0)).alias(
                "common"
            ),
            F.bit_or(F.when(~is_common, bit_at("field_no")).otherwise(0)).alias("rare"),
        )
    )
    return members.join(masks, ["group", "node"])


def _count_by_common_values(
    members: DataFrame, rules: Rules, fields: Sequence[str], shared: Sequence[str]
) -> DataFrame:
    """Count all pairs by pattern, treating rare values as disagreeing."""
    # All group members agree on the group's rule fields, so only subsets that include them matter.
    rule_masks = [
        F.when(
            has_all_bits(F.col("rules"), 1 << rule_no), mask_of(rule, fields)
        ).otherwise(0)
        for rule_no, rule in enumerate(rules.values())
    ]
    with_masks = members.withColumns(
        {
            "fixed": reduce(lambda a, b: a.bitwiseOR(b), rule_masks),
            "present": build_bitmask(F.col(field).isNotNull() for field in fields),
        }
    )
    group_by = [*shared, "fixed", "subset"]
    values = [
        F.when(has_all_bits(F.col("subset"), 1 << n), F.col(f))
        for n, f in enumerate(fields)
    ]
    subset_counts = (
        _explode_submasks(with_masks, "subset", F.col("common"), len(fields))
        .groupBy(*group_by, "group", F.array(*values).alias("values"), "present")
        .agg(F.count("*").alias("records"))
        # One entry per combination of non-null fields: at most 2 ** len(fields).
        .groupBy(*group_by, "group", "values")
        .agg(
            F.collect_list(F.struct("present", "records")).alias("kinds"),
            F.sum("records").alias("total"),
        )
        .filter("total > 1")
    )
    left, right = F.col("one"), F.col("other")
    product = left.records.cast(_COUNT_TYPE) * right.records
    pair_count = F.when(left.present < right.present, product).otherwise(
        (product - left.records) / 2
    )
    inclusive_counts = (
        subset_counts.withColumn("one", F.explode("kinds"))
        .withColumn("other", F.explode("kinds"))
        .filter(left.present <= right.present)
        .groupBy(*group_by, left.present.bitwiseAND(right.present).alias("comparable"))
        .agg(F.sum(pair_count.cast(_COUNT_TYPE)).alias("pairs"))
    )
    sign = 1 - 2 * (F.bit_count(F.col("subset").bitwiseXOR(F.col("agreeing"))) % 2)
    return _explode_submasks(
        inclusive_counts, "agreeing", F.col("subset"), len(fields)
    ).select(*shared, "agreeing", "comparable", (F.col("pairs") * sign).alias("pairs"))


def _correct_for_rare_values(
    members: DataFrame, fields: Sequence[str], shared: Sequence[str]
) -> DataFrame:
    """Emit +1 for the true pattern and -1 for the common-only one per pair sharing a rare value."""
    rare_values = members.select("*", _explode_field_values(fields)).withColumn(
        "field", bit_at("field_no")
    )
    rare_values = rare_values.filter(has_all_bits(F.col("rare"), F.col("field")))
    pairs = _compare_member_pairs(
        rare_values, ["group", "field", "value"], fields, [*shared, "common", "field"]
    )
    first_rare_matches = pairs.filter("agreeing & ~common & (field - 1) = 0")
    corrections = (
        "stack(2, bigint(agreeing), 1, agreeing & common, -1) AS (agreeing, pairs)"
    )
    return first_rare_matches.selectExpr(*shared, "comparable", corrections).select(
        *shared, "agreeing", "comparable", "pairs"
    )


def _explode_field_values(fields: Sequence[str]) -> Column:
    return F.posexplode(F.array(*fields)).alias("field_no", "value")


def _explode_submasks(
    rows: DataFrame, output_col: str, mask: Column, num_bits: int
) -> DataFrame:
    """Explode each row into one row per submask of ``mask`` that includes its ``fixed`` bits."""
    exploded = rows.withColumn(
        output_col, F.explode(F.sequence(F.lit(0), F.lit((1 << num_bits) - 1)))
    )
    return exploded.filter(
        has_all_bits(mask, F.col(output_col))
        & has_all_bits(F.col(output_col), F.col("fixed"))
    )
