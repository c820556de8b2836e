"""Evaluate match rules against clerical review labels and search for better rules."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import has_all_bits
from kinledger.functions.literals import collection_literal
from kinledger.learning.labels import count_labels_by_agreement
from kinledger.rules import ALL_RULES, STANDARD_RULES, mask_of
from kinledger.schema import IDENTITY_FIELDS


class ChosenRule(NamedTuple):
    """A selected two-field rule, with counts of the labelled pairs it newly covers."""

    step_no: int
    field_a: str
    field_b: str
    new_same: int
    new_different: int


def evaluate_rules(pairs: DataFrame) -> DataFrame:
    """Compute precision and recall per rule and for ``ANY``, the union of the standard rules."""
    masks = {
        name: [mask_of(fields, IDENTITY_FIELDS)] for name, fields in ALL_RULES.items()
    }
    masks["ANY"] = [masks[name][0] for name in STANDARD_RULES]
    exploded_rules = F.explode(
        collection_literal(masks, "map<string, array<int>>")
    ).alias("rule_name", "masks")
    prediction = F.exists(
        "masks", lambda mask: has_all_bits(F.col("agreeing"), mask)
    ).cast("int")
    # Add a zero-count row so that every rule appears in the output even without labels.
    zero_row_df = pairs.sparkSession.range(1).selectExpr("0", "0L", "0L")
    return (
        count_labels_by_agreement(pairs)
        .union(zero_row_df)
        .select("*", exploded_rules)
        .groupBy("rule_name")
        .agg(
            F.sum(F.col("same") * prediction).alias("true_pos"),
            F.sum(F.col("different") * prediction).alias("false_pos"),
            F.sum(F.col("same") * (1 - prediction)).alias("false_neg"),
        )
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS rule_precision",
            "try_divide(true_pos, true_pos + false_neg) AS rule_recall",
        )
    )


def choose_rules(pairs: DataFrame, max_rules: int) -> list[ChosenRule]:
    """Greedily select two-field rules, ranked by newly covered matches minus non-matches."""
    uncovered = count_labels_by_agreement(pairs).collect()
    masks = {
        fields: mask_of(fields, IDENTITY_FIELDS)
        for fields in combinations(sorted(IDENTITY_FIELDS), 2)
    }
    selected_rules: list[ChosenRule] = []
    for step_no in range(1, max_rules + 1):
        candidates = []
        for fields, mask in masks.items():
            covered = [row for row in uncovered if row.agreeing & mask == mask]
            match_count = sum(r.same for r in covered)
            non_match_count = sum(r.different for r in covered)
            candidates.append(
                ChosenRule(step_no, *fields, match_count, non_match_count)
            )
        best = max(candidates, key=lambda rule: rule.new_same - rule.new_different)
        if best.new_same <= best.new_different:
            break
        selected_rules.append(best)
        mask = masks[best.field_a, best.field_b]
        uncovered = [row for row in uncovered if row.agreeing & mask != mask]
    return selected_rules
