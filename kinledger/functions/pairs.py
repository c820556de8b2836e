"""Expressions over record pairs, whose columns are named ``left_*`` and ``right_*``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinledger.functions.keys import has_all_bits, build_bitmask
from kinledger.rules import mask_of

LEFT_RECORD = ["left_batch", "left_id"]
RIGHT_RECORD = ["right_batch", "right_id"]
PAIR_KEY = [*LEFT_RECORD, *RIGHT_RECORD]


def sides(name: str) -> tuple[Column, Column]:
    """Return the left and right columns for a field."""
    return F.col(f"left_{name}"), F.col(f"right_{name}")


def is_pair_ordered() -> Column:
    """Return whether the left record sorts before the right, by batch and then id."""
    return F.struct(*LEFT_RECORD) < F.struct(*RIGHT_RECORD)


def canonicalize_pair(fields: Sequence[str] = ("batch", "id")) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that swaps ``fields`` so the left record sorts first."""
    swapped = {}
    for name in fields:
        left, right = sides(name)
        swapped[f"left_{name}"] = F.when(is_pair_ordered(), left).otherwise(right)
        swapped[f"right_{name}"] = F.when(is_pair_ordered(), right).otherwise(left)
    return swapped


def agreement_mask(fields: Sequence[str]) -> Column:
    """Build ``agreeing``, a bitmask of the fields that are non-null and equal on both sides."""
    return build_bitmask(left == right for left, right in map(sides, fields)).alias(
        "agreeing"
    )


def comparable_mask(fields: Sequence[str]) -> Column:
    """Build ``comparable``, a bitmask of the fields that are non-null on both sides."""
    both_not_null = (
        left.isNotNull() & right.isNotNull() for left, right in map(sides, fields)
    )
    return build_bitmask(both_not_null).alias("comparable")


def satisfies_rule(
    agreeing_mask: Column, rule: Sequence[str], fields: Sequence[str]
) -> Column:
    """Return whether an agreement bitmask over ``fields`` covers every field in ``rule``."""
    return has_all_bits(agreeing_mask, mask_of(rule, fields))
