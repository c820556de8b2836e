"""Match keys and the bitmasks that record which rules or fields matched."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard rules have at most four fields.
VALUE_COLUMNS = ["value1", "value2", "value3", "value4"]


def build_match_key(fields: Sequence[str]) -> Column:
    """Build a composite string key from ``fields``, or null if any field is null.

    All values but the last are length-prefixed, so ``("a_b", "c")`` and ``("a", "b_c")`` differ.
    The key is not a hash and cannot collide: keys are equal exactly when all fields are equal.
    """
    *leading, last = [f"`{field}`" for field in fields]
    length_prefixed = [
        f"cast(octet_length({field}) AS string), ':', {field}" for field in leading
    ]
    return F.expr(f"concat({', '.join([*length_prefixed, last])})")


def all_not_null(fields: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return reduce(and_, [F.col(field).isNotNull() for field in fields])


def min_row_struct(columns: Sequence[str]) -> Column:
    """Aggregate to a struct of the first row ordered by ``columns``, with nulls last."""
    nulls_last = ", ".join(f"isnull({name}) AS no_{name}, {name}" for name in columns)
    return F.expr(f"min(struct({nulls_last}))")


def key_values(fields: Sequence[str]) -> list[Column]:
    """Alias a rule's fields as ``value1`` to ``value4``, padding with empty strings."""
    padding = [F.lit("")] * (len(VALUE_COLUMNS) - len(fields))
    values = [*map(F.col, fields), *padding]
    return [
        value.alias(name) for value, name in zip(values, VALUE_COLUMNS, strict=True)
    ]


def bit_at(position_col: str) -> Column:
    """Return a single-bit mask for the bit position in ``position_col``."""
    return F.expr(f"shiftleft(1L, `{position_col}`)")


def build_bitmask(conditions: Iterable[Column]) -> Column:
    """Build a bitmask whose ``n``-th bit is set when the ``n``-th condition is true."""
    bits = [
        F.when(condition, 1 << n).otherwise(0) for n, condition in enumerate(conditions)
    ]
    return reduce(add, bits)


def has_all_bits(mask: Column, bits: Column | int) -> Column:
    """Return whether all ``bits`` are set in ``mask``."""
    return mask.bitwiseAND(bits) == bits


def bitmask_to_names(mask: Column, names: Iterable[str]) -> Column:
    """Return the names whose bits are set, comma-separated in the order of ``names``."""
    selected_names = [
        F.when(has_all_bits(mask, 1 << n), F.lit(name)) for n, name in enumerate(names)
    ]
    return F.concat_ws(",", *selected_names)
