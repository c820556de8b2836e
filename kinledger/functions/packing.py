"""Pack multiple string columns into one to reduce shuffle size.

The encoding is lossless, including nulls, and preserves the fields' equality and sort order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The separator sorts before all other characters, and the escape sequences preserve sort order.
_SEPARATOR = "\x00"
_ESCAPES = [("\x01", "\x01\x02"), (_SEPARATOR, "\x01\x01")]
_NULL_FIRST, _PRESENT, _NULL_LAST = "!", "+", "~"


def pack_fields(fields: Sequence[str | Column], nulls_last: bool = False) -> Column:
    """Encode the string ``fields`` as a single string."""

    def encode_value(value: Column) -> Column:
        for raw, escaped in _ESCAPES:
            value = F.replace(value, F.lit(raw), F.lit(escaped))
        return F.concat(F.lit(_PRESENT), value)

    null_marker = _NULL_LAST if nulls_last else _NULL_FIRST
    return F.array_join(
        F.transform(F.array(*fields), encode_value), _SEPARATOR, null_marker
    )


def pack_columns(rows: DataFrame, packed_col: str, fields: Sequence[str]) -> DataFrame:
    """Replace the string ``fields`` with the single column ``packed_col``."""
    return rows.withColumn(packed_col, pack_fields(fields)).drop(*fields)


def unpack_columns(
    rows: DataFrame, packed_col: str, fields: Sequence[str]
) -> DataFrame:
    """Replace ``packed_col`` with its decoded ``fields``."""

    def decode_value(encoded: Column) -> Column:
        value = F.substr(encoded, F.lit(2))
        for raw, escaped in reversed(_ESCAPES):
            value = F.replace(value, F.lit(escaped), F.lit(raw))
        return F.when(encoded.startswith(_PRESENT), value)

    decoded_df = rows.withColumn(
        packed_col, F.transform(F.split(packed_col, _SEPARATOR), decode_value)
    )
    field_exprs = [
        f"`{packed_col}`[{index}] AS `{field}`" for index, field in enumerate(fields)
    ]
    return decoded_df.selectExpr("*", *field_exprs).drop(packed_col)


def shuffle_packed(
    rows: DataFrame, key_cols: Sequence[str], shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the non-key string columns, apply ``shuffle``, then unpack them."""
    fields = [
        f.name
        for f in rows.schema
        if f.dataType == StringType() and f.name not in key_cols
    ]
    if len(fields) < 2:
        return shuffle(rows)
    return unpack_columns(
        shuffle(pack_columns(rows, "_texts", fields)), "_texts", fields
    ).select(rows.columns)
