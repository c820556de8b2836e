"""Column expressions for parsing CSV lines.

``from_csv`` cannot report a line's field count or handle headers that vary by row, and it
leaves a stray quote when a line is truncated right after one. Splitting into an array handles
all three cases and never fails.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinledger.schema import FEED_COLUMNS, INTEGER_COLUMNS

# Matches the content of a quoted field, up to the closing quote or the end of the line.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into a string array, unescaping doubled quotes in quoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)')
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = F.regexp_extract(field, f'^"({_QUOTED_CONTENT_PATTERN})', 1)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(fields: Column, position: Column | int, name: str) -> Column:
    """Parse the field at a zero-based position as the feed column ``name``.

    Return null for missing or empty fields, and for ids that are not plain 64-bit integers.
    """
    text = F.get(fields, position)
    if name in INTEGER_COLUMNS:
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint")).alias(
            name
        )
    return F.when(text != "", text).alias(name)


def parse_feed_columns(fields: Column) -> list[Column]:
    """Parse the fields into feed columns by position."""
    return [
        parse_field(fields, position, name)
        for position, name in enumerate(FEED_COLUMNS)
    ]
