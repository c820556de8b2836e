"""Parse the CSV payloads fetched by the producer, mapping columns by header name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dates import format_batch_label
from kinledger.functions.delimited import split_fields, parse_field
from kinledger.schema import PAYLOAD_COLUMNS
from kinledger.sources.sizes import ensure_parallelism

# Matches the first non-empty line without splitting the whole body.
_FIRST_LINE_PATTERN = r"(?s)\A(?:\r?\n)*+(.*?)(?:\r?\n|\z)"


def with_header(polls: DataFrame) -> DataFrame:
    """Add each body's non-empty ``lines``, lowercased header ``names`` and ``is_usable`` flag."""
    header = split_fields(F.lower(F.regexp_extract("body", _FIRST_LINE_PATTERN, 1)))
    return (
        polls.withColumn("lines", F.array_remove(F.split("body", r"\r?\n"), ""))
        .withColumn("names", header)
        .withColumn("is_usable", F.array_contains("names", "id").eqNullSafe(True))
    )


def parse_poll_rows(polls: DataFrame) -> DataFrame:
    """Parse usable polls into one feed row per data line, with the poll time as batch label."""
    column_indexes = [F.array_position("names", name) - 1 for name in PAYLOAD_COLUMNS]
    index_array = F.array(*column_indexes).cast("array<int>")
    lines = (
        with_header(polls)
        .filter("is_usable")
        .select(
            "lines",
            index_array.alias("at"),
            format_batch_label(F.col("polled_at")).alias("batch"),
        )
        .select("at", "batch", F.posexplode("lines").alias("line_index", "line"))
        .filter("line_index > 0")
    )
    lines = ensure_parallelism(lines).withColumn("fields", split_fields(F.col("line")))
    fields, indexes = F.col("fields"), F.col("at")
    return lines.select(
        *[
            parse_field(fields, indexes[i], name)
            for i, name in enumerate(PAYLOAD_COLUMNS)
        ],
        "batch"
    )
