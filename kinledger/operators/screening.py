"""Validate landed lines and rows before loading, and report rejection reasons."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dates import parse_batch_timestamp
from kinledger.functions.delimited import split_fields, parse_field
from kinledger.functions.keys import min_row_struct
from kinledger.functions.text import has_text
from kinledger.operators.increments import not_yet_stored
from kinledger.operators.skew import filter_by_keys
from kinledger.schema import FEED_COLUMNS, RECORD_KEY, USER_FIELDS
from kinledger.sources.landing import parse_lines
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import ensure_parallelism

LINE_KEY = ["file_name", "line_no"]
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


class ValidationResult(NamedTuple):
    """Accepted feed rows, unique by batch and id, and all rejected input."""

    accepted: DataFrame
    rejected: DataFrame


def with_data_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_data``, false for blank lines and each file's header (its first non-blank line)."""
    is_non_blank = has_text(F.col("line"))
    headers = (
        lines.filter(is_non_blank)
        .groupBy("file_name")
        .agg(F.min("line_no").alias("line_no"), F.lit(True).alias("is_header"))
    )
    is_data = (is_non_blank & F.isnull("is_header")).alias("is_data")
    return (
        ensure_parallelism(lines)
        .join(headers, LINE_KEY, "left")
        .select(*lines.columns, is_data)
    )


def with_line_metadata(lines: DataFrame) -> DataFrame:
    """Add each line's ``field_count``, ``id`` and ``batch``."""
    fields = F.col("fields")
    return lines.withColumn("fields", split_fields(F.col("line"))).select(
        *lines.columns,
        F.size(fields).alias("field_count"),
        *[parse_field(fields, FEED_COLUMNS.index(name), name) for name in RECORD_KEY],
    )


def validate_lines(
    lines: DataFrame, existing_records: DataFrame | None = None
) -> ValidationResult:
    """Validate data lines with columns ``file_name, line_no, landed_at, line``.

    Valid lines are deduplicated by batch and id. The first to land is accepted, unless the record
    is already in ``existing_records``. Accepted rows keep ``file_name`` and ``landed_at``.
    Rejected rows follow ``QUARANTINE_SCHEMA``.
    """
    error_reason = (
        F.when(F.col("field_count") != len(FEED_COLUMNS), "field_count")
        .when(F.isnull("id"), "bad_id")
        .when(parse_batch_timestamp(F.col("batch")).isNull(), "bad_batch")
    )
    checked = materialize(with_line_metadata(lines).withColumn("fault", error_reason))
    earliest_lines = (
        checked.filter(F.isnull("fault"))
        .groupBy(RECORD_KEY)
        .agg(F.min(F.struct("landed_at", *LINE_KEY)).alias("first"))
    )
    if existing_records is not None:
        earliest_lines = not_yet_stored(earliest_lines, existing_records)
    accepted_keys = materialize(
        earliest_lines.select("first.file_name", "first.line_no")
    )

    accepted = checked.join(accepted_keys, LINE_KEY, "left_semi")
    rejected = checked.join(accepted_keys, LINE_KEY, "left_anti")
    return ValidationResult(
        parse_lines(accepted, "file_name", "landed_at"),
        rejected.select(
            *LINE_KEY, "line", F.coalesce("fault", F.lit("duplicate")).alias("reason")
        ),
    )


def validate_rows(rows: DataFrame) -> ValidationResult:
    """Deduplicate by batch and id, keeping the smallest row (nulls last), and reject null keys."""
    rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))
    grouped = rows.dropna(subset=RECORD_KEY).groupBy(RECORD_KEY)
    min_rows = grouped.agg(min_row_struct([*USER_FIELDS, "row_no"]).alias("least"))
    accepted = materialize(min_rows.select(*RECORD_KEY, "least.*").select(rows.columns))
    rejected = filter_by_keys(rows, accepted.select("row_no"), ["row_no"], listed=False)
    return ValidationResult(accepted.drop("row_no"), rejected.drop("row_no"))
