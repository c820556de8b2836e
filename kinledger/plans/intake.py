"""Ingestion and data quality checks for API polls and the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import parse_batch_timestamp
from kinledger.functions.literals import collection_literal
from kinledger.operators.ordered import WindowOps, apply_to_ordered_groups
from kinledger.operators.screening import (
    validate_lines,
    with_data_flag,
    with_line_metadata,
)
from kinledger.operators.skew import with_group_totals
from kinledger.schema import FEED_COLUMNS, FEED_SCHEMA, PAYLOAD_COLUMNS
from kinledger.sources.inputs import Inputs
from kinledger.sources.landing import publish_polls, read_published, restore_files
from kinledger.sources.polls import with_header
from kinledger.sources.scratch import materialize, create_scratch_folder
from kinledger.sources.tables import AppendTable, replace_table
from kinledger.streaming.consumers import ingest_landing


def publish_feed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish polled payloads as batch-labelled CSV files and return the landing folder's rows."""
    landing_dir = f"{out_dir or create_scratch_folder(spark)}/landing"
    publish_polls(Inputs(spark, data_dir).table("api_polls"), landing_dir)
    return read_published(spark, landing_dir)


def stream_ingest_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream each landing file into a table exactly once, without rejecting any rows."""
    out_dir = out_dir or create_scratch_folder(spark)
    restore_files(Inputs(spark, data_dir).table("landing_lines"), f"{out_dir}/landing")
    sink = AppendTable(spark, f"{out_dir}/rows", FEED_SCHEMA)
    ingest_landing(
        f"{out_dir}/landing", sink, out_dir, files_per_trigger
    ).awaitTermination()
    return sink.read()


def quarantine_landing_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split landing lines into accepted and quarantine tables and return the quarantined lines."""
    out_dir = out_dir or create_scratch_folder(spark)
    lines = with_data_flag(Inputs(spark, data_dir).table("landing_lines"))
    validation = validate_lines(lines.filter("is_data"))
    replace_table(validation.accepted.select(FEED_COLUMNS), f"{out_dir}/accepted")
    return replace_table(validation.rejected, f"{out_dir}/quarantine")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's parse errors, its arrival delay and any file it duplicates.

    Files are compared by a 128-bit digest that XORs the hashes of each line and its rank, so a
    file never has to be reassembled.
    """

    def with_rank(lines: DataFrame, window_ops: WindowOps) -> DataFrame:
        return window_ops.running(lines, "rank", F.lit(1))

    digest_cols = {
        "digest_a": F.xxhash64("line"),
        "digest_b": F.xxhash64(F.lit(1), "line"),
    }
    lines = with_line_metadata(
        with_data_flag(Inputs(spark, data_dir).table("landing_lines"))
    )
    is_data = F.col("is_data")
    expected_count = len(FEED_COLUMNS)
    has_valid_batch = is_data & parse_batch_timestamp(F.col("batch")).isNotNull()
    file_stats = materialize(
        apply_to_ordered_groups(
            lines.withColumns(digest_cols), ["file_name"], ["line_no"], with_rank
        )
        .groupBy("file_name")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_data & (F.col("field_count") < expected_count)).alias(
                "short_lines"
            ),
            F.count_if(is_data & (F.col("field_count") > expected_count)).alias(
                "long_lines"
            ),
            F.count_if(is_data & F.isnull("id")).alias("null_ids"),
            F.min(F.when(has_valid_batch, F.col("batch"))).alias("first_batch"),
            *[F.bit_xor(F.xxhash64("rank", name)).alias(name) for name in digest_cols],
        )
    )
    earliest_file_agg = {"original": F.min(F.struct("landed_at", "file_name"))}
    original_file = F.col("original.file_name")
    delay = F.unix_seconds("landed_at") - F.unix_seconds(
        parse_batch_timestamp(F.col("first_batch"))
    )
    return (
        with_group_totals(
            file_stats, list(digest_cols), ["file_name"], earliest_file_agg
        )
        .withColumn("delay_seconds", delay)
        .withColumn(
            "copy_of", F.when(original_file != F.col("file_name"), original_file)
        )
        .drop("original", *digest_cols)
    )


def poll_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polls that failed or have an unexpected header, with missing and unknown columns."""
    expected = collection_literal(PAYLOAD_COLUMNS, "array<string>")
    header = F.col("names")
    is_usable = F.col("is_usable")
    missing = F.array_except(expected, header)
    unknown = F.filter(header, lambda name: ~F.array_contains(expected, name))
    problem = (
        F.when(~is_usable, "failed")
        .when(F.size(missing) > 0, "missing")
        .when(F.size(header) > len(PAYLOAD_COLUMNS), "extra")
        .otherwise("reordered")
    )
    polls = with_header(Inputs(spark, data_dir).table("api_polls"))
    return polls.filter(~header.eqNullSafe(expected)).select(
        "poll_id",
        "endpoint",
        problem.alias("problem"),
        F.when(is_usable, F.array_join(missing, ",")).alias("missing_names"),
        F.when(is_usable, F.array_join(unknown, ",")).alias("unknown_names"),
    )
