"""Streaming queries that ingest the feed into tables.

Each consumer starts a query and returns it. ``folder`` holds its checkpoint and any auxiliary
tables, and ``every`` is the trigger interval (see ``triggers.start``).

A batch is loaded once. Consumers that load the master write any record that arrives after its
batch was recorded in the ledger to ``folder/late_rows``. To wait for the rest of a batch, and to
limit the files per trigger, use ``backlog.BacklogConsumer``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinledger.operators.increments import not_yet_stored
from kinledger.operators.loading import MasterLoader
from kinledger.operators.screening import (
    QUARANTINE_SCHEMA,
    validate_lines,
    validate_rows,
)
from kinledger.operators.skew import filter_by_keys
from kinledger.schema import FEED_SCHEMA, RECORD_KEY
from kinledger.sources.landing import (
    MAX_TRIGGER_FILES,
    extract_data_rows,
    number_lines,
    stream_lines,
    stream_published,
)
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import fits_one_task
from kinledger.sources.tables import AppendTable
from kinledger.streaming.triggers import for_each_trigger


def ingest_landing(
    landing: str,
    rows: AppendTable,
    folder: str,
    files_per_trigger: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append every row in the landing folder to ``rows``, unchanged and exactly once."""

    def append_rows(lines: DataFrame, trigger_no: int) -> None:
        rows.append(extract_data_rows(lines), trigger_no)

    if (files_per_trigger or 0) > MAX_TRIGGER_FILES:
        raise ValueError(f"A trigger can take {MAX_TRIGGER_FILES} files at most")
    lines = stream_lines(rows.spark, landing, files_per_trigger or MAX_TRIGGER_FILES)
    return for_each_trigger(lines, append_rows, f"{folder}/checkpoint", every)


def deduplicate_feed_stream(
    feed: DataFrame, records: AppendTable, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each record of a feed stream to ``records`` the first time it is seen.

    A duplicate may arrive at any time, so the deduplication state can never expire. The output
    table serves as that state, which avoids a state store as large as the feed's history.
    """

    def append_new_records(rows: DataFrame, trigger_no: int) -> None:
        records.append(
            not_yet_stored(rows, records.read_before(trigger_no)), trigger_no
        )

    return for_each_trigger(feed, append_new_records, f"{folder}/checkpoint", every)


def consume_feed(
    feed: DataFrame, loader: MasterLoader, folder: str, every: str | None = None
) -> StreamingQuery:
    """Load a stream of feed rows into the master. Each trigger should contain complete batches."""
    return for_each_trigger(
        feed, partial(_load_micro_batch, loader, folder), f"{folder}/checkpoint", every
    )


def get_rejected_rows_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table where ``consume_published`` stores rows that fail validation."""
    return AppendTable(spark, f"{folder}/rejected", FEED_SCHEMA)


def consume_published(
    spark: SparkSession,
    landing: str,
    loader: MasterLoader,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load the producer's files, which are well formed but may have missing or duplicate ids."""
    rejected = get_rejected_rows_table(spark, folder)

    def validate_and_load(rows: DataFrame, trigger_no: int) -> None:
        validated = validate_rows(rows)
        rejected.append(validated.rejected, trigger_no)
        _load_micro_batch(loader, folder, validated.accepted, trigger_no)

    rows = stream_published(spark, landing)
    return for_each_trigger(rows, validate_and_load, f"{folder}/checkpoint", every)


def consume_landing(
    spark: SparkSession,
    landing: str,
    loader: MasterLoader,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load files that may be malformed. All files pending at a trigger are loaded together.

    Invalid lines go to ``folder/quarantine`` with their location and rejection reason,
    and valid lines go to ``folder/accepted``.
    """
    quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    accepted = AppendTable(spark, f"{folder}/accepted", FEED_SCHEMA)

    def validate_and_load(lines: DataFrame, trigger_no: int) -> None:
        validated = validate_lines(
            number_lines(lines, landing), accepted.read_before(trigger_no)
        )
        quarantine.append(validated.rejected, trigger_no)
        accepted.append(validated.accepted, trigger_no)
        _load_micro_batch(loader, folder, accepted.read([trigger_no]), trigger_no)

    lines = stream_lines(spark, landing)
    return for_each_trigger(lines, validate_and_load, f"{folder}/checkpoint", every)


def _load_micro_batch(
    loader: MasterLoader, folder: str, rows: DataFrame, trigger_no: int
) -> None:
    """Store late records, excluding redeliveries, before the load updates the ledger."""
    warehouse = loader.warehouse
    late_table = AppendTable(rows.sparkSession, f"{folder}/late_rows", FEED_SCHEMA)
    known_keys_df = (
        warehouse.staging.read()
        .select(RECORD_KEY)
        .union(late_table.read().select(RECORD_KEY))
    )
    in_ledger_df = filter_by_keys(rows, warehouse.ledger.read(), ["id"])
    if not fits_one_task(known_keys_df):
        # Prune batches with no new records using keys only, so their rows are never shuffled.
        late_batches_df = (
            not_yet_stored(in_ledger_df.select(RECORD_KEY), known_keys_df)
            .select("batch")
            .distinct()
        )
        in_ledger_df = filter_by_keys(rows, materialize(late_batches_df), ["id"])
    late_table.append(not_yet_stored(in_ledger_df, known_keys_df), trigger_no)
    loader.load(rows)
