"""Jobs that load the master table, from the initial load to streaming ingestion."""

import hashlib
import math
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.operators.cleansing import cleanse
from kinledger.operators.increments import not_yet_stored
from kinledger.operators.loading import ROWS_PER_STEP, MasterLoader
from kinledger.operators.master_rows import is_base_row
from kinledger.operators.named_tables import CatalogTables, get_table_counts
from kinledger.operators.ordered import SlicedWindowOps
from kinledger.operators.totals import count_per_batch
from kinledger.rules import ALL_RULES
from kinledger.schema import FEED_SCHEMA
from kinledger.sources.inputs import Inputs
from kinledger.sources.landing import publish_polls, read_published, restore_files
from kinledger.sources.replay import TRIGGER_SHARE, stream_feed
from kinledger.sources.scratch import create_scratch_folder
from kinledger.sources.tables import AppendTable
from kinledger.sources.warehouse import Warehouse, exclude_imported_rows
from kinledger.streaming.backlog import FILES_PER_TRIGGER, BacklogConsumer
from kinledger.streaming.consumers import (
    consume_feed,
    consume_landing,
    consume_published,
    get_rejected_rows_table,
)


def stage_clean_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cleanse new records, append them to the staging table, and return the full table."""
    inputs = Inputs(spark, data_dir)
    staging = AppendTable(
        spark, f"{out_dir or create_scratch_folder(spark)}/clean_records", FEED_SCHEMA
    )
    staging.append(cleanse(not_yet_stored(inputs.feed, staging.read()), inputs.plans))
    return staging.read()


def build_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the initial load. The master starts empty, so every feed record becomes a base row."""
    inputs = Inputs(spark, data_dir)
    loader = _create_initial_loader(inputs, out_dir)
    loader.load(inputs.feed)
    return _get_appended_rows(loader)


def load_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all pending batches at once: one base row per record and one version row per match."""
    inputs = Inputs(spark, data_dir)
    loader = _create_incremental_loader(inputs, out_dir)
    loader.load(inputs.feed)
    return _get_appended_rows(loader)


def merge_into_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all pending batches, creating new entities only for unmatched records."""
    inputs = Inputs(spark, data_dir)
    loader = replace(
        _create_incremental_loader(inputs, out_dir), only_unmatched_found=True
    )
    loader.load(inputs.feed)
    return _get_appended_rows(loader)


def stream_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Stream new feed files into the master, matching each batch against all earlier data.

    A backlog is committed in steps of whole batches. The result is independent of how batches are
    split across steps and runs. ``entity_ref`` identifies an entity regardless of generated ids.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    loader = _create_incremental_loader(inputs, out_dir)
    loader = replace(loader, batch_by_batch=True, rows_per_step=rows_per_step)
    consume_feed(
        stream_feed(spark, inputs.path("user_feed")), loader, out_dir
    ).awaitTermination()
    return exclude_imported_rows(loader.warehouse.master)


def landing_to_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process pending landing files: validate, quarantine, cleanse, match and append."""
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    loader = _create_incremental_loader(inputs, out_dir)
    restore_files(inputs.table("landing_lines"), f"{out_dir}/landing")
    consume_landing(spark, f"{out_dir}/landing", loader, out_dir).awaitTermination()
    return _get_appended_rows(loader)


def consume_backlog_in_steps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
    wait_seconds: float = 10,
) -> DataFrame:
    """Load the landing folder a few files per trigger, buffering each batch until it closes.

    A batch closes ``wait_seconds`` after its first record landed. Each record's outcome is
    ``loaded``, ``late``, or ``listed`` if its batch was already in the ledger.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    lines = inputs.table("landing_lines")
    landing_dir = f"{out_dir}/landing"
    restore_files(lines, landing_dir, in_order=True)
    if files_per_trigger is None:
        file_count = lines.select("file_name").distinct().count()
        files_per_trigger = min(
            max(math.ceil(file_count * TRIGGER_SHARE), 1), FILES_PER_TRIGGER
        )
    loader = replace(_create_incremental_loader(inputs, out_dir), batch_by_batch=True)
    consumer = BacklogConsumer(
        landing_dir, loader, out_dir, timedelta(seconds=wait_seconds)
    )
    consumer.run(files_per_trigger)
    return consumer.outcomes()


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load the feed, refresh five catalog tables, and return their row counts from a new session.

    Counts are taken ``before`` the load, ``after`` it, and ``again`` after rerunning the load
    with the same feed. The default namespace is derived from a hash of the output path.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    namespace = (
        namespace or f"customers_{hashlib.sha256(out_dir.encode()).hexdigest()[:12]}"
    )
    tables = CatalogTables(spark, out_dir, namespace)
    loader = replace(
        _create_incremental_loader(inputs, out_dir), publish=tables.refresh
    )

    def snapshot_counts(stage: str) -> pa.Table:
        counts = get_table_counts(spark.newSession(), namespace)
        return counts.select(F.lit(stage).alias("stage"), "*").toArrow()

    loader.finish_staged()
    snapshots = [snapshot_counts("before")]
    for stage in ("after", "again"):
        loader.load(inputs.feed)
        snapshots.append(snapshot_counts(stage))
    return spark.createDataFrame(pa.concat_tables(snapshots))


def polls_to_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the producer and consumer from scratch and return reconciliation counts per batch."""
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    landing_dir = f"{out_dir}/landing"
    publish_polls(inputs.table("api_polls"), landing_dir)
    loader = replace(_create_initial_loader(inputs, out_dir), batch_by_batch=True)
    consume_published(spark, landing_dir, loader, out_dir).awaitTermination()

    master = loader.warehouse.master.read()
    counts = count_per_batch(
        published_rows=read_published(spark, landing_dir),
        rejected_rows=get_rejected_rows_table(spark, out_dir).read(),
        base_rows=master.filter(is_base_row()),
        version_rows=master.filter(~is_base_row()),
    )
    appended_count = F.col("base_rows") + F.col("version_rows")
    return SlicedWindowOps([], ["batch"]).running(counts, "master_rows", appended_count)


def rebuild_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the master from the full feed with all fourteen rules and return entity lineage."""
    inputs = Inputs(spark, data_dir)
    loader = replace(
        _create_initial_loader(inputs, out_dir), rules=ALL_RULES, batch_by_batch=True
    )
    loader.load(inputs.feed)
    entity_ref_pattern = r"(?s)(.*)/(.*)"
    return loader.warehouse.master.read().select(
        "batch",
        "source_id",
        F.regexp_extract("entity_ref", entity_ref_pattern, 1).alias("founder_batch"),
        F.regexp_extract("entity_ref", entity_ref_pattern, 2)
        .cast("bigint")
        .alias("founder_id"),
        is_base_row().alias("is_base"),
        "entityid",
    )


def _create_initial_loader(inputs: Inputs, out_dir: str | None) -> MasterLoader:
    warehouse = Warehouse.at(
        inputs.spark, out_dir or create_scratch_folder(inputs.spark)
    )
    return MasterLoader(warehouse, inputs.plans)


def _create_incremental_loader(inputs: Inputs, out_dir: str | None) -> MasterLoader:
    loader = _create_initial_loader(inputs, out_dir)
    loader.warehouse.take_over(inputs.master, inputs.ledger)
    return loader


def _get_appended_rows(loader: MasterLoader) -> DataFrame:
    return exclude_imported_rows(loader.warehouse.master).drop("entity_ref")
