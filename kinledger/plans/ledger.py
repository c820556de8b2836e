"""Track processed and unprocessed batches, and reconcile the feed, ledger and master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.operators.cleansing import clean_records, deduplicate_records
from kinledger.operators.increments import filter_unprocessed_batches
from kinledger.operators.master_rows import get_max_id, is_base_row
from kinledger.operators.numbering import with_row_number
from kinledger.operators.rollback import RevisableMaster
from kinledger.operators.skew import filter_by_keys, lookup_join
from kinledger.operators.timeline import build_batch_timeline
from kinledger.operators.totals import count_per_batch, union_by_name
from kinledger.schema import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    LEDGER_SCHEMA,
    RECORD_KEY,
    USER_FIELDS,
)
from kinledger.sources.folders import exists
from kinledger.sources.inputs import Inputs
from kinledger.sources.scratch import create_scratch_folder
from kinledger.sources.tables import AppendTable
from kinledger.sources.warehouse import IMPORTED_PART


def take_new_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the records of unprocessed batches to the output, then add the batches to the ledger.

    If a run fails between the two writes, the next run finds the output part already written and
    recovers by adding exactly that part's batches to the ledger.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    output_table = AppendTable(spark, f"{out_dir}/new_records", FEED_SCHEMA)
    ledger = AppendTable(spark, f"{out_dir}/ledger", LEDGER_SCHEMA)
    if exists(spark, inputs.path("batch_ledger")):
        ledger.append(inputs.ledger, IMPORTED_PART)
    unprocessed_rows = filter_unprocessed_batches(inputs.feed, ledger.read())
    if ledger.parts() and unprocessed_rows.isEmpty():
        return output_table.read([])
    part = ledger.next_part()
    output_table.append(deduplicate_records(unprocessed_rows), part)
    ledger.append(output_table.read([part]).select("batch").distinct(), part)
    return output_table.read([part])


def assign_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next load's entity ids: consecutive, in record order, after the current maximum."""
    inputs = Inputs(spark, data_dir)
    unprocessed_keys = filter_unprocessed_batches(
        inputs.feed.select(RECORD_KEY), inputs.ledger
    ).distinct()
    return with_row_number(
        unprocessed_keys, RECORD_KEY, "entityid", after=get_max_id(inputs.master)
    )


def ledger_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed and ledger per batch and flag late batches.

    A batch is late if it is unprocessed and older than the latest batch in the ledger.
    """
    inputs = Inputs(spark, data_dir)
    counts = count_per_batch(
        feed_rows=inputs.feed,
        feed_records=inputs.feed.select(RECORD_KEY).distinct(),
        ledger_entries=inputs.ledger,
    )
    is_new = F.col("ledger_entries") == 0
    state = (
        F.when(is_new, "new")
        .when(F.col("feed_rows") > 0, "seen")
        .otherwise("ledger_only")
    )
    is_before_watermark = F.col("batch") < inputs.ledger.agg(F.max("batch")).scalar()
    return counts.withColumns(
        {"batch_state": state, "is_late": is_new & is_before_watermark.eqNullSafe(True)}
    )


def ledger_master_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count master rows per ledger batch to find processed batches missing from the master.

    A row belongs to the latest batch at or before its load date. Rows are pre-aggregated by load
    date, and those counts are then merged with the batches into a single timeline.
    """
    inputs = Inputs(spark, data_dir)
    load_counts = inputs.master.groupBy("load_date").agg(
        F.count_if(is_base_row()).alias("base"),
        F.count_if(~is_base_row()).alias("version"),
    )
    timeline = build_batch_timeline(inputs.ledger, load_counts)
    last_load = F.max(F.when(F.col("load_date").isNotNull(), F.col("at")))
    return (
        timeline.groupBy(F.coalesce("batch", "owner").alias("batch"))
        .agg(
            F.coalesce(F.sum("base"), F.lit(0)).alias("base_rows"),
            F.coalesce(F.sum("version"), F.lit(0)).alias("version_rows"),
            (F.unix_seconds(last_load) - F.unix_seconds(F.min("at"))).alias(
                "lag_seconds"
            ),
            last_load.isNull().alias("is_lost"),
        )
        .dropna(subset="batch")
    )


def records_missing_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed records of processed batches that are missing from the master.

    A load skips every batch in the ledger, so late-arriving rows would otherwise be dropped
    silently. The master is unioned with ``master_recent``, the rows of the latest loads, and only
    digests of its user fields are shuffled.
    """
    inputs = Inputs(spark, data_dir)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*USER_FIELDS)), 224)).alias("digest")
    processed_batch_rows = filter_by_keys(inputs.feed, inputs.ledger, ["id"])
    records = clean_records(processed_batch_rows, inputs.plans).select("*", digest)
    master_digests = (
        inputs.master.union(inputs.table_if_any("master_recent"))
        .select(digest)
        .distinct()
    )
    return lookup_join(
        records, master_digests, ["digest"], RECORD_KEY, "left_anti"
    ).select(FEED_COLUMNS)


def rollback_master_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch: str = "2024_05_07_16_06_38",
) -> DataFrame:
    """Roll back a batch on copies of the master and ledger, and count removed rows per entity.

    The rollback cascades to later version rows that matched their entity only through the removed
    rows. If the batch is not in the ledger, the rollback is a no-op and the result is empty.
    """
    inputs = Inputs(spark, data_dir)
    tables = RevisableMaster(spark, out_dir or create_scratch_folder(spark))
    tables.take_over(inputs.master, inputs.ledger)
    removed = tables.roll_back(batch).groupBy("entityid", "batch", "reason")
    return removed.agg(F.count("*").alias("removed_rows"))


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the master, feed and ledger counts and the highest id in use."""
    inputs = Inputs(spark, data_dir)
    totals = union_by_name(
        inputs.master.agg(
            F.count("*").alias("master_rows"),
            F.count_if(is_base_row()).alias("base_rows"),
            F.count_if(~is_base_row()).alias("version_rows"),
            F.count_distinct("entityid").alias("entities"),
            F.max("id").alias("max_id"),
        ),
        inputs.feed.agg(
            F.count("*").alias("feed_rows"),
            F.count_distinct(*RECORD_KEY).alias("feed_records"),
        ),
        inputs.ledger.agg(F.count_distinct("batch").alias("ledger_batches")),
    )
    return totals.agg(*[F.max(name).alias(name) for name in totals.columns])
