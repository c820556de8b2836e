"""A consumer that limits the landing files read per trigger and waits for complete batches.

A batch may span many files and triggers. It closes a fixed time after its first record landed,
and is loaded once a later file shows that this time has passed. Until then its records are
buffered in a table, so they survive a restart. All decisions are based on landing times, which
makes the result independent of the number of files per trigger.
"""

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinledger.operators.loading import MasterLoader
from kinledger.operators.master_rows import is_base_row
from kinledger.operators.screening import QUARANTINE_SCHEMA, validate_lines
from kinledger.operators.skew import lookup_join
from kinledger.schema import FEED_COLUMNS, FEED_SCHEMA, RECORD_KEY
from kinledger.sources.landing import number_lines, stream_lines
from kinledger.sources.scratch import materialize, scratch_scope
from kinledger.sources.tables import AppendTable
from kinledger.sources.warehouse import exclude_imported_rows
from kinledger.streaming.triggers import for_each_trigger

FILES_PER_TRIGGER = 10_000

_BATCH_SCHEMA = (
    "batch string, closes_at timestamp, first_trigger int, is_listed boolean"
)


class BacklogConsumer:
    """Consume a backlog, with checkpoint and tables in ``folder``. Needs a batch-by-batch loader."""

    def __init__(
        self, landing: str, loader: MasterLoader, folder: str, wait: timedelta
    ):
        if not loader.batch_by_batch or wait < timedelta(0):
            raise ValueError(
                "Batches must be loaded in turn, and the wait cannot be negative"
            )
        self.landing = landing
        self.loader = loader
        self.folder = folder
        self.wait = wait
        self.spark = spark = loader.warehouse.master.spark
        landed_schema = f"{FEED_SCHEMA.toDDL()}, file_name string, landed_at timestamp"
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
        self.accepted = AppendTable(spark, f"{folder}/accepted", landed_schema)
        self.late = AppendTable(
            spark, f"{folder}/late_rows", f"{landed_schema}, outcome string"
        )
        self.batches = AppendTable(spark, f"{folder}/batches", _BATCH_SCHEMA)

    def start(self, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
        """Start a query that processes the available files, oldest first, and then stops."""
        lines = stream_lines(self.spark, self.landing, files_per_trigger)
        return for_each_trigger(lines, self._take, f"{self.folder}/checkpoint")

    def run(
        self, files_per_trigger: int = FILES_PER_TRIGGER, every: timedelta | None = None
    ) -> None:
        """Drain the backlog and load any open batches, or poll indefinitely if ``every`` is set."""
        while every is not None:
            started_at = datetime.now(timezone.utc)
            self.start(files_per_trigger).awaitTermination()
            self.load_batches(F.col("closes_at") < F.lit(started_at))
            time.sleep(every.total_seconds())
        self.start(files_per_trigger).awaitTermination()
        self.load_batches(F.lit(True))

    def load_batches(self, is_due: Column) -> None:
        """Load the buffered batches that are due, ordered by closing time and then by label."""
        self.loader.finish_staged()
        with scratch_scope(self.spark):
            ledger_df = self.loader.warehouse.ledger.read()
            due_df = materialize(
                self.batches.read().filter(is_due).join(ledger_df, "batch", "left_anti")
            )
            first_trigger = due_df.agg(F.min("first_trigger")).first()[0]
            if first_trigger is not None:
                records_df = lookup_join(
                    self.accepted.read_from(first_trigger), due_df, ["batch"], ["id"]
                )
                on_time_df = records_df.filter("landed_at <= closes_at").select(
                    *FEED_COLUMNS, "closes_at"
                )
                self.loader.load(on_time_df, order=["closes_at", "batch"])

    def outcomes(self) -> DataFrame:
        """Return ``batch, id, file_name, outcome, version_rows`` for records no longer pending."""
        warehouse = self.loader.warehouse
        appended_df = (
            exclude_imported_rows(warehouse.master)
            .groupBy("batch", F.col("source_id").alias("id"))
            .agg(
                F.lit("loaded").alias("outcome"),
                F.count_if(~is_base_row()).alias("version_rows"),
            )
        )
        loaded_df = (
            self.accepted.read()
            .select(*RECORD_KEY, "file_name")
            .join(appended_df, RECORD_KEY)
        )
        return loaded_df.union(
            self.late.read().select(*RECORD_KEY, "file_name", "outcome", F.lit(0))
        )

    def _take(self, lines: DataFrame, trigger_no: int) -> None:
        """Process a micro-batch, writing each table before loading so a replay reuses the results."""
        self.loader.finish_staged()
        existing_df = self.accepted.read_before(trigger_no)
        validated = validate_lines(number_lines(lines, self.landing), existing_df)
        self.quarantine.append(validated.rejected, trigger_no)
        self.accepted.append(validated.accepted, trigger_no)

        records_df = self.accepted.read([trigger_no])
        ledger_df = (
            self.loader.warehouse.ledger.read()
            .distinct()
            .withColumn("entered", F.lit(True))
        )
        new_batches_df = (
            records_df.groupBy("batch")
            .agg((F.min("landed_at") + F.lit(self.wait)).alias("closes_at"))
            .join(self.batches.read_before(trigger_no), "batch", "left_anti")
            .join(ledger_df, "batch", "left")
            .withColumns(
                {
                    "first_trigger": F.lit(trigger_no),
                    "is_listed": F.isnotnull("entered"),
                }
            )
        )
        self.batches.append(new_batches_df, trigger_no)

        is_late = F.isnotnull("entered") | (F.col("landed_at") > F.col("closes_at"))
        outcome = F.when(F.col("is_listed"), "listed").when(is_late, "late")
        batches_df = self.batches.read().join(ledger_df, "batch", "left")
        joined_df = lookup_join(records_df, batches_df, ["batch"], ["id"])
        self.late.append(
            joined_df.withColumn("outcome", outcome).dropna(subset="outcome"),
            trigger_no,
        )
        self.load_batches(
            F.col("closes_at") < records_df.agg(F.max("landed_at")).scalar()
        )
