"""Roll back one load of the master, cascading to later version rows that depend on it.

A version row belongs to an entity because it matched one of the entity's earlier rows. After rows
are deleted, a later version is retained only if it is still reachable through such matches, in
batch order, from a base row or from a row that predates the rolled-back load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import parse_batch_timestamp
from kinledger.operators.master_rows import is_base_row
from kinledger.operators.skew import filter_by_keys, lookup_join
from kinledger.operators.succession import Succession
from kinledger.operators.timeline import build_batch_timeline
from kinledger.rules import STANDARD_RULES, Rules
from kinledger.schema import LEDGER_SCHEMA, MASTER_COLUMNS, MASTER_SCHEMA, build_schema
from kinledger.sources.inputs import ROW_ID, with_row_ids
from kinledger.sources.scratch import materialize, scratch_scope
from kinledger.sources.tables import AppendTable, SnapshotTable
from kinledger.sources.warehouse import IMPORTED_PART


class RevisableMaster:
    """Snapshot tables for a master and its ledger, with a log of the rows removed by rollbacks.

    Rollback n writes part n of the requests, removed rows, master and ledger, in that order. The
    tables therefore record the progress of an interrupted rollback, and the next call resumes it.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES):
        removed_schema = build_schema(["batch", "reason", *MASTER_COLUMNS])
        for name in ROW_ID:
            removed_schema.add(name, "long")
        self.rules = rules
        self.requests = AppendTable(spark, f"{folder}/undone_batches", LEDGER_SCHEMA)
        self.removed = AppendTable(spark, f"{folder}/removed_rows", removed_schema)
        self.master = SnapshotTable(spark, f"{folder}/revised_master", MASTER_SCHEMA)
        self.ledger = SnapshotTable(spark, f"{folder}/revised_ledger", LEDGER_SCHEMA)

    def take_over(self, master: DataFrame, ledger: DataFrame) -> None:
        """Initialize the tables from an existing master and ledger. Later calls are no-ops."""
        self.master.replace(master, IMPORTED_PART)
        self.ledger.replace(ledger, IMPORTED_PART)

    def roll_back(self, batch: str) -> DataFrame:
        """Roll back ``batch`` if it is in the ledger, and return the rows removed by this call."""
        completed_parts = self._finish_requested()
        entries = self.ledger.read().filter(F.col("batch") == batch)
        if not entries.isEmpty():
            self.requests.append(entries, self.ledger.next_part())
            completed_parts += self._finish_requested()
        return self.removed.read(completed_parts).drop(*ROW_ID)

    def _finish_requested(self) -> list[int]:
        part = self.ledger.next_part()
        if part not in self.requests.parts():
            return []
        batch = self.requests.read([part]).first().batch
        ledger = self.ledger.read()
        with scratch_scope(ledger.sparkSession):
            master = with_row_ids(self.master.read())
            if part not in self.removed.parts():
                self.removed.append(
                    find_rows_to_remove(master, ledger, batch, self.rules), part
                )
            removed_ids = self.removed.read([part]).select(ROW_ID)
            self.master.replace(
                filter_by_keys(master, removed_ids, ROW_ID, listed=False), part
            )
        self.ledger.replace(ledger.filter(F.col("batch") != batch), part)
        return [part]


def find_rows_to_remove(
    master: DataFrame, ledger: DataFrame, rollback_batch: str, rules: Rules
) -> DataFrame:
    """Return the master rows to remove, each with its ``batch`` and the removal ``reason``."""
    timeline = build_batch_timeline(ledger, master.select("load_date").distinct())
    batch_lookup = materialize(
        timeline.selectExpr("load_date", "owner AS batch").dropna()
    )
    batch = F.col("batch")
    batch_rows = filter_by_keys(
        master, batch_lookup.filter(batch == rollback_batch).select("load_date"), ROW_ID
    )
    affected_rows = filter_by_keys(
        master, materialize(batch_rows.select("entityid").distinct()), ROW_ID
    )
    rows = lookup_join(affected_rows, batch_lookup, ["load_date"], ROW_ID)
    rows = materialize(rows.withColumn("node", F.monotonically_increasing_id()))

    succession_cols = {
        "entity": F.col("entityid").cast("string"),
        "turn": F.unix_seconds(parse_batch_timestamp(batch)),
    }
    remaining = rows.filter(batch != rollback_batch).withColumns(succession_cols)
    entity_rules = {name: ["entity", *fields] for name, fields in rules.items()}
    is_seed = (batch < rollback_batch) | is_base_row()
    seeds = remaining.filter(is_seed).select("node", "entityid")
    reachable = Succession.by_turn(remaining, entity_rules).inherited(seeds)
    orphaned = remaining.filter(~is_seed).join(reachable, "node", "left_anti")
    reason = F.when(batch == rollback_batch, "undone").otherwise("unsupported")
    return (
        rows.filter(batch == rollback_batch)
        .union(orphaned[rows.columns])
        .withColumn("reason", reason)
    )
