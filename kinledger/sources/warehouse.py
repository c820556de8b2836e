"""Warehouse tables maintained by the load jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.schema import FEED_COLUMNS, LEDGER_SCHEMA, MASTER_COLUMNS, build_schema
from kinledger.sources.tables import AppendTable

# Stored alongside the 45 master columns to identify a row's source record and the record that
# created its entity.
LINEAGE_COLUMNS = ["batch", "source_id", "entity_ref"]

# Part 0 holds data imported from a previous system. Load n writes part n of every table.
IMPORTED_PART = 0


@dataclass(frozen=True)
class Warehouse:
    """The staging table of cleansed records, the master, and the ledger of loaded batches."""

    staging: AppendTable
    master: AppendTable
    ledger: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Warehouse":
        """Open the warehouse at ``folder``. Each table is created on first write."""
        return cls(
            AppendTable(
                spark, f"{folder}/staging", build_schema([*FEED_COLUMNS, "ordinal"])
            ),
            AppendTable(
                spark,
                f"{folder}/master",
                build_schema([*LINEAGE_COLUMNS, *MASTER_COLUMNS]),
            ),
            AppendTable(spark, f"{folder}/ledger", LEDGER_SCHEMA),
        )

    def take_over(self, master: DataFrame, ledger: DataFrame) -> None:
        """Bootstrap the warehouse from an existing master and ledger. Later calls are no-ops.

        Importing another warehouse preserves its lineage and compacts its parts into one.
        """
        lineage_defaults = {
            "batch": F.lit(None).cast("string"),
            "source_id": F.lit(None).cast("bigint"),
            "entity_ref": F.col("entityid").cast("string"),
        }
        missing_cols = {
            name: value
            for name, value in lineage_defaults.items()
            if name not in master.columns
        }
        self.master.append(master.withColumns(missing_cols), IMPORTED_PART)
        self.ledger.append(ledger, IMPORTED_PART)

    def register_views(self) -> None:
        """Register the current table contents as the temp views staging, master and ledger."""
        self.staging.read().select(FEED_COLUMNS).createOrReplaceTempView("staging")
        self.master.read().createOrReplaceTempView("master")
        self.ledger.read().createOrReplaceTempView("ledger")

    def register_tables(self, database: str) -> None:
        """Register or refresh the three tables in the catalog for use by other sessions.

        They are external tables, so dropping one does not delete its files.
        """
        for name, table in vars(self).items():
            table.register(f"{database}.{name}")


def exclude_imported_rows(table: AppendTable) -> DataFrame:
    """Read a warehouse table, excluding rows imported from a previous system."""
    return table.read_from(IMPORTED_PART + 1)
