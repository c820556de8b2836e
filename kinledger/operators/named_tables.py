"""Register a warehouse and two derived views as catalog tables for other sessions to query."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import load_time
from kinledger.operators.accounts import (
    ACCOUNT_SCHEMA,
    get_master_accounts,
    merged_accounts,
    get_latest_records,
)
from kinledger.operators.timeline import get_current_entities
from kinledger.schema import USER_FIELDS, build_schema
from kinledger.sources.scratch import scratch_scope
from kinledger.sources.tables import SnapshotTable
from kinledger.sources.warehouse import IMPORTED_PART, Warehouse

# Maps each table name to its key column.
TABLE_KEYS = {
    "staging": "batch",
    "master": "entityid",
    "ledger": "batch",
    "current_view": "entityid",
    "accounts": "userid",
}

_VIEW_SCHEMA = (
    build_schema(["entityid", *USER_FIELDS])
    .add("first_loaded", "timestamp")
    .add("last_loaded", "timestamp")
    .add("loads", "long")
)


class CatalogTables:
    """The five catalog tables. Pass ``refresh`` as a loader's ``publish`` to update on every load.

    The two materialized views track the last load they include and are refreshed incrementally
    from later loads. An interrupted refresh leaves every table pointing to a complete version.
    """

    def __init__(self, spark: SparkSession, folder: str, namespace: str):
        self.spark = spark
        self.folder = folder
        self.namespace = _quote_namespace(namespace)
        self.warehouse = Warehouse.at(spark, folder)
        self.current_view, self.accounts = (
            SnapshotTable(spark, f"{folder}/{name}", schema, f"{self.namespace}.{name}")
            for name, schema in (
                ("current_view", _VIEW_SCHEMA),
                ("accounts", ACCOUNT_SCHEMA),
            )
        )

    def refresh(self) -> None:
        """Create any missing tables and update all tables to the last completed load."""
        create_sql = (
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {{folder}}"
        )
        self.spark.sql(create_sql, folder=f"{self.folder}/catalog")
        self.warehouse.register_tables(self.namespace)
        last_part = max(self.warehouse.ledger.parts(), default=IMPORTED_PART)
        for table, build_snapshot in (
            (self.current_view, self._view),
            (self.accounts, self._accounts),
        ):
            if table.next_part() > last_part:
                table.settle()
                continue
            with scratch_scope(self.spark):
                table.replace(
                    build_snapshot(range(table.next_part(), last_part + 1)), last_part
                )

    def _view(self, loads: range) -> DataFrame:
        """Merge the loads' rows into the view, or rebuild it if they are not strictly newer."""
        existing = self.current_view.read()
        new_rows = self._master_rows(loads)
        if not self.current_view.parts():
            return get_current_entities(new_rows)
        load_dates = new_rows.select("load_date").distinct()
        min_load_time = load_dates.agg(F.min(load_time(F.col("load_date")))).scalar()
        overlapping = existing.filter(F.col("last_loaded") >= min_load_time)
        affected_entities = new_rows.select("entityid").distinct()
        if not overlapping.join(affected_entities, "entityid", "left_semi").isEmpty():
            return get_current_entities(self._master_rows(range(loads.stop)))
        return get_current_entities(new_rows, earlier=existing)

    def _accounts(self, loads: range) -> DataFrame:
        """Merge the loads' records into the accounts, which are seeded from the imported rows."""
        accounts = self.accounts.read()
        staging = self.warehouse.staging
        if IMPORTED_PART in loads:
            accounts = get_master_accounts(self._master_rows(range(IMPORTED_PART + 1)))
        staged = staging.read([part for part in staging.parts() if part in loads])
        return merged_accounts(accounts, get_latest_records(staged))

    def _master_rows(self, loads: range) -> DataFrame:
        master = self.warehouse.master
        return master.read([part for part in master.parts() if part in loads])


def get_table_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """Return ``table_name, row_count, distinct_keys`` for the five tables, read via the catalog."""
    counts = (
        spark.table(f"{_quote_namespace(namespace)}.{name}")
        .groupBy(key)
        .count()
        .selectExpr(
            f"'{name}' AS table_name",
            "nvl(sum(count), 0) AS row_count",
            f"count({key}) AS distinct_keys",
        )
        for name, key in TABLE_KEYS.items()
    )
    return reduce(DataFrame.union, counts)


def _quote_namespace(namespace: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in namespace.split("."))
