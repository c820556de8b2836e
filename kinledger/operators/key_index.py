"""A persisted inverted index from rule values to entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import load_time
from kinledger.functions.keys import VALUE_COLUMNS
from kinledger.operators.matching import build_rule_values
from kinledger.operators.skew import skew_join
from kinledger.rules import STANDARD_RULES
from kinledger.schema import MASTER_SCHEMA, RECORD_KEY, build_schema
from kinledger.sources.tables import DerivedTable

_KEY_COLUMNS = ["rule_name", *VALUE_COLUMNS]
_ENTRY_COLUMNS = [*_KEY_COLUMNS, "entityid"]


class KeyIndex:
    """An index for the standard rules. Each part contains only the entries from its own loads."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema([*_ENTRY_COLUMNS, "load_date"]).add("master_rows", "long")
        self.table = DerivedTable(spark, path, schema)

    def follow(self, master_path: str) -> None:
        """Index new master files: their earlier loads first, then their latest load."""
        self.table.follow(master_path, MASTER_SCHEMA, _split_history_and_latest_load)

    def match(self, records: DataFrame) -> DataFrame:
        """Match distinct, cleansed records without reading the master.

        Return ``batch, id, entityid, rule_name`` for each match.
        """
        keys = build_rule_values(records, STANDARD_RULES, RECORD_KEY)
        entries = self.table.read().select(_ENTRY_COLUMNS).distinct()
        hits = skew_join(keys, entries, _KEY_COLUMNS, RECORD_KEY, ["entityid"])
        return hits.select(*RECORD_KEY, "entityid", "rule_name")

    def read(self) -> DataFrame:
        """Return one row per rule, values and entity, with ``master_rows`` and ``last_loaded``."""
        return (
            self.table.read()
            .groupBy(_ENTRY_COLUMNS)
            .agg(
                F.sum("master_rows").alias("master_rows"),
                F.max(load_time(F.col("load_date"))).alias("last_loaded"),
            )
        )


def _split_history_and_latest_load(rows: DataFrame) -> list[DataFrame]:
    load_dates = rows.select("load_date").distinct()
    latest_load_date = load_dates.agg(
        F.max_by("load_date", load_time(F.col("load_date")))
    ).first()[0]
    is_latest = F.col("load_date").eqNullSafe(latest_load_date)
    keys = build_rule_values(rows, STANDARD_RULES, ["entityid", "load_date"])
    entries = keys.groupBy(*_ENTRY_COLUMNS, "load_date").agg(
        F.count("*").alias("master_rows")
    )
    return [
        entries.filter(condition).sortWithinPartitions(_ENTRY_COLUMNS)
        for condition in (~is_latest, is_latest)
    ]
