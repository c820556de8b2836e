"""Count rows across several tables with a union and a single aggregation instead of joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.operators.master_rows import is_base_row
from kinledger.sources.warehouse import Warehouse, exclude_imported_rows


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def count_per_batch(**tables: DataFrame) -> DataFrame:
    """Return one row per ``batch`` in any table, with a row count column named after each table."""
    tagged = union_by_name(
        *[df.select("batch", F.lit(1).alias(n)) for n, df in tables.items()]
    )
    return tagged.groupBy("batch").agg(*[F.count(name).alias(name) for name in tables])


def build_load_report(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Count the rows loaded into each warehouse table for every batch in the feed."""
    master = exclude_imported_rows(warehouse.master)
    counts = count_per_batch(
        feed_rows=feed,
        staged_rows=exclude_imported_rows(warehouse.staging),
        base_rows=master.filter(is_base_row()),
        version_rows=master.filter(~is_base_row()),
        ledger_added=exclude_imported_rows(warehouse.ledger),
    )
    return counts.filter("feed_rows > 0").drop("feed_rows")
