"""Validate the master's invariants and repair the entities that violate them.

A valid entity has exactly one base row, and each of its rows carries the entity's id and the
base record columns derived from the base row's fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dates import load_time
from kinledger.functions.keys import min_row_struct
from kinledger.operators.master_rows import (
    base_record_fields,
    founding_values,
    is_base_row,
)
from kinledger.operators.skew import filter_by_keys, lookup_join
from kinledger.schema import (
    BASE_ROW,
    BASE_RECORD_COLUMNS,
    MASTER_COLUMNS,
    USER_FIELDS,
    VERSION_STATUS,
)
from kinledger.sources.scratch import materialize

# Row-level columns. All other master columns are derived from the row's entity.
_OWN_COLUMNS = [*USER_FIELDS, "load_date", "lastmodifieddate"]


def find_invariant_violations(master: DataFrame) -> DataFrame:
    """Return ``entityid, problem, bad_rows`` for each invariant that an entity violates.

    All checks run in a single aggregation. Base record columns are compared by a 64-bit hash
    to avoid shuffling their string values.
    """
    digest = F.xxhash64(
        *[expr for name in BASE_RECORD_COLUMNS for expr in (F.isnull(name), name)]
    )
    is_stale = F.array(*BASE_RECORD_COLUMNS) != F.array(*founding_values().values())
    entityid = F.col("entityid")
    row_count = F.count("*")
    base_row_count = F.count_if(is_base_row())
    violation_counts = {
        "no_base_row": F.when(base_row_count == 0, row_count),
        "several_base_rows": F.when(base_row_count > 1, base_row_count),
        "id_mismatch": F.count_if(F.col("id") != entityid),
        "bad_related_id": F.count_if(~is_base_row() & (F.col("relatedid") != entityid)),
        "copies_differ": F.when(F.min("digest") != F.max("digest"), row_count),
        "stale_copy": F.count_if(is_base_row() & is_stale),
    }
    return (
        master.withColumn("digest", digest)
        .groupBy("entityid")
        .agg(*[count.alias(problem) for problem, count in violation_counts.items()])
        .unpivot("entityid", list(violation_counts), "problem", "bad_rows")
        .filter("bad_rows > 0")
    )


def repaired(master: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Return the master with invalid entities repaired. Valid entities pass through unchanged."""
    invalid_ids = materialize(
        find_invariant_violations(master).select("entityid").distinct()
    )
    valid_rows = filter_by_keys(master, invalid_ids, row_id, listed=False)
    invalid_rows = materialize(
        filter_by_keys(master, invalid_ids, row_id).select(MASTER_COLUMNS).distinct()
    )
    return valid_rows.select(MASTER_COLUMNS).union(_repair_entities(invalid_rows))


def _repair_entities(rows: DataFrame) -> DataFrame:
    """Rebuild each entity as one base row plus a version row for every other distinct row.

    The earliest base row is kept as the base row. If there is none, one is reconstructed from
    the original columns of the earliest version row.
    """
    sort_columns = ["is_rebuilt", "loaded_at", *_OWN_COLUMNS]
    base_records = (
        rows.withColumns(base_record_fields())
        .withColumns(
            {"is_rebuilt": ~is_base_row(), "loaded_at": load_time(F.col("load_date"))}
        )
        .groupBy("entityid")
        .agg(min_row_struct(sort_columns).alias("founder"))
        .select("entityid", *[f"founder.{name}" for name in _OWN_COLUMNS])
    )
    base_rows = materialize(base_records).withColumns(founding_values())
    base_values = base_rows.select(
        "entityid", *BASE_RECORD_COLUMNS, F.struct(*_OWN_COLUMNS).alias("founder")
    )
    distinct_rows = rows.groupBy("entityid", *_OWN_COLUMNS).agg(
        F.every(is_base_row()).alias("only_base")
    )
    is_base_record = F.col("only_base") & (F.struct(*_OWN_COLUMNS) == F.col("founder"))
    versions = lookup_join(
        distinct_rows, base_values, ["entityid"], _OWN_COLUMNS
    ).filter(~is_base_record)
    return _with_row_type(base_rows, F.lit(BASE_ROW), None).union(
        _with_row_type(versions, F.col("entityid"), VERSION_STATUS)
    )


def _with_row_type(rows: DataFrame, relatedid: Column, status: str | None) -> DataFrame:
    row_type_columns = {
        "id": F.col("entityid"),
        "relatedid": relatedid,
        "comparestatus": F.lit(status),
    }
    return rows.withColumns(row_type_columns).select(MASTER_COLUMNS)
