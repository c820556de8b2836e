"""Build and inspect the two types of master row.

A *base row* creates an entity and sets its base record columns (the original and composite
columns). A *version row* holds a later record that matched the entity, and copies those columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import all_not_null, min_row_struct
from kinledger.functions.packing import pack_fields, unpack_columns
from kinledger.schema import (
    BASE_ROW,
    COMPOSITE_COLUMNS,
    BASE_RECORD_COLUMNS,
    ORIGINAL_COLUMNS,
    USER_FIELDS,
    VERSION_STATUS,
)

# The row that sorts first by these columns is treated as its entity's base record.
BASE_RECORD_ORDER = ["relatedid", *BASE_RECORD_COLUMNS]


def is_base_row() -> Column:
    """Return whether a master row is a base row."""
    return F.col("relatedid") == BASE_ROW


def get_max_id(master: DataFrame) -> int:
    """Return the highest ``id`` or ``entityid`` in use, or 0 if the master is empty."""
    return master.agg(F.max(F.greatest("id", "entityid"))).first()[0] or 0


def composite_values() -> dict[str, Column]:
    """Return a record's composite columns: fields joined by underscores, or null if any is null."""
    return {
        name: F.when(all_not_null(fields), F.concat_ws("_", *fields))
        for name, fields in COMPOSITE_COLUMNS.items()
    }


def founding_values() -> dict[str, Column]:
    """Return the original and composite columns derived from an entity's base record."""
    return {
        name: F.col(field) for name, field in ORIGINAL_COLUMNS.items()
    } | composite_values()


def entity_ref() -> Column:
    """Return an entity's reference, the ``batch/id`` of its base record."""
    return F.concat_ws("/", "batch", "id")


def base_record_fields() -> dict[str, Column]:
    """Recover the base record's fields from a master row.

    A base row has all of them. A version row has only those copied to the original columns.
    """
    original_values = {
        field: F.col(original) for original, field in ORIGINAL_COLUMNS.items()
    }
    return {
        name: F.when(is_base_row(), F.col(name)).otherwise(original_values.get(name))
        for name in USER_FIELDS
    }


def founding_rows(master: DataFrame) -> DataFrame:
    """Return ``entityid``, ``relatedid``, the base record columns and ``entity_ref`` per entity.

    In a valid master, all rows of an entity agree. Conflicts are resolved by preferring the base
    row, then the smallest values with nulls last, so the result does not depend on row order.
    """
    text_columns = [*BASE_RECORD_COLUMNS, "entity_ref"]
    by_entity = master.withColumn(
        "texts", pack_fields(text_columns, nulls_last=True)
    ).groupBy("entityid")
    selected = by_entity.agg(min_row_struct(["relatedid", "texts"]).alias("chosen"))
    return unpack_columns(
        selected.select("entityid", "chosen.relatedid", "chosen.texts"),
        "texts",
        text_columns,
    )


def get_stored_base_values(master: DataFrame) -> DataFrame:
    """Return each entity's base record values, which are copied to its version rows."""
    return founding_rows(master).drop("relatedid")


def to_base_rows(records: DataFrame, load_date: str) -> DataFrame:
    """Convert cleansed records with an assigned ``entityid`` to base rows."""
    return records.withColumns(
        {
            **founding_values(),
            **_audit_values(load_date, None),
            "source_id": F.col("id"),
            "entity_ref": entity_ref(),
            "id": F.col("entityid"),
            "relatedid": F.lit(BASE_ROW).cast("bigint"),
        }
    )


def to_version_rows(
    matches: DataFrame, matched_id: Column, load_date: str
) -> DataFrame:
    """Convert records joined with an ``entityid`` and its base record columns to version rows."""
    return matches.withColumns(
        {
            **_audit_values(load_date, VERSION_STATUS),
            "source_id": F.col("id"),
            "id": matched_id,
            "relatedid": matched_id,
        }
    )


def _audit_values(load_date: str, status: str | None) -> dict[str, Column]:
    return {
        "load_date": F.lit(load_date),
        "lastmodifieddate": F.lit(load_date),
        "comparestatus": F.lit(status).cast("string"),
    }
