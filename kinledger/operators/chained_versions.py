"""Build version rows for a load whose records also match entities from the same load.

In such a load, one customer's records match mostly the same entities, so record-entity pairs far
outnumber records. All pairs for a record are therefore partitioned by ``home``, its minimum entity
id, and an entity's founding (initial) values are shuffled once per ``home`` that needs them. Copies
of a record stay adjacent in the shuffle and in the output files, so they compress very well.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinledger.functions.packing import pack_columns, unpack_columns
from kinledger.operators.master_rows import entity_ref, founding_values
from kinledger.operators.skew import (
    lookup_join,
    find_oversized_keys,
    prefilter_by_ids,
    with_group_totals,
)
from kinledger.operators.totals import union_by_name
from kinledger.schema import TEXT_FIELDS
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import fits_one_task, estimate_tasks_by_rows

# Target number of version rows sorted per task, which takes about 200 MB.
VERSIONS_PER_TASK = 400_000


def build_chained_versions(
    matches: DataFrame, records: DataFrame, stored: DataFrame, max_stored_id: int
) -> DataFrame:
    """Return the record and the entity's founding values for each ``node, entityid`` match.

    ``stored`` holds the founding values for entity ids up to ``max_stored_id``. Newer entities
    take theirs from the record whose ``node`` equals ``entityid - max_stored_id``.
    """
    aggregations = {"home": F.min("entityid")}
    partition_cols = ["home"]
    pairs = materialize(
        with_group_totals(matches, ["node"], ["entityid"], aggregations)
    )
    if hot_keys := find_oversized_keys(pairs, ["home"], ["node", "entityid"]):
        salted = hot_keys.tiled(pairs, 0, ["node", "entityid"])
        pairs = salted.withColumnRenamed(*hot_keys.tile_columns, "piece")
        partition_cols = ["home", "piece"]

    origin_keys = materialize(pairs.select(*partition_cols, "entityid").distinct())
    origin_keys = origin_keys.withColumn("is_origin", F.lit(True))
    is_new = F.col("entityid") > max_stored_id
    new_origin_keys = origin_keys.filter(is_new).withColumn(
        "node", F.col("entityid") - max_stored_id
    )
    record_refs = pairs.withColumn("is_origin", F.lit(False)).unionByName(
        new_origin_keys
    )
    packed_records = pack_columns(
        prefilter_by_ids(records, record_refs.select("node")), "record", TEXT_FIELDS
    )
    origin_exprs = founding_values() | {"entity_ref": entity_ref()}
    combined = union_by_name(
        lookup_join(
            record_refs, packed_records, ["node"], [*partition_cols, "entityid"]
        ),
        lookup_join(
            origin_keys.filter(~is_new),
            pack_columns(stored, "stored", [*origin_exprs]),
            ["entityid"],
            partition_cols,
        ),
    )
    num_partitions_arg = (
        []
        if fits_one_task(pairs)
        else [estimate_tasks_by_rows(pairs, VERSIONS_PER_TASK)]
    )
    partitioned = combined.repartition(*num_partitions_arg, *partition_cols)

    is_origin = F.col("is_origin")
    unpacked = partitioned.withColumn("founder", F.when(is_origin, F.col("record")))
    unpacked = unpack_columns(unpacked, "founder", TEXT_FIELDS)
    unpacked = unpack_columns(
        unpacked, "stored", [f"stored_{name}" for name in origin_exprs]
    )
    stored_origin = F.struct(
        *[F.col(f"stored_{name}").alias(name) for name in origin_exprs]
    )
    new_origin = F.struct(*[expr.alias(name) for name, expr in origin_exprs.items()])
    origin = (
        F.when(F.isnull("node"), stored_origin)
        .when(is_origin, new_origin)
        .alias("origin")
    )
    entity_window = Window.partitionBy(*partition_cols, "entityid").orderBy(
        is_origin.desc()
    )
    filled_origin = F.first("origin").over(
        entity_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    versions = (
        unpacked.select(
            *partition_cols, "entityid", "is_origin", *packed_records.columns, origin
        )
        .withColumn("origin", filled_origin)
        .filter("NOT is_origin AND origin IS NOT NULL")
        .select(*packed_records.columns, "entityid", "origin.*")
    )
    return unpack_columns(versions, "record", TEXT_FIELDS)
