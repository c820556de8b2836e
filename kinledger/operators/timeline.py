"""Derive current state and change history from the append-only master table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dates import parse_batch_timestamp, load_time
from kinledger.functions.packing import pack_fields, unpack_columns
from kinledger.functions.text import has_text
from kinledger.operators.ordered import (
    MAX,
    WindowOps,
    SlicedWindowOps,
    apply_to_ordered_groups,
)
from kinledger.operators.totals import union_by_name
from kinledger.schema import TEXT_FIELDS, USER_FIELDS

GOLDEN_FIELDS = ["first_name", "last_name", "dob", "email", "mobilephone", "landline"]
ADDRESS_FIELDS = ["address1", "postcode", "city"]


def with_load_timestamp(master: DataFrame) -> DataFrame:
    """Parse ``load_date`` into ``loaded_at``, dropping rows where it cannot be parsed."""
    return master.withColumn("loaded_at", load_time(F.col("load_date"))).dropna(
        subset="loaded_at"
    )


def latest_row_agg() -> Column:
    """Aggregate the latest row's ``loaded_at`` and user fields into the struct ``last``.

    One load can add several rows to an entity. Ties are broken by field values, so the result
    does not depend on row order.
    """
    return F.max(F.struct("loaded_at", *USER_FIELDS)).alias("last")


def get_current_entities(
    master: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return each entity's latest user fields, ``first_loaded``, ``last_loaded`` and ``loads``.

    ``earlier`` is a previous result covering strictly earlier loads, to be updated with ``master``.
    This takes one shuffle, carrying one packed row per entity and one timestamp per load of it.
    """

    def pack_state(timestamp_col: str) -> Column:
        texts = pack_fields(TEXT_FIELDS).alias("texts")
        return F.struct(
            F.col(timestamp_col).alias("last_loaded"), "userid", texts
        ).alias("state")

    first_loaded = F.col("loaded_at").alias("first_loaded")
    states = with_load_timestamp(master).select(
        "entityid",
        pack_state("loaded_at"),
        first_loaded,
        F.lit(0).alias("loads"),
        "loaded_at",
    )
    if earlier is not None:
        prior_states = earlier.select(
            "entityid", pack_state("last_loaded"), "first_loaded", "loads"
        )
        states = union_by_name(states, prior_states)
    entities = states.groupBy("entityid").agg(
        F.max("state").alias("last"),
        F.min("first_loaded").alias("first_loaded"),
        (F.sum("loads") + F.size(F.collect_set("loaded_at"))).alias("loads"),
    )
    entities = unpack_columns(entities.select("*", "last.*"), "texts", TEXT_FIELDS)
    return entities.select(
        "entityid", *USER_FIELDS, "first_loaded", "last_loaded", "loads"
    )


def build_batch_timeline(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Union the ledger's batches with one row per ``load_date``, each with a timestamp ``at``.

    ``owner`` is the latest batch at or before that timestamp, or null if it cannot be parsed.
    """
    batches = ledger.distinct().withColumn("at", parse_batch_timestamp(F.col("batch")))
    events = union_by_name(
        batches, loads.withColumn("at", load_time(F.col("load_date")))
    )
    # A batch has a null load date, so it sorts before a load with the same timestamp.
    return SlicedWindowOps([], ["at", "load_date", "batch"]).running(
        events, "owner", F.when(F.col("at").isNotNull(), F.col("batch")), MAX
    )


def golden_record_aggs() -> list[Column]:
    """Build aggregates for each golden field's latest usable value, with the address as a unit."""

    def get_latest(is_usable: Column, *fields: str) -> Column:
        return F.max(F.when(is_usable, F.struct("loaded_at", *fields)))

    address = get_latest(
        has_text(F.col("address1")) & has_text(F.col("postcode")), *ADDRESS_FIELDS
    )
    return [
        *[
            get_latest(has_text(F.col(name)), name)[name].alias(name)
            for name in GOLDEN_FIELDS
        ],
        *[address[name].alias(name) for name in ADDRESS_FIELDS],
    ]


def build_validity_intervals(master: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 intervals per entity, with a new version whenever ``fields`` change."""

    def build_intervals(states: DataFrame, window_ops: WindowOps) -> DataFrame:
        states = window_ops.lag(states, "before", F.col("state"))
        changes = states.filter(~F.col("state").eqNullSafe(F.col("before"))).drop(
            "before"
        )
        changes = window_ops.running(changes, "version_no", F.lit(1))
        return window_ops.lag(changes, "valid_to", F.col("loaded_at"), step=-1)

    state = F.struct(*[f"last.{name}" for name in fields]).alias("state")
    per_load = (
        with_load_timestamp(master)
        .groupBy("entityid", "loaded_at")
        .agg(latest_row_agg())
    )
    states = per_load.select("entityid", "loaded_at", state)
    return apply_to_ordered_groups(
        states, ["entityid"], ["loaded_at"], build_intervals
    ).select(
        "entityid",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
    )
