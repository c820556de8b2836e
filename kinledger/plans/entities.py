"""Entity-level views and maintenance jobs for the master table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinledger.functions.dates import to_utc_date
from kinledger.functions.text import fill_unknown
from kinledger.operators.integrity import find_invariant_violations, repaired
from kinledger.operators.master_rows import is_base_row
from kinledger.operators.skew import prefix_columns, self_join_pairs
from kinledger.operators.timeline import (
    get_current_entities,
    latest_row_agg,
    golden_record_aggs,
    with_load_timestamp,
    build_validity_intervals,
)
from kinledger.schema import ORIGINAL_COLUMNS
from kinledger.sources.inputs import ROW_ID, Inputs
from kinledger.sources.scratch import create_scratch_folder
from kinledger.sources.tables import replace_table

HISTORY_FIELDS = [
    "first_name",
    "last_name",
    "email",
    "mobilephone",
    "address1",
    "postcode",
    "status",
]


def entity_current_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``current_entities`` table with the latest row for each entity."""
    view = get_current_entities(Inputs(spark, data_dir).master)
    return replace_table(
        view, f"{out_dir or create_scratch_folder(spark)}/current_entities"
    )


def entity_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's latest known value per field. Address fields come from a single row."""
    entities = with_load_timestamp(Inputs(spark, data_dir).master).groupBy("entityid")
    return entities.agg(*golden_record_aggs())


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gapless SCD Type 2 history of each entity's name, contact details and status."""
    return build_validity_intervals(Inputs(spark, data_dir).master, HISTORY_FIELDS)


def entity_monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entities per brand and status at the end of every month.

    To avoid a row per entity for every month, entering and leaving a state are recorded as +1
    and -1 deltas, and only their running totals are forward-filled. Both windows have at most
    one row per month in each partition.
    """
    master = with_load_timestamp(Inputs(spark, data_dir).master)
    master = master.withColumn(
        "month", F.trunc(to_utc_date(F.col("loaded_at")), "month")
    )
    entity_window = Window.partitionBy("entityid").orderBy("month")
    monthly_deltas = (
        master.groupBy("entityid", "month")
        .agg(latest_row_agg())
        .select("entityid", "month", "last.skinid", "last.status")
        .withColumn("next_month", F.lead("month").over(entity_window))
        .withColumn("is_new", F.row_number().over(entity_window) == 1)
        .select(
            fill_unknown("skinid"),
            fill_unknown("status"),
            F.expr(
                "stack(2, month, 1, is_new, next_month, -1, false) AS (month, change, is_new)"
            ),
        )
        .dropna(subset="month")
        .groupBy("skinid", "status", "month")
        .agg(F.sum("change").alias("change"), F.count_if("is_new").alias("new"))
    )
    state_window = Window.partitionBy("skinid", "status").orderBy("month")
    final_month = master.agg(F.max("month")).scalar()
    valid_through = F.coalesce(F.add_months("next_move", -1), final_month)
    months = F.sequence("month", valid_through, F.expr("INTERVAL 1 MONTH"))
    return (
        monthly_deltas.withColumn("entities", F.sum("change").over(state_window))
        .withColumn("next_move", F.lead("month").over(state_window))
        .filter("entities > 0")
        .withColumn("shown", F.explode(months))
        .selectExpr(
            "left(string(shown), 7) AS load_month",
            "skinid",
            "status",
            "entities",
            "if(shown = month, new, 0) AS new_entities",
        )
    )


def original_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per entity and field, the versions that differ from the original value.

    Drift indicates either a real change, such as a new address, or a false match.
    """
    comparisons = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(field).alias("now"),
            F.col(c).alias("was"),
        )
        for c, field in ORIGINAL_COLUMNS.items()
    ]
    version_value = F.col("now")
    original_value = F.col("was")
    versions = Inputs(spark, data_dir).master.filter(~is_base_row()).distinct()
    return (
        versions.select("entityid", F.inline(F.array(*comparisons)))
        .filter(~version_value.eqNullSafe(original_value))
        .groupBy("entityid", "field_name")
        .agg(
            F.count_if(version_value != original_value).alias("changed_rows"),
            F.count_if(original_value.isNull()).alias("filled_rows"),
            F.count_if(version_value.isNull()).alias("lost_rows"),
            F.count_distinct(version_value).alias("other_values"),
        )
    )


def master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that violate a master invariant, with the number of offending rows."""
    return find_invariant_violations(Inputs(spark, data_dir).master)


def repair_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a repaired master that passes the audit and preserves every entity's records."""
    master = repaired(Inputs(spark, data_dir).master_with_row_ids, ROW_ID)
    return replace_table(
        master, f"{out_dir or create_scratch_folder(spark)}/repaired_master"
    )


def compact_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated master. The previous copy stays readable until the write completes."""
    compacted = Inputs(spark, data_dir).master.distinct()
    return replace_table(
        compacted, f"{out_dir or create_scratch_folder(spark)}/compact_master"
    )


def brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared entity count and Jaccard similarity of each overlapping pair of brands."""
    entity_brands = (
        Inputs(spark, data_dir).master.select("entityid", "skinid").dropna().distinct()
    )
    brand_sizes = entity_brands.groupBy("skinid").agg(F.count("*").alias("entities"))
    return (
        self_join_pairs(entity_brands, ["entityid"], ["skinid"])
        .groupBy("left_skinid", "right_skinid")
        .agg(F.count("*").alias("shared_entities"))
        .join(prefix_columns(brand_sizes, "left"), "left_skinid")
        .join(prefix_columns(brand_sizes, "right"), "right_skinid")
        .selectExpr(
            "left_skinid",
            "right_skinid",
            "shared_entities",
            "left_entities",
            "right_entities",
            "shared_entities / (left_entities + right_entities - shared_entities) AS jaccard",
        )
    )
