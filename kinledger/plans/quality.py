"""Data quality jobs that profile the feed and report the effects of cleansing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import feed_day, feed_time
from kinledger.functions.literals import collection_literal
from kinledger.functions.text import fill_unknown
from kinledger.operators.cleansing import (
    CONTACT_FIELDS,
    build_cleansing_report,
    deduplicate_records,
    with_clean_mobile,
)
from kinledger.operators.phone_numbers import validate_mobiles, parse_mobiles
from kinledger.schema import RECORD_KEY, TEXT_FIELDS
from kinledger.sources.inputs import Inputs
from kinledger.sources.scratch import materialize


def cleanse_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and cleansed mobile number, with a minimum-length validity flag."""
    inputs = Inputs(spark, data_dir)
    records = inputs.feed.select(*RECORD_KEY, "mobilephone", "country").distinct()
    return with_clean_mobile(records, inputs.plans)


def validate_mobile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record's mobile number against the full dialling rules and report the reason.

    The allocated ranges and the exit codes come from ``mobile_ranges`` and ``exit_codes``.
    """
    inputs = Inputs(spark, data_dir)
    return _validate_numbers(
        inputs, inputs.feed.select(*RECORD_KEY, "mobilephone", "country")
    )


def validate_phone_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate phone updates from customer support before they replace the stored numbers."""
    inputs = Inputs(spark, data_dir)
    updates = inputs.table("phone_updates").select(
        *RECORD_KEY, "userid", "mobilephone", "country"
    )
    return _validate_numbers(inputs, updates)


def cleansing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contact values that cleansing dropped or rewrote, so they can be fixed upstream."""
    inputs = Inputs(spark, data_dir)
    before_and_after = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("raw_value"),
            F.col(f"{name}_clean").alias("clean_value"),
        )
        for name in CONTACT_FIELDS
    ]
    return (
        build_cleansing_report(inputs.feed, inputs.plans)
        .select(*RECORD_KEY, F.inline(F.array(*before_and_after)))
        .filter(~F.col("raw_value").eqNullSafe(F.col("clean_value")))
        .withColumn(
            "outcome", F.when(F.isnull("clean_value"), "dropped").otherwise("rewritten")
        )
    )


def cleansing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null contact values before and after cleansing, by batch and country."""
    inputs = Inputs(spark, data_dir)
    metrics = {
        "records": F.count("*"),
        "email_raw": F.count("email"),
        "email_clean": F.count("email_clean"),
        "landline_raw": F.count("landline"),
        "landline_clean": F.count("landline_clean"),
        "mobile_raw": F.count("mobilephone"),
        "mobile_clean": F.count("mobilephone_clean"),
        "mobile_valid": F.count_if(F.col("mobile_valid") == "Y"),
    }
    batch_country_counts = (
        build_cleansing_report(inputs.feed, inputs.plans)
        .groupBy("batch", fill_unknown("country"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    # Roll up subtotals from the batch/country counts so the records are aggregated only once.
    counts_by_grain = batch_country_counts.selectExpr(
        """stack(4,
             'batch_country', batch, country,
             'batch',         batch, 'ALL',
             'country',       'ALL', country,
             'total',         'ALL', 'ALL'
           ) AS (grain, batch, country)""",
        *metrics,
    )
    zero_total = spark.range(1).selectExpr(
        "'total'", "'ALL'", "'ALL'", *["0L"] * len(metrics)
    )
    return (
        counts_by_grain.union(zero_total)
        .groupBy("grain", "batch", "country")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text field: null and blank counts, cardinality, maximum length and mode."""
    records = deduplicate_records(Inputs(spark, data_dir).feed, TEXT_FIELDS)
    frequencies = (
        records.select(F.posexplode(F.array(*TEXT_FIELDS)).alias("field_no", "value"))
        .groupBy("field_no", "value")
        .count()
    )
    zero_counts = spark.range(len(TEXT_FIELDS)).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value))
    )
    return (
        frequencies.union(zero_counts)
        .groupBy(
            collection_literal(TEXT_FIELDS, "array<string>")[F.col("field_no")].alias(
                "field_name"
            )
        )
        .agg(
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_records"),
            F.sum(F.when(F.trim(value) == "", count).otherwise(0)).alias(
                "blank_records"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent.value.alias("top_value"),
            F.coalesce(-most_frequent.rank, F.lit(0)).alias("top_records"),
        )
    )


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's three date fields and list the fields that fail to parse."""
    parsers = {
        "regdate": ("registered_at", feed_time),
        "dob": ("birth_date", feed_day),
        "selfexcludeduntil": ("excluded_until", feed_day),
    }
    parsed_columns = {
        name: parse(F.col(field)) for field, (name, parse) in parsers.items()
    }
    invalid_fields = [
        F.when(F.col(field).isNotNull() & F.isnull(name), field)
        for field, (name, _) in parsers.items()
    ]
    return (
        deduplicate_records(Inputs(spark, data_dir).feed, list(parsers))
        .withColumns(parsed_columns)
        .select(
            *RECORD_KEY,
            *parsed_columns,
            F.concat_ws(",", *invalid_fields).alias("unreadable"),
        )
    )


def _validate_numbers(inputs: Inputs, rows: DataFrame) -> DataFrame:
    parsed = parse_mobiles(
        rows.distinct(), inputs.plans, inputs.table_if_any("exit_codes")
    )
    return validate_mobiles(materialize(parsed), inputs.table_if_any("mobile_ranges"))
