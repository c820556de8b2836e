"""Fast approximate queries using sketches, Bloom filters and hashing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.keys import all_not_null
from kinledger.functions.text import fill_unknown
from kinledger.operators.cleansing import clean_records
from kinledger.operators.key_filter import build_key_filter, filter_possible_matches
from kinledger.operators.matching import (
    MATCH_KEY,
    build_entity_keys,
    prepare_match_records,
    build_rule_keys,
    rule_name,
)
from kinledger.operators.ordered import MergeableAggregate, SlicedWindowOps
from kinledger.operators.similar_records import find_similar_records
from kinledger.rules import STANDARD_RULES, get_rule_fields
from kinledger.schema import FEED_SCHEMA, IDENTITY_FIELDS
from kinledger.sources.inputs import Inputs
from kinledger.sources.scratch import create_scratch_folder
from kinledger.sources.tables import DerivedTable, replace_table

# A theta sketch keeps the 2 ** 14 smallest hashes, using 128 KiB for a standard error of 0.8%.
# Unlike Spark's HLL sketch, it gives an estimate that is independent of row order.
SKETCH_BITS = 14

HOT_VALUE_SHARE = 0.005
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_BUCKETS_PER_FIELD = 8_192


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts, persons and IP addresses per brand and overall in one scan."""
    fields_by_metric = {
        "accounts": ["userid"],
        "persons": ["first_name", "last_name", "dob"],
        "ip_addresses": ["ip_address"],
    }
    sketches = [
        _build_sketch(*fields).alias(name) for name, fields in fields_by_metric.items()
    ]
    brands = Inputs(spark, data_dir).feed.groupBy(fill_unknown("skinid"))
    brands = brands.agg(F.count("*").alias("feed_rows"), *sketches)
    overall = brands.agg(
        F.lit("ALL").alias("skinid"),
        F.coalesce(F.sum("feed_rows"), F.lit(0)).alias("feed_rows"),
        *[_union_sketches(F.col(name)).alias(name) for name in fields_by_metric],
    )
    estimates = [F.theta_sketch_estimate(name).alias(name) for name in fields_by_metric]
    return (
        brands.withColumn("grain", F.lit("brand"))
        .unionByName(overall.withColumn("grain", F.lit("total")))
        .select("grain", "skinid", "feed_rows", *estimates)
    )


def approx_cumulative_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct accounts from stored sketches.

    Each feed file is read once. Sketches of late-arriving rows are merged into their batch's sketch.
    """

    def summarize_batches(feed: DataFrame) -> list[DataFrame]:
        batch_aggs = F.count("*").alias("feed_rows"), _build_sketch("userid").alias(
            "sketch"
        )
        return [feed.groupBy("batch").agg(*batch_aggs)]

    schema = "batch string, feed_rows bigint, sketch binary"
    summaries = DerivedTable(
        spark, f"{out_dir or create_scratch_folder(spark)}/account_sketches", schema
    )
    summaries.follow(
        Inputs(spark, data_dir).path("user_feed"), FEED_SCHEMA, summarize_batches
    )
    merge_aggs = F.sum("feed_rows").alias("feed_rows"), _union_sketches(
        F.col("sketch")
    ).alias("sketch")
    batches = summaries.read().groupBy("batch").agg(*merge_aggs)
    union_agg = MergeableAggregate(
        _union_sketches, lambda left, right: F.theta_union(left, right, SKETCH_BITS)
    )
    cumulative = SlicedWindowOps([], ["batch"]).running(
        batches, "all", F.col("sketch"), union_agg
    )
    return cumulative.select(
        "batch",
        "feed_rows",
        F.theta_sketch_estimate("sketch").alias("batch_accounts"),
        F.theta_sketch_estimate("all").alias("total_accounts"),
    )


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: identity field values that occur in at least 0.5% of feed rows.

    The first pass counts rows in a fixed number of hash buckets. A frequent value can only fall
    in a frequent bucket, so the second pass computes exact counts for just those buckets' values.
    """
    feed = Inputs(spark, data_dir).feed
    total_rows = feed.count()
    values = (
        feed.unpivot([], IDENTITY_FIELDS, "field_name", "field_value")
        .dropna()
        .withColumn(
            "cell", F.pmod(F.xxhash64("field_value"), F.lit(_BUCKETS_PER_FIELD))
        )
    )
    is_frequent = F.col("count") / max(total_rows, 1) >= HOT_VALUE_SHARE
    # Safe to broadcast: at most 1 / HOT_VALUE_SHARE buckets per field can reach the threshold.
    hot_buckets = F.broadcast(
        values.groupBy("field_name", "cell").count().filter(is_frequent)
    )
    return (
        values.join(hot_buckets, ["field_name", "cell"], "left_semi")
        .groupBy("field_name", "field_value")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "est_rows")
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def approx_key_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantiles and maximum of each rule's fan-out (entities matched per record).

    The quantiles are computed from a histogram. N entities give at most about sqrt(2N) distinct
    key sizes, so the histogram stays small enough for a window partitioned by rule.
    """
    inputs = Inputs(spark, data_dir)
    rules = STANDARD_RULES
    record_counts = (
        build_rule_keys(prepare_match_records(inputs.feed, inputs.plans), rules, [])
        .groupBy(MATCH_KEY)
        .count()
    )
    entity_counts = (
        build_entity_keys(inputs.master, rules)
        .groupBy(MATCH_KEY)
        .agg(F.count("*").alias("fanout"))
    )
    histogram = record_counts.join(entity_counts, MATCH_KEY).groupBy(
        "rule_no", "fanout"
    )
    cumulative = histogram.agg(F.sum("count").alias("count")).selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY rule_no ORDER BY fanout) AS up_to_here",
        "sum(count) OVER (PARTITION BY rule_no) AS records",
    )
    quantiles = [
        F.min(
            F.when(F.col("up_to_here") >= F.col("records") * q, F.col("fanout"))
        ).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        cumulative.groupBy("rule_no", "records")
        .agg(*quantiles, F.max("fanout").alias("max_fanout"))
        .select(rule_name(rules), "records", *QUANTILES, "max_fanout")
    )


def approx_match_prefilter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the master's match keys and return the records that may match."""
    inputs = Inputs(spark, data_dir)
    path = f"{out_dir or create_scratch_folder(spark)}/key_filter"
    key_filter = replace_table(build_key_filter(inputs.master), path)
    records = clean_records(
        inputs.feed, inputs.plans, ["userid", *get_rule_fields(STANDARD_RULES)]
    )
    return filter_possible_matches(records, key_filter)


def approx_similar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate record pairs by their concatenated name, birth date and address."""
    return find_similar_records(Inputs(spark, data_dir).feed)


def _build_sketch(*fields: str) -> Column:
    return F.theta_sketch_agg(
        F.when(all_not_null(fields), F.xxhash64(*fields)), SKETCH_BITS
    )


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, SKETCH_BITS)
