"""Match rule diagnostics and reports for clerical review and data stewardship."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.keys import VALUE_COLUMNS, bitmask_to_names
from kinledger.operators.crowds import factor_matches
from kinledger.operators.increments import filter_unprocessed_batches
from kinledger.operators.matching import (
    MATCH_KEY,
    explode_rule_numbers,
    build_entity_keys,
    match_entities,
    prepare_match_records,
    build_rule_keys,
    rule_name,
    build_rule_values,
    with_rule_names,
)
from kinledger.operators.ordered import top_n_per_group
from kinledger.operators.totals import union_by_name
from kinledger.rules import ALL_RULES, STANDARD_RULES
from kinledger.schema import RECORD_KEY
from kinledger.sources.inputs import Inputs


def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows ``load_master`` would append for each pending batch, as a dry run.

    A hot key shared by many records and entities would cause an explosion of version rows.
    Counting those rows without materializing them makes this check much cheaper than the load.
    """
    inputs = Inputs(spark, data_dir)
    pending = filter_unprocessed_batches(inputs.feed, inputs.ledger)
    matches = factor_matches(
        prepare_match_records(pending, inputs.plans), inputs.master
    ).per_record()
    version_count = F.col("versions")
    return (
        union_by_name(pending.select(RECORD_KEY), matches)
        .groupBy(RECORD_KEY)
        .agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("versions"))
        .groupBy("batch")
        .agg(
            F.count("*").alias("records"),
            F.count_if(version_count > 0).alias("matched_records"),
            F.sum(version_count).alias("version_rows"),
            F.max(version_count).alias("most_per_record"),
        )
    )


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per batch and rule, including how many are exclusive to that rule.

    A key's match count is its record count times its entity count, so most counts can be
    computed without generating pairs.
    """
    inputs = Inputs(spark, data_dir)
    rules = STANDARD_RULES
    records = prepare_match_records(inputs.feed, inputs.plans)
    feed_keys = (
        build_rule_keys(records, rules, ["batch"]).groupBy("batch", *MATCH_KEY).count()
    )
    master_keys = build_entity_keys(inputs.master, rules).groupBy(MATCH_KEY)
    master_keys = master_keys.agg(
        F.count("*").alias("entities"), F.sum("master_rows").alias("rows")
    )
    match_counts = feed_keys.join(master_keys, MATCH_KEY).selectExpr(
        "batch",
        "rule_no",
        "count * rows AS row_pairs",
        "count * entities AS entity_pairs",
        "count AS records",
    )
    exclusive_counts = (
        factor_matches(records, inputs.master)
        .per_record()
        .filter("bit_count(rules) = 1")
        .selectExpr("batch", "bit_count(rules - 1) AS rule_no", "pairs AS sole_pairs")
    )
    batch_rule_grid = (
        inputs.feed.select("batch")
        .distinct()
        .select("batch", explode_rule_numbers(rules))
    )
    count_columns = ["row_pairs", "entity_pairs", "records", "sole_pairs"]
    return (
        union_by_name(batch_rule_grid, match_counts, exclusive_counts)
        .groupBy("batch", rule_name(rules))
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns])
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the fourteen rules match together, to help identify redundant rules."""
    inputs = Inputs(spark, data_dir)
    records = prepare_match_records(inputs.feed, inputs.plans, ALL_RULES)
    matches = factor_matches(records, inputs.master, ALL_RULES)
    rule_combinations = (
        union_by_name(matches.per_record(), matches.per_entity().drop("pairs"))
        .groupBy(bitmask_to_names(F.col("rules"), ALL_RULES).alias("rule_list"))
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("id").alias("records"),
            F.count("entityid").alias("entities"),
        )
    )
    total_pairs = matches.per_entity().agg(F.sum("pairs")).scalar()
    return rule_combinations.withColumn("pair_share", F.col("pairs") / total_pairs)


def match_key_hotspots(
    spark: SparkSession, data_dir: str, per_rule: int = 20
) -> DataFrame:
    """Return each rule's top keys by match count, e.g. proxy IPs, hostels or placeholder values."""
    inputs = Inputs(spark, data_dir)
    join_key = ["rule_name", *VALUE_COLUMNS]
    feed_groups = build_rule_values(
        prepare_match_records(inputs.feed, inputs.plans), STANDARD_RULES, []
    ).groupBy(join_key)
    master_groups = build_rule_values(
        inputs.master, STANDARD_RULES, ["entityid"]
    ).groupBy(join_key)
    key_counts = (
        feed_groups.agg(F.count("*").alias("records"))
        .join(
            master_groups.agg(F.count_distinct("entityid").alias("entities")), join_key
        )
        .withColumn("pairs", F.col("records") * F.col("entities"))
    )
    ranked = top_n_per_group(
        key_counts,
        ["rule_name"],
        [F.desc("pairs"), *VALUE_COLUMNS],
        per_rule,
        "hot_rank",
    )
    return ranked.select(
        "rule_name", "hot_rank", *VALUE_COLUMNS, "records", "entities", "pairs"
    )


def entity_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of entities that match the same record and are likely the same customer."""
    inputs = Inputs(spark, data_dir)
    records = prepare_match_records(inputs.feed, inputs.plans)
    return factor_matches(records, inputs.master, for_pairing=True).bridged_entities()


def review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 100
) -> DataFrame:
    """Sample matches for clerical review, stratified by rule count with equal allocation.

    Matches are ranked by the SHA-256 hash of their key, so the sample is reproducible.
    """
    inputs = Inputs(spark, data_dir)
    matches = with_rule_names(
        match_entities(prepare_match_records(inputs.feed, inputs.plans), inputs.master)
    )
    key_hash = F.sha2(F.concat_ws("/", *RECORD_KEY, "entityid"), 256)
    sample = top_n_per_group(matches, ["rule_count"], [key_hash], per_stratum, "draw")
    # Safe to broadcast: there are at most as many strata as rules.
    strata = F.broadcast(
        matches.groupBy("rule_count").agg(F.count("*").alias("stratum_pairs"))
    )
    weight = F.col("stratum_pairs") / F.least("stratum_pairs", F.lit(per_stratum))
    return sample.join(strata, "rule_count").select(
        *RECORD_KEY,
        "entityid",
        "rule_count",
        "stratum_pairs",
        weight.alias("sample_weight")
    )
