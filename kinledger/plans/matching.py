"""Jobs that match the feed against the master without modifying either table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.contacts import clean_email
from kinledger.functions.dates import load_date_now
from kinledger.functions.keys import VALUE_COLUMNS, bit_at, bitmask_to_names
from kinledger.functions.packing import pack_columns, unpack_columns
from kinledger.functions.text import folded
from kinledger.operators.cleansing import clean_records, deduplicate_records
from kinledger.operators.common_keys import match_by_rare_keys, score_by_rarity
from kinledger.operators.crowds import factor_matches
from kinledger.operators.fuzzy_names import fuzzy_match_names
from kinledger.operators.key_index import KeyIndex
from kinledger.operators.master_rows import to_version_rows, composite_values
from kinledger.operators.matching import (
    MATCH_KEY,
    build_entity_keys,
    match_entities,
    prepare_match_records,
    find_rule_hits,
    build_rule_keys,
    rule_name,
    build_rule_values,
    find_unmatched_records,
    with_rule_names,
)
from kinledger.operators.shared_keys import find_rule_hits_bulk
from kinledger.operators.skew import lookup_join, self_join_pairs
from kinledger.rules import (
    FOUR_OF_FIVE_RULES,
    MINIMAL_RULES,
    STANDARD_RULES,
    parse_configured_rules,
    get_rule_fields,
)
from kinledger.schema import (
    COMPOSITE_COLUMNS,
    BASE_RECORD_COLUMNS,
    IDENTITY_FIELDS,
    MASTER_COLUMNS,
    RECORD_KEY,
    TEXT_FIELDS,
)
from kinledger.sources.inputs import ROW_ID, Inputs
from kinledger.sources.scratch import materialize, create_scratch_folder
from kinledger.sources.tables import replace_table

# Fields whose spelling can vary without changing their meaning.
NORMALIZED_FIELDS = [
    "first_name",
    "last_name",
    "username",
    "address1",
    "city",
    "postcode",
]


def match_any_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records to entities with the eight standard rules and list the rules that matched."""
    inputs = Inputs(spark, data_dir)
    return with_rule_names(
        match_entities(prepare_match_records(inputs.feed, inputs.plans), inputs.master)
    )


def match_minimal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match raw records on first name plus either IP address or username.

    To avoid a row-level join, matching master rows are counted per key by inclusion-exclusion:
    IP address matches plus username matches, minus rows that match on both.
    """
    inputs = Inputs(spark, data_dir)
    rules = {**MINIMAL_RULES, "both": get_rule_fields(MINIMAL_RULES)}
    keys = build_rule_keys(
        deduplicate_records(inputs.feed, get_rule_fields(rules)), rules, RECORD_KEY
    )
    by_ip, by_username, by_both = (
        F.col("rule_no") == rule_no for rule_no in range(len(rules))
    )
    return (
        find_rule_hits(keys, build_entity_keys(inputs.master, rules))
        .groupBy(*RECORD_KEY, "entityid")
        .agg(
            F.bool_or(by_ip).alias("by_ip"),
            F.bool_or(by_username).alias("by_username"),
            F.sum(F.when(by_both, -1).otherwise(1) * F.col("master_rows")).alias(
                "matched_rows"
            ),
        )
    )


def match_four_of_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on at least four of first name, last name, birth date, email and postcode."""
    inputs = Inputs(spark, data_dir)
    rules = FOUR_OF_FIVE_RULES
    records = deduplicate_records(inputs.feed, get_rule_fields(rules))
    records = records.withColumn("email", clean_email(F.col("email")))
    return with_rule_names(match_entities(records, inputs.master, rules), rules)


def match_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match on the master's composite columns, which hold each entity's first-seen values."""
    inputs = Inputs(spark, data_dir)
    records = prepare_match_records(inputs.feed, inputs.plans, COMPOSITE_COLUMNS)
    rules = {name: [name] for name in COMPOSITE_COLUMNS}
    matches = match_entities(
        records.withColumns(composite_values()), inputs.master, rules
    )
    return with_rule_names(matches, rules).toDF(
        *RECORD_KEY, "entityid", "key_list", "key_count"
    )


def match_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match using the rules enabled in the rule table. Invalid rules are logged and skipped."""
    inputs = Inputs(spark, data_dir)
    rules, _ = parse_configured_rules(inputs.table("match_rules"))
    keys = build_rule_keys(
        prepare_match_records(inputs.feed, inputs.plans, rules), rules, RECORD_KEY
    )
    hits = find_rule_hits(keys, build_entity_keys(inputs.master, rules))
    return hits.select(*RECORD_KEY, "entityid", rule_name(rules))


def match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ignoring case, accents and punctuation, and flag pairs that exact matching misses.

    Normalized and exact rules run in a single join, using the low and high halves of one bitmask.
    Normalization is the expensive step, so both sides are materialized after it.
    """
    inputs = Inputs(spark, data_dir)
    normalized_columns = {
        f"folded_{name}": folded(F.col(name)) for name in NORMALIZED_FIELDS
    }
    normalized_rules = {
        f"folded {name}": [
            f"folded_{f}" if f in NORMALIZED_FIELDS else f for f in fields
        ]
        for name, fields in STANDARD_RULES.items()
    }
    master_values = inputs.master.select(
        "entityid", *get_rule_fields(STANDARD_RULES)
    ).distinct()
    matches = match_entities(
        materialize(
            prepare_match_records(inputs.feed, inputs.plans).withColumns(
                normalized_columns
            )
        ),
        materialize(master_values.withColumns(normalized_columns)),
        {**normalized_rules, **STANDARD_RULES},
    )
    return matches.select(
        *RECORD_KEY,
        "entityid",
        bitmask_to_names(F.col("rules"), STANDARD_RULES).alias("rule_list"),
        (F.shiftright("rules", len(normalized_rules)) == 0).alias("is_gained"),
    ).filter("rule_list != ''")


def match_fuzzy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match names within an edit distance of two, blocking on postcode or birth date and city."""
    inputs = Inputs(spark, data_dir)
    return fuzzy_match_names(inputs.feed, inputs.master)


def match_capped_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_entities: int = 5,
) -> DataFrame:
    """Match on keys shared by up to ``max_entities`` entities; write the rest to a report table."""
    inputs = Inputs(spark, data_dir)
    common_keys = (
        build_rule_values(inputs.master, STANDARD_RULES, ["entityid"])
        .groupBy("rule_name", *VALUE_COLUMNS)
        .agg(F.count_distinct("entityid").alias("entities"))
        .filter(F.col("entities") > max_entities)
    )
    replace_table(common_keys, f"{out_dir or create_scratch_folder(spark)}/common_keys")
    records = prepare_match_records(inputs.feed, inputs.plans)
    return match_by_rare_keys(records, inputs.master, max_entities).select(
        *RECORD_KEY,
        "entityid",
        bitmask_to_names(F.col("rules"), STANDARD_RULES).alias("rule_list"),
        bitmask_to_names(F.col("cut_rules"), STANDARD_RULES).alias("cut_list"),
    )


def match_key_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the persisted key index with historical rows first, then the latest load."""
    index = KeyIndex(spark, f"{out_dir or create_scratch_folder(spark)}/key_index")
    index.follow(Inputs(spark, data_dir).path("user_master"))
    return index.read()


def unmatched_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleansed records that match no existing entity, i.e. new customers."""
    inputs = Inputs(spark, data_dir)
    return find_unmatched_records(inputs.feed, inputs.plans, inputs.master)


def best_entity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity with the most matching rules for each record, and flag ties."""
    inputs = Inputs(spark, data_dir)
    matches = factor_matches(
        prepare_match_records(inputs.feed, inputs.plans), inputs.master
    )
    best_matches = (
        matches.per_record()
        .groupBy(*RECORD_KEY, F.bit_count("rules").alias("rule_count"))
        .agg(
            F.sum("pairs").alias("entities"), F.min("least_entityid").alias("entityid")
        )
        .groupBy(RECORD_KEY)
        .agg(
            F.max_by("entityid", "rule_count").alias("entityid"),
            F.max("rule_count").alias("rule_count"),
            F.sum("entities").alias("candidates"),
            (F.max_by("entities", "rule_count") > 1).alias("is_tied"),
        )
    )
    record_keys = inputs.feed.select(RECORD_KEY).distinct()
    unmatched_defaults = {"rule_count": 0, "candidates": 0, "is_tied": False}
    return record_keys.join(best_matches, RECORD_KEY, "left").fillna(unmatched_defaults)


def score_matches_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each match by how rare its matching values are across entities."""
    inputs = Inputs(spark, data_dir)
    return score_by_rarity(
        clean_records(inputs.feed, inputs.plans, IDENTITY_FIELDS), inputs.master
    )


def version_rows_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full audit trail with one version row per matching record, master row and rule.

    Matching uses only the keys. The wide columns from both sides are joined back once per
    (record, master row) pair, and only then is each pair exploded by its matching rules.
    """
    inputs = Inputs(spark, data_dir)
    rules = STANDARD_RULES
    records = clean_records(inputs.feed, inputs.plans)
    records = materialize(records.withColumn("node", F.monotonically_increasing_id()))
    master = inputs.master_with_row_ids
    hits = find_rule_hits_bulk(records, master, rules, RECORD_KEY, ROW_ID).groupBy(
        *RECORD_KEY, *ROW_ID
    )
    pairs = materialize(hits.agg(F.collect_list("rule_no").alias("fired")))

    matched_rows = master.selectExpr(
        *ROW_ID, "id AS matched_id", "entityid", *BASE_RECORD_COLUMNS
    )
    pairs = lookup_join(
        pairs,
        pack_columns(records.drop("node"), "record", TEXT_FIELDS),
        RECORD_KEY,
        ROW_ID,
    )
    pairs = unpack_columns(
        lookup_join(pairs, matched_rows, ROW_ID, RECORD_KEY), "record", TEXT_FIELDS
    )
    rule_matches = pairs.withColumn("rule_no", F.explode("fired"))
    versions = to_version_rows(rule_matches, F.col("matched_id"), load_date_now())
    return versions.select(rule_name(rules), "batch", "source_id", *MASTER_COLUMNS)


def within_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matching record pairs within each batch. A load never compares these records."""
    inputs = Inputs(spark, data_dir)
    keys = build_rule_keys(
        prepare_match_records(inputs.feed, inputs.plans), STANDARD_RULES, RECORD_KEY
    )
    return (
        self_join_pairs(keys, ["batch", *MATCH_KEY], ["id"])
        .groupBy("batch", "left_id", "right_id")
        .agg(
            bitmask_to_names(F.bit_or(bit_at("rule_no")), STANDARD_RULES).alias(
                "rule_list"
            )
        )
    )
