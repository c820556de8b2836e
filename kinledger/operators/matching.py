"""Match records to master entities.

Both sides are exploded to one row per rule and match key, so any number of rules needs only a
single equi-join on narrow rows. Master rows are first aggregated to one per key and entity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dial_plans import DialPlans
from kinledger.functions.keys import (
    all_not_null,
    bit_at,
    key_values,
    build_match_key,
    bitmask_to_names,
)
from kinledger.functions.literals import collection_literal
from kinledger.operators.cleansing import clean_records
from kinledger.operators.skew import filter_by_keys, lookup_join, skew_join
from kinledger.rules import STANDARD_RULES, Rules, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.inputs import ROW_ID, with_row_ids
from kinledger.sources.scratch import materialize

# Keys are compared on their full text. The hash comes first only to speed up sorting: Spark
# sorts on a prefix of the first column and reads the rest only to break ties.
MATCH_KEY = ["key_hash", "rule_no", "key"]


def prepare_match_records(
    feed: DataFrame, plans: DialPlans, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate and cleanse the feed, keeping only the fields that ``rules`` compare."""
    return clean_records(feed, plans, get_rule_fields(rules))


def explode_rule_numbers(rules: Rules) -> Column:
    """Return a ``rule_no`` column that explodes each row into one row per rule."""
    return F.explode(collection_literal(list(range(len(rules))), "array<int>")).alias(
        "rule_no"
    )


def rule_name(rules: Rules) -> Column:
    """Return a ``rule_name`` column that maps ``rule_no`` to the name of the rule."""
    return collection_literal(list(rules), "array<string>")[F.col("rule_no")].alias(
        "rule_name"
    )


def build_rule_keys(
    rows: DataFrame, rules: Rules, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and the ``MATCH_KEY`` columns for each row and applicable rule."""
    keys = F.array(*[build_match_key(fields) for fields in rules.values()]).cast(
        "array<string>"
    )
    exploded = rows.select(*keep_cols, F.posexplode(keys).alias("rule_no", "key"))
    return exploded.filter("key IS NOT NULL").withColumn(
        "key_hash", F.hash("rule_no", "key")
    )


def build_rule_values(
    rows: DataFrame, rules: Rules, keep_cols: Sequence[str]
) -> DataFrame:
    """Like ``build_rule_keys``, but human-readable: ``rule_name``, ``value1`` to ``value4``."""
    keys = [
        F.when(
            all_not_null(fields),
            F.struct(F.lit(name).alias("rule_name"), *key_values(fields)),
        )
        for name, fields in rules.items()
    ]
    exploded = rows.select(*keep_cols, F.explode(F.array(*keys)).alias("key"))
    return exploded.filter(F.col("key").isNotNull()).select(*keep_cols, "key.*")


def build_entity_keys(master: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per match key and entity, with its row count in ``master_rows``."""
    keys = build_rule_keys(master, rules, ["entityid"])
    return keys.groupBy(*MATCH_KEY, "entityid").agg(F.count("*").alias("master_rows"))


def find_rule_hits(
    record_keys: DataFrame,
    entity_keys: DataFrame,
    record_id: Sequence[str] = RECORD_KEY,
) -> DataFrame:
    """Return one row per record, entity and matching rule."""
    return skew_join(record_keys, entity_keys, MATCH_KEY, record_id, ["entityid"])


def aggregate_rule_hits(
    hits: DataFrame, record_id: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return one row per record and entity, with a bitmask of the matching ``rules``."""
    return hits.groupBy(*record_id, "entityid").agg(
        F.bit_or(bit_at("rule_no")).alias("rules")
    )


def match_entities(
    records: DataFrame, master: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return ``batch``, ``id``, ``entityid`` and the ``rules`` bitmask for every match.

    ``records`` must be deduplicated and cleansed. A rule matches an entity if it matches any
    single master row of that entity, whether a base row or a version row.
    """
    return aggregate_rule_hits(
        find_rule_hits(
            build_rule_keys(records, rules, RECORD_KEY),
            build_entity_keys(master, rules),
        )
    )


def with_rule_names(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Decode the ``rules`` bitmask into ``rule_list`` and ``rule_count``."""
    decoded_cols = {
        "rule_list": bitmask_to_names(F.col("rules"), rules),
        "rule_count": F.bit_count("rules"),
    }
    return matches.withColumns(decoded_cols).drop("rules")


def find_unmatched_records(
    feed: DataFrame, plans: DialPlans, master: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the cleansed records of a stored feed that match no entity.

    A semi join checks key existence without generating pairs. Only unmatched records are
    shuffled with all their columns.
    """
    master_keys = build_rule_keys(master, rules, []).distinct()
    record_keys = build_rule_keys(
        prepare_match_records(feed, plans, rules), rules, RECORD_KEY
    )
    matched = (
        lookup_join(record_keys, master_keys, MATCH_KEY, RECORD_KEY, "left_semi")
        .select(RECORD_KEY)
        .distinct()
    )
    unmatched = filter_by_keys(
        with_row_ids(feed), materialize(matched), ROW_ID, listed=False
    )
    return clean_records(unmatched, plans)
