"""Group rows by match key without shuffling a separate key for every rule.

Rules that compare a common field form a *bundle*. Rows can only match on one of these rules if
they agree on that field, so each row is shuffled once per bundle, partitioned by that value, and
exploded into its match keys after the shuffle. Keys are still compared by their full text. Rows
whose value is too frequent for one task are exploded first and aggregated by match key instead.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinledger.functions.keys import all_not_null
from kinledger.functions.literals import collection_literal
from kinledger.functions.packing import pack_fields, unpack_columns
from kinledger.operators.matching import MATCH_KEY, build_rule_keys
from kinledger.operators.skew import find_hot_keys, skew_join, with_group_totals
from kinledger.rules import Rules, get_rule_fields
from kinledger.sources.inputs import ROW_ID
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import fits_one_task, estimate_tasks_by_rows

# Target number of keys sorted per task (roughly 200 MB).
KEYS_PER_TASK = 2_000_000
# Rows with the same common-field value stay in one partition if they have at most this many keys.
MAX_KEYS_PER_VALUE = 2_000_000


def with_key_totals(
    rows: DataFrame, rules: Rules, keep: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Return ``build_rule_keys`` output with per-key aggregates. ``keep`` identifies each row."""
    if not rules or fits_one_task(rows):
        return with_group_totals(
            build_rule_keys(rows, rules, keep), MATCH_KEY, keep, aggs
        )
    bundles = _bundle_rules(rules)
    packed = _pack_bundles(rows, rules, bundles, keep)
    hot_keys = find_hot_keys(
        ["place"], (packed, keep), threshold=MAX_KEYS_PER_VALUE // len(rules)
    )

    # Pin the partition count: AQE would size partitions by the packed rows, not the exploded keys.
    num_partitions = estimate_tasks_by_rows(rows, KEYS_PER_TASK // len(rules))
    partitioned = (hot_keys.without(packed) if hot_keys else packed).repartition(
        num_partitions, "place"
    )
    key_window = Window.partitionBy(*MATCH_KEY, "place")
    window_aggs = {name: agg.over(key_window) for name, agg in aggs.items()}
    keys = (
        _unpack_bundles(partitioned, rules, bundles, keep)
        .withColumns(window_aggs)
        .drop("place")
    )
    if hot_keys is None:
        return keys
    hot_rows = _unpack_bundles(hot_keys.only(packed), rules, bundles, keep).drop(
        "place"
    )
    return keys.unionByName(with_group_totals(hot_rows, MATCH_KEY, keep, aggs))


def find_rule_hits_bulk(
    records: DataFrame,
    master: DataFrame,
    rules: Rules,
    record_id: Sequence[str],
    stored_id: Sequence[str],
) -> DataFrame:
    """Return ``rule_no`` and both ids for each record, distinct ``stored_id`` and matching rule.

    Each record has a unique ``node``, and each master row a ``ROW_ID``. A match key present on
    both sides is replaced by its minimum node, so that the join keys are integers.
    """
    fields = get_rule_fields(rules)
    join_keys = ["hub", "rule_no"]
    left_cols = [*dict.fromkeys(["node", *record_id])]
    right_cols = [*dict.fromkeys([*ROW_ID, *stored_id])]
    rows = records.select(*left_cols, *fields).unionByName(
        master.select(*right_cols, *fields), allowMissingColumns=True
    )
    aggs = {"hub": F.min("node"), "is_known": F.bool_or(F.isnull("node"))}
    shared_keys = materialize(
        with_key_totals(rows, rules, [*left_cols, *right_cols], aggs)
        .filter("hub IS NOT NULL AND is_known")
        .select(*join_keys, *record_id, *stored_id, F.isnull("node").alias("is_stored"))
    )
    incoming = shared_keys.filter("NOT is_stored").select(*join_keys, *record_id)
    stored = shared_keys.filter("is_stored").select(*join_keys, *stored_id).distinct()
    return skew_join(incoming, stored, join_keys, record_id, stored_id).drop("hub")


def _bundle_rules(rules: Rules) -> list[Rules]:
    """Greedily group the rules by the most common field among those not yet bundled."""
    bundles, remaining = [], dict(rules)
    while remaining:
        [(field, _)] = Counter(
            f for fields in remaining.values() for f in fields
        ).most_common(1)
        bundles.append(
            {
                name: remaining.pop(name)
                for name in list(remaining)
                if field in remaining[name]
            }
        )
    return bundles


def _pack_bundles(
    rows: DataFrame, rules: Rules, bundles: Sequence[Rules], keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, ``bundle_no``, ``place`` (the common fields' hash) and packed ``values``."""
    bundle_structs = []
    for bundle_no, bundle in enumerate(bundles):
        bundle_fields = get_rule_fields(bundle)
        common_fields = [
            field
            for field in bundle_fields
            if all(field in rule for rule in bundle.values())
        ]
        values = [
            f if f in bundle_fields else F.lit(None).cast("string")
            for f in get_rule_fields(rules)
        ]
        partition_key = F.when(all_not_null(common_fields), F.hash(*common_fields))
        bundle_structs.append(
            F.struct(F.lit(bundle_no), partition_key, pack_fields(values))
        )
    exploded = F.inline(F.array(*bundle_structs)).alias("bundle_no", "place", "values")
    return rows.select(*keep, exploded).filter("place IS NOT NULL")


def _unpack_bundles(
    packed: DataFrame, rules: Rules, bundles: Sequence[Rules], keep: Sequence[str]
) -> DataFrame:
    """Return ``build_rule_keys`` output and ``place`` for the rules in each row's bundle."""
    bundle_by_rule = {
        name: index for index, bundle in enumerate(bundles) for name in bundle
    }
    bundle_no = collection_literal(
        [bundle_by_rule[name] for name in rules], "array<int>"
    )[F.col("rule_no")]
    rows = unpack_columns(packed, "values", get_rule_fields(rules))
    keys = build_rule_keys(rows, rules, [*keep, "place", "bundle_no"])
    return keys.filter(F.col("bundle_no") == bundle_no).drop("bundle_no")
