"""Fuzzy name matching by edit distance, blocked on postcode or on date of birth and city.

Small blocks are compared pairwise. In a large block, such as a placeholder postcode, names are
compared only if they share a signature. Any two names within the distance limit share one, so
the result is the same, but the cost scales with the number of similar names, not the block size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.functions.text import has_text
from kinledger.operators.matching import MATCH_KEY, build_rule_keys
from kinledger.operators.skew import find_hot_keys, skew_join
from kinledger.rules import Rules, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
BLOCKING_RULES: Rules = {"postcode": ["postcode"], "birth": ["dob", "city"]}

# A block with more stored names than this is matched by signatures.
LARGE_BLOCK = 512

# Stored names up to this length use deletion signatures, whose count is quadratic in the length.
# Longer names use segment signatures, as their segments are long enough to be selective.
SHORT_NAME_LENGTH = 32


def fuzzy_match_names(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Return ``batch, id, entityid`` and the minimum ``name_distance`` up to ``MAX_EDIT_DISTANCE``."""
    incoming = _build_blocking_keys(feed, RECORD_KEY, "name")
    stored = _build_blocking_keys(master, ["entityid"], "stored_name").distinct()
    stored_row_id = ["entityid", "stored_name"]
    hot_keys = find_hot_keys(MATCH_KEY, (stored, stored_row_id), threshold=LARGE_BLOCK)
    if hot_keys is None:
        matches = _filter_by_edit_distance(
            skew_join(incoming, stored, MATCH_KEY, RECORD_KEY, stored_row_id)
        )
    else:
        small_block_pairs = skew_join(
            hot_keys.without(incoming),
            hot_keys.without(stored),
            MATCH_KEY,
            RECORD_KEY,
            stored_row_id,
        )
        signature_matches = _match_by_signature(
            hot_keys.only(incoming), hot_keys.only(stored)
        )
        matches = (
            _filter_by_edit_distance(small_block_pairs)
            .select(signature_matches.columns)
            .union(signature_matches)
        )
    return matches.groupBy(*RECORD_KEY, "entityid").agg(
        F.min("edits").alias("name_distance")
    )


def _build_blocking_keys(
    rows: DataFrame, keep: Sequence[str], name_column: str
) -> DataFrame:
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    full_name = F.concat_ws(
        " ", F.lower(F.trim(first_name)), F.lower(F.trim(last_name))
    ).alias(name_column)
    named_rows = rows.filter(has_text(first_name) & has_text(last_name))
    return build_rule_keys(
        named_rows.select(
            *keep, full_name, *get_rule_fields(BLOCKING_RULES)
        ).distinct(),
        BLOCKING_RULES,
        [*keep, name_column],
    )


def _filter_by_edit_distance(pairs: DataFrame) -> DataFrame:
    distance = F.levenshtein("name", "stored_name", MAX_EDIT_DISTANCE)
    return pairs.withColumn("edits", distance).filter("edits >= 0")


def _match_by_signature(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    incoming = materialize(incoming)
    stored = materialize(stored)
    incoming_signatures = _generate_signatures(
        incoming, "name", slack=MAX_EDIT_DISTANCE
    )
    stored_signatures = materialize(
        _generate_signatures(stored, "stored_name", slack=0).distinct()
    )
    candidates = skew_join(
        incoming_signatures,
        stored_signatures,
        ["signature", *MATCH_KEY],
        ["name"],
        ["stored_name"],
    )
    name_matches = materialize(
        _filter_by_edit_distance(candidates).drop("signature").distinct()
    )
    entity_matches = materialize(
        skew_join(
            name_matches, stored, [*MATCH_KEY, "stored_name"], ["name"], ["entityid"]
        )
        .groupBy(*MATCH_KEY, "name", "entityid")
        .agg(F.min("edits").alias("edits"))
    )
    return skew_join(
        incoming, entity_matches, [*MATCH_KEY, "name"], RECORD_KEY, ["entityid"]
    )


def _generate_signatures(rows: DataFrame, name_column: str, slack: int) -> DataFrame:
    """Generate signatures for each distinct name, covering stored names within ``slack`` edits."""
    names = (
        rows.select(*MATCH_KEY, name_column)
        .distinct()
        .repartition(get_shuffle_partitions(rows), name_column)
    )
    name = F.col(name_column)
    length = F.length(name_column)
    deletions = _deletion_signatures(
        names.filter(length - slack <= SHORT_NAME_LENGTH), name
    )
    segments = _segment_signatures(
        names.filter(length + slack > SHORT_NAME_LENGTH), name, slack
    )
    return deletions.union(segments).select(
        *MATCH_KEY, name_column, F.xxhash64("part").alias("signature")
    )


def _deletion_signatures(names: DataFrame, name: Column) -> DataFrame:
    """Emit a ``part`` for each way of deleting up to ``MAX_EDIT_DISTANCE`` characters.

    Any two names within that edit distance share at least one variant.
    """
    variants = names.withColumns({"part": name, "at": F.lit(1)})
    for _ in range(MAX_EDIT_DISTANCE):
        # Deleting past the last character is a no-op, which covers variants with fewer deletions.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("part") + 1))
        )
        variants = variants.withColumn("part", F.overlay("part", F.lit(""), "at", 1))
    return variants.drop("at")


def _segment_signatures(names: DataFrame, name: Column, slack: int) -> DataFrame:
    """Emit a ``part`` for each substring that could be a segment of a stored name.

    Stored names are split into ``MAX_EDIT_DISTANCE + 1`` equal-length segments. The edits leave
    at least one segment intact and shift it by at most the number of edits.
    """
    offsets = range(-slack, slack + 1)
    widths = [
        F.floor((F.length(name) + delta) / (MAX_EDIT_DISTANCE + 1)).cast("int")
        for delta in offsets
    ]
    width = F.col("width")
    starts = [
        width * segment + shift + 1
        for segment in range(MAX_EDIT_DISTANCE + 1)
        for shift in offsets
    ]
    return (
        names.withColumn("width", F.explode(F.array_distinct(F.array(*widths))))
        .withColumn(
            "part",
            F.explode(F.array(*[F.substr(name, start, width) for start in starts])),
        )
        .drop("width")
    )
