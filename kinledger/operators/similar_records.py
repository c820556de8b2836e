"""Find near-duplicate record pairs with locality-sensitive hashing (LSH).

Texts are deduplicated before they are hashed and compared. Every candidate pair is verified by
its exact similarity, so LSH can cause false negatives but never false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.minhash import band_keys, trigrams
from kinledger.functions.pairs import (
    LEFT_RECORD,
    PAIR_KEY,
    RIGHT_RECORD,
    is_pair_ordered,
    canonicalize_pair,
)
from kinledger.operators.cleansing import deduplicate_records
from kinledger.operators.skew import (
    prefix_columns,
    find_hot_keys,
    lookup_join,
    skew_join,
    self_join_pairs,
    with_group_totals,
)
from kinledger.schema import RECORD_KEY
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import get_shuffle_partitions

COMPARED_FIELDS = ["first_name", "last_name", "dob", "address1", "postcode"]
MIN_SIMILARITY = 0.8

# LSH buckets with more texts than this are split before pairwise comparison.
CROWDED_BUCKET = 512


def find_similar_records(feed: DataFrame) -> DataFrame:
    """Return similar pairs, smaller key on the left, with their trigram Jaccard ``similarity``."""
    complete_records = deduplicate_records(
        feed.dropna(subset=COMPARED_FIELDS), COMPARED_FIELDS
    )
    text = F.lower(F.concat_ws(" ", *COMPARED_FIELDS)).alias("text")
    records = materialize(complete_records.select(*RECORD_KEY, text))
    texts = materialize(
        records.groupBy("text")
        .count()
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    exact_matches = texts.filter("count > 1").select("text", "text", F.lit(1.0))
    text_pairs = materialize(
        _verify_candidates(_find_candidate_pairs(texts), texts).union(exact_matches)
    )

    pairs = skew_join(
        text_pairs,
        prefix_columns(records, "left"),
        ["left_text"],
        ["right_text"],
        LEFT_RECORD,
    )
    pairs = skew_join(
        pairs,
        prefix_columns(records, "right"),
        ["right_text"],
        LEFT_RECORD,
        RIGHT_RECORD,
    )
    dedup_filter = (F.col("left_text") != F.col("right_text")) | is_pair_ordered()
    return (
        pairs.filter(dedup_filter)
        .withColumns(canonicalize_pair())
        .select(*PAIR_KEY, "similarity")
    )


def _find_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return the distinct ``left_text_no, right_text_no`` pairs that share an LSH bucket."""
    buckets = materialize(
        texts.select(
            "text_no", F.explode_outer(band_keys(F.col("text"))).alias("bucket")
        )
    )
    hot_buckets = find_hot_keys(
        ["bucket"], (buckets, ["text_no"]), threshold=CROWDED_BUCKET
    )
    if hot_buckets is not None:
        sub_buckets = _split_by_rare_trigrams(
            hot_buckets.only(buckets).join(texts, "text_no")
        )
        buckets = hot_buckets.without(buckets).unionByName(materialize(sub_buckets))
    pairs = self_join_pairs(buckets, ["bucket"], ["text_no"]).drop("bucket")
    return materialize(
        pairs.repartition(get_shuffle_partitions(pairs), *pairs.columns).distinct()
    )


def _split_by_rare_trigrams(members: DataFrame) -> DataFrame:
    """Split buckets skewed by a common phrase, without losing any qualifying pair.

    Uses prefix filtering: with a bucket's trigrams sorted by ascending frequency, two similar
    texts must share one within the first ``1 - MIN_SIMILARITY`` fraction of each. The common
    phrase's trigrams sort last.
    """
    grams = members.select(
        "bucket", "text_no", F.explode(trigrams(F.col("text"))).alias("gram")
    )
    gram_counts = with_group_totals(
        grams, ["bucket", "gram"], ["text_no"], {"uses": F.count("*")}
    )
    sorted_grams = F.sort_array(F.collect_list(F.struct("uses", "gram")))
    prefix_length = F.count("*") - F.floor(F.count("*") * MIN_SIMILARITY) + 1
    return (
        gram_counts.groupBy("bucket", "text_no")
        .agg(F.slice(sorted_grams, 1, prefix_length.cast("int")).alias("rarest"))
        .select("bucket", "text_no", F.inline("rarest"))
        .select("text_no", F.xxhash64("bucket", "gram").alias("bucket"))
    )


def _verify_candidates(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = candidates
    for side in ("left", "right"):
        side_texts = prefix_columns(texts.select("text_no", "text"), side)
        pairs = lookup_join(pairs, side_texts, [f"{side}_text_no"], candidates.columns)
    # Exploding a one-element array stops Spark from recomputing the trigram sets for the filter.
    trigram_sets = F.struct(trigrams(F.col("left_text")), trigrams(F.col("right_text")))
    overlap = F.size(F.array_intersect("left_set", "right_set"))
    similarity = overlap / (F.size("left_set") + F.size("right_set") - overlap)
    return (
        pairs.select(
            "*", F.inline(F.array(trigram_sets)).alias("left_set", "right_set")
        )
        .select("left_text", "right_text", similarity.alias("similarity"))
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
