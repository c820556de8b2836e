"""Build labelled record pairs from clerical reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.pairs import (
    LEFT_RECORD,
    PAIR_KEY,
    RIGHT_RECORD,
    agreement_mask,
    comparable_mask,
    is_pair_ordered,
    canonicalize_pair,
)
from kinledger.operators.skew import prefix_columns, lookup_join, prefilter_by_keys
from kinledger.schema import IDENTITY_FIELDS, RECORD_KEY
from kinledger.sources.scratch import materialize


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest ``same_person`` per canonically ordered pair, excluding self-pairs."""
    labelled_df = (
        reviews.dropna(subset="same_person")
        .withColumns(canonicalize_pair())
        .filter(is_pair_ordered())
    )
    latest_label = F.max_by("same_person", F.struct("reviewed_at", "review_id"))
    return labelled_df.groupBy(PAIR_KEY).agg(latest_label.alias("same_person"))


def prefilter_reviewed_records(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Prefilter the feed by reviewed keys so training avoids cleansing or shuffling unused rows."""
    reviewed_keys = (
        reviews.select(LEFT_RECORD)
        .union(reviews.select(RIGHT_RECORD))
        .toDF(*RECORD_KEY)
    )
    return prefilter_by_keys(feed, reviewed_keys)


def build_labelled_pairs(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return labelled pairs whose records both exist, with bitmasks over the identity fields.

    ``agreeing`` marks equal fields, and ``comparable`` marks fields non-null in both records.
    """
    records = materialize(records.select(*RECORD_KEY, *IDENTITY_FIELDS))
    pairs = lookup_join(
        get_latest_labels(reviews),
        prefix_columns(records, "left"),
        LEFT_RECORD,
        RIGHT_RECORD,
    )
    pairs = lookup_join(
        pairs, prefix_columns(records, "right"), RIGHT_RECORD, LEFT_RECORD
    )
    masks = agreement_mask(IDENTITY_FIELDS), comparable_mask(IDENTITY_FIELDS)
    return pairs.select(*PAIR_KEY, "same_person", *masks)


def count_labels_by_agreement(pairs: DataFrame) -> DataFrame:
    """Count ``same`` and ``different`` labels per ``agreeing`` bitmask (at most 1,024 rows)."""
    is_match = F.col("same_person")
    return pairs.groupBy("agreeing").agg(
        F.count_if(is_match).alias("same"), F.count_if(~is_match).alias("different")
    )
