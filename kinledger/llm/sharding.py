"""Size-balanced sharding by histogram sort, using only built-in DataFrame functions.

The sort key is a hash of the text followed by a hash of the id. This randomizes the corpus order
and keeps identical texts adjacent. Candidate boundaries are key prefixes. Each pass computes exact
byte totals between them across all partitions, and the next pass probes longer prefixes only where
a splitter is still outside the tolerance. The documents themselves are then shuffled only once.

The histogram also gives the row count below each boundary, so a shard is sorted and numbered as
several ranges in parallel and need not fit in one task. Duplicate rows that would skew a range,
such as empty texts with null ids, have their keys salted first.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinledger.functions.literals import collection_literal
from kinledger.sources.scratch import materialize, scratch_scope
from kinledger.sources.sizes import get_shuffle_partitions

# Bytes that each document occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Target number of histogram buckets per pass, with at least 16 per bucket being refined.
PROBES_PER_PASS = 4_096
# Target number of key ranges per shuffle partition.
RANGES_PER_TASK = 4

_SHARD_COLUMNS = ("shard", "slot")


@dataclass(frozen=True, order=True)
class _Bucket:
    """A histogram bucket: statistics for the documents between two adjacent probes."""

    low: str
    high: str
    rows: int
    size: int
    largest: int


def record_size(docs: DataFrame) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus ``RECORD_OVERHEAD_BYTES``."""
    length = F.coalesce(F.octet_length(docs["text"].cast("string")), F.lit(0))
    return length.cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the document's consecutive position in its shard.

    Each splitter deviates from its ideal offset by at most ``tolerance`` times the mean shard size
    or half the largest document, whichever is greater. Identical texts are split across shards only
    when that bound requires it.

    Null texts are treated as empty, and null ids as ordinary ids. Each duplicate row gets its own
    slot. Shards can be small or empty if there are too few rows or an adjacent document is larger
    than a shard. All columns are preserved, but existing ``shard`` and ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(docs)

    def compute_splitters(df: DataFrame) -> tuple[list[_Bucket], list[int]]:
        with scratch_scope(docs.sparkSession):
            keys = materialize(df.select("key", "size"))
            return _find_splitters(keys, n_shards, tolerance, n_ranges)

    col_names = {f"column_{idx}": name for idx, name in enumerate(docs.columns)}
    keyed = docs.select("*", _sort_key(docs), record_size(docs)).toDF(
        *col_names, "key", "size"
    )
    buckets, shard_offsets = compute_splitters(keyed)
    if oversized := _find_oversized_buckets(buckets, n_ranges):
        keyed = _salt_keys(keyed, [bucket.low for bucket in oversized])
        buckets, shard_offsets = compute_splitters(keyed)
    range_keys, range_offsets = _sort_ranges(buckets, n_ranges)

    position = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    ranked = keyed.withColumn(
        "range", _find_interval(F.col("key"), range_keys, "string")
    ).withColumn(
        "rank",
        F.get(collection_literal(range_offsets, "array<bigint>"), "range") + position,
    )
    return ranked.withColumn(
        "shard", _find_interval(F.col("rank"), shard_offsets, "bigint")
    ).select(
        *[
            F.col(c).alias(name)
            for c, name in col_names.items()
            if name.lower() not in _SHARD_COLUMNS
        ],
        "shard",
        (
            F.col("rank")
            - F.get(collection_literal(shard_offsets, "array<bigint>"), "shard")
        ).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.001
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded = assign_shards(docs, n_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)


def _sort_key(docs: DataFrame) -> Column:
    parts = F.coalesce(docs["text"].cast("string"), F.lit("")), docs["doc_id"]
    return F.concat(*map(_hex_hash, parts))


def _hex_hash(value: Column) -> Column:
    return F.lpad(F.hex(F.xxhash64(value)), 16, "0")


def _salt_keys(keyed: DataFrame, skewed_keys: list[str]) -> DataFrame:
    """Append a per-row salt to skewed keys, materializing those rows so retries are consistent."""
    is_skewed = F.col("key").isin(skewed_keys)
    salted_key = F.concat("key", _hex_hash(F.monotonically_increasing_id()))
    salted = materialize(keyed.filter(is_skewed).withColumn("key", salted_key))
    return keyed.filter(~is_skewed).union(salted)


def _find_oversized_buckets(buckets: list[_Bucket], n_ranges: int) -> list[_Bucket]:
    """Return the buckets that exceed both 16 rows and twice the mean row count per range."""
    max_rows = max(2 * sum(b.rows for b in buckets) / n_ranges, 16)
    return [b for b in buckets if b.rows > max_rows]


def _find_splitters(
    keys: DataFrame, n_shards: int, tolerance: float, n_ranges: int
) -> tuple[list[_Bucket], list[int]]:
    """Return the refined histogram and the starting row offset of each shard."""
    buckets = _build_histogram(keys, _probe_digits(1))
    if not buckets:
        return [], [0]
    total_bytes = sum(b.size for b in buckets)
    max_error = max(
        tolerance * total_bytes / n_shards, max(b.largest for b in buckets) / 2
    )
    while True:
        byte_offsets = [0, *accumulate(b.size for b in buckets)]
        row_offsets = [0, *accumulate(b.rows for b in buckets)]
        to_refine = {
            b for b in _find_oversized_buckets(buckets, n_ranges) if b.low != b.high
        }
        shard_offsets = []
        for target in (total_bytes * shard / n_shards for shard in range(n_shards)):
            idx = bisect_right(byte_offsets, target) - 1
            bucket = buckets[idx]
            excess = target - byte_offsets[idx]
            if min(excess, bucket.size - excess) <= max_error:
                shard_offsets.append(row_offsets[idx + (2 * excess > bucket.size)])
            elif bucket.low == bucket.high:
                # Duplicate rows all have the same size, so the bucket can be split by row count.
                shard_offsets.append(
                    row_offsets[idx] + round(bucket.rows * excess / bucket.size)
                )
            else:
                to_refine.add(bucket)
        if not to_refine:
            return buckets, shard_offsets
        buckets = sorted({*buckets} - to_refine | {*_refine_buckets(keys, to_refine)})


def _refine_buckets(keys: DataFrame, buckets: set[_Bucket]) -> list[_Bucket]:
    """Split each bucket on the digits that follow the common prefix of its keys."""
    sorted_buckets = sorted(buckets)
    extra_digits = _probe_digits(len(buckets))
    probes = [
        {
            "low": b.low,
            "high": b.high,
            "digits": len(commonprefix([b.low, b.high])) + extra_digits,
        }
        for b in sorted_buckets
    ]
    lookup = collection_literal(
        probes, "array<struct<low: string, high: string, digits: int>>"
    )
    probe = F.get(
        lookup, _find_interval(F.col("key"), [b.low for b in sorted_buckets], "string")
    )
    matched = keys.select("*", F.inline(F.array(probe))).filter(
        "key BETWEEN low AND high"
    )
    return _build_histogram(matched, F.col("digits"))


def _probe_digits(n_buckets: int) -> int:
    return max(1, round(math.log(PROBES_PER_PASS / n_buckets, 16)))


def _build_histogram(keys: DataFrame, digits: Column | int) -> list[_Bucket]:
    aggregates = F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    histogram = keys.groupBy(F.left("key", F.lit(digits))).agg(*aggregates)
    return sorted(_Bucket(*row[1:]) for row in histogram.collect())


def _sort_ranges(buckets: list[_Bucket], n_ranges: int) -> tuple[list[str], list[int]]:
    """Return the minimum keys and starting row offsets of about ``n_ranges`` balanced ranges."""
    row_offsets = [0, *accumulate(b.rows for b in buckets)]
    boundaries = {
        bisect_left(row_offsets, row_offsets[-1] * n / n_ranges)
        for n in range(n_ranges)
    }
    start_indices = sorted(boundaries - {len(buckets)})
    return [buckets[idx].low for idx in start_indices], [
        row_offsets[idx] for idx in start_indices
    ]


def _find_interval(value: Column, starts: Sequence, data_type: str) -> Column:
    """Binary search the sorted ``starts`` for the index of the last element <= ``value``."""
    lookup = collection_literal(list(starts), f"array<{data_type}>")
    steps = collection_literal(
        [2**n for n in reversed(range(len(starts).bit_length()))], "array<int>"
    )

    def advance(idx: Column, step: Column) -> Column:
        return F.when(F.get(lookup, idx + step) <= value, idx + step).otherwise(idx)

    return F.aggregate(steps, F.lit(0), advance)
