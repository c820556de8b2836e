"""Skew-aware joins and group aggregates.

Unless its input is small, each operator first samples it with a cheap job and then spreads any hot
keys across tasks. Sampling only affects the execution plan: every row contributes to the result,
whether or not its key was detected as hot.

Join strategies are set explicitly. Spark's size estimate ignores that rows were exploded into
keys, so it could otherwise broadcast tables many times larger than its threshold.

A ``row_id`` argument names the columns that identify a row within its key. Sampling and salting
use a hash of these columns rather than random numbers, so task retries are deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import (
    fits_broadcast,
    fits_one_task,
    get_shuffle_partitions,
    within_broadcast_limit,
)

# Target rows per split when the work is linear in a key's row count.
PIECE_ROWS = 32_768
# Target rows per side of a tile when a key's rows are joined many-to-many.
TILE_ROWS = 1_024
# Expected number of sampled rows for a key at the threshold. Determines the sampling rate.
SAMPLED_AT_THRESHOLD = 16
# Maximum number of splits per key on each side of a join.
MAX_SPLITS = 4_096
# Only the largest keys are split, which bounds the size of the hot-key broadcast. Any other key
# holds less than 1 / MAX_HOT_KEYS of the rows, which a single task can handle.
MAX_HOT_KEYS = 100_000

_KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """At most ``MAX_HOT_KEYS`` key hashes, with the number of splits that each input needs."""

    on: Sequence[str]
    table: DataFrame

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._join(rows, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._join(rows, "left_anti")

    def tiled(self, rows: DataFrame, side: int, row_id: Sequence[str]) -> DataFrame:
        """Salt each row for its own side and replicate it across all salts of the other sides."""
        rows = self._join(rows, "left")
        for index, name in enumerate(self.tile_columns):
            num_splits = F.coalesce(name, F.lit(1))
            if index == side:
                rows = rows.withColumn(name, F.pmod(F.hash(*row_id), num_splits))
            else:
                rows = rows.withColumn(
                    name, F.explode(F.sequence(F.lit(0), num_splits - 1))
                )
        return rows

    @property
    def tile_columns(self) -> list[str]:
        """The salt columns that ``tiled`` adds."""
        return [name for name in self.table.columns if name != _KEY_HASH]

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        hashed = rows.withColumn(_KEY_HASH, F.xxhash64(*self.on))
        return hashed.join(F.broadcast(self.table), _KEY_HASH, how).drop(_KEY_HASH)


def find_hot_keys(
    on: Sequence[str], *sides: tuple[DataFrame, Sequence[str]], threshold: int
) -> HotKeys | None:
    """Estimate which keys have over ``threshold`` rows in one of the ``(rows, row_id)`` sides.

    The sampling predicate depends only on ``row_id``, so Spark pushes it down below aggregations
    and joins, and the estimate costs little more than a scan.
    """
    sample_modulus = max(1, threshold // SAMPLED_AT_THRESHOLD)
    samples = [
        rows.filter(F.xxhash64(*row_id) % sample_modulus == 0).select(
            F.xxhash64(*on).alias(_KEY_HASH), F.lit(index).alias("side")
        )
        for index, (rows, row_id) in enumerate(sides)
    ]
    split_cols = [f"_split_{index}" for index in range(len(sides))]
    split_counts = [
        F.ceil(F.count_if(F.col("side") == index) * sample_modulus / threshold).alias(
            name
        )
        for index, name in enumerate(split_cols)
    ]
    max_split_count = F.array_max(F.array(*split_cols))
    hot_keys = (
        reduce(DataFrame.union, samples)
        .groupBy(_KEY_HASH)
        .agg(*split_counts)
        .filter(max_split_count > 1)
        .orderBy(max_split_count.desc())
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            _KEY_HASH,
            *[f"int(least(greatest({n}, 1), {MAX_SPLITS})) AS {n}" for n in split_cols],
        )
    )
    collected = hot_keys.toArrow()
    return (
        HotKeys(on, hot_keys.sparkSession.createDataFrame(collected))
        if collected.num_rows
        else None
    )


def find_oversized_keys(
    rows: DataFrame, on: Sequence[str], row_id: Sequence[str]
) -> HotKeys | None:
    """Find the keys with too many rows for a single task."""
    return (
        None
        if fits_one_task(rows)
        else find_hot_keys(on, (rows, row_id), threshold=PIECE_ROWS)
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str],
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    A small right side is broadcast to avoid shuffling the left by key. Otherwise both sides are
    salted, which splits each hot key's cross product into task-sized tiles.

    These joins have small inputs and large outputs, so the partition count is pinned: AQE only
    sees input sizes and would coalesce the work back into a few tasks.
    """
    if fits_broadcast(right):
        parallelism = left.sparkSession.sparkContext.defaultParallelism
        partitioned = (
            left.repartition(parallelism, *left_id) if fits_one_task(left) else left
        )
        return partitioned.join(F.broadcast(right), list(on))
    hot_keys = find_hot_keys(
        on, (left, left_id), (right, right_id), threshold=TILE_ROWS
    )
    if hot_keys is None:
        return left.join(right.hint("merge"), list(on))
    join_keys = [*on, *hot_keys.tile_columns]
    num_partitions = get_shuffle_partitions(left)
    left_salted = hot_keys.tiled(left, 0, left_id).repartition(
        num_partitions, *join_keys
    )
    right_salted = hot_keys.tiled(right, 1, right_id).repartition(
        num_partitions, *join_keys
    )
    return left_salted.join(right_salted.hint("merge"), join_keys).drop(
        *hot_keys.tile_columns
    )


def self_join_pairs(
    rows: DataFrame, on: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Return every pair of rows that share a key. Use when the pairs themselves are needed.

    Columns other than ``on`` appear twice, as ``left_<name>`` and ``right_<name>``; the left
    row has the smaller ``row_id``.
    """
    left_id, right_id = (
        [f"{side}_{name}" for name in row_id] for side in ("left", "right")
    )
    left, right = (prefix_columns(rows, side, keep=on) for side in ("left", "right"))
    pairs = skew_join(left, right, on, left_id, right_id)
    return pairs.filter(F.struct(*left_id) < F.struct(*right_id))


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column except those in ``keep`` to ``<prefix>_<name>``."""
    return rows.toDF(
        *[name if name in keep else f"{prefix}_{name}" for name in rows.columns]
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is small it is
    simply shuffled, which is faster than checking whether the lookup table can be broadcast.
    """
    if not fits_one_task(rows) and fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    hot_keys = find_oversized_keys(rows, on, row_id)
    if hot_keys is None:
        return rows.join(lookup.hint("merge"), list(on), how)
    salted = hot_keys.tiled(rows, 0, row_id)
    replicated = hot_keys.tiled(lookup, 1, on).hint("merge")
    return salted.join(replicated, [*on, *hot_keys.tile_columns], how).drop(
        *hot_keys.tile_columns
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, row_id: Sequence[str], listed: bool = True
) -> DataFrame:
    """Keep the rows whose key is in ``keys``, or exclude them if ``listed=False``.

    A small key set is broadcast to avoid shuffling the rows; a large one uses ``lookup_join``.
    """
    keys = keys.distinct()
    how = "left_semi" if listed else "left_anti"
    if within_broadcast_limit(keys):
        filtered = rows.join(F.broadcast(keys), keys.columns, how)
    else:
        filtered = lookup_join(rows, keys, keys.columns, row_id, how)
    return filtered.select(rows.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter rows for a later join with a broadcast semi join, unless ``keys`` is too large."""
    keys = keys.distinct()
    if not within_broadcast_limit(keys):
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi").select(rows.columns)


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Like ``prefilter_by_keys`` for one integer column; a bitmap fits many more ids if dense."""
    flagged = _marked(rows, ids)
    return (
        rows if flagged is None else flagged.filter("_is_listed").select(rows.columns)
    )


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose integer id is not in ``ids``, without shuffling them if possible."""
    flagged = _marked(rows, ids)
    if flagged is None:
        return rows.join(ids.distinct(), ids.columns, "left_anti").select(rows.columns)
    return flagged.filter("NOT _is_listed").select(rows.columns)


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame | None:
    """Add ``_is_listed`` from an id bitmap; return None for a small input or oversized bitmap."""
    if fits_one_task(rows):
        return None
    [id_col] = ids.columns
    word_index = F.shiftright(id_col, 6)
    bit_mask = F.expr(f"shiftleft(1L, int(`{id_col}` & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    if not within_broadcast_limit(bitmap := materialize(bitmap)):
        return None
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return joined.withColumn(
        "_is_listed", F.nvl(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    )


def with_group_totals(
    rows: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Add per-key aggregates to each row. Keys must not be null.

    Regular keys use a window, which takes one shuffle. Hot keys use map-side partial aggregation,
    and the single result row per hot key is broadcast back to its rows.
    """
    window_aggs = {
        name: agg.over(Window.partitionBy(*on)) for name, agg in aggs.items()
    }
    hot_keys = find_oversized_keys(rows, on, row_id)
    if hot_keys is None:
        return rows.withColumns(window_aggs)
    hot_rows = hot_keys.only(rows)
    hot_totals = hot_rows.groupBy(*on).agg(*[agg.alias(n) for n, agg in aggs.items()])
    regular_rows = hot_keys.without(rows).withColumns(window_aggs)
    return regular_rows.unionByName(hot_rows.join(F.broadcast(hot_totals), list(on)))
