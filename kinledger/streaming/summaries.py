"""Streaming aggregations of the feed, backed by Spark's state store.

Rows may arrive out of order, years late or more than once, and all of them must be included.
There are therefore no watermarks, and every aggregate is order-independent.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinledger.functions.dates import parse_timestamp
from kinledger.operators.ordered import (
    MAX,
    WindowOps,
    SlicedWindowOps,
    apply_to_ordered_groups,
)
from kinledger.operators.skew import lookup_join
from kinledger.sources.scratch import materialize
from kinledger.sources.tables import UpsertTable
from kinledger.streaming.triggers import for_each_trigger

BURST_GAP_SECONDS = 30 * 60
MIN_BURST_ACCOUNTS = 2


class StreamingAggregation(NamedTuple):
    """A streaming aggregation, the feed columns it reads, and its output key columns."""

    aggregate: Callable[[DataFrame], DataFrame]
    reads: Sequence[str]
    key: Sequence[str]


def upsert_aggregation(
    aggregated_df: DataFrame, table: UpsertTable, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into ``table`` after each trigger."""

    def upsert(updates_df: DataFrame, trigger_no: int) -> None:
        if trigger_no in table.parts():
            # Already written before a restart, but the rows must be evaluated to commit the state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, trigger_no)

    return for_each_trigger(
        aggregated_df, upsert, f"{folder}/checkpoint", every, "update"
    )


def rows_per_batch(feed: DataFrame) -> DataFrame:
    """Count the rows per ``batch`` as ``new_rows``, including duplicates."""
    return feed.groupBy("batch").agg(F.count("*").alias("new_rows"))


def with_running_total(counts_df: DataFrame) -> DataFrame:
    """Add ``total_rows``, the cumulative sum of the stored ``new_rows`` in batch order."""
    return SlicedWindowOps([], ["batch"]).running(
        counts_df, "total_rows", F.col("new_rows")
    )


def signup_slots(feed: DataFrame) -> DataFrame:
    """Return the first and last sign-up time per ``regip``, ``userid`` and ``slot``.

    A slot is a time bucket of ``BURST_GAP_SECONDS``, so its sign-ups always share a burst. Bursts
    can therefore be derived from this aggregate alone, and a late sign-up changes a single row.
    """
    signups_df = feed.select(
        "regip", "userid", parse_timestamp(F.col("regdate")).alias("at")
    ).dropna()
    slot = F.floor(F.unix_seconds("at") / BURST_GAP_SECONDS).alias("slot")
    return signups_df.groupBy("regip", slot, "userid").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at")
    )


def merge_slots_into_bursts(user_slots_df: DataFrame) -> DataFrame:
    """Sessionize stored slots into bursts, keeping those with at least ``MIN_BURST_ACCOUNTS``."""

    def add_burst_start(slots_df: DataFrame, window_ops: WindowOps) -> DataFrame:
        slots_df = window_ops.lag(slots_df, "previous_at", F.col("last_at"))
        gap = F.unix_seconds("first_at") - F.unix_seconds("previous_at")
        burst_start = F.when(
            gap.isNull() | (gap > BURST_GAP_SECONDS), F.col("first_at")
        )
        return window_ops.running(slots_df, "burst_start", burst_start, MAX)

    user_slots_df = materialize(user_slots_df)
    slots_df = user_slots_df.groupBy("regip", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    bursts_df = apply_to_ordered_groups(slots_df, ["regip"], ["slot"], add_burst_start)
    return (
        lookup_join(
            user_slots_df,
            bursts_df.select("regip", "slot", "burst_start"),
            ["regip", "slot"],
            ["userid"],
        )
        .groupBy("regip", "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.count_distinct("userid").alias("accounts"),
        )
        .filter(F.col("accounts") >= MIN_BURST_ACCOUNTS)
    )


ARRIVALS = StreamingAggregation(rows_per_batch, reads=["batch"], key=["batch"])
SIGNUPS = StreamingAggregation(
    signup_slots,
    reads=["regip", "userid", "regdate"],
    key=["regip", "slot", "userid"],
)
