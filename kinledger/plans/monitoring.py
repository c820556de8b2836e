"""Streaming jobs that monitor the feed, run here by replaying the stored feed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinledger.schema import FEED_SCHEMA
from kinledger.sources.inputs import Inputs
from kinledger.sources.replay import replay_files
from kinledger.sources.scratch import create_scratch_folder
from kinledger.sources.tables import AppendTable, UpsertTable
from kinledger.streaming import activity, alerts, summaries
from kinledger.streaming.consumers import deduplicate_feed_stream


def stream_batch_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Count the rows received per batch, with a running total."""
    arrivals = _run_streaming_aggregation(
        spark, data_dir, out_dir, bytes_per_trigger, summaries.ARRIVALS
    )
    return summaries.with_running_total(arrivals)


def stream_account_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Track each account's activity and latest status.

    Late-arriving rows are counted but never overwrite newer state.
    """
    feed = _replay_feed(spark, data_dir, bytes_per_trigger, activity.ACCOUNT_INPUT)
    monitor = activity.AccountStateMonitor(
        spark, out_dir or create_scratch_folder(spark)
    )
    monitor.follow(feed).awaitTermination()
    return monitor.read()


def stream_ip_velocity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Detect IP addresses from which three or more accounts arrive within a minute."""
    feed = _replay_feed(spark, data_dir, bytes_per_trigger, activity.VELOCITY_INPUT)
    monitor = activity.IpVelocityMonitor(spark, out_dir or create_scratch_folder(spark))
    monitor.follow(feed).awaitTermination()
    return monitor.read()


def stream_signup_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Detect signup bursts by sessionizing registrations per IP address with a 30-minute gap."""
    slots = _run_streaming_aggregation(
        spark, data_dir, out_dir, bytes_per_trigger, summaries.SIGNUPS
    )
    return summaries.merge_slots_into_bursts(slots)


def stream_dedupe_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Deduplicate the feed, emitting each record exactly once despite repeated or late delivery."""
    out_dir = out_dir or create_scratch_folder(spark)
    records_table = AppendTable(spark, f"{out_dir}/records", FEED_SCHEMA)
    feed = _replay_feed(spark, data_dir, bytes_per_trigger, FEED_SCHEMA.names)
    deduplicate_feed_stream(feed, records_table, out_dir).awaitTermination()
    return records_table.read()


def stream_repeat_signups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Find cross-account record pairs that match a minimal rule and arrive within two minutes."""
    out_dir = out_dir or create_scratch_folder(spark)
    alerts_table = AppendTable(
        spark, f"{out_dir}/repeat_signups", alerts.REPEAT_SIGNUP_SCHEMA
    )
    feed = _replay_feed(spark, data_dir, bytes_per_trigger, alerts.REPEAT_SIGNUP_INPUT)
    alerts.alert_on_repeat_signups(feed, alerts_table, out_dir).awaitTermination()
    return alerts_table.read()


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    bytes_per_trigger: int | None,
    columns: Sequence[str],
) -> DataFrame:
    path = Inputs(spark, data_dir).path("user_feed")
    return replay_files(spark, path, bytes_per_trigger, columns)


def _run_streaming_aggregation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    bytes_per_trigger: int | None,
    summary: summaries.StreamingAggregation,
) -> DataFrame:
    out_dir = out_dir or create_scratch_folder(spark)
    aggregated = summary.aggregate(
        _replay_feed(spark, data_dir, bytes_per_trigger, summary.reads)
    )
    table = UpsertTable(
        spark, f"{out_dir}/summary", aggregated.schema.toNullable(), summary.key
    )
    summaries.upsert_aggregation(aggregated, table, out_dir).awaitTermination()
    return table.read()
