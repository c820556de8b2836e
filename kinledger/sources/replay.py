"""Read a stored feed as a file stream for incremental ingestion or backfills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinledger.schema import FEED_COLUMNS, FEED_SCHEMA
from kinledger.sources.folders import create_file_stream_reader
from kinledger.sources.sizes import estimate_input_bytes

# Default size limits for a backfill micro-batch, as a fraction of the feed and in bytes,
# so that only part of the feed is reprocessed after a failure.
TRIGGER_SHARE = 0.4
TRIGGER_BYTES = 256 * 2**30


def stream_feed(
    spark: SparkSession, feed_path: str, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet feed directly from its file or directory.

    By default, each micro-batch reads all available files. It then contains only complete feed
    batches, provided that the files of a batch arrive together.
    """
    reader = create_file_stream_reader(spark).schema(FEED_SCHEMA)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # The file stream source accepts a single file only if its path is a glob pattern.
    parent, separator, name = feed_path.rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def replay_files(
    spark: SparkSession,
    feed_path: str,
    bytes_per_trigger: int | None = None,
    columns: Sequence[str] = FEED_COLUMNS,
) -> DataFrame:
    """Stream ``columns`` of a Parquet feed in size-limited micro-batches.

    Each micro-batch contains at least one file. File order is not guaranteed.
    """
    if bytes_per_trigger is None:
        feed_bytes = estimate_input_bytes(
            spark.read.schema(FEED_SCHEMA).parquet(feed_path)
        )
        bytes_per_trigger = min(int(feed_bytes * TRIGGER_SHARE) + 1, TRIGGER_BYTES)
    return stream_feed(spark, feed_path, bytes_per_trigger).select(*columns)
