"""Helpers for starting streaming queries with consistent settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinledger.sources.scratch import scratch_scope

TriggerHandler = Callable[[DataFrame, int], None]

# Late rows must not be dropped, so state is never evicted. RocksDB keeps it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``.

    ``every`` is the trigger interval, such as ``"10 seconds"``. If omitted, the query processes
    the available data and stops. State store settings already set on the session take precedence.
    """
    trigger_options = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_trigger(
    stream: DataFrame,
    handler: TriggerHandler,
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each trigger's rows and number. A restart may replay a trigger."""

    def process_micro_batch(rows: DataFrame, trigger_no: int) -> None:
        with scratch_scope(rows.sparkSession):
            handler(rows, trigger_no)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_micro_batch
    )
    return start(stream.sparkSession, writer, checkpoint, every)
