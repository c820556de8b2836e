"""Streaming producer. The upstream fetcher only has to store its payloads as Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinledger.sources.folders import create_file_stream_reader
from kinledger.sources.inputs import SCHEMAS
from kinledger.sources.landing import publish_polls
from kinledger.streaming.triggers import for_each_trigger


def publish_arriving_polls(
    spark: SparkSession,
    polls_dir: str,
    landing: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each trigger's new files in ``polls_dir`` as one file drop in ``landing``.

    Polls from the same second form one batch and must arrive together.
    """

    def publish(polls_df: DataFrame, trigger_no: int) -> None:
        publish_polls(polls_df, landing)

    stream = (
        create_file_stream_reader(spark).schema(SCHEMAS["api_polls"]).parquet(polls_dir)
    )
    return for_each_trigger(stream, publish, f"{folder}/checkpoint", every)
