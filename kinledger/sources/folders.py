"""Folder operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_file_stream_reader(
    spark: SparkSession, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader. By default, each trigger reads all new files.

    ``maxFileAge`` is raised because Spark would otherwise ignore late-arriving files whose
    timestamps are more than a week older than the newest file's.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_trigger)
        if files_per_trigger
        else reader
    )


@contextmanager
def publishing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, then atomically rename it to ``parent/name``.

    Readers never see a partially written folder. Spark skips names that start with an
    underscore, so a staging folder left behind by a killed process is never read.
    """
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    _, target_path = resolve_hadoop_path(spark, f"{parent}/{name}")
    try:
        yield staging_dir
        if fs.exists(target_path):
            raise FileExistsError(f"{parent}/{name} has been written by another run")
        if not fs.rename(staging_path, target_path):
            raise OSError(f"Could not rename {staging_dir} to {name}")
    except Exception:
        fs.delete(staging_path, True)
        raise


def get_latest_version(spark: SparkSession, parent: str) -> int:
    """Return the highest version number among the subfolders of ``parent``, or 0 if none exist."""
    return max(
        (int(name) for name in list_names(spark, parent) if name.isdigit()), default=0
    )


def publishing_version(spark: SparkSession, parent: str) -> AbstractContextManager[str]:
    """Return a ``publishing`` context manager for the next version number."""
    return publishing(spark, parent, str(get_latest_version(spark, parent) + 1))
