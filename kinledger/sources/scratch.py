"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss
of any executor, and gives the next step true sizes and column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kinledger.sources.folders import resolve_hadoop_path

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted on scope exit, or on application exit if unscoped."""
    path = f"{get_shared_folder(spark)}/kinledger-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    scoped_paths = _folders_in_scope.get()
    if scoped_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs do not leak them."""
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back, so they are computed only once.

    Dictionary encoding is disabled so that writes are faster and file size bounds the row count.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark)
    rows.write.mode("append").option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
