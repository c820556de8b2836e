"""DataFrame size estimates for partitioning and broadcast decisions.

File sizes are available without running a job and are used to choose partitioning. They are
reliable only when the row count is proportional to the input size, so materialize the result of
a many-to-many join first. They are a poor proxy for memory usage, so broadcast candidates are
measured directly.
"""

import math
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType, BinaryType, StringType

# Input up to this size fits in a single task, regardless of key skew.
ONE_TASK_BYTES = 16 * 2**20

# Input above this size is ruled out for broadcast without being measured.
BROADCAST_BYTES = 8 * 2**20

# Input up to this size may be one Parquet row group, which Spark cannot split among tasks.
ROW_GROUP_BYTES = 128 * 2**20

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows``. Unknown sizes count as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether ``rows`` fit in a single task and so need no skew handling."""
    return estimate_input_bytes(rows) <= ONE_TASK_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether both the input size and the measured size of ``rows`` allow a broadcast."""
    return estimate_input_bytes(rows) <= BROADCAST_BYTES and within_broadcast_limit(
        rows
    )


def within_broadcast_limit(rows: DataFrame) -> bool:
    """Return whether the uncompressed ``rows`` are within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold > 0 and estimate_memory_bytes(rows) <= threshold


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows``. Runs a job and caches the result per DataFrame."""
    if rows not in _size_cache:
        size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
        for field in rows.schema:
            if isinstance(field.dataType, (StringType, BinaryType)):
                size_exprs.append(f"nvl(octet_length(`{field.name}`), 0)")
            elif not isinstance(field.dataType, AtomicType):
                size_exprs.append(f"4L * nvl(octet_length(string(`{field.name}`)), 0)")
        _size_cache[rows] = (
            rows.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
        )
    return _size_cache[rows]


def estimate_tasks_by_bytes(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from the input size, capped at the shuffle partition count."""
    return max(
        1,
        min(
            math.ceil(estimate_input_bytes(rows) / bytes_per_task),
            get_shuffle_partitions(rows),
        ),
    )


def estimate_tasks_by_rows(rows: DataFrame, rows_per_task: int) -> int:
    """Return the task count for ``rows_per_task``, rounded up to a multiple of the core count.

    Runs a job to count the rows.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows.count() / rows_per_task / cores), 1)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition input that may be read by a single task. Use before expensive per-row work."""
    num_tasks = estimate_tasks_by_bytes(rows, bytes_per_task=2**20)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and estimate_input_bytes(rows) <= ROW_GROUP_BYTES
        else rows
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    conf = rows.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
