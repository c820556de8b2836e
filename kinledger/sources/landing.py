"""The landing folder, the only interface between the producer and the consumer.

It holds CSV files with headers, either at the top level or inside drops: directories named
``drop-<hex>``. A drop is written by many tasks and committed with a single rename, so a batch of
any size arrives atomically. Top-level files may have any name and may be compressed. In-progress
files must be in another folder or have a name that starts with a dot or an underscore.

The producer's files are well formed and are read with Spark's CSV source. External files are
read as text and split by ``functions.delimited``, because the CSV source would silently repair
or skip a malformed line and cannot report its line number.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kinledger.functions.delimited import parse_feed_columns, split_fields
from kinledger.functions.text import has_text
from kinledger.operators.skew import lookup_join
from kinledger.schema import FEED_COLUMNS, FEED_SCHEMA
from kinledger.sources.folders import (
    exists,
    create_file_stream_reader,
    resolve_hadoop_path,
    publishing,
)
from kinledger.sources.polls import parse_poll_rows
from kinledger.sources.scratch import materialize
from kinledger.sources.tables import CSV_OPTIONS, AppendTable

HEADER = ",".join(FEED_COLUMNS)

# Maximum lines per output file, which bounds the size of each write task.
MAX_FILE_LINES = 1_000_000

# Maximum files per micro-batch passed to ``extract_data_rows``. The rest wait for the next trigger.
MAX_TRIGGER_FILES = 1_000_000

_VISIBLE_FILES_GLOB = "[^_.]*"
_DROP_DIR_PATTERN = "drop-[0-9A-F]{1,16}/(?:[^/]*=[^/]*/)*"
_RESTORED_PATH_PATTERN = r"/(drop-\w+/file=\w+)-(-?\d+)/[^/]*$"


def publish_polls(polls: DataFrame, landing: str) -> None:
    """Publish the producer's polled payloads as a single drop, with one batch per file.

    Idempotent: the drop name is derived from its polls, so republishing them is a no-op.
    """
    spark = polls.sparkSession
    drop_name = _build_drop_name(polls, "poll_id", "polled_at")
    if exists(spark, f"{landing}/{drop_name}"):
        return
    with publishing(spark, landing, drop_name) as staging_path:
        writer = (
            parse_poll_rows(polls)
            .withColumn("poll", F.col("batch"))
            .write.partitionBy("poll")
        )
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_LINES).csv(
            staging_path
        )


def read_published(spark: SparkSession, landing: str) -> DataFrame:
    """Read all producer files currently in the landing folder."""
    return _load_published(spark.read.option("recursiveFileLookup", True), landing)


def stream_published(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the producer's files. Each micro-batch reads all new drops."""
    return _load_published(create_file_stream_reader(spark), landing)


def _load_published(
    reader: DataFrameReader | DataStreamReader, landing: str
) -> DataFrame:
    rows = (
        reader.schema(FEED_SCHEMA)
        .options(**CSV_OPTIONS)
        .csv(f"{landing}/{_VISIBLE_FILES_GLOB}")
    )
    return _filter_committed_files(rows, landing)


def _filter_committed_files(rows: DataFrame, landing: str) -> DataFrame:
    """Keep rows from top-level files and drops. Spark prunes other files without opening them."""
    fs, landing_path = resolve_hadoop_path(rows.sparkSession, landing)
    depth = fs.makeQualified(landing_path).depth()
    committed_pattern = (
        f"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(?:{_DROP_DIR_PATTERN})?[^/]+$"
    )
    return rows.filter(F.col("_metadata.file_path").rlike(committed_pattern))


def restore_files(lines: DataFrame, landing: str, in_order: bool = False) -> None:
    """Idempotently restore files from archived ``file_name, line_no, landed_at, line`` rows.

    Each file's original name and arrival time are recorded in the ``landing/_origins`` table.
    Files longer than ``MAX_FILE_LINES`` are split into chunks, each named after its header's line
    number, and gaps are padded with blank lines, so every line can be traced back to the archive.

    With ``in_order``, modification times are set so that a stream reads the files in order of
    arrival time and name.
    """
    spark = lines.sparkSession
    drop_name = _build_drop_name(lines, "file_name", "line_no", "landed_at")
    if exists(spark, f"{landing}/{drop_name}"):
        return
    file_metadata = lines.groupBy("file_name").agg(
        F.concat(F.lit(f"{drop_name}/file="), F.sha1("file_name")).alias("place"),
        F.min("landed_at").alias("landed_at"),
        F.min(F.when(has_text(F.col("line")), F.col("line_no"))).alias("header_no"),
    )
    origins = _get_origins_table(spark, landing)
    file_metadata = origins.read([origins.append(file_metadata)])
    header_line_numbers = file_metadata.select("file_name", "header_no")

    chunk_index = f"(cast(line_no AS decimal(20)) - header_no) div {MAX_FILE_LINES}"
    offset = f"greatest(cast({chunk_index} AS decimal(20)) * {MAX_FILE_LINES} - 1, 0)"
    chunked_lines = (
        lookup_join(lines, header_line_numbers, ["file_name"], ["file_name", "line_no"])
        .withColumn("header_at", F.expr(f"bigint(nvl(header_no + {offset}, 0))"))
        .withColumn("file", F.concat_ws("-", F.sha1("file_name"), "header_at"))
    )
    headers = (
        chunked_lines.filter("header_at > header_no")
        .select("file", "header_at")
        .distinct()
    )
    file_window = Window.partitionBy("file").orderBy("line_no")
    gap = F.col("line_no") - F.lag("line_no").over(file_window) - 1
    padding = F.when(
        F.col("line_no") > F.col("header_at"), F.repeat(F.lit("\n"), gap.cast("int"))
    )
    output_lines = (
        chunked_lines.select("file", "header_at", "line_no", "line")
        .union(headers.select("*", "header_at", F.lit(HEADER)))
        .withColumn("line", F.concat_ws("", padding, "line"))
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
    )
    with publishing(spark, landing, drop_name) as staging_path:
        output_lines.write.partitionBy("file").option("maxRecordsPerFile", 0).text(
            staging_path
        )
        if in_order and not file_metadata.isEmpty():
            _set_ordered_mtimes(staging_path, file_metadata)


def _set_ordered_mtimes(staging_path: str, file_metadata: DataFrame) -> None:
    """Set each chunk's mtime to the later of its arrival time and the previous mtime plus 1 ms."""
    spark = file_metadata.sparkSession
    pattern = r"/file=(\w+)-(-?\d+)/[^/]*$"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    chunks = (
        reader.load(f"{staging_path}/file=*")
        .join(
            file_metadata, F.regexp_extract("path", pattern, 1) == F.sha1("file_name")
        )
        .orderBy(
            "landed_at",
            "file_name",
            F.regexp_extract("path", pattern, 2).cast("bigint"),
        )
        .select("path", F.unix_millis("landed_at"))
    )
    mtime_ms = 0
    for path, landed_at_ms in chunks.toLocalIterator():
        mtime_ms = max(mtime_ms + 1, landed_at_ms)
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def _get_origins_table(spark: SparkSession, landing: str) -> AppendTable:
    schema = "place string, file_name string, landed_at timestamp, header_no bigint"
    return AppendTable(spark, f"{landing}/_origins", schema)


def _build_drop_name(rows: DataFrame, *unique_key: str) -> str:
    digest = rows.agg(F.hex(F.bit_xor(F.xxhash64(*unique_key)))).first()[0]
    return f"drop-{digest or 0}"


def stream_lines(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw lines from the landing folder. By default, a micro-batch reads all new files."""
    lines = create_file_stream_reader(spark, files_per_trigger).text(
        f"{landing}/{_VISIBLE_FILES_GLOB}", lineSep="\n"
    )
    return _filter_committed_files(lines, landing).select(
        F.rtrim("value", F.lit("\r")).alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def extract_data_rows(micro_batch: DataFrame) -> DataFrame:
    """Parse a micro-batch into feed rows, skipping blank lines and each file's header.

    The header is the first non-blank line. File scans are deterministic, so one pass can locate
    the headers and a second can drop them without a shuffle. At most ``MAX_TRIGGER_FILES``
    headers are broadcast.
    """
    lines = micro_batch.withColumn("read_no", F.monotonically_increasing_id())
    lines = lines.filter(has_text(F.col("line")))
    headers = (
        lines.groupBy("path", "block")
        .agg(F.min("read_no").alias("read_no"))
        .groupBy("path")
        .agg(F.min_by("read_no", "block").alias("read_no"))
    )
    return parse_lines(lines.join(F.broadcast(headers), "read_no", "left_anti"))


def parse_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse each ``line`` into feed columns by position, passing through the ``keep`` columns."""
    fields = lines.select(split_fields(F.col("line")).alias("fields"), *keep)
    return fields.select(*parse_feed_columns(F.col("fields")), *keep)


def number_lines(micro_batch: DataFrame, landing: str) -> DataFrame:
    """Return ``file_name, line_no, landed_at, line`` for each data line in a micro-batch.

    The input comes from ``stream_lines``. Large files are read in blocks by multiple tasks, so
    lines are numbered in read order and then offset by the line counts of the file's preceding
    blocks, which are computed in a first pass.
    """
    lines = micro_batch.withColumn("read_no", F.monotonically_increasing_id())
    is_non_blank = has_text(F.col("line"))
    file_window = Window.partitionBy("path")
    origin_key, header_line_no = (
        F.regexp_extract("path", _RESTORED_PATH_PATTERN, group) for group in (1, 2)
    )
    relative_path = F.regexp_extract("path", f"/((?:{_DROP_DIR_PATTERN})?[^/]*)$", 1)
    relative_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    origins = (
        _get_origins_table(micro_batch.sparkSession, landing)
        .read()
        .drop("header_no")
        .distinct()
    )
    block_offsets = materialize(
        lines.groupBy("path", "block", "modified_at")
        .agg(
            F.count("*").alias("lines"),
            F.min(F.when(is_non_blank, F.col("read_no"))).alias("first_filled"),
            F.max("read_no").alias("last"),
        )
        .withColumn(
            "shift", F.sum("lines").over(file_window.orderBy("block")) - F.col("last")
        )
        .withColumn(
            "header_line",
            F.min(F.col("first_filled") + F.col("shift")).over(file_window),
        )
        .withColumn(
            "header_no", F.coalesce(header_line_no.try_cast("bigint"), "header_line")
        )
        .withColumn("place", origin_key)
        .join(origins, "place", "left")
        .select(
            "path",
            "block",
            "header_no",
            (F.col("shift") - F.col("header_line")).alias("shift"),
            F.coalesce("file_name", relative_path).alias("file_name"),
            F.coalesce("landed_at", "modified_at").alias("landed_at"),
        )
    )
    lines_with_offsets = lookup_join(
        lines.filter(is_non_blank), block_offsets, ["path", "block"], ["read_no"]
    )
    return lines_with_offsets.filter("read_no + shift > 0").selectExpr(
        "file_name", "read_no + shift + header_no AS line_no", "landed_at", "line"
    )
