"""Parquet tables that are updated one immutable part at a time.

A table is a folder of ``part=<n>`` partitions, so any Parquet reader can open it. Each part is
committed atomically. Writing a part number that already exists is a no-op, which makes retried
loads and replayed micro-batches idempotent. Concurrent writers are not supported.

Superseded parts are moved to the table's hidden ``_retired`` folder, which readers ignore.
Nothing is deleted: retention is left to the storage owner.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinledger.functions.literals import collection_literal
from kinledger.sources.folders import (
    list_names,
    resolve_hadoop_path,
    publishing,
    publishing_version,
)

PART = "part"

# Part count at which compaction starts, for tables that support it.
MAX_PARTS = 8

# Most columns hold names and addresses, where dictionary encoding is slow and saves little space.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": False}

# CSV with a header that preserves values exactly: quotes are doubled and whitespace is kept.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(NULL AS struct<{ddl}>) AS row) LIMIT 0"
    )


def literal_frame(
    spark: SparkSession, rows: Sequence[NamedTuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan to avoid starting Python workers."""
    values = collection_literal(
        [row._asdict() for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(values))


class MultipartTable:
    """Base class for tables of numbered parts, each committed and retired by a rename."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def parts(self) -> list[int]:
        """Return the part numbers in ascending order, or an empty list if the table is missing."""
        entries = (name.partition("=") for name in list_names(self.spark, self.path))
        return sorted(int(number) for column, _, number in entries if column == PART)

    def next_part(self) -> int:
        """Return the highest part number plus one, or 0 if there are no parts."""
        return max(self.parts(), default=-1) + 1

    def _write(self, rows: DataFrame, part: int | None) -> int:
        part = self.next_part() if part is None else part
        if part not in self.parts():
            with publishing(self.spark, self.path, f"{PART}={part}") as staging_path:
                self._write_files(
                    rows.select(self.schema.names).to(self.schema), staging_path
                )
        return part

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)

    def _scan(self, parts: Sequence[int]) -> DataFrame:
        if not parts:
            return empty_frame(self.spark, self.schema).withColumn(PART, F.lit(0))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, parts))

    def _folder(self, part: int) -> str:
        return f"{self.path}/{PART}={part}"

    def _is_written(self, part: int | None) -> bool:
        """Return whether ``part`` exists or has been superseded."""
        return part is not None and part < self.next_part()

    def _parts_to_merge(self) -> list[int]:
        """Select the newest parts for compaction.

        The selection starts at the first part that is no larger than all later parts combined.
        This keeps the part count low and rewrites a row only when its part at least doubles.
        """
        parts = self.parts()
        if len(parts) < MAX_PARTS:
            return []
        part_paths = (
            resolve_hadoop_path(self.spark, self._folder(part)) for part in parts
        )
        sizes = [
            fs.getContentSummary(part_path).getLength() for fs, part_path in part_paths
        ]
        candidate_indexes = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[next(candidate_indexes, len(parts)) :]

    def _retire(self, parts: Sequence[int]) -> None:
        for part in parts:
            fs, part_path = resolve_hadoop_path(self.spark, self._folder(part))
            _, target = resolve_hadoop_path(
                self.spark, f"{self.path}/_retired/{part}-{uuid.uuid4().hex}"
            )
            if not (fs.mkdirs(target.getParent()) and fs.rename(part_path, target)):
                raise OSError(f"Could not retire {self._folder(part)}")

    def _enter_in_catalog(self, name: str, folder: str) -> None:
        """Register ``folder`` as the external table ``name``. Dropping it keeps the files."""
        fs, hadoop_path = resolve_hadoop_path(self.spark, folder)
        fs.mkdirs(hadoop_path)
        folder = fs.makeQualified(hadoop_path).toString()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()})
                USING parquet OPTIONS (recursiveFileLookup true) LOCATION {{folder}}""",
            folder=folder,
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{folder}}", folder=folder)
        self.spark.catalog.refreshTable(name)


class AppendTable(MultipartTable):
    """An append-only table. It reads as empty until the first append creates it."""

    def append(self, rows: DataFrame, part: int | None = None) -> int:
        """Append ``rows``, matching columns by name, and return the part number."""
        return self._write(rows, part)

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the given parts, or all current parts by default."""
        return self._scan(self.parts() if parts is None else parts).drop(PART)

    def read_before(self, part: int) -> DataFrame:
        """Read the table as it was before ``part`` was appended."""
        return self.read([n for n in self.parts() if n < part])

    def read_from(self, part: int) -> DataFrame:
        """Read ``part`` and all later parts."""
        return self.read([n for n in self.parts() if n >= part])

    def register(self, name: str) -> None:
        """Register or refresh the table in the catalog."""
        self._enter_in_catalog(name, self.path)


class DerivedTable(AppendTable):
    """A table derived incrementally from a Parquet source, processing each file once."""

    def follow(
        self,
        source: str,
        schema: StructType,
        transform: Callable[[DataFrame], Sequence[DataFrame]],
    ) -> None:
        """Apply ``transform`` to the new files in ``source`` and append each result as a part.

        The manifest of processed files is updated last, and parts that an interrupted run left
        without a manifest entry are retired. If a processed file has been modified or deleted,
        the table is rebuilt.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        source_files = reader.load(source).drop("content")
        manifest = AppendTable(
            self.spark, f"{self.path}/_files", source_files.schema.toNullable()
        )
        if manifest.parts() and not manifest.read().subtract(source_files).isEmpty():
            manifest._retire(manifest.parts()[::-1])
        first_uncommitted_part = manifest.next_part()
        self._retire([part for part in self.parts() if part >= first_uncommitted_part])

        reader, new_files, paths = (
            self.spark.read.schema(schema),
            source_files,
            [source],
        )
        if manifest.parts():
            reader, new_files = reader.option(
                "basePath", source
            ), source_files.subtract(manifest.read())
            paths = [file.path for file in new_files.collect()]
        if paths:
            for rows in transform(reader.parquet(*paths)):
                self.append(rows)
            manifest.append(new_files, self.parts()[-1])


class SnapshotTable(MultipartTable):
    """A table overwritten in full. Readers see the old snapshot until the new one is committed.

    ``read`` and the catalog table ``name`` switch atomically. Reading the folder directly would
    return both versions between the rename that commits the new one and the rename that retires
    the old one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        name: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.name = name

    def replace(self, rows: DataFrame, part: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self._is_written(part):
            self._write(rows, part)
        self.settle()

    def settle(self) -> None:
        """Point the catalog at the latest snapshot and retire older ones.

        Also completes a replacement that was interrupted after its write.
        """
        *older_parts, latest_part = self.parts()
        if self.name:
            self._enter_in_catalog(self.name, self._folder(latest_part))
        self._retire(older_parts)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._scan(self.parts()[-1:]).drop(PART)


class UpsertTable(MultipartTable):
    """A merge-on-read table with one current row per key. Upserts write only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(self, rows: DataFrame, part: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys, and compact small parts."""
        if self._is_written(part):
            return
        if parts_to_merge := self._parts_to_merge():
            updates = rows.select(*self.schema.names, F.lit(self.next_part()))
            rows = self._newest(self._scan(parts_to_merge).union(updates))
        self._write(rows, part)
        self._retire(parts_to_merge)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` is applied before the shuffle."""
        parts = self.parts()
        row_versions = (
            key_filter(self._scan(parts)) if key_filter else self._scan(parts)
        )
        return (self._newest(row_versions) if len(parts) > 1 else row_versions).select(
            self.schema.names
        )

    def _newest(self, row_versions: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in self.schema.names if name not in self.key])
        latest_rows = row_versions.groupBy(self.key).agg(
            F.max_by(values, PART).alias("newest")
        )
        return latest_rows.select(*self.key, "newest.*")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``rows`` and read it back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema.toNullable())
    table.replace(rows)
    return table.read()


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV files into the next numbered subfolder of ``folder``."""
    with publishing_version(rows.sparkSession, folder) as staging_path:
        rows.write.options(**CSV_OPTIONS).csv(staging_path)
