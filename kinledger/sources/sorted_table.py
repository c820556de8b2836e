"""A table sorted by an integer column, so that point lookups can skip files and pages."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinledger.sources.tables import PART, MultipartTable

ROWS_PER_FILE = 500_000
ROWS_PER_PAGE = 1_000
# Maximum number of lookup keys for file pruning and for page pruning, respectively.
MAX_FILE_LOOKUPS = 1_000_000
MAX_PAGE_LOOKUPS = 512


class SortedTable(MultipartTable):
    """An append-only table that allows duplicates. Each part stores per-file min/max values."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.order, self.column = list(order), order[0]

    def append(self, rows: DataFrame, part: int) -> None:
        """Append ``rows``, compacting small parts into the new part."""
        if not self._is_written(part):
            parts_to_merge = self._parts_to_merge()
            self._write(self._scan(parts_to_merge).drop(PART).unionByName(rows), part)
            self._retire(parts_to_merge)

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the rows whose first sort column is in ``lookup_keys``."""
        parts = self.parts()
        distinct_keys = lookup_keys.distinct().limit(MAX_FILE_LOOKUPS + 1).toArrow()
        if not parts or len(distinct_keys) > MAX_FILE_LOOKUPS:
            return self._scan(parts).drop(PART)
        sorted_keys = np.sort(distinct_keys[0].to_numpy())
        files = self._files_with(sorted_keys, parts)
        if not files:
            return self._scan([]).drop(PART)
        rows = self.spark.read.schema(self.schema).parquet(*files)
        return (
            rows.filter(self._search(sorted_keys))
            if len(sorted_keys) <= MAX_PAGE_LOOKUPS
            else rows
        )

    def _files_with(self, sorted_keys: np.ndarray, parts: Sequence[int]) -> list[str]:
        reader = self.spark.read.schema("file string, low bigint, high bigint")
        part = F.regexp_extract("_metadata.file_path", r"=(\d+)/_ranges/[^/]*$", 1)
        ranges = reader.parquet(
            *[f"{self._folder(n)}/_ranges/*.parquet" for n in parts]
        )
        ranges = ranges.withColumn(PART, part).toArrow()
        start_indexes = np.searchsorted(sorted_keys, ranges["low"].to_numpy(), "left")
        end_indexes = np.searchsorted(sorted_keys, ranges["high"].to_numpy(), "right")
        matching_ranges = ranges.filter(start_indexes < end_indexes).to_pylist()
        return [f"{self._folder(row[PART])}/{row['file']}" for row in matching_ranges]

    def _search(self, sorted_keys: np.ndarray) -> str:
        """Build a binary search predicate, as Parquet prunes long ``IN`` lists only by min/max."""
        if len(sorted_keys) <= 8:
            return f"{self.column} IN ({', '.join(map(str, sorted_keys))})"
        lower, upper = np.array_split(sorted_keys, 2)
        return (
            f"({self.column} < {upper[0]} AND {self._search(lower)}"
            f" OR {self.column} >= {upper[0]} AND {self._search(upper)})"
        )

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        write_options = {
            "maxRecordsPerFile": ROWS_PER_FILE,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
        }
        sorted_rows = rows.repartitionByRange(*self.order).sortWithinPartitions(
            self.column
        )
        sorted_rows.write.options(**write_options).option(
            "parquet.enable.dictionary", False
        ).parquet(folder)
        written_rows = self.spark.read.schema(self.schema).parquet(
            f"{folder}/*.parquet"
        )
        sort_key = F.col(self.column).cast("bigint")
        per_file = written_rows.groupBy(F.col("_metadata.file_name").alias("file"))
        ranges = per_file.agg(
            F.min(sort_key).alias("low"), F.max(sort_key).alias("high")
        )
        ranges.write.parquet(f"{folder}/_ranges")
