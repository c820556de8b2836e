"""Job input tables, each stored as a Parquet file or directory under a common folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinledger.functions.dial_plans import DialPlans
from kinledger.schema import FEED_SCHEMA, LEDGER_SCHEMA, MASTER_SCHEMA
from kinledger.sources.folders import exists
from kinledger.sources.tables import empty_frame

SCHEMAS: dict[str, StructType | str] = {
    "user_feed": FEED_SCHEMA,
    "user_master": MASTER_SCHEMA,
    "master_recent": MASTER_SCHEMA,
    "batch_ledger": LEDGER_SCHEMA,
    "landing_lines": "file_name string, line_no bigint, landed_at timestamp, line string",
    "api_polls": "poll_id bigint, endpoint string, polled_at timestamp, body string",
    "pair_reviews": (
        "review_id bigint, left_batch string, left_id bigint, right_batch string, "
        "right_id bigint, same_person boolean, reviewed_at timestamp"
    ),
    "dial_plans": (
        "country string, calling_code string, trunk_prefix string, min_length int, max_length int"
    ),
    "exit_codes": "country string, exit_code string",
    "mobile_ranges": "calling_code string, prefix string",
    "phone_updates": "id bigint, userid bigint, mobilephone string, country string, batch string",
    "match_rules": "rule_name string, field_names array<string>, enabled boolean",
}

ROW_ID = ["row_in_file", "file_hash"]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add the ``ROW_ID`` columns: the Parquet row index and a hash of the file path."""
    row_id_cols = [F.col("_metadata.row_index"), F.xxhash64("_metadata.file_path")]
    return df.withColumns(dict(zip(ROW_ID, row_id_cols, strict=True)))


@dataclass(frozen=True)
class Inputs:
    """Readers for the tables in ``folder``. Schemas are explicit, never inferred."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def table_if_any(self, name: str) -> DataFrame:
        """Read the named table, or return an empty DataFrame if it does not exist."""
        table_exists = exists(self.spark, self.path(name))
        return (
            self.table(name) if table_exists else empty_frame(self.spark, SCHEMAS[name])
        )

    @property
    def feed(self) -> DataFrame:
        """Incoming account records, parsed but not cleansed. May contain duplicates."""
        return self.table("user_feed")

    @property
    def master(self) -> DataFrame:
        """The customer master produced by previous loads."""
        return self.table("user_master")

    @property
    def master_with_row_ids(self) -> DataFrame:
        """The master with ``ROW_ID`` columns to distinguish duplicate rows."""
        return with_row_ids(self.master)

    @property
    def ledger(self) -> DataFrame:
        """The labels of the batches that have been loaded."""
        return self.table("batch_ledger")

    @cached_property
    def plans(self) -> DialPlans:
        """The telephone numbering plans."""
        return DialPlans.from_table(self.table("dial_plans"))
