"""Running distinct counts over the feed.

Late rows are always counted and duplicates never are, so deduplication state cannot expire. It is
stored in narrow tables, from which a micro-batch reads only the state it can affect. Each
micro-batch writes one part per table, so replaying it after a failure completes the remaining
writes without double counting.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinledger.functions.dates import parse_batch_timestamp
from kinledger.operators.increments import MAX_LABELS_IN_FILTER, not_yet_stored
from kinledger.operators.skew import lookup_join, prefilter_by_keys
from kinledger.operators.totals import union_by_name
from kinledger.schema import build_schema
from kinledger.sources.sizes import fits_one_task
from kinledger.sources.tables import AppendTable, UpsertTable
from kinledger.streaming.triggers import for_each_trigger

# Windows slide by one slot of SLOT_SECONDS and span WINDOW_SLOTS slots.
SLOT_SECONDS = 20
WINDOW_SLOTS = 3
MIN_VELOCITY_ACCOUNTS = 3

ACCOUNT_INPUT = ["batch", "id", "userid", "status", "selfexcludeduntil", "ip_address"]
VELOCITY_INPUT = ["batch", "id", "userid", "ip_address", "first_name"]

_STATE_SCHEMA = (
    "userid bigint, records bigint, ip_addresses bigint, first_batch string, last_batch string, "
    "last_id bigint, status string, selfexcludeduntil string"
)
_WINDOW_SCHEMA = "window_start timestamp, ip_address string, accounts bigint, records bigint, first_names bigint"


class _Monitor(ABC):
    folder: str

    def follow(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the tables for each micro-batch of ``feed``."""
        return for_each_trigger(
            feed, self._update, f"{self.folder}/checkpoint", trigger_interval
        )

    @abstractmethod
    def _update(self, rows: DataFrame, micro_batch_id: int) -> None: ...


class AccountStateMonitor(_Monitor):
    """Track distinct record and IP counts, first and last batch, and latest status per account."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._table = UpsertTable(spark, f"{folder}/summary", _STATE_SCHEMA, ["userid"])
        self._records = AppendTable(
            spark, f"{folder}/records", build_schema(ACCOUNT_INPUT)
        )
        self._uses = AppendTable(
            spark, f"{folder}/addresses", build_schema(["userid", "ip_address"])
        )

    def read(self) -> DataFrame:
        """Return the current state of every account."""
        return self._table.read().drop("last_id")

    def _update(self, rows: DataFrame, micro_batch_id: int) -> None:
        existing_records = self._records.read_before(micro_batch_id)
        self._records.append(
            not_yet_stored(rows.dropna(subset="userid"), existing_records),
            micro_batch_id,
        )
        new_records = self._records.read([micro_batch_id])

        def prefilter_by_account(df: DataFrame) -> DataFrame:
            return (
                df
                if fits_one_task(df)
                else prefilter_by_keys(df, new_records.select("userid"))
            )

        existing_ips = prefilter_by_account(self._uses.read_before(micro_batch_id))
        incoming_ips = new_records.select(existing_ips.columns).dropna().distinct()
        self._uses.append(
            incoming_ips.join(existing_ips, existing_ips.columns, "left_anti"),
            micro_batch_id,
        )

        record_deltas = new_records.withColumnsRenamed(
            {"batch": "last_batch", "id": "last_id"}
        ).selectExpr(
            "*", "last_batch AS first_batch", "1L AS records", "true AS is_new"
        )
        latest = F.max(F.struct("last_batch", "last_id", "status", "selfexcludeduntil"))
        ip_deltas = self._uses.read([micro_batch_id]).selectExpr(
            "userid", "1L AS ip_addresses"
        )
        accounts = union_by_name(
            record_deltas, ip_deltas, self._table.read(prefilter_by_account)
        )
        states = accounts.groupBy("userid").agg(
            F.sum("records").alias("records"),
            F.coalesce(F.sum("ip_addresses"), F.lit(0)).alias("ip_addresses"),
            F.min("first_batch").alias("first_batch"),
            latest.alias("latest"),
            F.max("is_new").alias("is_changed"),
        )
        self._table.upsert(
            states.filter("is_changed").select("*", "latest.*"), micro_batch_id
        )


class IpVelocityMonitor(_Monitor):
    """Detect sliding windows in which several accounts used the same ``ip_address``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        key = ["window_start", "ip_address"]
        self._table = UpsertTable(spark, f"{folder}/summary", _WINDOW_SCHEMA, key)
        record_schema = build_schema(VELOCITY_INPUT).add("slot", "long")
        self._records = AppendTable(spark, f"{folder}/records", record_schema)

    def read(self) -> DataFrame:
        """Return the ``accounts``, ``records`` and ``first_names`` counts per flagged window."""
        return self._table.read()

    def _update(self, rows: DataFrame, micro_batch_id: int) -> None:
        """Append deduplicated records with their time slot and recompute the affected windows."""
        slot = F.floor(
            F.unix_seconds(parse_batch_timestamp(F.col("batch"))) / SLOT_SECONDS
        )
        existing_records = self._records.read_before(micro_batch_id)
        new_records = not_yet_stored(rows.dropna(subset="ip_address"), existing_records)
        self._records.append(
            new_records.withColumn("slot", slot).dropna(subset="slot"), micro_batch_id
        )
        new_records = self._records.read([micro_batch_id])
        key = ["window", "ip_address"]
        affected_windows = _explode_sliding_windows(new_records).select(key).distinct()
        window_counts = (
            lookup_join(
                _explode_sliding_windows(self._near(new_records)),
                affected_windows,
                key,
                ["batch", "id"],
                "left_semi",
            )
            .groupBy(key)
            .agg(
                F.count_distinct("userid").alias("accounts"),
                F.count("*").alias("records"),
                F.count_distinct("first_name").alias("first_names"),
            )
            .withColumn(
                "window_start", F.timestamp_seconds(F.col("window") * SLOT_SECONDS)
            )
        )
        self._table.upsert(
            window_counts.filter(F.col("accounts") >= MIN_VELOCITY_ACCOUNTS),
            micro_batch_id,
        )

    def _near(self, new_records: DataFrame) -> DataFrame:
        """Read a superset of the stored records that share a window with ``new_records``."""
        stored_records = self._records.read()
        if fits_one_task(stored_records):
            return stored_records
        slot_range = F.sequence(
            F.col("slot") - WINDOW_SLOTS + 1, F.col("slot") + WINDOW_SLOTS - 1
        )
        slots = (
            new_records.select(F.explode(slot_range))
            .distinct()
            .take(MAX_LABELS_IN_FILTER + 1)
        )
        if len(slots) > MAX_LABELS_IN_FILTER:
            return stored_records
        return stored_records.filter(F.col("slot").isin([slot for (slot,) in slots]))


def _explode_sliding_windows(records: DataFrame) -> DataFrame:
    """Explode each record into one row per containing ``window``, identified by its first slot."""
    start_slots = F.sequence(F.col("slot") - WINDOW_SLOTS + 1, "slot")
    return records.withColumn("window", F.explode(start_slots))
