"""The account table: one current row per ``userid``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.dates import parse_batch_timestamp
from kinledger.functions.packing import pack_columns, unpack_columns
from kinledger.operators.timeline import with_load_timestamp
from kinledger.schema import TEXT_FIELDS, USER_FIELDS, build_schema

# ``outcome`` is the result of upserting the latest record into the account's stored row.
ACCOUNT_SCHEMA = (
    build_schema(USER_FIELDS).add("updated_at", "timestamp").add("outcome", "string")
)


def get_master_accounts(master: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each account in the master."""
    latest = _get_latest_per_account(with_load_timestamp(master), "loaded_at")
    return latest.selectExpr(
        *USER_FIELDS, "loaded_at AS updated_at", "'kept' AS outcome"
    )


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each account, with its batch timestamp as ``updated_at``."""
    batch_timestamp = parse_batch_timestamp(F.col("batch"))
    latest = _get_latest_per_account(
        feed.filter(batch_timestamp.isNotNull()), "batch", "id"
    )
    return latest.withColumn("updated_at", batch_timestamp)


def _get_latest_per_account(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Return the last row per ``userid`` by ``order_cols``, with those columns and the text fields."""
    by_account = pack_columns(
        rows.dropna(subset="userid"), "texts", TEXT_FIELDS
    ).groupBy("userid")
    latest = by_account.agg(F.max(F.struct(*order_cols, "texts")).alias("last"))
    return unpack_columns(latest.select("userid", "last.*"), "texts", TEXT_FIELDS)


def merged_accounts(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all accounts after upserting cleansed ``updates``. Stale updates are not applied."""
    version = F.struct(F.struct(*TEXT_FIELDS).alias("fields"), "updated_at")
    incoming = updates.select("userid", version.alias("new"))
    stored = accounts.select("userid", version.alias("old"), "outcome")
    old, new = F.col("old"), F.col("new")
    is_stale = new.updated_at < old.updated_at
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), F.col("outcome"))
        .when(is_stale, "stale")
        .when(new.fields == old.fields, "unchanged")
        .otherwise("updated")
    )
    latest_version = F.when(new.isNull() | is_stale, old).otherwise(new)
    return (
        incoming.join(stored, "userid", "full")
        .withColumns({"winner": latest_version, "outcome": outcome})
        .select("userid", "winner.fields.*", "winner.updated_at", "outcome")
    )


def get_account_changes(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return new and changed accounts, excluding any that are older than their stored row."""
    row = F.struct(*ACCOUNT_SCHEMA.names)
    joined = accounts.join(stored.select("userid", row.alias("old")), "userid", "left")
    is_stale = (F.col("updated_at") < F.col("old.updated_at")).eqNullSafe(True)
    return joined.filter(~is_stale & ~row.eqNullSafe(F.col("old"))).drop("old")
