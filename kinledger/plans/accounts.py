"""Account jobs: current details, change history, and shared addresses and identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.operators.accounts import (
    ACCOUNT_SCHEMA,
    get_account_changes,
    get_master_accounts,
    merged_accounts,
    get_latest_records,
)
from kinledger.operators.cleansing import clean_records, cleanse
from kinledger.operators.increments import filter_unprocessed_batches
from kinledger.operators.ordered import WindowOps, apply_to_ordered_groups
from kinledger.operators.skew import with_group_totals
from kinledger.operators.totals import union_by_name
from kinledger.schema import RECORD_KEY
from kinledger.sources.inputs import Inputs
from kinledger.sources.scratch import create_scratch_folder
from kinledger.sources.sizes import ensure_parallelism
from kinledger.sources.tables import UpsertTable

LOGGED_FIELDS = [
    "last_name",
    "email",
    "mobilephone",
    "address1",
    "postcode",
    "selfexcludeduntil",
    "status",
]
IDENTIFIER_KINDS = {
    "ip_address": "ip",
    "regip": "ip",
    "lastip": "ip",
    "email": "email",
    "mobilephone": "mobile",
    "landline": "landline",
}


def upsert_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert master rows and unprocessed batches into the account table.

    The table is seeded from the master. Each run writes only the accounts that changed.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    accounts = UpsertTable(spark, f"{out_dir}/accounts", ACCOUNT_SCHEMA, ["userid"])
    master_accounts = get_master_accounts(inputs.master)
    if not accounts.parts():
        accounts.upsert(master_accounts)
        master_accounts = accounts.read()
    latest_records = cleanse(
        get_latest_records(filter_unprocessed_batches(inputs.feed, inputs.ledger)),
        inputs.plans,
    )
    accounts.upsert(
        get_account_changes(
            merged_accounts(master_accounts, latest_records), accounts.read()
        )
    )
    return accounts.read()


def account_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level account change log from the full records in the feed."""

    def with_previous_values(records: DataFrame, window_ops: WindowOps) -> DataFrame:
        return window_ops.lag(records, "before", F.struct(*LOGGED_FIELDS))

    inputs = Inputs(spark, data_dir)
    account_rows = inputs.feed.dropna(subset="userid")
    records = clean_records(account_rows, inputs.plans, ["userid", *LOGGED_FIELDS])
    changes = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in LOGGED_FIELDS
    ]
    return (
        apply_to_ordered_groups(records, ["userid"], RECORD_KEY, with_previous_values)
        .filter(F.col("before").isNotNull())
        .select("userid", *RECORD_KEY, F.inline(F.array(*changes)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def shared_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by different people, whom the address rule matches as one customer."""
    inputs = Inputs(spark, data_dir)
    return (
        union_by_name(inputs.feed, inputs.master)
        .dropna(subset=["address1", "postcode"])
        .groupBy("address1", "postcode")
        .agg(
            F.count_distinct("first_name", "last_name", "dob").alias("persons"),
            F.count_distinct("last_name").alias("surnames"),
            F.count_distinct("userid").alias("accounts"),
            F.count_distinct("entityid").alias("entities"),
        )
        .filter("persons > 1")
    )


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs, emails and phone numbers each account shares, and who used them first."""
    inputs = Inputs(spark, data_dir)
    identifiers = [
        F.struct(F.lit(kind).alias("kind"), F.col(name).alias("id_value"))
        for name, kind in IDENTIFIER_KINDS.items()
    ]
    account_identifiers = (
        cleanse(ensure_parallelism(inputs.feed.dropna(subset="userid")), inputs.plans)
        .select("userid", *RECORD_KEY, F.inline(F.array(*identifiers)))
        .dropna(subset="id_value")
        .groupBy("userid", "kind", "id_value")
        .agg(F.min(F.struct(*RECORD_KEY, "userid")).alias("first_use"))
    )
    aggs = {"accounts": F.count("*"), "earliest": F.min("first_use")}
    return (
        with_group_totals(account_identifiers, ["kind", "id_value"], ["userid"], aggs)
        .filter("accounts > 1")
        .selectExpr(
            "userid",
            "kind",
            "id_value",
            "accounts - 1 AS other_accounts",
            "earliest.userid AS first_userid",
        )
    )
