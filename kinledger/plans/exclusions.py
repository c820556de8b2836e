"""Checks, alerts and suppression lists that protect self-excluded customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import load_time, to_utc_date
from kinledger.functions.text import has_text
from kinledger.operators.cleansing import CONTACT_FIELDS, clean_records
from kinledger.operators.exclusions import (
    find_excluded_signups,
    get_excluded_entity_rows,
)
from kinledger.operators.record_graph import RecordGraph
from kinledger.operators.traversal import find_shortest_paths
from kinledger.rules import STANDARD_RULES, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.inputs import Inputs
from kinledger.sources.replay import replay_files
from kinledger.sources.scratch import materialize, create_scratch_folder
from kinledger.sources.tables import AppendTable, export_csv
from kinledger.streaming.alerts import (
    EXCLUSION_ALERT_INPUT,
    EXCLUSION_ALERT_SCHEMA,
    alert_on_exclusions,
)


def signups_while_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts opened while a matching customer was already known to be excluded."""
    inputs = Inputs(spark, data_dir)
    fields = ["userid", "regdate", *get_rule_fields(STANDARD_RULES)]
    return find_excluded_signups(
        clean_records(inputs.feed, inputs.plans, fields), inputs.master
    )


def exclusion_suppression_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all current and past contact details of entities excluded as of the latest load."""
    master = Inputs(spark, data_dir).master
    load_dates = master.select("load_date").distinct()
    as_of_date = load_dates.agg(
        to_utc_date(F.max(load_time(F.col("load_date"))))
    ).scalar()
    contacts = materialize(
        get_excluded_entity_rows(master, CONTACT_FIELDS)
        .filter(F.col("excluded_until") >= as_of_date)
        .unpivot(["entityid", "excluded_until"], CONTACT_FIELDS, "channel", "contact")
        .dropna(subset="contact")
        .groupBy("channel", "contact")
        .agg(
            F.count_distinct("entityid").alias("entities"),
            F.max("excluded_until").alias("excluded_until"),
        )
    )
    export_csv(contacts, f"{out_dir or create_scratch_folder(spark)}/suppression_list")
    return contacts


def stream_exclusion_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_trigger: int | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Stream the feed and alert on unrestricted accounts that match an excluded customer.

    The feed is read from ``feed_dir``, which defaults to ``data_dir``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    alerts = AppendTable(spark, f"{out_dir}/exclusion_alerts", EXCLUSION_ALERT_SCHEMA)
    path = Inputs(spark, feed_dir or data_dir).path("user_feed")
    feed = replay_files(spark, path, bytes_per_trigger, EXCLUSION_ALERT_INPUT)
    alert_on_exclusions(
        feed, inputs.master, inputs.plans, alerts, out_dir
    ).awaitTermination()
    return alerts.read()


def exclusion_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hop count to the nearest record with a past or current self-exclusion."""
    inputs = Inputs(spark, data_dir)
    graph = RecordGraph(inputs.feed, inputs.plans, ["selfexcludeduntil"])
    records = graph.records.withColumn(
        "is_excluded", has_text(F.col("selfexcludeduntil"))
    )
    members = graph.members.join(records.select("node", "is_excluded"), "node")
    reachable_nodes = find_shortest_paths(members, F.col("is_excluded")).filter(
        "hops > 0"
    )
    source_nodes = records.filter("is_excluded").select("node", F.lit(0), "node")
    paths = materialize(
        reachable_nodes.union(source_nodes).withColumnRenamed("source", "source_node")
    )
    return (
        graph.name_records(paths, "source", ["node"])
        .join(records, "node")
        .select(*RECORD_KEY, "hops", "source_batch", "source_id")
    )
