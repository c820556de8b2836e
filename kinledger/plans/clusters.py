"""Cluster records by transitive matching (connected components), one cluster per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.dates import exclusion_end
from kinledger.functions.keys import bitmask_to_names
from kinledger.functions.pairs import PAIR_KEY, canonicalize_pair
from kinledger.learning.labels import get_latest_labels
from kinledger.operators.crosswalk import (
    build_crosswalk,
    get_changes_from_records,
    get_changes_from_master,
)
from kinledger.operators.increments import filter_unprocessed_batches
from kinledger.operators.matching import (
    explode_rule_numbers,
    prepare_match_records,
    rule_name,
)
from kinledger.operators.record_graph import RecordGraph
from kinledger.operators.skew import lookup_join
from kinledger.operators.stewardship import apply_cluster_overrides
from kinledger.operators.timeline import golden_record_aggs, with_load_timestamp
from kinledger.operators.totals import union_by_name
from kinledger.operators.traversal import find_bridges, find_shortest_paths
from kinledger.rules import STANDARD_RULES, get_rule_fields
from kinledger.schema import RECORD_KEY
from kinledger.sources.inputs import ROW_ID, Inputs
from kinledger.sources.scratch import materialize, create_scratch_folder
from kinledger.sources.tables import AppendTable, UpsertTable, replace_table

VOTED_FIELDS = ["first_name", "last_name", "dob", "email", "mobilephone", "postcode"]
MIN_AUDITED_CLUSTER_SIZE = 3

_ROOT_KEY = ["root_batch", "root_id"]


def cluster_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cluster, identified by its earliest record, and the cluster size."""
    return _build_feed_graph(spark, data_dir).clusters.select(
        *RECORD_KEY, *_ROOT_KEY, "cluster_size"
    )


def cluster_golden_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one golden record per cluster.

    Each field takes its most frequent value, with ties broken by the latest record.
    """
    inputs = Inputs(spark, data_dir)
    graph = RecordGraph(inputs.feed, inputs.plans, ["userid", "skinid", *VOTED_FIELDS])
    records = graph.records.join(graph.clusters.drop(*RECORD_KEY), "node")
    counts = records.groupBy("root", *_ROOT_KEY).agg(
        F.count("*").alias("records"),
        F.count_distinct("userid").alias("accounts"),
        F.count_distinct("skinid").alias("brands"),
    )
    ranking_key = F.struct(
        F.count("*").alias("votes"), F.max("node").alias("latest"), "value"
    )
    mode_aggs = [
        F.max(F.when(F.col("field_no") == field_no, F.col("standing"))).value.alias(
            name
        )
        for field_no, name in enumerate(VOTED_FIELDS)
    ]
    field_values = F.posexplode(F.array(*VOTED_FIELDS)).alias("field_no", "value")
    golden_values = (
        records.select("root", "node", field_values)
        .filter("value != ''")
        .groupBy("root", "field_no", "value")
        .agg(ranking_key.alias("standing"))
        .groupBy("root")
        .agg(*mode_aggs)
    )
    customers = counts.join(golden_values, "root", "left").drop("root")
    return replace_table(
        customers, f"{out_dir or create_scratch_folder(spark)}/customers"
    )


def cluster_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster density and depth. Sparse, deep clusters tend to chain different people."""
    graph = _build_feed_graph(spark, data_dir)
    clusters = (
        graph.clusters.filter(F.col("cluster_size") >= MIN_AUDITED_CLUSTER_SIZE)
        .join(graph.records.select("node", "dob"), "node")
        .groupBy("root", *_ROOT_KEY)
        .agg(
            F.count("*").alias("records"), F.count_distinct("dob").alias("birth_dates")
        )
    )
    links_by_root = graph.linked_pairs(
        get_rule_fields(graph.rules), per_cluster=True
    ).groupBy("root")
    root_paths = find_shortest_paths(graph.members, F.col("node") == F.col("root"))
    paths_by_root = root_paths.groupBy(F.col("source").alias("root"))
    return (
        clusters.join(links_by_root.agg(F.sum("pairs").alias("links")), "root")
        .join(paths_by_root.agg(F.max("hops").alias("max_hops")), "root")
        .selectExpr(
            *_ROOT_KEY,
            "records",
            "bigint(links) AS links",
            "double(links) / (double(records) * (records - 1) / 2) AS density",
            "max_hops",
            "birth_dates",
        )
    )


def cluster_bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bridge links, whose removal splits a cluster. They are the likeliest false matches."""
    graph = _build_feed_graph(spark, data_dir)
    bridges = materialize(find_bridges(graph.members)).select(
        F.col("node").alias("left_node"),
        F.col("parent").alias("right_node"),
        bitmask_to_names(F.col("rules"), STANDARD_RULES).alias("rule_list"),
        F.col("branch_size").alias("left_size"),
        (F.col("cluster_size") - F.col("branch_size")).alias("right_size"),
    )
    for side in ("right", "left"):
        bridges = graph.name_records(bridges, side, ["left_node"])
    canonical_pairs = bridges.withColumns(canonicalize_pair([*RECORD_KEY, "size"]))
    return canonical_pairs.select(*PAIR_KEY, "rule_list", "left_size", "right_size")


def rule_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cluster count and largest cluster size with each rule removed in turn.

    A rule that contributes few unique matches can still cause over-merging.
    """
    graph = _build_feed_graph(spark, data_dir)
    record_count = graph.records.agg(F.count("*").alias("records"))
    total_records = F.sum("records")
    size = F.col("cluster_size")
    return (
        union_by_name(
            record_count.select("*", explode_rule_numbers(graph.rules)),
            graph.clusters_without_each_rule(),
        )
        .groupBy(rule_name(graph.rules))
        .agg(
            (total_records - F.coalesce(F.sum(size - 1), F.lit(0))).alias("clusters"),
            (total_records - F.coalesce(F.sum(size), F.lit(0))).alias(
                "unlinked_records"
            ),
            F.coalesce(F.max(size), F.least(total_records, F.lit(1))).alias(
                "largest_cluster"
            ),
        )
    )


def merge_master_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the crosswalk that maps each entity to the survivor of its linked group."""
    crosswalk = build_crosswalk(Inputs(spark, data_dir).master)
    return replace_table(
        crosswalk, f"{out_dir or create_scratch_folder(spark)}/entity_groups"
    )


def customer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per customer: accounts, self-exclusion and latest known details.

    A customer is a group of linked entities, identified by its ``survivor_id`` in the crosswalk.
    ``excluded_until`` is the latest exclusion end across all the customer's accounts and brands.
    """
    inputs = Inputs(spark, data_dir)
    crosswalk = materialize(build_crosswalk(inputs.master))
    master = lookup_join(inputs.master_with_row_ids, crosswalk, ["entityid"], ROW_ID)
    account_summary = master.groupBy("survivor_id").agg(
        F.max("group_size").alias("entities"),
        F.count_distinct("userid").alias("accounts"),
        F.count_distinct("skinid").alias("brands"),
        F.max(exclusion_end(F.col("selfexcludeduntil"))).alias("excluded_until"),
    )
    golden_records = (
        with_load_timestamp(master).groupBy("survivor_id").agg(*golden_record_aggs())
    )
    profiles = account_summary.join(golden_records, "survivor_id", "left")
    return replace_table(
        profiles, f"{out_dir or create_scratch_folder(spark)}/customer_profiles"
    )


def update_entity_crosswalk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored crosswalk from unprocessed records and return the survivor changes.

    Additions to the master since the last run are merged first. Changes are written to a change
    log and then upserted from it, so none are lost if a run fails between the two writes.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    crosswalk = UpsertTable(
        spark,
        f"{out_dir}/crosswalk",
        "entityid bigint, survivor_id bigint",
        ["entityid"],
    )
    change_log = AppendTable(
        spark,
        f"{out_dir}/crosswalk_changes",
        "entityid bigint, old_survivor_id bigint, new_survivor_id bigint",
    )

    def apply_changes(part: int) -> DataFrame:
        changes = change_log.read([part])
        crosswalk.upsert(
            changes.withColumnRenamed("new_survivor_id", "survivor_id"), part
        )
        return changes

    def publish_changes(changes: DataFrame) -> int:
        return change_log.append(changes, crosswalk.next_part())

    if crosswalk.next_part() in change_log.parts():
        apply_changes(crosswalk.next_part())
    if crosswalk.parts():
        apply_changes(
            publish_changes(get_changes_from_master(crosswalk.read(), inputs.master))
        )
    else:
        crosswalk.upsert(build_crosswalk(inputs.master))
    records = prepare_match_records(
        filter_unprocessed_batches(inputs.feed, inputs.ledger), inputs.plans
    )
    return apply_changes(
        publish_changes(
            get_changes_from_records(crosswalk.read(), inputs.master, records)
        )
    )


def apply_steward_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the records with review labels overriding the match rules, and count conflicts.

    Pairs labelled as non-matches but still linked transitively are written to ``verdict_conflicts``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)
    graph = RecordGraph(inputs.feed, inputs.plans)
    labels = get_latest_labels(inputs.table("pair_reviews"))
    customers, conflicts = apply_cluster_overrides(graph, labels)
    replace_table(conflicts, f"{out_dir}/verdict_conflicts")
    return replace_table(customers, f"{out_dir}/stewarded_customers")


def _build_feed_graph(spark: SparkSession, data_dir: str) -> RecordGraph:
    inputs = Inputs(spark, data_dir)
    return RecordGraph(inputs.feed, inputs.plans)
