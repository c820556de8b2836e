"""Tests for the physical plans of queries that are performance-critical at scale."""

import re

import pytest
from pyspark.sql import functions as F

from kinledger.operators.cleansing import clean_records
from kinledger.operators.master_rows import get_stored_base_values
from kinledger.operators.numbering import distinct_with_ordinal
from kinledger.operators.skew import filter_by_keys, prefilter_by_keys
from kinledger.operators.timeline import get_current_entities
from kinledger.plans import sql
from kinledger.plans.catalog import JOBS
from kinledger.rules import STANDARD_RULES, get_rule_fields
from kinledger.sources.inputs import Inputs
from tests.made_up import make_base_row, make_record, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleansing_uses_one_shuffle_and_no_joins_or_python_udfs(
    spark, odd_dir, plans, plan_of
):
    plan = plan_of(clean_records(Inputs(spark, odd_dir).feed, plans))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_all_rules_share_one_equi_join_on_pruned_columns(
    spark, odd_dir, as_large, plan_of
):
    plan = plan_of(JOBS["match_any_rule"](spark, odd_dir))
    assert len(re.findall(r"\(\d+\) SortMergeJoin", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {
        "batch",
        "id",
        "country",
        "entityid",
        *get_rule_fields(STANDARD_RULES),
    }


def test_small_key_set_prefilters_master_before_aggregation(spark, odd_dir, plan_of):
    master_df = Inputs(spark, odd_dir).master.withColumn("entity_ref", F.lit(""))
    keys_df = spark.range(3).toDF("entityid")
    plan = plan_of(get_stored_base_values(prefilter_by_keys(master_df, keys_df)))
    plan_tree = plan.partition("\n\n")[0]
    assert plan_tree.rindex("SortAggregate") < plan_tree.index(
        "BroadcastHashJoin LeftSemi"
    )


def test_small_file_with_large_keys_is_not_broadcast(spark, tmp_path, plan_of):
    address = {"address1": "made up " * 500, "postcode": "Q1"}
    master = [make_base_row(n, **address) for n in range(5_000)]
    data_dir = write_tables(tmp_path, user_feed=[make_record(0, 1)], user_master=master)
    assert (tmp_path / "user_master.parquet").stat().st_size < 200_000
    assert "SortMergeJoin" in plan_of(JOBS["match_any_rule"](spark, data_dir))


def test_keys_are_not_broadcast_when_broadcast_is_disabled(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df, keys_df = session.range(9), session.range(3)
    assert "Broadcast" not in plan_of(
        filter_by_keys(df, keys_df, ["id"]).union(prefilter_by_keys(df, keys_df))
    )


def test_load_sorts_and_deduplicates_in_one_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(distinct_with_ordinal(Inputs(spark, odd_dir).feed, ["batch", "id"]))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_current_view_scans_master_once(spark, odd_dir, plan_of):
    plan = plan_of(get_current_entities(Inputs(spark, odd_dir).master))
    assert len(re.findall(r"\(\d+\) Scan", plan)) == 1 and "Join" not in plan


@pytest.mark.parametrize("name", ["match_key_hotspots", "review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, odd_dir))
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(sql.names())))
def test_jobs_without_reference_sql_run_on_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "approx_distinct_customers": 1,
        "publish_named_tables": 15,
        "rule_removal_impact": len(STANDARD_RULES),
    }
    assert len(JOBS[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
