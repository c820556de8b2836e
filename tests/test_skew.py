"""Tests that skew-safe operators match their plain equivalents and spread a hot key across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kinledger.operators import skew
from kinledger.operators.numbering import distinct_with_ordinal, with_row_number
from kinledger.operators.ordered import (
    MAX,
    WindowOps,
    SlicedWindowOps,
    apply_to_ordered_groups,
)
from kinledger.plans.match_reports import rule_match_counts
from kinledger.plans.matching import best_entity_match, unmatched_incoming
from kinledger.sources import sizes
from tests.made_up import make_base_row, batch, make_record, write_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def uncoalesced(spark, monkeypatch):
    """Return a session that keeps all eight shuffle partitions, as it would with large inputs."""
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(skew, "PIECE_ROWS", 32)
    monkeypatch.setattr(skew, "TILE_ROWS", 32)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_skewed_df(spark, rows: int):
    """Return a DataFrame where key 0 has a third of the rows and all other keys have two rows each."""
    return spark.range(rows).selectExpr("id", "if(id % 3 = 0, 0, 1 + id div 3) AS key")


def get_max_partition_share(rows) -> float:
    partition_sizes = [
        count for _, count in collect_rows(rows.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_distributes_key_that_is_hot_on_both_sides(uncoalesced):
    left_df = make_skewed_df(uncoalesced, 900)
    right_df = make_skewed_df(uncoalesced, 600).toDF("other", "key")
    joined_df = skew.skew_join(left_df, right_df, ["key"], ["id"], ["other"])
    assert sorted(collect_rows(joined_df, "id", "other")) == sorted(
        collect_rows(left_df.join(right_df, "key"), "id", "other")
    )
    assert get_max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(uncoalesced, how):
    df = make_skewed_df(uncoalesced, 6_000)
    lookup_df = uncoalesced.range(0, 2_000, 2).selectExpr("id AS key", "-id AS value")
    actual_df = skew.lookup_join(df, lookup_df, ["key"], ["id"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(
        collect_rows(actual_df, *expected_df.columns), collect_rows(expected_df)
    )
    assert get_max_partition_share(actual_df) < 0.25


def test_group_totals_match_window_aggregate(uncoalesced):
    df = make_skewed_df(uncoalesced, 6_000)
    actual_df = skew.with_group_totals(df, ["key"], ["id"], {"total": F.sum("id")})
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert get_max_partition_share(actual_df) < 0.25


def neighbours_and_totals(rows, ordering: WindowOps):
    rows = ordering.lag(rows, "before", F.col("id"))
    rows = ordering.lag(rows, "after", F.col("id"), step=-1)
    rows = ordering.running(rows, "total", F.col("id"))
    return ordering.running(
        rows, "last_mark", F.when(F.col("id") % 700 == 12, F.col("id")), MAX
    )


def test_sliced_window_distributes_hot_group(uncoalesced):
    df = make_skewed_df(uncoalesced, 3_000)
    sliced_df = apply_to_ordered_groups(df, ["key"], ["id"], neighbours_and_totals)
    expected_df = neighbours_and_totals(df, WindowOps(["key"], ["id"]))
    assert_same_rows(collect_rows(sliced_df), collect_rows(expected_df))
    assert get_max_partition_share(sliced_df.filter("key = 0")) < 0.2


@pytest.mark.parametrize("count", [3, 1_500])
def test_sliced_window_matches_unpartitioned_window(uncoalesced, count):
    df = uncoalesced.range(count)
    sliced_df = neighbours_and_totals(df, SlicedWindowOps([], ["id"]))
    assert_same_rows(
        collect_rows(sliced_df),
        collect_rows(neighbours_and_totals(df, WindowOps([], ["id"]))),
    )


def test_duplicate_rows_do_not_skew_sort_partitions(uncoalesced):
    df = make_skewed_df(uncoalesced, 3_000).select("key")
    sorted_rows = sorted(
        collect_rows(distinct_with_ordinal(df, ["key"]), "ordinal", "key")
    )
    assert [key for _, key in sorted_rows] == list(range(1_001))
    assert get_max_partition_share(distinct_with_ordinal(df, ["key"])) < 0.17


def test_row_numbers_are_contiguous_across_partitions(uncoalesced):
    df = uncoalesced.range(1_000).selectExpr("id * 7919 % 1000 AS rank")
    positions = collect_rows(with_row_number(df, ["rank"], "position", after=2**40))
    assert sorted(positions) == [(rank, 2**40 + rank + 1) for rank in range(1_000)]


def test_reports_count_hot_key_matches_without_materializing_pairs(spark, tmp_path):
    size = 30_000
    hot_key_fields = {"first_name": "Scripted", "ip_address": "10.9.9.9"}
    feed = [
        make_record(0, n, username=f"user{n}", **hot_key_fields) for n in range(size)
    ]
    master = [
        make_base_row(n, username=f"user{2 * n}", **hot_key_fields) for n in range(size)
    ]
    data_dir = write_tables(tmp_path, user_feed=feed, user_master=master)

    counts = collect_rows(rule_match_counts(spark, data_dir).filter("rule_name = 'M1'"))
    assert counts == [(batch(0), "M1", size**2, size**2, size, size**2 - size // 2)]
    best_matches = collect_rows(
        best_entity_match(spark, data_dir), "id", "entityid", "candidates", "is_tied"
    )
    assert sorted(best_matches) == [
        (n, 0 if n % 2 else n // 2, size, n % 2 == 1) for n in range(size)
    ]
    assert unmatched_incoming(spark, data_dir).isEmpty()
