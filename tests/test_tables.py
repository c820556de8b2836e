"""Tests for table storage and scratch directories."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from kinledger.sources import sizes, sorted_table, tables
from kinledger.sources.folders import exists
from kinledger.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    create_scratch_folder,
)
from kinledger.sources.settings import MAX_SETTINGS_ROWS, read_settings
from kinledger.sources.tables import (
    AppendTable,
    DerivedTable,
    UpsertTable,
    SnapshotTable,
)
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key bigint, value string"


def test_append_creates_table_and_resolves_columns_by_name(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", SCHEMA)
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()
    table.append(make_df(spark, SCHEMA, [(1, "a")]))
    table.append(make_df(spark, "value string, surplus int, key int", [("b", 0, 2)]))
    assert_same_rows(collect_rows(table.read()), [(1, "a"), (2, "b")])
    assert collect_rows(table.read_before(1)) == [(1, "a")]


def test_appending_existing_partition_is_noop(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for value in ("first", "second"):
        table.append(make_df(spark, SCHEMA, [(1, value)]), part=7)
    assert collect_rows(table.read()) == [(1, "first")]


def test_failed_replace_keeps_old_rows_and_leaves_no_partial_output(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id < 7, 'new', raise_error('x')) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [(1, "old")]
    assert table.parts() == [0]
    table.replace(make_df(spark, SCHEMA, [(2, "new")]))
    assert collect_rows(table.read()) == [(2, "new")]


def test_upsert_keeps_latest_value_per_key_including_nulls(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]), part=9)
    table.upsert(make_df(spark, SCHEMA, [(2, None), (3, "c")]), part=10)
    assert_same_rows(collect_rows(table.read()), [(1, "a"), (2, None), (3, "c")])


def test_snapshot_recovers_from_interruption_before_old_version_cleanup(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "default.replaced")
    table.replace(make_df(spark, SCHEMA, [(1, "old")]))
    with monkeypatch.context() as patch:
        patch.setattr(table, "settle", lambda: None)
        table.replace(make_df(spark, SCHEMA, [(1, "new")]))
    assert collect_rows(spark.newSession().table("default.replaced")) == [(1, "old")]
    table.settle()
    assert collect_rows(spark.newSession().table("default.replaced")) == [(1, "new")]
    assert collect_rows(spark.read.parquet(str(tmp_path)), "value") == [("new",)]


def test_small_partitions_are_compacted_and_replay_is_noop(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for part in (0, 1, 2, 3, 4, 1):
        table.upsert(make_df(spark, SCHEMA, [(part % 3, str(part))]), part)
    assert table.parts() == [3, 4]
    assert dict(collect_rows(table.read())) == {0: "3", 1: "4", 2: "2"}


def test_derived_table_has_no_duplicates_after_interrupted_run(spark, tmp_path):
    source_df = make_df(spark, SCHEMA, [(1, "a")])
    source_df.write.parquet(f"{tmp_path}/source")
    table = DerivedTable(spark, f"{tmp_path}/derived", SCHEMA)
    table.append(source_df)
    table.follow(f"{tmp_path}/source", source_df.schema, lambda df: [df])
    assert collect_rows(table.read()) == [(1, "a")]


def test_sorted_table_prunes_files_by_key_range(spark, tmp_path, monkeypatch):
    for name, limit in (
        ("ROWS_PER_FILE", 100),
        ("MAX_PAGE_LOOKUPS", 40),
        ("MAX_FILE_LOOKUPS", 99),
    ):
        monkeypatch.setattr(sorted_table, name, limit)
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = sorted_table.SortedTable(spark, f"{tmp_path}/a table", "id bigint", ["id"])
    stored_keys = set()
    for part, stop in enumerate((-900, 0, 1_000, 1_000)):
        table.append(spark.range(part - 1_000, stop, 4), part)
        stored_keys.update(range(part - 1_000, stop, 4))
    assert table.parts() == [2, 3]
    for start, stop, max_files in (
        (0, 0, 0),
        (-30, 0, 4),
        (-999, -920, 4),
        (0, 500, 99),
    ):
        pruned_df = table.around(spark.range(start, stop))
        assert stored_keys & {*range(start, stop)} <= {
            key for (key,) in collect_rows(pruned_df)
        }
        assert len(pruned_df.inputFiles()) <= max_files


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        inner_dir = create_scratch_folder(spark)
        assert inner_dir.startswith(get_shared_folder(spark)) and exists(
            spark, inner_dir
        )
    assert exists(spark, outer_dir) and not exists(spark, inner_dir)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_oversized_settings_table_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="rows of settings"):
        read_settings(spark.range(MAX_SETTINGS_ROWS + 1))


def test_size_estimates_use_input_file_sizes(spark, odd_dir):
    path = f"{odd_dir}/user_feed.parquet"
    feed_df = spark.read.parquet(path)
    assert sizes.estimate_input_bytes(
        feed_df.union(feed_df).select("id")
    ) == 2 * os.path.getsize(path)
    assert sizes.fits_broadcast(feed_df) and sizes.fits_one_task(feed_df)
    assert not sizes.fits_one_task(spark.createDataFrame([(1,)], "of_unknown_size int"))


def test_session_config_can_disable_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not sizes.fits_broadcast(materialize(session.range(1)))
