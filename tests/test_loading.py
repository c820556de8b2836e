"""Tests for the rows a load appends to the master and its exactly-once guarantee."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kinledger.operators import master_index
from kinledger.operators.integrity import find_invariant_violations
from kinledger.operators.loading import MasterLoader
from kinledger.operators.named_tables import CatalogTables
from kinledger.operators.timeline import get_current_entities
from kinledger.plans.loads import load_master, publish_named_tables
from kinledger.plans.match_reports import preview_load
from kinledger.schema import BASE_RECORD_COLUMNS, MASTER_COLUMNS
from kinledger.sources.warehouse import Warehouse, exclude_imported_rows
from tests.made_up import (
    make_base_row,
    batch,
    make_feed_df,
    make_df,
    make_master_df,
    make_record,
    make_version_row,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_rows,
    snapshot_parquet_files,
)

NOW = "01-02-2025 03:04:05"

# A synthetic customer with every field used by the match rules.
ADA = {
    "first_name": "Ada",
    "last_name": "Example",
    "username": "ada",
    "ip_address": "10.0.0.1",
    "dob": "1990-01-01",
    "address1": "1 Invented Road",
    "city": "Nowhere",
    "postcode": "Q1 1AA",
}
EXISTING_MASTER_ROW = make_base_row(40, **ADA, mobilephone="287700900123")

# The third record matches entity 40 only transitively via the first, and the fourth via the third.
# The second does not, as it is in the same batch as the first. The last two match only each other.
CHAINED_RECORDS = [
    make_record(20, 1, first_name="Ada", username="ada", ip_address="10.0.0.2"),
    make_record(20, 2, first_name="Ada", username="twin", ip_address="10.0.0.2"),
    make_record(40, 1, first_name="Ada", username="moved", ip_address="10.0.0.2"),
    make_record(60, 1, first_name="Ada", username="moved", ip_address="10.0.0.3"),
    make_record(20, 3, first_name="Bo", username="bo"),
    make_record(60, 2, first_name="Bo", username="bo"),
]


def create_loader(spark, plans, warehouse_dir, **options) -> MasterLoader:
    warehouse = Warehouse.at(spark, str(warehouse_dir))
    master_df = make_master_df(
        spark,
        [
            EXISTING_MASTER_ROW,
            make_version_row(EXISTING_MASTER_ROW),
            make_version_row(EXISTING_MASTER_ROW),
        ],
    )
    warehouse.take_over(master_df, make_df(spark, "batch string", [(batch(30),)]))
    return MasterLoader(warehouse, plans, clock=lambda: NOW, **options)


def get_entity_assignments(loader: MasterLoader) -> list[tuple]:
    appended_df = exclude_imported_rows(loader.warehouse.master)
    return collect_rows(
        appended_df,
        "batch",
        "source_id",
        "entity_ref",
        "comparestatus",
        *BASE_RECORD_COLUMNS,
    )


def test_record_matching_all_rules_appends_one_version_and_one_base_row(
    spark, plans, tmp_path
):
    loader = create_loader(spark, plans, tmp_path)
    record = make_record(
        0, 5, **ADA, mobilephone="+28 7700 900123", email="not an address", userid=9
    )
    loader.load(make_feed_df(spark, [record, record]))

    cleansed = ADA | {"mobilephone": "287700900123", "userid": 9}
    dates = {"load_date": NOW, "lastmodifieddate": NOW}
    appended_df = (
        exclude_imported_rows(loader.warehouse.master)
        .select(MASTER_COLUMNS)
        .orderBy("entityid")
    )
    assert collect_dicts(appended_df) == [
        make_version_row(EXISTING_MASTER_ROW, **cleansed, **dates),
        make_base_row(41, **cleansed, **dates),
    ]


def test_skips_processed_batches_and_loads_late_batches(spark, plans, tmp_path):
    loader = create_loader(spark, plans, tmp_path)
    loader.load(make_feed_df(spark, [make_record(30, 1), make_record(40, 1)]))
    loader.load(make_feed_df(spark, [make_record(40, 2), make_record(0, 1)]))
    appended_rows = collect_rows(
        exclude_imported_rows(loader.warehouse.master), "batch", "entityid"
    )
    assert_same_rows(appended_rows, [(batch(40), 41), (batch(0), 42)])
    assert_same_rows(
        collect_rows(loader.warehouse.ledger.read()), zip(map(batch, [0, 30, 40]))
    )


def test_empty_feed_still_creates_tables(spark, plans, tmp_path):
    MasterLoader(Warehouse.at(spark, str(tmp_path)), plans).load(
        make_feed_df(spark, [])
    )
    master_df = spark.read.parquet(f"{tmp_path}/master")
    assert set(MASTER_COLUMNS) <= set(master_df.columns) and master_df.isEmpty()


def test_legacy_master_is_imported_and_registered_in_catalog(spark, plans, tmp_path):
    legacy_df = make_master_df(spark, [EXISTING_MASTER_ROW]).withColumn(
        "relatedid", F.col("relatedid").cast("int")
    )
    legacy_df = legacy_df.select(
        [F.col(name).alias(name.upper()) for name in reversed(MASTER_COLUMNS)]
    )
    warehouse = Warehouse.at(spark, f"{tmp_path}/it's here")
    warehouse.take_over(legacy_df, make_df(spark, "batch string", []))
    warehouse.register_tables("default")
    assert collect_rows(spark.table("default.master"), "entityid") == [(40,)]

    MasterLoader(warehouse, plans).load(make_feed_df(spark, CHAINED_RECORDS[:1]))
    warehouse.register_tables("default")
    assert_same_rows(
        collect_rows(spark.table("default.master"), "entityid"), [(40,), (40,), (41,)]
    )
    assert collect_rows(spark.table("default.ledger")) == [(batch(20),)]


def test_warehouse_migration_compacts_partitions_and_resumes_loading(
    spark, plans, tmp_path
):
    old_loader = create_loader(spark, plans, tmp_path / "old")
    new_warehouse = Warehouse.at(spark, f"{tmp_path}/new")
    old_loader.load(make_feed_df(spark, CHAINED_RECORDS[4:5]))
    new_warehouse.take_over(
        old_loader.warehouse.master.read(), old_loader.warehouse.ledger.read()
    )
    assert_same_rows(
        collect_rows(new_warehouse.master.read([0])),
        collect_rows(old_loader.warehouse.master.read()),
    )

    MasterLoader(new_warehouse, plans).load(make_feed_df(spark, CHAINED_RECORDS[4:]))
    appended_rows = collect_rows(
        exclude_imported_rows(new_warehouse.master), "entityid", "entity_ref"
    )
    assert_same_rows(appended_rows, [(41, f"{batch(20)}/3"), (42, f"{batch(60)}/2")])


@pytest.mark.parametrize("master_is_written", [False, True])
@pytest.mark.parametrize("is_indexed", [False, True])
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, plans, tmp_path, monkeypatch, master_is_written, is_indexed
):
    if is_indexed:
        monkeypatch.setattr(master_index, "fits_one_task", lambda rows: False)
    interrupted_loader = create_loader(spark, plans, tmp_path)
    load_no = interrupted_loader.stage(make_feed_df(spark, CHAINED_RECORDS[:1]))
    if master_is_written:
        interrupted_loader.append_to_master(load_no)

    restarted_loader = create_loader(spark, plans, tmp_path)
    feed_df = make_feed_df(spark, [CHAINED_RECORDS[0], CHAINED_RECORDS[2]])
    restarted_loader.load(feed_df)
    appended_rows = collect_rows(
        exclude_imported_rows(restarted_loader.warehouse.master), "batch", "entityid"
    )
    expected = [(20, 40), (20, 41), (40, 40), (40, 41), (40, 42)]
    assert_same_rows(
        appended_rows, [(batch(seconds), entityid) for seconds, entityid in expected]
    )
    assert_same_rows(
        collect_rows(restarted_loader.warehouse.ledger.read()),
        zip(map(batch, [20, 30, 40])),
    )

    assert (tmp_path / "master_index/founders/part=1").exists() == is_indexed

    files_before = snapshot_parquet_files(tmp_path)
    restarted_loader.load(feed_df)
    assert snapshot_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize("merging", [False, True])
def test_multi_batch_load_matches_sequential_loads(spark, plans, tmp_path, merging):
    sequential_loader = create_loader(
        spark, plans, tmp_path / "in_turn", only_unmatched_found=merging
    )
    for batch_id in sorted({row["batch"] for row in CHAINED_RECORDS}):
        sequential_loader.load(
            make_feed_df(
                spark, [row for row in CHAINED_RECORDS if row["batch"] == batch_id]
            )
        )
    bulk_loader = create_loader(
        spark, plans, tmp_path / "at_once", only_unmatched_found=merging
    )
    replace(bulk_loader, batch_by_batch=True).load(make_feed_df(spark, CHAINED_RECORDS))

    assert_same_rows(
        get_entity_assignments(bulk_loader), get_entity_assignments(sequential_loader)
    )
    existing_entity_matches = {
        row[:2] for row in get_entity_assignments(bulk_loader) if row[2] == "40"
    }
    assert existing_entity_matches == {(batch(20), 1), (batch(40), 1), (batch(60), 1)}
    assert find_invariant_violations(bulk_loader.warehouse.master.read()).isEmpty()


def test_backlog_is_committed_in_chunks_of_whole_batches(
    spark, plans, tmp_path, as_large
):
    loader = create_loader(spark, plans, tmp_path, batch_by_batch=True, rows_per_step=3)
    loader.load(make_feed_df(spark, CHAINED_RECORDS))
    ledger = loader.warehouse.ledger
    assert [ledger.read([part]).count() for part in ledger.parts()] == [1, 1, 2]
    existing_entity_matches = {
        row[:2] for row in get_entity_assignments(loader) if row[2] == "40"
    }
    assert existing_entity_matches == {(batch(20), 1), (batch(40), 1), (batch(60), 1)}


def test_preview_counts_match_appended_rows(spark, odd_dir):
    appended_by_batch = load_master(spark, odd_dir).groupBy("batch")
    is_version = F.col("relatedid") != -1
    matched_count = F.count_distinct(F.when(is_version, F.col("source_id")))
    counts_df = appended_by_batch.agg(
        F.count_if(~is_version), matched_count, F.count_if(is_version)
    )
    assert_same_rows(
        collect_rows(preview_load(spark, odd_dir).drop("most_per_record")),
        collect_rows(counts_df),
    )


def test_load_refreshes_catalog_tables_for_other_sessions(spark, plans, tmp_path):
    tables = CatalogTables(spark, str(tmp_path), "served")
    loader = create_loader(spark, plans, tmp_path, publish=tables.refresh)
    loader.load(make_feed_df(spark, [CHAINED_RECORDS[0] | {"userid": 5}]))
    assert_same_rows(
        collect_rows(spark.newSession().table("served.current_view")),
        collect_rows(get_current_entities(loader.warehouse.master.read())),
    )

    # Simulate a load with the same timestamp as the first that stops before refreshing the tables.
    replace(loader, publish=None).load(
        make_feed_df(spark, [CHAINED_RECORDS[2] | {"userid": 5}])
    )
    assert collect_rows(spark.newSession().table("served.accounts"), "username") == [
        ("ada",)
    ]
    loader.finish_staged()
    reader_session = spark.newSession()
    assert collect_rows(
        reader_session.table("served.accounts"), "username", "outcome"
    ) == [("moved", "updated")]
    view_rows = collect_rows(
        reader_session.table("served.current_view"), "entityid", "loads"
    )
    assert_same_rows(view_rows, [(40, 2), (41, 1), (42, 1)])
    assert reader_session.read.parquet(f"{tmp_path}/current_view").count() == 3


def test_table_sizes_before_and_after_load(spark, tmp_path):
    feed = [CHAINED_RECORDS[0] | {"userid": 5}] * 2 + [make_record(30, 1, userid=6)]
    ledger = [{"batch": batch(30)}] * 2
    data_dir = write_tables(
        tmp_path, user_feed=feed, user_master=[EXISTING_MASTER_ROW], batch_ledger=ledger
    )
    table_names = ["staging", "master", "ledger", "current_view", "accounts"]
    before = [(0, 0), (1, 1), (2, 1), (1, 1), (0, 0)]
    after = [(1, 1), (3, 2), (3, 2), (2, 2), (1, 1)]
    stages = {"before": before, "after": after, "again": after}
    expected = [
        (stage, name, *size)
        for stage in stages
        for name, size in zip(table_names, stages[stage])
    ]
    assert_same_rows(collect_rows(publish_named_tables(spark, data_dir)), expected)


def test_small_load_prefilters_large_master_without_losing_matches(
    spark, plans, tmp_path, as_large
):
    loader = create_loader(spark, plans, tmp_path)
    loader.load(make_feed_df(spark, CHAINED_RECORDS))
    assert [row[:3] for row in get_entity_assignments(loader) if row[3]] == [
        (batch(20), 1, "40")
    ]
