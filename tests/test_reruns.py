"""Tests that jobs write the expected tables and can be rerun on the same output directory."""

import shutil

import pytest

from kinledger.operators.integrity import find_invariant_violations
from kinledger.operators.key_index import KeyIndex
from kinledger.operators.matching import prepare_match_records
from kinledger.plans.catalog import JOBS
from kinledger.rules import parse_configured_rules
from kinledger.schema import USER_FIELDS
from kinledger.sources.inputs import Inputs
from kinledger.sources.tables import CSV_OPTIONS, UpsertTable
from tests.made_up import (
    make_base_row,
    batch,
    generate_edge_case_tables,
    make_record,
    write_table,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_shared_cte,
    snapshot_parquet_files,
)


@pytest.mark.parametrize(
    "name", ["landing_to_master", "polls_to_master", "match_key_index"]
)
def test_rerun_writes_nothing(spark, odd_dir, tmp_path, name):
    JOBS[name](spark, odd_dir, str(tmp_path))
    files_before = snapshot_parquet_files(tmp_path)
    JOBS[name](spark, odd_dir, str(tmp_path))
    assert files_before and snapshot_parquet_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "name",
    [
        "stage_clean_records",
        "compact_master",
        "upsert_accounts",
        "approx_cumulative_accounts",
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, name):
    first_rows, second_rows = (
        collect_rows(JOBS[name](spark, odd_dir, str(tmp_path))) for _ in range(2)
    )
    assert first_rows
    assert_same_rows(second_rows, first_rows)


@pytest.mark.parametrize("name", ["take_new_batches", "update_entity_crosswalk"])
def test_rerun_returns_no_new_rows(spark, odd_dir, tmp_path, name):
    assert not JOBS[name](spark, odd_dir, str(tmp_path)).isEmpty()
    assert JOBS[name](spark, odd_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "name, grows_by",
    [
        ("compact_master", "rewriting"),
        ("upsert_accounts", "adding files"),
        ("approx_cumulative_accounts", "adding files"),
        ("approx_cumulative_accounts", "rewriting"),
        ("match_key_index", "adding files"),
        ("match_key_index", "rewriting"),
    ],
)
def test_incremental_refresh_matches_full_recompute(
    spark, odd_dir, tmp_path, name, grows_by
):
    tables = generate_edge_case_tables()
    growing_tables = {
        table: tables.pop(table) for table in ("user_feed", "user_master")
    }
    for table in ("batch_ledger", "dial_plans"):
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path)
    for step in (0, 1):
        for table, rows in growing_tables.items():
            (table_dir := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            if grows_by == "rewriting":
                write_table(table_dir / "all.parquet", table, rows[:: 2 - step])
            else:
                write_table(table_dir / f"{step}.parquet", table, rows[step::2])
        refreshed_rows = collect_rows(
            JOBS[name](spark, str(tmp_path), f"{tmp_path}/out")
        )
    assert_same_rows(refreshed_rows, collect_rows(JOBS[name](spark, odd_dir)))


def test_crosswalk_includes_entities_from_later_loads(spark, tmp_path):
    dob_postcode = {"dob": "1990-01-01", "postcode": "Q1"}
    login = {"first_name": "Ada", "username": "ada"}
    master = [
        make_base_row(1, **dob_postcode),
        make_base_row(4),
        make_base_row(2, **login),
        make_base_row(3, **login),
    ]
    for entity_count in (2, 4):
        feed = [make_record(0, 1, **dob_postcode, **login)]
        data_dir = write_tables(
            tmp_path, user_master=master[:entity_count], user_feed=feed
        )
        changes_df = JOBS["update_entity_crosswalk"](spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(collect_rows(changes_df), [(2, 2, 1), (3, 2, 1)])
    schema = "entityid bigint, survivor_id bigint"
    crosswalk = UpsertTable(spark, f"{tmp_path}/out/crosswalk", schema, ["entityid"])
    assert dict(collect_rows(crosswalk.read())) == {1: 1, 2: 1, 3: 1, 4: 4}


def test_plain_parquet_reader_sees_only_latest_snapshot(spark, odd_dir, tmp_path):
    for _ in range(2):
        JOBS["entity_current_view"](spark, odd_dir, str(tmp_path))
    snapshot_df = spark.read.parquet(f"{tmp_path}/current_entities").drop("part")
    assert_matches_sql(snapshot_df, "entity_current_view", odd_dir)


def test_ledger_is_created_if_missing(spark, tmp_path):
    write_table(
        tmp_path / "user_feed.parquet",
        "user_feed",
        [make_record(0, 1), make_record(0, 2)],
    )
    assert (
        JOBS["take_new_batches"](spark, str(tmp_path), f"{tmp_path}/out").count() == 2
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/ledger"), "batch") == [
        (batch(0),)
    ]


def test_key_index_returns_same_matches_as_master(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    index = KeyIndex(spark, str(tmp_path))
    index.follow(inputs.path("user_master"))
    matches_df = index.match(prepare_match_records(inputs.feed, inputs.plans))
    expected = {
        tuple(row[name] for name in matches_df.columns)
        for row in query_shared_cte("hits", odd_dir)
    }
    assert_same_rows(collect_rows(matches_df), expected)


def test_repaired_master_passes_audit_and_preserves_all_records(spark, odd_dir):
    master_df = Inputs(spark, odd_dir).master
    preserved_columns = ["entityid", "load_date", *USER_FIELDS]
    repaired_df = JOBS["repair_master"](spark, odd_dir)
    assert (
        find_invariant_violations(master_df).select("problem").distinct().count() == 6
    )
    assert find_invariant_violations(repaired_df).isEmpty()
    assert set(collect_rows(master_df, *preserved_columns)) <= set(
        collect_rows(repaired_df, *preserved_columns)
    )


def test_keys_exceeding_max_entities_are_reported(spark, odd_dir, tmp_path):
    JOBS["match_capped_keys"](spark, odd_dir, str(tmp_path), max_entities=1)
    entities_by_key: dict[tuple, set] = {}
    for key in query_shared_cte("stored_keys", odd_dir):
        entities_by_key.setdefault(
            (key["rule_name"], *key["vals"], "", "")[:5], set()
        ).add(key["entityid"])
    expected = [
        (*key, len(entities))
        for key, entities in entities_by_key.items()
        if len(entities) > 1
    ]
    assert expected
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/common_keys/part=0")), expected
    )


def test_suppression_list_is_exported_as_csv_with_header(spark, odd_dir, tmp_path):
    suppression_df = JOBS["exclusion_suppression_list"](spark, odd_dir, str(tmp_path))
    reader = spark.read.schema(suppression_df.schema).options(
        **CSV_OPTIONS, enforceSchema=False
    )
    exported_df = reader.csv(f"{tmp_path}/suppression_list/1").fillna("", "contact")
    assert not suppression_df.isEmpty()
    assert_same_rows(collect_rows(exported_df), collect_rows(suppression_df))


def test_invalid_rules_are_logged_and_skipped(spark, odd_dir, caplog):
    valid_rules, errors = parse_configured_rules(
        Inputs(spark, odd_dir).table("match_rules")
    )
    assert list(valid_rules) == ["by_email", "by_name", "by_phones"]
    assert valid_rules["by_name"] == ["last_name", "first_name"]
    assert set(errors) == {"misspelt", "holed", "hollow", "absent"}
    assert "misspelt" in caplog.text
