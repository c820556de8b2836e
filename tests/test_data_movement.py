"""Test that large jobs limit shuffle and write volume without changing their results."""

import io
import re
from contextlib import redirect_stdout
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kinledger.functions.packing import pack_fields, unpack_columns
from kinledger.operators import (
    components,
    master_index,
    record_graph,
    shared_keys,
    skew,
)
from kinledger.operators.increments import not_yet_stored
from kinledger.operators.links import build_link_groups, build_star_edges
from kinledger.operators.matching import build_rule_keys
from kinledger.operators.timeline import get_current_entities
from kinledger.plans.clusters import rule_removal_impact
from kinledger.plans.matching import version_rows_per_rule
from kinledger.rules import ALL_RULES, STANDARD_RULES
from kinledger.sources import sizes
from kinledger.sources.replay import stream_feed
from kinledger.sources.tables import AppendTable
from kinledger.streaming.consumers import consume_feed
from tests.made_up import (
    make_base_row,
    batch,
    make_feed_df,
    make_df,
    make_master_df,
    make_record,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows
from tests.test_loading import (
    ADA,
    CHAINED_RECORDS,
    EXISTING_MASTER_ROW,
    get_entity_assignments,
    create_loader,
)


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def shuffled(monkeypatch) -> set[str]:
    """Record the columns shuffled by writes, with the single-task and broadcast paths disabled."""
    columns = set()
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        columns.update(*get_shuffle_columns(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(master_index, "SMALL_LOAD_RECORDS", 1)
    return columns


@pytest.mark.parametrize("nulls_last", [False, True])
def test_packing_preserves_string_values_and_sort_order(spark, nulls_last):
    # Synthetic strings built from the characters that the packed encoding reserves.
    texts = [
        None,
        "",
        "\0",
        "\1",
        "\2",
        "\0\1",
        "\1\0",
        "\1\1\2",
        "!",
        "+",
        "~",
        "a",
        "a\0",
        "😀",
    ]
    pairs = list(product(texts, texts))
    df = make_df(spark, "a string, b string", pairs)
    sorted_df = df.select(pack_fields(["a", "b"], nulls_last).alias("both")).sort(
        "both"
    )
    pairs.sort(
        key=lambda pair: [((text is None) == nulls_last, text or "") for text in pair]
    )
    assert collect_rows(unpack_columns(sorted_df, "both", ["a", "b"])) == pairs


def test_bulk_load_defers_indexing_to_next_small_load(spark, plans, tmp_path, shuffled):
    loader = create_loader(spark, plans, tmp_path)
    loader.load(make_feed_df(spark, CHAINED_RECORDS[:2]))
    assert "key" not in shuffled and not (tmp_path / "master_index").exists()

    loader.load(make_feed_df(spark, CHAINED_RECORDS[2:3]))
    assert (tmp_path / "master_index").exists()
    matches = [
        (batch(40), 1, entity) for entity in ("40", f"{batch(20)}/1", f"{batch(20)}/2")
    ]
    versions = [row[:3] for row in get_entity_assignments(loader) if row[3]]
    assert_same_rows(versions, [(batch(20), 1, "40"), *matches])


def test_redelivery_shuffles_only_batches_with_late_records(
    spark, plans, tmp_path, monkeypatch
):
    loader = create_loader(spark, plans, tmp_path / "tables")
    compared_keys = []
    loader.load(make_feed_df(spark, CHAINED_RECORDS))
    data_dir = write_tables(tmp_path, user_feed=[*CHAINED_RECORDS, make_record(40, 9)])

    def spy_not_yet_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
        if "first_name" in rows.columns:
            compared_keys.extend(collect_rows(rows, "batch", "id"))
        return not_yet_stored(rows, stored)

    monkeypatch.setattr(
        "kinledger.streaming.consumers.not_yet_stored", spy_not_yet_stored
    )
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    feed_df = stream_feed(spark, f"{data_dir}/user_feed.parquet")
    consume_feed(feed_df, loader, f"{tmp_path}/again").awaitTermination()
    assert_same_rows(compared_keys, [(batch(40), 1), (batch(40), 9)])
    late_df = spark.read.parquet(f"{tmp_path}/again/late_rows")
    assert collect_rows(late_df, "batch", "id") == [(batch(40), 9)]


@pytest.mark.parametrize("piece_rows", [4, 1_000])
def test_chained_versions_join_to_their_base_rows(
    spark, plans, tmp_path, shuffled, monkeypatch, piece_rows
):
    monkeypatch.setattr(skew, "PIECE_ROWS", piece_rows)
    loader = create_loader(spark, plans, tmp_path, batch_by_batch=True)
    feed = [make_record(i, 1, **ADA | {"last_name": f"Name {i}"}) for i in range(5)]
    loader.stage(make_feed_df(spark, feed))
    shuffled.clear()
    loader.finish_staged()
    assert "home" in shuffled and "county" not in shuffled

    base_rows = [
        ("40", ADA["last_name"]),
        *[(f"{batch(n)}/1", f"Name {n}") for n in range(5)],
    ]
    expected = [
        (f"Name {i}", *base_row) for i in range(5) for base_row in base_rows[: i + 1]
    ]
    versions_df = loader.warehouse.master.read([1]).filter("comparestatus = '0'")
    assert_same_rows(
        collect_rows(versions_df, "last_name", "entity_ref", "originallastname"),
        expected,
    )


def test_current_view_merges_new_loads_with_one_shuffle(spark):
    def make_row(entityid: int, day: int, **fields) -> dict:
        return make_base_row(entityid, **fields) | {
            "load_date": f"01-0{day}-2025 00:00:00"
        }

    earlier = [make_row(1, 1), make_row(1, 2, city="Z"), make_row(2, 2, city="")]
    later = [
        make_row(1, 3, city="A"),
        make_row(1, 3),
        make_row(3, 3),
        make_row(3, 4, city="B"),
    ]
    stored_df = spark.createDataFrame(
        get_current_entities(make_master_df(spark, earlier)).toArrow()
    )
    current_df = get_current_entities(make_master_df(spark, later), stored_df)
    assert len(get_shuffle_columns(current_df)) == 1
    expected = [(1, "A", 3), (2, "", 1), (3, "B", 2)]
    assert_same_rows(collect_rows(current_df, "entityid", "city", "loads"), expected)
    assert_same_rows(
        collect_rows(current_df),
        collect_rows(get_current_entities(make_master_df(spark, earlier + later))),
    )


def test_append_table_is_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(5_000, numPartitions=1).selectExpr("id", "md5(string(id)) AS text")
    df.write.parquet(f"{tmp_path}/plain")
    AppendTable(spark, f"{tmp_path}/table", "id bigint, text string").append(df)
    table, plain = (
        next((tmp_path / name).rglob("*.parquet")) for name in ("table", "plain")
    )
    assert table.stat().st_size < 0.7 * plain.stat().st_size
    assert (
        pq.ParquetFile(table).read().to_pylist()
        == pq.ParquetFile(plain).read().to_pylist()
    )


def make_overlapping_records() -> list[dict]:
    """Build synthetic records that match on many field combinations, most sharing a first name."""
    values = product(
        ["Ada", "Ada", "Ada", "Bo", None], ["Q1", "Q2", None], ["a@b.example", None]
    )
    return [
        make_record(
            0, n, **ADA | {"first_name": name, "postcode": postcode, "email": email}
        )
        for n, (name, postcode, email) in enumerate(values)
    ]


@pytest.mark.parametrize("has_hot_value", [False, True])
def test_multi_rule_edges_shuffle_keys_only_for_hot_values(
    spark, monkeypatch, has_hot_value
):
    nodes_df = make_feed_df(spark, make_overlapping_records()).withColumnRenamed(
        "id", "node"
    )
    expected = collect_rows(
        build_star_edges(build_rule_keys(nodes_df, ALL_RULES, ["node"]))
    )
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    if has_hot_value:
        monkeypatch.setattr(shared_keys, "MAX_KEYS_PER_VALUE", 12 * len(ALL_RULES))
    edges_df = build_star_edges(nodes_df, ALL_RULES)
    assert (
        any("key" in columns for columns in get_shuffle_columns(edges_df))
        == has_hot_value
    )
    assert_same_rows(collect_rows(edges_df), expected)


def test_large_table_link_groups_do_not_shuffle_keys(spark, monkeypatch):
    nodes_df = make_feed_df(spark, make_overlapping_records()).withColumnRenamed(
        "id", "node"
    )
    expected = collect_rows(build_link_groups(nodes_df, ALL_RULES))
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    groups_df = build_link_groups(nodes_df, ALL_RULES)
    assert not any("key" in columns for columns in get_shuffle_columns(groups_df))
    assert_same_rows(collect_rows(groups_df), expected)


def test_merge_finds_unmatched_records_without_shuffling_them(
    spark, plans, tmp_path, shuffled
):
    loader = create_loader(spark, plans, tmp_path, only_unmatched_found=True)
    loader.load(make_feed_df(spark, CHAINED_RECORDS[:2]))
    expected = [(batch(20), 1, "40", "0"), (batch(20), 2, f"{batch(20)}/2", None)]
    assert_same_rows([row[:4] for row in get_entity_assignments(loader)], expected)

    excluded = [-(2**63), -1, 0, 63, 2**63 - 1]
    retained = [-64, 1, 64, 127, None]
    df, ids_df = (
        make_df(spark, "id bigint", zip(ids))
        for ids in (excluded + retained, excluded * 2)
    )
    assert not get_shuffle_columns(filtered_df := skew.exclude_ids(df, ids_df))
    assert_same_rows(collect_rows(filtered_df), zip(retained))


def test_load_shuffles_only_packed_records(spark, plans, tmp_path, shuffled):
    loader = create_loader(spark, plans, tmp_path)
    loader.load(make_feed_df(spark, CHAINED_RECORDS * 2))
    assert "node" in shuffled and not shuffled & ADA.keys()
    assert len(get_entity_assignments(loader)) == len(CHAINED_RECORDS) + 1


def test_version_rows_are_expanded_per_rule_after_all_shuffles(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_feed=[make_record(0, 1, **ADA)],
        user_master=[EXISTING_MASTER_ROW] * 2,
    )
    versions_df = version_rows_per_rule(spark, data_dir)
    assert not any("rule_no" in columns for columns in get_shuffle_columns(versions_df))
    expected = [(rule, ADA["city"]) for rule in STANDARD_RULES if rule != "M8"] * 2
    assert_same_rows(collect_rows(versions_df, "rule_name", "city"), expected)


def test_only_single_rule_links_are_replicated_per_rule(spark, tmp_path, monkeypatch):
    feed = [make_record(0, n, **ADA) for n in range(10)]
    feed += [make_record(0, 10, first_name="Ada", username="ada"), make_record(0, 11)]
    edge_counts = []

    def spy_connected_components(edges_df: DataFrame) -> DataFrame:
        edge_counts.append(edges_df.count())
        return components.connected_components(edges_df)

    monkeypatch.setattr(record_graph, "connected_components", spy_connected_components)
    impact_df = rule_removal_impact(spark, write_tables(tmp_path, user_feed=feed))
    expected = [
        (rule, 3, 2, 10) if rule == "M2" else (rule, 2, 1, 11)
        for rule in STANDARD_RULES
    ]
    assert_same_rows(collect_rows(impact_df), expected)
    assert edge_counts == [len(STANDARD_RULES) - 1]
