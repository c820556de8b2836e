"""Test that shards contain each row exactly once, use contiguous slots and are balanced by bytes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kinledger.llm import sharding
from kinledger.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_DOCS, make_documents_df
from tests.support import assert_same_rows, collect_rows

VARIABLE_LENGTH_DOCS = [(n, f"{n // 2}" + "é" * (n // 2 % 50)) for n in range(6_000)]


def size(text):
    return len((text or "").encode()) + 8


def collect_and_verify_shards(sharded, rows):
    """Return ``doc_id, text, shard, slot`` rows after asserting completeness and contiguous slots."""
    sharded = collect_rows(sharded, "doc_id", "text", "shard", "slot")
    assert_same_rows([row[:2] for row in sharded], rows)
    counts = Counter(shard for _, _, shard, _ in sharded)
    assert {row[2:] for row in sharded} == {
        (s, n) for s in counts for n in range(counts[s])
    }
    return sharded


@pytest.mark.parametrize(
    "crowd",
    [[], [(-n, "copy" * 9) for n in range(1, 3_000)], [(-1, "repeat" * 9)] * 3_000],
    ids=["none", "copies", "repeats"],
)
def test_shard_sizes_are_balanced_within_one_document(spark, monkeypatch, crowd):
    monkeypatch.setattr(sharding, "PROBES_PER_PASS", 16)
    rows = VARIABLE_LENGTH_DOCS + crowd
    shard_bytes = Counter()
    for _, text, shard, _ in collect_and_verify_shards(
        assign_shards(make_documents_df(spark, rows), 7, tolerance=0), rows
    ):
        shard_bytes[shard] += size(text)
    max_doc_bytes = max(size(text) for _, text in rows)
    assert all(
        abs(shard_bytes[shard] - shard_bytes.total() / 7) <= max_doc_bytes
        for shard in range(7)
    )


def test_duplicate_rows_do_not_skew_partitions(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = VARIABLE_LENGTH_DOCS[:400] + [(None, None)] * 3_600
    sharded_df = assign_shards(make_documents_df(no_coalesce_session, rows), 3)
    collect_and_verify_shards(sharded_df, rows)
    rows_per_partition = Counter(
        collect_rows(sharded_df.select(F.spark_partition_id(), F.isnull("slot")))
    )
    assert max(rows_per_partition.values()) < len(rows) / 3


def test_sharding_colocates_identical_texts_and_ignores_input_partitioning(spark):
    docs_df = make_documents_df(spark, VARIABLE_LENGTH_DOCS)
    sharded_rows = collect_and_verify_shards(
        assign_shards(docs_df, 24, tolerance=0.01), VARIABLE_LENGTH_DOCS
    )
    assert (
        len({(text, shard) for _, text, shard, _ in sharded_rows})
        == len(VARIABLE_LENGTH_DOCS) // 2
    )
    assert_same_rows(
        collect_and_verify_shards(
            assign_shards(docs_df.repartition(5), 24, 0.01), VARIABLE_LENGTH_DOCS
        ),
        sharded_rows,
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCS, EDGE_CASE_DOCS[:1], []], ids=["odd", "one", "empty"]
)
def test_shards_edge_case_rows_and_preserves_other_columns(spark, rows):
    docs_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df, 24)
    assert all(
        0 <= shard < 24
        for _, _, shard, _ in collect_and_verify_shards(sharded_df, rows)
    )
    assert_same_rows(
        *(collect_rows(df.drop("shard", "slot")) for df in (sharded_df, docs_df))
    )


def test_shuffles_once_without_python_udfs_and_partitions_output_by_shard(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, VARIABLE_LENGTH_DOCS)
    plan = assign_shards(docs_df, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    write_shards(docs_df, f"{tmp_path}/shards", 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    collect_and_verify_shards(
        spark.read.parquet(f"{tmp_path}/shards"), VARIABLE_LENGTH_DOCS
    )
