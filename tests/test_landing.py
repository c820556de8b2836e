"""Tests for the producer, landing directory and consumers. Malformed lines are intentional."""

import gzip
import os
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kinledger.operators.loading import MasterLoader
from kinledger.plans.intake import quarantine_landing_lines
from kinledger.plans.loads import landing_to_master
from kinledger.schema import FEED_SCHEMA
from kinledger.sources import landing
from kinledger.sources.inputs import SCHEMAS
from kinledger.sources.landing import (
    HEADER,
    publish_polls,
    read_published,
    restore_files,
)
from kinledger.sources.tables import AppendTable
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming import backlog
from kinledger.streaming.backlog import BacklogConsumer
from kinledger.streaming.consumers import consume_landing, ingest_landing
from tests.made_up import NOON, batch, feed_line, make_df, make_record, write_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def small_blocks(spark):
    """Return a session that reads even a small file as multiple input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    return session


def make_feed_text(*ids: int, end: str = "\n") -> str:
    return end.join(
        [HEADER, *[feed_line(make_record(0, record_id)) for record_id in ids], ""]
    )


def ingest(spark, landing_dir, **options) -> AppendTable:
    table = AppendTable(spark, f"{landing_dir.parent}/rows", FEED_SCHEMA)
    ingest_landing(
        str(landing_dir), table, str(landing_dir.parent), **options
    ).awaitTermination()
    return table


def test_published_text_round_trips(spark, folder):
    values = [
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\",',
        " pad ",
        "\t",
        "#hash",
        "a\rb",
        "end\r",
        "😀",
    ]
    values += ["null", "\\N", "a b", "﻿a", "a\x00b", "x" * 50_000]
    escaped = [value.replace('"', '""') for value in values]
    body = "\n".join(
        ["ID,status", *[f'{n},"{text}"' for n, text in enumerate(escaped)]]
    )
    publish_polls(
        make_df(spark, SCHEMAS["api_polls"], [(1, "", NOON, body)]), str(folder)
    )
    assert_same_rows(
        collect_rows(read_published(spark, str(folder)), "id", "status"),
        enumerate(values),
    )


def test_each_file_contains_one_batch_and_publishing_is_idempotent(spark, folder):
    polls = [(n, "", NOON + timedelta(seconds=n % 2), f"id\n{n}") for n in range(6)]
    for _ in range(2):
        publish_polls(make_df(spark, SCHEMAS["api_polls"], polls), str(folder))
    files = [path.read_text().splitlines() for path in folder.rglob("*.csv")]
    assert sum(len(lines) - 1 for lines in files) == len(polls)
    for header, *lines in files:
        assert (
            header == HEADER and len({line.rpartition(",")[2] for line in lines}) == 1
        )


def test_completed_files_are_ingested_exactly_once_across_restarts(spark, folder):
    (folder / "a.csv").write_text(make_feed_text(1, 2))
    (folder / "b.csv").write_text(make_feed_text(3, end="\r\n"))
    assert ingest(spark, folder, files_per_trigger=1).parts() == [0, 1]

    for temp_dir in (
        "2024_12_31_12_00.tmp",
        "_draft-1",
        "tmp.csv",
        "drop-1.tmp",
        "drop-2/tmp",
    ):
        (folder / temp_dir).mkdir(parents=True)
        (folder / temp_dir / "part.csv").write_text(make_feed_text(99))
    (folder / "B.CSV").write_text(make_feed_text(5))
    (folder / "c.csv.gz").write_bytes(gzip.compress(make_feed_text(6).encode()))
    (folder / "years_old.csv").write_text(make_feed_text(3, 4))
    os.utime(folder / "years_old.csv", (1, 1))
    ingested = collect_rows(ingest(spark, folder).read(), "id", "batch")
    assert_same_rows(
        ingested, [(record_id, batch(0)) for record_id in (1, 2, 3, 3, 4, 5, 6)]
    )


def test_running_stream_picks_up_new_files(spark, folder, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/rows", FEED_SCHEMA)
    query = ingest_landing(str(folder), table, str(tmp_path), every="100 milliseconds")
    try:
        for record_id in range(2):
            (folder / ".unfinished").write_text(make_feed_text(record_id))
            (folder / ".unfinished").rename(folder / f"{record_id}.csv")
            # Wait twice: the first call may return on a listing that began before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(
                collect_rows(table.read(), "id"), zip(range(record_id + 1))
            )
    finally:
        query.stop()


def test_only_header_is_dropped_when_file_has_multiple_splits(small_blocks, folder):
    (folder / "long.csv").write_text(" \n" * 400 + make_feed_text(*range(40)))
    assert_same_rows(
        collect_rows(ingest(small_blocks, folder).read(), "id"), zip(range(40))
    )


def test_large_archived_file_is_restored_in_chunks(spark, folder, monkeypatch):
    monkeypatch.setattr(landing, "MAX_FILE_LINES", 10)
    lines = make_feed_text(*range(35)).splitlines()
    rows = [("ü" * 300, line_no, NOON, line) for line_no, line in enumerate(lines, 1)]
    restore_files(make_df(spark, SCHEMAS["landing_lines"], rows), str(folder))
    assert len(list(folder.rglob("*.txt"))) == 4
    assert_same_rows(collect_rows(ingest(spark, folder).read(), "id"), zip(range(35)))


def test_rejects_from_chunked_file_keep_original_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "MAX_FILE_LINES", 10)
    lines = {1: " ", 3: HEADER} | {
        n: feed_line(make_record(0, n % 20)) for n in range(4, 30)
    }
    lines |= {n: f"cut,{n}" for n in (12, 13, 27, 36, 39, 2**62)}
    file_metadata = {"file_name": "big.csv", "landed_at": NOON}
    rows = [
        file_metadata | {"line_no": line_no, "line": line}
        for line_no, line in lines.items()
    ]
    data_dir = write_tables(tmp_path, landing_lines=rows)
    landing_to_master(spark, data_dir, f"{tmp_path}/out")
    quarantine = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("part")
    )
    assert ("big.csv", 27, "cut,27", "field_count") in quarantine
    assert_same_rows(
        quarantine, collect_rows(quarantine_landing_lines(spark, data_dir))
    )


def test_quarantine_records_file_and_line_across_triggers(
    small_blocks, plans, folder, tmp_path
):
    spark = small_blocks
    loader = MasterLoader(Warehouse.at(spark, str(tmp_path)), plans)
    (folder / "z.csv").write_text(
        make_feed_text(*range(30)) + "cut,short\n" + make_feed_text(30)
    )
    os.utime(folder / "z.csv", (1, os.path.getmtime(folder / "z.csv") - 60))
    (folder / "a.csv").write_text(
        make_feed_text(30) + feed_line(make_record(0, 31, batch="2024"))
    )
    consume_landing(spark, str(folder), loader, str(tmp_path)).awaitTermination()
    (folder / "again.csv").write_text(make_feed_text(7, 77))
    consume_landing(spark, str(folder), loader, str(tmp_path)).awaitTermination()

    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    expected = [
        ("z.csv", 32, "field_count"),
        ("z.csv", 33, "bad_id"),
        ("a.csv", 2, "duplicate"),
        ("a.csv", 3, "bad_batch"),
        ("again.csv", 2, "duplicate"),
    ]
    assert_same_rows(
        collect_rows(quarantine_df, "file_name", "line_no", "reason"), expected
    )
    loaded_df = loader.warehouse.master.read().filter(F.col("batch") == batch(0))
    assert_same_rows(collect_rows(loaded_df, "source_id"), zip(range(31)))
    assert collect_rows(spark.read.parquet(f"{tmp_path}/late_rows"), "id") == [(77,)]


def test_open_batch_is_buffered_across_triggers_and_restart(
    spark, plans, folder, tmp_path
):
    def write_file(name: str, offset_seconds: int, *rows: dict) -> None:
        (folder / name).write_text("\n".join([HEADER, *map(feed_line, rows)]))
        os.utime(folder / name, (1, NOON.timestamp() + offset_seconds))

    def create_consumer() -> BacklogConsumer:
        loader = MasterLoader(
            Warehouse.at(spark, str(tmp_path)), plans, batch_by_batch=True
        )
        return BacklogConsumer(
            str(folder), loader, str(tmp_path), timedelta(seconds=10)
        )

    ada = {"first_name": "Ada", "username": "ada"}
    write_file("a b.csv", 0, make_record(20, 1, **ada))
    create_consumer().start().awaitTermination()
    assert create_consumer().outcomes().isEmpty()

    write_file("at_close.csv", 10, make_record(20, 2, **ada), make_record(0, 1, **ada))
    write_file("after.csv", 11, make_record(20, 3, **ada))
    consumer = create_consumer()
    consumer.run(files_per_trigger=1)
    expected = [
        (batch(20), 1, "a b.csv", "loaded", 0),
        (batch(20), 2, "at_close.csv", "loaded", 0),
        (batch(20), 3, "after.csv", "late", 0),
        (batch(0), 1, "at_close.csv", "loaded", 2),
    ]
    assert_same_rows(collect_rows(consumer.outcomes()), expected)
    assert consumer.loader.warehouse.ledger.parts() == [1, 2]


def test_running_consumer_loads_batch_after_its_window_closes(
    spark, plans, folder, tmp_path, monkeypatch
):
    (folder / "only.csv").write_text(f"{HEADER}\n{feed_line(make_record(0, 1))}")
    os.utime(folder / "only.csv", (1, NOON.timestamp()))
    loader = MasterLoader(
        Warehouse.at(spark, str(tmp_path)), plans, batch_by_batch=True
    )
    consumer = BacklogConsumer(
        str(folder), loader, str(tmp_path), timedelta(seconds=10)
    )
    fake_times = [NOON + timedelta(seconds=10), NOON + timedelta(seconds=11)]
    snapshots = []

    def fake_sleep(seconds: float) -> None:
        snapshots.append(collect_rows(consumer.outcomes(), "id", "outcome"))
        if not fake_times:
            raise InterruptedError

    monkeypatch.setattr(
        backlog, "datetime", SimpleNamespace(now=lambda tz: fake_times.pop(0))
    )
    monkeypatch.setattr(backlog, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(InterruptedError):
        consumer.run(every=timedelta(seconds=1))
    assert snapshots == [[], [(1, "loaded")]]
