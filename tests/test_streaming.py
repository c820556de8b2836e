"""Tests that streaming results are consistent across restarts, replays, and late or duplicate rows."""

import pytest

from kinledger.plans.catalog import JOBS
from kinledger.sources.tables import AppendTable, UpsertTable
from tests.made_up import add_feed_files, batch, generate_edge_case_tables, make_record
from tests.support import assert_matches_sql, collect_rows, snapshot_parquet_files

MONITOR_JOBS = [
    "stream_batch_arrivals",
    "stream_dedupe_records",
    "stream_account_state",
    "stream_ip_velocity",
    "stream_signup_bursts",
    "stream_repeat_signups",
    "stream_exclusion_alerts",
]


def inject_failure_after_write(patch: pytest.MonkeyPatch, part_no: int) -> None:
    """Make the job fail after writing partition `part_no` but before committing the micro-batch."""

    def wrap_with_failure(write):
        def write_then_fail(table, rows, part=None):
            write(table, rows, part)
            if part == part_no:
                raise OSError("stopped by the test")

        return write_then_fail

    patch.setattr(AppendTable, "append", wrap_with_failure(AppendTable.append))
    patch.setattr(UpsertTable, "upsert", wrap_with_failure(UpsertTable.upsert))


@pytest.mark.parametrize("name", MONITOR_JOBS)
def test_monitor_resumes_after_crash_and_processes_late_rows(spark, tmp_path, name):
    feed = generate_edge_case_tables()["user_feed"]
    out_dir = f"{tmp_path}/out"
    data_dir = add_feed_files(tmp_path / "data", feed[:70], feed[70:140], feed[140:210])
    with pytest.MonkeyPatch.context() as patch:
        inject_failure_after_write(patch, part_no=1)
        with pytest.raises(Exception, match="stopped by the test"):
            JOBS[name](spark, data_dir, out_dir)
    add_feed_files(tmp_path / "data", feed[210:] + feed[:100])
    assert_matches_sql(JOBS[name](spark, data_dir, out_dir), name, data_dir)


def test_stream_picks_up_files_added_to_single_file_feed(spark, tmp_path):
    arrivals_job = JOBS["stream_batch_arrivals"]
    out_dir = f"{tmp_path}/out"
    data_dir = add_feed_files(
        tmp_path / "data", [make_record(20, 1), make_record(20, 1)]
    )
    arrivals_job(spark, data_dir, out_dir)
    files_before = snapshot_parquet_files(out_dir)
    assert collect_rows(arrivals_job(spark, data_dir, out_dir)) == [(batch(20), 2, 2)]
    assert snapshot_parquet_files(out_dir) == files_before

    add_feed_files(
        tmp_path / "data",
        [make_record(0, 1)],
        [make_record(20, 2)],
        [make_record(20, 3)],
    )
    counts = sorted(collect_rows(arrivals_job(spark, data_dir, out_dir)))
    assert counts == [(batch(0), 1, 1), (batch(20), 4, 5)]


def test_late_signup_merges_two_bursts(spark, tmp_path):
    def make_signup(userid: int, time_of_day: str) -> dict:
        return make_record(
            0,
            userid,
            userid=userid,
            regip="10.0.0.1",
            regdate=f"2020-01-01 {time_of_day}",
        )

    first_burst = [make_signup(1, "10:00:00"), make_signup(2, "10:30:00")]
    second_burst = [make_signup(3, "11:30:00"), make_signup(4, "11:31:00")]
    data_dir = add_feed_files(
        tmp_path / "data", first_burst, second_burst, [make_signup(5, "12:01:01")]
    )
    bursts_job = JOBS["stream_signup_bursts"]
    out_dir = f"{tmp_path}/out"
    assert collect_rows(bursts_job(spark, data_dir, out_dir), "accounts") == [
        (2,),
        (2,),
    ]
    add_feed_files(tmp_path / "data", [make_signup(6, "11:00:00")])
    assert collect_rows(bursts_job(spark, data_dir, out_dir), "accounts") == [(5,)]


def test_master_is_independent_of_batch_split_across_runs(spark, tmp_path):
    feed = generate_edge_case_tables()["user_feed"]
    out_dir = f"{tmp_path}/out"
    early_records = [row for row in feed if row["batch"] <= batch(40)]
    data_dir = add_feed_files(tmp_path / "data", early_records)
    JOBS["stream_master"](spark, data_dir, out_dir)
    add_feed_files(tmp_path / "data", feed)
    master_df = JOBS["stream_master"](spark, data_dir, out_dir)
    assert_matches_sql(master_df, "stream_master", data_dir)
