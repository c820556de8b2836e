"""Tests that a rollback recovers from a failure at each of its writes. Customer data is synthetic."""

import pytest

from kinledger.operators.rollback import RevisableMaster
from tests.made_up import make_base_row, make_df, make_master_df, make_version_row
from tests.support import assert_same_rows, collect_rows, snapshot_parquet_files

BATCHES = ["2024_01_01_00_00_00", "2024_06_01_00_00_00"]
BASE_ROW = make_base_row(1, first_name="Ada", load_date="01-01-2024 00:00:00")


@pytest.mark.parametrize("stops_at", ["master", "ledger"])
def test_interrupted_rollback_resumes_and_is_idempotent(spark, tmp_path, stops_at):
    def fail_write(*_):
        raise OSError("stopped by the test")

    failing_tables = RevisableMaster(spark, str(tmp_path))
    ledger_df = make_df(spark, "batch string", zip(BATCHES * 2))
    failing_tables.take_over(
        make_master_df(spark, [BASE_ROW, *[make_version_row(make_base_row(1))] * 2]),
        ledger_df,
    )
    getattr(failing_tables, stops_at).replace = fail_write
    with pytest.raises(OSError, match="stopped by the test"):
        failing_tables.roll_back(BATCHES[1])

    tables = RevisableMaster(spark, str(tmp_path))
    assert tables.master.read().count() == {"master": 3, "ledger": 1}[stops_at]
    assert collect_rows(tables.roll_back(BATCHES[1]), "reason") == [("undone",)] * 2
    assert collect_rows(spark.read.parquet(tables.master.path), "first_name") == [
        ("Ada",)
    ]
    assert_same_rows(collect_rows(tables.ledger.read()), [(BATCHES[0],)] * 2)

    files_before = snapshot_parquet_files(tmp_path)
    assert (
        tables.roll_back(BATCHES[1]).isEmpty()
        and snapshot_parquet_files(tmp_path) == files_before
    )
