"""End-to-end CLI tests, from synthetic API payloads to a query on the master table."""

import logging
from datetime import timedelta
from pathlib import Path

import pytest

from kinledger import cli
from kinledger.plans.catalog import JOBS
from tests.made_up import NOON, write_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*arguments) -> str:
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_and_documented(run):
    listing = run("jobs")
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in listing or f"`{name}`" not in readme
    ] == []


def test_job_accepts_parameters_as_cli_options(run, spark, odd_dir, tmp_path):
    out_dir = tmp_path / "hotspots"
    run(
        "run",
        "match_key_hotspots",
        "--data-dir",
        odd_dir,
        "--per-rule",
        2,
        "--save",
        out_dir,
    )
    assert {row.hot_rank for row in spark.read.parquet(str(out_dir)).collect()} == {
        1,
        2,
    }


@pytest.mark.parametrize("options", [[], ["--validate-lines"]])
def test_producer_and_consumer_share_only_the_landing_directory(
    run, odd_dir, tmp_path, caplog, options
):
    polls, landing, warehouse = (
        tmp_path / name for name in ("polls", "landing", "warehouse")
    )
    consume_args = ["consume", "--landing", landing, "--warehouse", warehouse, *options]
    consume_args += ["--dial-plans", f"{odd_dir}/dial_plans.parquet"]
    caplog.set_level(logging.INFO, "kinledger")
    run(*consume_args)
    polls.mkdir()
    for poll_id in range(2):
        poll = {"poll_id": poll_id, "polled_at": NOON + timedelta(seconds=20 * poll_id)}
        poll["body"] = "id,first_name,username\n1,Ada,ada\n"
        write_table(polls / f"{poll_id}.parquet", "api_polls", [poll])
        run(
            "produce",
            "--polls",
            polls,
            "--landing",
            landing,
            "--state",
            tmp_path / "producer",
        )
        run(*consume_args)

    statement = "SELECT concat(count(*), ' rows of ', count(DISTINCT entityid)) AS size FROM master"
    assert "3 rows of 2" in run("sql", statement, "--warehouse", warehouse)
    assert "Load 2 is complete" in caplog.text
