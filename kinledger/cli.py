"""Command-line interface: run a job, the producer or the consumer, or query the stored tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta
from typing import get_args

from kinledger.functions.dial_plans import DialPlans
from kinledger.operators.loading import ROWS_PER_STEP, MasterLoader
from kinledger.operators.named_tables import CatalogTables
from kinledger.plans.catalog import JOB_MODULES, JOBS, Job, discover_jobs
from kinledger.rules import ALL_RULES, STANDARD_RULES
from kinledger.session import build_session
from kinledger.sources.inputs import SCHEMAS
from kinledger.sources.scratch import scratch_scope
from kinledger.sources.warehouse import Warehouse
from kinledger.streaming.backlog import FILES_PER_TRIGGER, BacklogConsumer
from kinledger.streaming.consumers import consume_landing, consume_published
from kinledger.streaming.producer import publish_arriving_polls


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinledger").setLevel(logging.INFO)
    options.pop("command")(**options)


def list_jobs() -> None:
    """List the available jobs and their descriptions."""
    lines = []
    for module in JOB_MODULES:
        job_lines = [
            f"  {name:30}{_get_doc_summary(job)}"
            for name, job in discover_jobs(module).items()
        ]
        lines += [_get_doc_summary(module), *job_lines, ""]
    print("\n".join(lines), end="")


def run_job(job: Job, save: str | None, **arguments) -> None:
    """Run one job, and show its first rows or save the full result."""
    spark = build_session(f"kinledger {job.__name__}")
    with scratch_scope(spark):
        result = job(spark, **arguments)
        if save:
            result.write.parquet(save)
        else:
            result.show()


def produce(polls: str, landing: str, state: str, every: str | None) -> None:
    """Publish polled payloads to the landing folder as they arrive."""
    spark = build_session("kinledger producer")
    publish_arriving_polls(spark, polls, landing, state, every).awaitTermination()


def consume(
    landing: str,
    warehouse: str,
    dial_plans: str,
    every: str | None,
    all_rules: bool,
    merge: bool,
    validate_lines: bool,
    rows_per_step: int,
    wait_seconds: float | None,
    files_per_trigger: int,
    namespace: str | None,
) -> None:
    """Incrementally load batches from the landing folder into the master table."""
    spark = build_session("kinledger consumer")
    loader = MasterLoader(
        Warehouse.at(spark, warehouse),
        DialPlans.from_table(
            spark.read.schema(SCHEMAS["dial_plans"]).parquet(dial_plans)
        ),
        rules=ALL_RULES if all_rules else STANDARD_RULES,
        batch_by_batch=True,
        only_unmatched_found=merge,
        rows_per_step=rows_per_step,
        publish=(
            CatalogTables(spark, warehouse, namespace).refresh if namespace else None
        ),
    )
    if wait_seconds is not None:
        trigger_interval = every and spark.sql(f"SELECT INTERVAL {every}").first()[0]
        consumer = BacklogConsumer(
            landing, loader, warehouse, timedelta(seconds=wait_seconds)
        )
        consumer.run(files_per_trigger, trigger_interval)
        return
    start_stream = consume_landing if validate_lines else consume_published
    start_stream(spark, landing, loader, warehouse, every).awaitTermination()


def query(statement: str, warehouse: str) -> None:
    """Run Spark SQL against the staging, master and ledger tables."""
    spark = build_session("kinledger sql")
    Warehouse.at(spark, warehouse).register_views()
    spark.sql(statement).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(command), description=_get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", list_jobs)

    job_subparsers = add_command("run", run_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    produce_parser = add_command("produce", produce)
    produce_parser.add_argument(
        "--polls", required=True, help="folder of Parquet files of polls"
    )
    produce_parser.add_argument(
        "--state", required=True, help="folder for the producer's checkpoint"
    )

    consume_parser = add_command("consume", consume)
    consume_parser.add_argument(
        "--dial-plans", required=True, help="Parquet table of numbering plans"
    )
    for flag, help_text in {
        "--all-rules": "also match on four of the five core fields",
        "--merge": "let only unmatched records found an entity",
        "--validate-lines": "quarantine broken lines; for files that the producer did not write",
    }.items():
        consume_parser.add_argument(flag, action="store_true", help=help_text)
    for flag, arg_type, default, help_text in (
        (
            "--rows-per-step",
            int,
            ROWS_PER_STEP,
            "commit a backlog in steps of this many rows",
        ),
        (
            "--wait-seconds",
            float,
            None,
            "validate lines, and hold a batch this long for its files",
        ),
        (
            "--files-per-trigger",
            int,
            FILES_PER_TRIGGER,
            "files taken at a time while holding",
        ),
        (
            "--namespace",
            str,
            None,
            "keep the tables and two views current in the catalog",
        ),
    ):
        consume_parser.add_argument(
            flag, type=arg_type, default=default, help=help_text
        )

    sql_parser = add_command("sql", query)
    sql_parser.add_argument("statement")

    for stream_parser in (produce_parser, consume_parser):
        stream_parser.add_argument(
            "--landing", required=True, help="the landing folder"
        )
        stream_parser.add_argument(
            "--every", help='keep running at an interval such as "10 seconds"'
        )
    for warehouse_parser in (consume_parser, sql_parser):
        warehouse_parser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter after the Spark session."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=arg_type,
            default=parameter.default,
            required=parameter.default is parameter.empty,
        )
    parser.add_argument(
        "--save", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    parser.set_defaults(job=job)


def _get_doc_summary(obj) -> str:
    return inspect.getdoc(obj).partition("\n")[0]
