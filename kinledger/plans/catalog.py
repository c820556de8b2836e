"""Registry of jobs by name, for the CLI and other callers that select a job at runtime."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from kinledger.plans import (
    accounts,
    clusters,
    entities,
    estimates,
    exclusions,
    intake,
    learning,
    ledger,
    loads,
    match_reports,
    matching,
    monitoring,
    quality,
)

Job = Callable[..., DataFrame]

# Listed in pipeline order.
JOB_MODULES = [
    intake,
    quality,
    ledger,
    loads,
    matching,
    match_reports,
    entities,
    accounts,
    exclusions,
    monitoring,
    clusters,
    estimates,
    learning,
]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs (the public functions it defines), keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
