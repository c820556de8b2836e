"""Tests that every job with a reference SQL query returns the same result as that query.

The supplied tables exercise the code paths for small inputs. The synthetic edge-case tables run
with lowered size thresholds to exercise the paths for hot keys, large groups and shuffle joins.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from kinledger.plans import sql
from kinledger.plans.catalog import JOBS
from tests.support import assert_matches_sql, get_dataset_path, lower_size_thresholds


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def comparisons(request, spark, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    data_dir = {
        "supplied": get_dataset_path("sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }[request.param]
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(JOBS[name](spark.newSession(), data_dir), name, data_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        os.cpu_count()
    ) as pool:
        if request.param == "odd":
            lower_size_thresholds(patch)
        job_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare_with_sql, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
