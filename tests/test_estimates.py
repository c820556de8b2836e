"""Test that approximate results stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from kinledger.plans import estimates
from tests.brute_force import key_of
from tests.made_up import batch
from tests.support import (
    collect_rows,
    run_sql,
    query_shared_cte,
    snapshot_parquet_files,
    get_dataset_path,
)


@pytest.fixture(scope="module")
def many_accounts(spark, tmp_path_factory):
    """Write a synthetic feed with some nulls and a cardinality well above sketch capacity."""
    data_dir = tmp_path_factory.mktemp("many_accounts")
    df = spark.range(200_000).selectExpr(
        "id",
        "if(id % 11 > 0, id % 150000, NULL) AS userid",
        "nullif(string(least(id % 9, 3)), '0') AS skinid",
        "string(id % 70001) AS first_name",
        "'Example' AS last_name",
        "nullif(string(id % 3), '0') AS dob",
        "string(id % 7) AS ip_address",
        "string(floor(log10(id + 1) * 1.5)) AS batch",
    )
    df.union(df.filter(F.col("id") < 30_000)).write.parquet(
        f"{data_dir}/user_feed.parquet"
    )
    return str(data_dir)


def assert_estimates_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that each row's key and count match exactly and its estimates are within tolerance."""
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)


@pytest.mark.parametrize("tables", ["many_accounts", "odd_dir"])
def test_distinct_customers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact = run_sql(
        """SELECT coalesce(brand, 'ALL'), count(*), count(DISTINCT userid),
                  count(DISTINCT (first_name, last_name, dob))
                      FILTER (first_name || last_name || dob IS NOT NULL),
                  count(DISTINCT ip_address)
           FROM (SELECT *, coalesce(skinid, 'UNKNOWN') AS brand FROM user_feed)
           GROUP BY ROLLUP (brand)""",
        data_dir,
    )
    assert_estimates_close(
        collect_rows(
            estimates.approx_distinct_customers(spark, data_dir).drop("grain")
        ),
        exact,
    )


@pytest.mark.parametrize("tables", ["many_accounts", "odd_dir"])
def test_cumulative_accounts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, exact = run_sql(
        """SELECT batch, count(*), count(DISTINCT userid),
                  (SELECT count(DISTINCT userid) FROM user_feed e WHERE e.batch <= f.batch)
           FROM user_feed f GROUP BY batch""",
        data_dir,
    )
    assert_estimates_close(
        collect_rows(estimates.approx_cumulative_accounts(spark, data_dir)), exact
    )


def test_prefilter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    data_dir = get_dataset_path("sf0.01")
    candidates = collect_rows(
        estimates.approx_match_prefilter(spark, data_dir, str(tmp_path))
    )
    matched_keys = set(map(key_of, query_shared_cte("matches", data_dir)))
    unmatched_keys = (
        set(map(key_of, query_shared_cte("records", data_dir))) - matched_keys
    )
    assert matched_keys <= {row[:2] for row in candidates}
    assert len(candidates) - len(matched_keys) <= 0.02 * len(unmatched_keys)
    filter_bytes = sum(map(len, snapshot_parquet_files(tmp_path).values()))
    assert filter_bytes < 4 * len(query_shared_cte("stored_keys", data_dir))


def test_prefilter_has_no_false_negatives_on_edge_cases(spark, odd_dir, as_large):
    candidates = collect_rows(
        estimates.approx_match_prefilter(spark, odd_dir), "batch", "id"
    )
    assert len(candidates) == len(set(candidates))
    assert set(map(key_of, query_shared_cte("matches", odd_dir))) <= set(candidates)
    empty_record_key = (batch(20), 900)
    assert empty_record_key not in candidates
