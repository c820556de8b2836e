"""Helpers for comparing Spark results with DuckDB queries and plain Python rows."""

import math
import os
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from kinledger.operators import (
    components,
    crowds,
    fuzzy_names,
    increments,
    master_index,
    pair_patterns,
    shared_keys,
    similar_records,
    skew,
    traversal,
)
from kinledger.plans import sql
from kinledger.sources import sizes
from kinledger.sources.inputs import SCHEMAS


def get_dataset_path(name: str) -> str:
    """Return the directory of a provided test dataset, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def lower_size_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower all size thresholds so a few hundred rows exercise the large-scale code paths."""
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "PIECE_ROWS", 8)
    monkeypatch.setattr(skew, "TILE_ROWS", 6)
    monkeypatch.setattr(skew, "within_broadcast_limit", lambda keys: keys.count() <= 3)
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 50)
    monkeypatch.setattr(components, "MIN_TASK_BYTES", 500)
    monkeypatch.setattr(crowds, "CROWDED_KEY_ENTITIES", 2)
    monkeypatch.setattr(crowds, "CROWDED_FOR_PAIRING", 2)
    monkeypatch.setattr(fuzzy_names, "LARGE_BLOCK", 2)
    monkeypatch.setattr(increments, "MAX_LABELS_IN_FILTER", 2)
    monkeypatch.setattr(master_index, "SMALL_LOAD_RECORDS", 20)
    monkeypatch.setattr(pair_patterns, "MAX_COMPARED_GROUP", 4)
    monkeypatch.setattr(shared_keys, "MAX_KEYS_PER_VALUE", 256)
    monkeypatch.setattr(similar_records, "CROWDED_BUCKET", 4)
    monkeypatch.setattr(traversal, "MAX_CLUSTER_IN_TASK", 6)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *(
                [_normalize_value(value) for value in c.to_pylist()]
                for c in table.columns
            )
        )
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries keyed by column name."""
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def query_shared_cte(cte: str, data_dir: str) -> list[dict]:
    """Return the rows of a shared CTE, such as ``clean``."""
    columns, rows = run_sql(
        sql.expand_includes(f"-- uses: {cte}\nSELECT * FROM {cte}"), data_dir
    )
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that a job's result matches the output of its reference SQL."""
    columns, expected = run_sql(sql.load_statement(job_name), data_dir)
    actual_df = result_df.drop(*sql.get_omitted_columns(job_name))
    assert actual_df.columns == columns
    assert_same_rows(collect_rows(actual_df), expected)


def snapshot_parquet_files(root: Path | str) -> dict[Path, bytes]:
    """Return the bytes of every Parquet file under ``root``, to verify that a run changed none."""
    return {
        path: path.read_bytes()
        for path in Path(root).rglob("*.parquet")
        if path.is_file()
    }


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
