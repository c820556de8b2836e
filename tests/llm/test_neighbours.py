"""Test approximate nearest-neighbour search against brute-force k-NN."""

import math
from dataclasses import replace

import numpy as np
import pytest

from kinledger.llm import neighbours
from kinledger.llm.dimension_scan import Scan
from kinledger.llm.neighbours import build_index, measure_recall, search
from tests.llm.made_up import with_clashing_columns
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", list(rows))
    )


def brute_force_knn(matrix, query_ids, k):
    norms = np.linalg.norm(matrix, axis=1)
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_ids = [int(n) for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        yield from (
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(top_ids, 1)
        )


@pytest.mark.parametrize("spread", [0, 3])
def test_reaches_target_recall_with_and_without_clusters(spark, spread):
    rng = np.random.default_rng(spread)
    matrix = rng.normal(size=(3_000, 70))
    matrix += spread * rng.normal(size=(30, 70))[rng.integers(30, size=3_000)]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, sample_rows=1_500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.rows.count() == 3_000 and index.probes < len(index.centroids) / (
        1 + spread
    )
    actual = {
        (q, n): score for q, _, n, score in collect_rows(search(index, queries_df, 5))
    }
    expected = {
        (q, n): score
        for q, _, n, score in brute_force_knn(matrix, range(0, 3_000, 20), 5)
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
    assert measure_recall(index, queries_df, 5) == pytest.approx(
        len(hits) / len(expected)
    )


def test_duplicate_vectors_are_tiled_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_VALUES", 20 * 8)
    matrix = np.random.default_rng(0).normal(size=(600, 8))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 6 = 0"), 3)
    assert_same_rows(
        collect_rows(result_df), brute_force_knn(matrix, range(0, 600, 6), 3)
    )


def test_probes_more_lists_when_fewer_than_k_neighbours_are_found(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 4))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = search(
        replace(build_index(vectors_df), probes=1), vectors_df.filter("vec_id = 0"), 500
    )
    assert_same_rows(collect_rows(result_df), brute_force_knn(matrix, [0], 500))


def test_query_is_assigned_once_per_bucket_and_scans_only_probed_lists(spark):
    matrix = np.random.default_rng(0).normal(size=(2_000, 12))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = replace(build_index(vectors_df), probes=20)
    buckets, _ = neighbours._assign_lists_to_buckets(index)
    assignments_df = neighbours._assign_probes(
        index.rows.filter("vec_id = 0"), index.centroids, buckets, 0, 20
    )
    probed_lists = np.argsort(-index.centroids @ matrix[0])[:20]
    assert assignments_df.count() == len({*buckets[probed_lists]}) < 20

    candidate_ids = {
        n
        for n, list_id in collect_rows(index.rows, "vec_id", "list")
        if list_id in probed_lists
    }
    nearest_ids = [
        n for _, _, n, _ in brute_force_knn(matrix, [0], 2_000) if n in candidate_ids
    ][:700]
    result_df = search(index, vectors_df.filter("vec_id = 0"), 700)
    assert_same_rows(
        collect_rows(result_df, "rank", "vec_id"), enumerate(nearest_ids, 1)
    )


def test_prunes_candidate_using_only_leading_dimensions():
    query, candidate = np.zeros((2, 1, 256))
    query[0, -1] = candidate[0, -1] = 1
    candidate[0, 0] = 0.1
    for pruning_margin, expected_count in ((2.1, 0), (math.inf, 1)):
        scan = Scan(np.eye(256), 1, pruning_margin)
        rows, _ = scan._survivors(
            *map(scan._column_blocks, (query, candidate)), np.array([0.02])
        )
        assert len(rows) == expected_count


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0] * 3,
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])]
    )
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3)"), 5
    )
    assert_same_rows(collect_rows(result_df), [(1, 1, 2, 0.6), (1, 2, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert search(build_index(vectors_df), vectors_df, 5).isEmpty()
