"""Approximate cosine nearest neighbours using inverted lists (IVF) and an adaptive dimension scan.

Each vector is assigned to the list of its nearest centroid. A query first scans its nearest list to
get a minimum score, then its other probed lists, where most candidates are pruned after a few
dimensions. Small lists are packed into buckets (the ``shelf`` column), and a query is sent to a
bucket once however many of its lists it probes. Neither side is broadcast: a bucket and its queries
are split into tiles of bounded size, so a skewed list is spread over many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinledger.functions.literals import collection_literal
from kinledger.llm.arrays import segment_ids, run_offsets, slice_by_weight
from kinledger.llm.corpus import sample_by_hash, id_column
from kinledger.llm.dimension_scan import Scan, to_scaled_matrix, l2_normalize
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import get_shuffle_partitions

# Approximate maximum number of vector components on each side of a tile.
TILE_VALUES = 2**20
# Maximum number of components in the sample, and minimum number of sampled vectors per centroid.
SAMPLE_VALUES = 2**23
SAMPLE_PER_LIST = 32
# Number of sampled vectors held out from clustering and used as queries to tune the probe count.
TUNING_QUERIES = 512
TUNING_NEIGHBOURS = 10
KMEANS_ITERATIONS = 10
# Hypothesis test constant recommended by Gao and Long.
PRUNING_EPSILON = 2.1


@dataclass(frozen=True)
class VectorIndex:
    """IVF index holding ``vec_id, embedding, list`` rows, list centroids and the probe count."""

    rows: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int


def build_index(
    vectors: DataFrame, recall: float = 0.97, sample_rows: int = 65_536
) -> VectorIndex:
    """Build an index over the valid rows of ``vec_id, embedding``.

    Centroids are fitted on at most ``sample_rows`` vectors. The probe count is the smallest that
    achieves ``recall`` against brute-force search on that sample.

    A row is skipped if its id is null, or its vector is null, is zero, has a null or non-finite
    component, or differs from the most common length. Ids are deduplicated by keeping the vector
    that sorts first. Empty input gives an empty index, and other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 1
    valid_vectors = _deduplicate_vectors(valid_vectors, dimensions)
    limit = max(1, min(sample_rows, SAMPLE_VALUES // dimensions))
    sample_table = sample_by_hash(valid_vectors, "vec_id", limit).toArrow()
    sample = l2_normalize(
        to_scaled_matrix(sample_table["embedding"], dimensions)
    ).astype(np.float32)

    num_holdout = min(TUNING_QUERIES, len(sample) // 4)
    num_lists = (
        min(math.isqrt(most_common["count"]), len(sample) // SAMPLE_PER_LIST)
        if most_common
        else 0
    )
    if num_lists > 1:
        centroids = _fit_centroids(sample[num_holdout:], num_lists)
        num_probes = _estimate_num_probes(
            sample[:num_holdout], sample[num_holdout:], centroids, recall
        )
    else:
        centroids = np.ones((1, dimensions), np.float32)
        num_probes = 1
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((dimensions, dimensions))
    )
    assigned = _assign_probes(valid_vectors, centroids, np.arange(len(centroids)), 0, 1)
    rows = materialize(assigned.selectExpr("vec_id", "embedding", "lists[0] AS list"))
    return VectorIndex(rows, centroids, rotation, num_probes)


def search(
    index: VectorIndex, queries: DataFrame, k: int, caution: float = PRUNING_EPSILON
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours.

    ``queries`` has ``vec_id, embedding`` and is filtered and deduplicated like the indexed rows. A
    query never matches its own id. ``score`` is the cosine similarity of the original vectors in
    double precision, and ties go to the smaller id. A query gets fewer than ``k`` rows only if the
    index has no more.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    scan = Scan(index.rotation, k, caution)
    num_lists = len(index.centroids)
    queries = materialize(
        _deduplicate_vectors(_filter_valid_vectors(queries), len(index.rotation))
    )
    buckets, bucket_chunks = _assign_lists_to_buckets(index)
    indexed = index.rows.withColumn(
        "shelf", F.get(collection_literal(buckets.tolist(), "array<int>"), "list")
    )

    def scan_lists(active_queries: DataFrame, first: int, stop: int) -> DataFrame:
        probes = _assign_probes(active_queries, index.centroids, buckets, first, stop)
        return _scan_tiles(indexed, bucket_chunks, probes, scan)

    def with_min_score(top_k: DataFrame) -> DataFrame:
        kth_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        return queries.join(kth_scores, "vec_id", "left")

    top_k = _select_top_k(scan_lists(queries.withColumn("floor", F.lit(-1.0)), 0, 1), k)
    # Queries with fewer than k neighbours after probing fall back to scanning all remaining lists.
    for first, stop, predicate in (
        (1, index.probes, "true"),
        (index.probes, num_lists, "floor IS NULL"),
    ):
        if first < stop:
            top_k = materialize(top_k)
            active_queries = materialize(
                with_min_score(top_k).filter(predicate).fillna({"floor": -1.0})
            )
            if not active_queries.isEmpty():
                top_k = _select_top_k(
                    top_k.drop("rank").union(scan_lists(active_queries, first, stop)), k
                )
    return top_k


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the fraction of true neighbours that ``search`` finds, or 1 if there are none.

    The ground truth comes from scanning every list with probabilistic pruning disabled.
    """
    exact = search(
        replace(index, probes=len(index.centroids)), queries, k, caution=math.inf
    )
    approximate = search(index, queries, k).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    joined = exact.join(approximate, ["query_id", "vec_id"], "left").fillna(
        {"found": 0}
    )
    return joined.agg(F.coalesce(F.avg("found"), F.lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = vectors["embedding"].cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.select(
        id_column(vectors, "vec_id"), embedding.alias("embedding")
    ).filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("embedding") == dimensions)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _nearest_lists(vectors: np.ndarray, centroids: np.ndarray, stop: int) -> np.ndarray:
    """Return the indices of each vector's ``stop`` nearest centroids, nearest first."""
    nearest = []
    for chunk in np.array_split(vectors, len(vectors) * len(centroids) // 2**22 + 1):
        distances = -chunk @ centroids.T
        order = (
            distances.argmin(axis=1)[:, None]
            if stop == 1
            else distances.argsort(kind="stable")
        )
        nearest.append(order[:, :stop])
    return np.concatenate(nearest)


def _fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Run spherical k-means, seeded with the first distinct vectors of a randomly ordered sample."""
    _, unique_idx = np.unique(
        sample[: SAMPLE_PER_LIST * lists // 4], axis=0, return_index=True
    )
    centroids = sample[np.sort(unique_idx)[:lists]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_lists(sample, centroids, 1).ravel()
        cluster_sums = np.array(
            [np.bincount(assignments, column, len(centroids)) for column in sample.T]
        ).T
        centroids = l2_normalize(cluster_sums + 1e-6 * centroids).astype(np.float32)
    return centroids


def _estimate_num_probes(
    queries: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    assignments = _nearest_lists(vectors, centroids, 1).ravel()
    list_ranks = _nearest_lists(queries, centroids, len(centroids)).argsort()
    neighbour_list_ranks = [
        ranks[
            assignments[
                np.argpartition(vectors @ -query, TUNING_NEIGHBOURS)[:TUNING_NEIGHBOURS]
            ]
        ]
        for query, ranks in zip(queries, list_ranks, strict=True)
    ]
    return int(np.quantile(neighbour_list_ranks, recall, method="higher")) + 1


def _assign_probes(
    vectors: DataFrame,
    centroids: np.ndarray,
    shelves: np.ndarray,
    first: int,
    stop: int,
) -> DataFrame:
    """Emit each row once per probed bucket (``shelf``), with the ``lists`` it probes there.

    A row probes the lists whose zero-based rank by centroid distance is in ``[first, stop)``.
    """
    probe_columns = {"shelf": F.lit(0), "lists": F.array(F.lit(0))}
    schema = vectors.withColumns(probe_columns).schema.toNullable()
    return vectors.mapInArrow(
        partial(_probe_batches, centroids, shelves, first, stop), schema
    )


def _probe_batches(
    centroids: np.ndarray,
    shelves: np.ndarray,
    first: int,
    stop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    dimensions = centroids.shape[1]
    chunk_size = max(1, TILE_VALUES // (dimensions * (stop - first)))
    for batch in batches:
        for chunk in (
            batch[start : start + chunk_size]
            for start in range(0, len(batch), chunk_size)
        ):
            nearest = _nearest_lists(
                to_scaled_matrix(chunk["embedding"], dimensions), centroids, stop
            )
            list_ids = np.sort(nearest[:, first:]).ravel().astype(np.int32)
            row_idx = np.arange(len(chunk)).repeat(stop - first)
            offsets = run_offsets(row_idx, shelves[list_ids])
            yield (
                chunk.take(row_idx[offsets[:-1]])
                .append_column(
                    "shelf", pa.array(shelves[list_ids[offsets[:-1]]], pa.int32())
                )
                .append_column("lists", pa.ListArray.from_arrays(offsets, list_ids))
            )


def _assign_lists_to_buckets(index: VectorIndex) -> tuple[np.ndarray, list[int]]:
    """Return each list's bucket and each bucket's chunk count.

    Buckets are sized so that even a small index is spread over all tasks.
    """
    num_lists, dimensions = index.centroids.shape
    list_sizes = dimensions * _row_counts(index.rows, "list", num_lists)
    capacity = min(TILE_VALUES, list_sizes.sum() // get_shuffle_partitions(index.rows))
    buckets = segment_ids(
        [span.stop - span.start for span in slice_by_weight(list_sizes, capacity)]
    )
    return buckets, _chunk_counts(np.bincount(buckets, list_sizes))


def _row_counts(rows: DataFrame, key_col: str, stop: int) -> np.ndarray:
    counts = dict(rows.groupBy(key_col).count().collect())
    return np.array([counts.get(key, 0) for key in range(stop)])


def _chunk_counts(sizes: np.ndarray) -> list[int]:
    return [math.ceil(size / TILE_VALUES) for size in sizes]


def _scan_tiles(
    indexed: DataFrame, bucket_chunks: list[int], probes: DataFrame, scan: Scan
) -> DataFrame:
    """Scan every pair of index chunk and query chunk within each bucket."""
    probe_sizes = len(scan.rotation) * _row_counts(probes, "shelf", len(bucket_chunks))
    chunk_counts = {
        "stored_piece": bucket_chunks,
        "query_piece": _chunk_counts(probe_sizes),
    }

    def group_by_tile(rows: DataFrame, partition_col: str):
        for chunk_col, per_bucket in chunk_counts.items():
            num_chunks = F.get(collection_literal(per_bucket, "array<int>"), "shelf")
            all_chunk_ids = F.explode(F.sequence(F.lit(0), num_chunks - 1))
            chunk_id = (
                F.pmod(F.hash("vec_id"), num_chunks)
                if chunk_col == partition_col
                else all_chunk_ids
            )
            rows = rows.filter(num_chunks > 0).withColumn(chunk_col, chunk_id)
        return rows.groupBy("shelf", *chunk_counts)

    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return scan.nearest(queries, candidates)

    tiles = group_by_tile(probes, "query_piece").cogroup(
        group_by_tile(indexed, "stored_piece")
    )
    return tiles.applyInArrow(scan_tile, "query_id bigint, vec_id bigint, score double")


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
