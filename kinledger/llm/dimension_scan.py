"""Batched nearest neighbour scan over inverted lists, with early pruning of candidates.

See Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient
distance comparison operations" (2023). After a random rotation, the squared distance over the first
d of D dimensions is close to d / D of the full squared distance. Vectors are stored in column
blocks, and after each block a candidate is pruned if its partial distance rejects the hypothesis
that it is as near as the query's current k-th neighbour. The remaining candidates are scored on
the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinledger.llm.arrays import distinct, segment_ids, concat_ranges, run_offsets

BLOCK_COLUMNS = 16
# Maximum number of queries and candidates compared in one step.
QUERIES_PER_STEP = 512
CANDIDATES_PER_STEP = 2_048
# A dense matrix product is cheaper while more than this fraction of a step's pairs is unpruned.
DENSE_FRACTION = 0.05
# Allows for float32 rounding error in distances, so that ties are not pruned.
ROUNDING_TOLERANCE = 1e-4


class _Candidates(NamedTuple):
    ids: np.ndarray
    lists: np.ndarray
    vectors: np.ndarray
    blocks: np.ndarray


@dataclass(frozen=True)
class Scan:
    """Top-k scan over rotated vectors. A higher ``caution`` makes pruning more conservative."""

    rotation: np.ndarray
    k: int
    caution: float

    def nearest(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return ``query_id, vec_id, score`` for each query's top candidates reaching its ``floor``.

        A query is compared only with candidates whose ``list`` is in its ``lists``.
        """
        prepared = self._laid_out(candidates)
        results = [(prepared.ids[:0], prepared.ids[:0], np.zeros(0))]
        for start in range(0, len(queries), QUERIES_PER_STEP):
            results.append(
                self._search(queries.slice(start, QUERIES_PER_STEP), prepared)
            )
        columns = [np.concatenate(column) for column in zip(*results, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    def _search(
        self, queries: pa.Table, candidates: _Candidates
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan the probed lists, raising each query's minimum score as its top k improves."""
        ids, list_ids, candidate_vectors, blocks = candidates
        query_ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy().copy()
        query_vectors = to_scaled_matrix(queries["embedding"], len(self.rotation))
        query_blocks = self._column_blocks(query_vectors)
        rows = np.zeros(0, int)
        cols = np.zeros(0, int)
        scores = np.zeros(0)
        for query_idx, chunk in _steps(queries["lists"], list_ids):
            bounds = 2 - 2 * min_scores[query_idx] + ROUNDING_TOLERANCE
            new_rows, new_cols = self._survivors(
                query_blocks[:, query_idx], blocks[:, chunk], bounds
            )
            new_rows = query_idx[new_rows]
            new_cols = chunk.start + new_cols
            not_self = query_ids[new_rows] != ids[new_cols]
            new_rows = new_rows[not_self]
            new_cols = new_cols[not_self]
            rows = np.append(rows, new_rows)
            cols = np.append(cols, new_cols)
            scores = np.append(
                scores,
                _cosine_similarities(
                    query_vectors, new_rows, candidate_vectors, new_cols
                ),
            )
            order = np.lexsort((ids[cols], -scores, rows))
            ranks = concat_ranges(1, np.diff(run_offsets(rows[order])))
            kth = order[ranks == self.k]
            top_k = order[ranks <= self.k]
            min_scores[rows[kth]] = np.maximum(min_scores[rows[kth]], scores[kth])
            rows = rows[top_k]
            cols = cols[top_k]
            scores = scores[top_k]
        return query_ids[rows], ids[cols], scores

    def _survivors(
        self, query_blocks: np.ndarray, candidate_blocks: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) indices not pruned by the query's squared distance bound."""
        dims_seen = BLOCK_COLUMNS * np.arange(1, len(query_blocks) + 1)
        scales = np.minimum(
            dims_seen
            / len(self.rotation)
            * (1 + self.caution / np.sqrt(dims_seen)) ** 2,
            1,
        )
        steps = zip(
            query_blocks,
            candidate_blocks,
            np.outer(scales, bounds).astype(np.float32),
            strict=True,
        )
        partial_dist = np.zeros(
            (query_blocks.shape[1], candidate_blocks.shape[1]), np.float32
        )
        active = np.ones(partial_dist.shape, bool)
        for left, right, limits in steps:
            partial_dist += (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=1)
                - 2 * left @ right.T
            )
            active &= partial_dist <= limits[:, None]
            if np.count_nonzero(active) <= DENSE_FRACTION * active.size:
                break
        rows, cols = np.nonzero(active)
        partial_dist = partial_dist[rows, cols]
        for left, right, limits in steps:
            partial_dist += ((left[rows] - right[cols]) ** 2).sum(axis=1)
            active = partial_dist <= limits[rows]
            rows = rows[active]
            cols = cols[active]
            partial_dist = partial_dist[active]
        return rows, cols

    def _column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate the vectors into an array of shape (blocks, rows, columns)."""
        num_blocks = -(-len(self.rotation) // BLOCK_COLUMNS)
        padded = np.zeros((len(vectors), num_blocks * BLOCK_COLUMNS), np.float32)
        padded[:, : len(self.rotation)] = l2_normalize(vectors) @ self.rotation
        return (
            padded.reshape(len(vectors), num_blocks, BLOCK_COLUMNS)
            .swapaxes(0, 1)
            .copy()
        )

    def _laid_out(self, candidates: pa.Table) -> _Candidates:
        """Sort the candidates by list and id, and build their column blocks.

        Only the first k + 1 identical vectors in a list are kept, as no others can be returned.
        """
        ids = candidates["vec_id"].to_numpy()
        list_ids = candidates["list"].to_numpy()
        vectors = to_scaled_matrix(candidates["embedding"], len(self.rotation))
        _, group_ids = np.unique(
            vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, list_ids, group_ids))
        keep_idx = order[
            concat_ranges(0, np.diff(run_offsets(group_ids[order], list_ids[order])))
            <= self.k
        ]
        keep_idx = keep_idx[np.lexsort((ids[keep_idx], list_ids[keep_idx]))]
        vectors = vectors[keep_idx]
        return _Candidates(
            ids[keep_idx], list_ids[keep_idx], vectors, self._column_blocks(vectors)
        )


def to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _steps(
    probes: pa.ChunkedArray, list_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each probed list, yield its query indices with growing slices of the sorted ``list_ids``."""
    probed_ids = pc.list_flatten(probes).to_numpy()
    query_of_probe = segment_ids(pc.list_value_length(probes).to_numpy())
    for list_id in distinct(probed_ids):
        list_start, list_end = np.searchsorted(list_ids, [list_id, list_id + 1])
        query_idx = query_of_probe[probed_ids == list_id]
        start = list_start
        while start < list_end:
            stop = min(
                start + min(max(3 * (start - list_start), 64), CANDIDATES_PER_STEP),
                list_end,
            )
            yield query_idx, slice(start, stop)
            start = stop


def _cosine_similarities(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    batch_size = max(1, 2**20 // left.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        a, b = left[rows[batch]], right[cols[batch]]
        norm_products = np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
        scores[batch] = (a * b).sum(axis=1) / norm_products
    return scores
