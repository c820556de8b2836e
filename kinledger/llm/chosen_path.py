"""Executor-side steps of the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each text is
reduced to a MinHash signature of ``TOKENS`` tokens. A tree node samples ``1 / threshold`` token
positions on average, and has one child for each value its members have at those positions. A pair
at the threshold therefore shares one child in expectation, so its collision probability decays
slowly with depth, while dissimilar pairs are separated quickly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from kinledger.llm.arrays import (
    group_offsets,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    text_bytes,
    slice_text_batches,
    align_batches_to_groups,
)
from kinledger.llm.words import KarpRabin, tokenize_whitespace
from kinledger.operators.in_task import label_components

TOKENS = 128
# Number of tree levels that members descend between shuffles.
LEVELS_PER_PASS = 4
# The tree count is chosen to reach the target recall for pairs that must descend to this depth.
PLANNED_DEPTH = 8
# Maximum number of members in a leaf node, where all signatures are compared pairwise.
LEAF_SIZE = 64
# Number of shingles per matrix product when computing intersection sizes.
SHINGLES_PER_PRODUCT = 4_096

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class JoinPlan:
    """Join parameters: match criteria, tree count and minimum matching tokens for a candidate."""

    shingle_words: int
    threshold: Fraction
    trees: int
    min_agreement: int

    @classmethod
    def for_recall(
        cls, shingle_words: int, threshold: float, recall: float
    ) -> "JoinPlan":
        """Build a plan that finds a pair exactly at the threshold with probability ``recall``."""
        if shingle_words < 1 or not 0.5 <= threshold <= 1 or not 0 < recall < 1:
            raise ValueError(
                "Needed: a word or more, a threshold of 0.5 to 1, a recall below 1"
            )
        agreement = np.arange(TOKENS + 1)
        binomial_coeffs = np.array([float(math.comb(TOKENS, n)) for n in agreement])
        pmf = (
            binomial_coeffs
            * threshold**agreement
            * (1 - threshold) ** (TOKENS - agreement)
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 100))
        base_splits, p_extra_split = divmod(1 / threshold, 1)
        p_collision = (agreement >= min_agreement).astype(float)
        for _ in range(PLANNED_DEPTH):
            p_miss = 1 - p_collision * agreement / TOKENS
            p_collision = 1 - p_miss**base_splits * (
                1 - p_extra_split + p_extra_split * p_miss
            )
        n_trees = next(
            n for n in count(1) if pmf @ (1 - p_collision) ** n <= 1 - recall
        )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        return cls(shingle_words, exact_threshold, n_trees, min_agreement)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text and the offsets that delimit them."""
    words = tokenize_whitespace(texts)
    widths = np.minimum(words.counts, width)
    counts = words.counts - widths + (widths > 0)
    shingles = KarpRabin(words.hashes).of(
        concat_ranges(words.offsets[:-1], counts), widths.repeat(counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_offsets = run_offsets(segment_ids(counts), shingles)
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def shingle_lists(plan: JoinPlan, texts: pa.Array) -> pa.Array:
    """Return the shingle set of each text as a list of int64 hashes."""
    shingles, offsets = shingle_sets(texts, plan.shingle_words)
    return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))


def sign(plan: JoinPlan, batches: Batches) -> Batches:
    """Replace ``text`` with its shingle set's size, 128-bit fingerprint and MinHash signature."""
    multipliers = mix64(np.arange(TOKENS)).astype(np.uint32) | np.uint32(1)
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], plan.shingle_words)
        sizes, shingles32 = np.diff(offsets), shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        signatures = np.zeros((len(batch), TOKENS), np.uint16)
        minhashes = [
            np.minimum.reduceat(shingles32 * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[sizes > 0] = np.stack(minhashes, axis=1).astype(np.uint16)
        hash_sums = [
            segment_sums(hashes, offsets, np.uint64)
            for hashes in (shingles, mix64(shingles))
        ]
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(sizes))
            .append_column(
                "fingerprint", _matrix_to_binary(np.stack(hash_sums, axis=1))
            )
            .append_column("signature", _matrix_to_binary(signatures))
        )


def descend(plan: JoinPlan, batches: Batches) -> Batches:
    """Yield ``node, member`` rows ``LEVELS_PER_PASS`` levels below each input row's ``node``.

    If the input has no ``node`` column, start from the root of every tree.
    """
    for batch in batches:
        rows = np.arange(len(batch))
        signatures = _decode_signatures(batch["signature"])
        if "node" in batch.column_names:
            nodes = batch["node"].to_numpy().view(np.uint64)
        else:
            nodes = np.tile(mix64(np.arange(plan.trees)), len(rows))
            rows = rows.repeat(plan.trees)
        for _ in range(LEVELS_PER_PASS):
            nodes, rows = _split_nodes(plan, nodes, rows, signatures)
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "member": batch["member"].take(rows)}
        )


def estimate_node_density(plan: JoinPlan, sample: pa.Table) -> pa.Table:
    """Estimate whether a node is dense from a sample of its members, returning ``node, dense``."""
    signatures = _decode_signatures(
        sample.sort_by("member")["signature"].combine_chunks()
    )
    return pa.table(
        {"node": sample["node"][:1], "dense": [_is_dense(plan, signatures)]}
    )


def finish_trees(plan: JoinPlan, batches: Batches) -> Batches:
    """Split nodes until only leaves and dense nodes remain, and yield the candidate groups.

    Input must be sorted by node and member. Each connected component of candidates in a leaf forms
    a group, as does each dense node, since further splitting would not separate its members. A
    group is identified by its minimum member, the ``anchor``.
    """
    for batch in align_batches_to_groups(batches, "node"):
        nodes = batch["node"].to_numpy().view(np.uint64)
        rows = np.arange(len(batch))
        signatures = _decode_signatures(batch["signature"])
        members = batch.select(["member", "n_bytes"])
        while len(rows):
            offsets = run_offsets(nodes)
            sizes = np.diff(offsets)
            needs_split = np.repeat(sizes > LEAF_SIZE, sizes)
            n_following = np.repeat(offsets[1:], sizes) - 1 - np.arange(len(rows))
            anchors = _connect_leaves(
                plan, signatures[rows], n_following * ~needs_split
            )
            for node_idx in np.flatnonzero(sizes > LEAF_SIZE):
                span = slice(offsets[node_idx], offsets[node_idx + 1])
                if _is_dense(plan, signatures[rows[span]]):
                    anchors[span], needs_split[span] = span.start, False
            is_grouped = np.bincount(anchors)[anchors] > 1
            anchor_ids = batch["member"].take(rows[anchors[is_grouped]])
            yield members.take(rows[is_grouped]).append_column("anchor", anchor_ids)
            nodes, rows = _split_nodes(
                plan, nodes[needs_split], rows[needs_split], signatures
            )
            order = np.argsort(nodes, kind="stable")
            nodes, rows = nodes[order], rows[order]


def confirm_links(plan: JoinPlan, batches: Batches) -> Batches:
    """Verify the candidates within each ``tile`` by exact Jaccard similarity.

    For each connected component, yield an edge to its ``hub`` from each of its other documents.
    """
    for batch in align_batches_to_groups(batches, "tile"):
        hubs = np.arange(len(batch))
        for start, stop in pairwise(group_offsets(batch, "tile").tolist()):
            shingles, offsets = shingle_sets(
                batch["text"][start:stop], plan.shingle_words
            )
            sizes = np.diff(offsets)
            intersection = _intersection_sizes(shingles, sizes)
            union = sizes[:, None] + sizes - intersection
            is_match = (
                intersection * plan.threshold.denominator
                >= union * plan.threshold.numerator
            )
            hubs[start:stop] = start + label_components(
                len(sizes), *np.nonzero(np.triu(is_match, 1))
            )
        non_hubs = np.flatnonzero(hubs != np.arange(len(batch)))
        doc_ids = batch["doc_id"]
        yield pa.record_batch(
            {"node": doc_ids.take(non_hubs), "hub": doc_ids.take(hubs[non_hubs])}
        )


def _split_nodes(
    plan: JoinPlan, nodes: np.ndarray, rows: np.ndarray, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign rows to child nodes one level down.

    A node's hash determines its split positions, so its members need not be co-located.
    """
    base_splits, p_extra_split = divmod(1 / plan.threshold, 1)
    n_splits = base_splits + ((nodes >> np.uint64(40)) < int(p_extra_split * 2**24))
    split_hashes = mix64(
        nodes.repeat(n_splits) + concat_ranges(1, n_splits).view(np.uint64)
    )
    rows = rows.repeat(n_splits)
    return (
        mix64(
            split_hashes ^ signatures[rows, split_hashes.view(np.int64) & (TOKENS - 1)]
        ),
        rows,
    )


def _connect_leaves(
    plan: JoinPlan, signatures: np.ndarray, n_following: np.ndarray
) -> np.ndarray:
    """Label each row with the minimum row index in its connected component of candidate pairs.

    Row ``i`` is compared with the next ``n_following[i]`` rows.
    """
    rows = np.arange(len(n_following))
    left, right = [rows[:0]], [rows[:0]]
    for distance in range(1, n_following.max() + 1):
        rows = rows[n_following[rows] >= distance]
        agreement = (signatures[rows] == signatures[rows + distance]).sum(
            axis=1, dtype=np.uint8
        )
        left.append(rows[agreement >= plan.min_agreement])
        right.append(left[-1] + distance)
    return label_components(
        len(n_following), np.concatenate(left), np.concatenate(right)
    )


def _is_dense(plan: JoinPlan, signatures: np.ndarray) -> bool:
    """Return whether adjacent members, given in hash order, reach ``min_agreement`` on average."""
    total_agreement = np.count_nonzero(signatures[1:] == signatures[:-1])
    return bool(total_agreement >= plan.min_agreement * (len(signatures) - 1))


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute exact pairwise set intersection sizes using incidence matrix products."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = segment_ids(sizes)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    offsets = lengths_to_offsets(doc_freqs)
    for start in range(0, len(doc_freqs), SHINGLES_PER_PRODUCT):
        columns = segment_ids(doc_freqs[start : start + SHINGLES_PER_PRODUCT])
        incidence = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        incidence[rows[offsets[start] :][: len(columns)], columns] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast("binary")


def _decode_signatures(column: pa.Array) -> np.ndarray:
    return text_bytes(column)[0].view(np.uint16).reshape(-1, TOKENS)
