"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

Texts are compared as sequences of lowercased words without punctuation. A seed is an n-gram of
``min_match`` words. Joining documents to benchmark items on their seeds gives an upper bound on how
much of an item a document can cover. If that bound meets the threshold, the longest common run that
is still unmarked on both sides is repeatedly marked as a tile. Tiles can occur in any order, so an
item is detected even if its sentences are reordered or interleaved with other text.

The benchmark is processed in blocks of bounded size. Each is sent to the tasks, so document text is
never shuffled. Two optimizations avoid O(documents * items) work without changing the tiles.
Seeds shared by many items, such as template boilerplate, are assumed to match instead of being
joined, and each item is tiled only against the document spans that its seeds cover.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.llm.arrays import (
    SortedKeys,
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    segment_sums,
    slice_text_batches,
)
from kinledger.llm.corpus import ROW_KEY_TYPE, id_column, row_key, text_column, without
from kinledger.llm.words import KarpRabin, HashedWords, tokenize_alphanumeric
from kinledger.sources.scratch import materialize

# Maximum bytes of text in a benchmark block, excluding its largest item.
BLOCK_BYTES = 8 * 2**20
# Approximate number of document-item seed matches that a task processes at a time.
SEED_MATCHES = 2**20
# Seeds with more occurrences than this in a block skip the join where that cannot affect recall.
COMMON_SEED_PLACES = 32

_TILE_FIELDS = ["doc_word", "item_word", "words"]
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _TILE_FIELDS]))
_CONTAMINATION_SCHEMA = (
    f"key {ROW_KEY_TYPE}, n_items bigint, item_id bigint, coverage double, "
    "tiles array<struct<doc_word: bigint, item_word: bigint, words: bigint>>"
)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, coverage, tiles`` for each row of ``docs``.

    A document is contaminated if its tiles cover at least ``min_coverage`` of a benchmark item
    (``item_id, text``), and ``n_items`` counts those items. The last three columns describe the
    item with the highest coverage, with ties broken by lowest id, and are null for clean documents.
    Word positions in tiles are zero-based.

    Documents and items that are null, empty or shorter than ``min_match`` words never match. Texts
    are never truncated. Duplicate items count once. Duplicate documents and documents with null ids
    each get their own row. An empty benchmark leaves all documents clean, an empty corpus produces
    an empty result, and extra columns are ignored.
    """
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage", "tiles"))
    matches_per_doc = (
        _find_contamination(docs, benchmark, min_match, min_coverage)
        .distinct()
        .groupBy("key")
        .agg(F.sum("n_items").alias("n_items"), best_match.alias("best"))
    )
    doc_keys = docs.select(row_key(docs).alias("key"))
    return doc_keys.join(materialize(matches_per_doc), "key", "left").select(
        F.col("key.id").alias("doc_id"),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the rows that ``contamination_report`` would flag, preserving all columns."""
    contaminated = _find_contamination(docs, benchmark, min_match, min_coverage)
    return without(docs, row_key(docs), contaminated.select("key"))


def greedy_tiles(
    doc: np.ndarray, item: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``doc_word, item_word, words`` for each tile, breaking length ties by earliest start."""
    sequences = _MarkedSequence(doc), _MarkedSequence(item)
    tiles, max_length = [], min(len(doc), len(item))
    while length := _longest_match(*sequences, min_match, max_length):
        (doc_starts, doc_hashes), (item_starts, item_hashes) = (
            s.windows(length) for s in sequences
        )
        doc_starts_by_hash = {}
        for i in np.flatnonzero(np.isin(doc_hashes, item_hashes))[::-1]:
            doc_starts_by_hash.setdefault(doc_hashes[i], []).append(int(doc_starts[i]))
        for item_pos, item_hash in zip(item_starts.tolist(), item_hashes, strict=True):
            while doc_starts_by_hash.get(item_hash) and sequences[1].is_free(
                item_pos, length
            ):
                doc_pos = doc_starts_by_hash[item_hash].pop()
                is_match = np.array_equal(
                    doc[doc_pos : doc_pos + length], item[item_pos : item_pos + length]
                )
                if is_match and sequences[0].is_free(doc_pos, length):
                    sequences[0].mark(doc_pos, length)
                    sequences[1].mark(item_pos, length)
                    tiles.append((doc_pos, item_pos, length))
        max_length = length - 1
    return tiles


class _MarkedSequence:
    """A word sequence that tracks which words are tiled. Tiles must be marked longest first."""

    def __init__(self, words: np.ndarray):
        self._hashes = KarpRabin(words)
        self._marked = np.zeros(len(words), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all unmarked windows of ``length`` words."""
        marked_cumsum = np.append(0, np.cumsum(self._marked))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, self._hashes.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        return not (self._marked[start] or self._marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True


def _longest_match(
    doc: _MarkedSequence, item: _MarkedSequence, min_length: int, max_length: int
) -> int:
    """Return the length of the longest common unmarked run within the bounds, or 0 if none."""
    best_length, length = 0, max_length
    while min_length <= max_length:
        if set(item.windows(length)[1].tolist()).isdisjoint(
            doc.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2 if best_length else min_length
    return best_length


class _SeedIndex:
    """Inverted index from each distinct seed to its word positions in a benchmark block."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.item_ids = items["item_id"].combine_chunks()
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        self._words = words.hashes
        self._firsts = words.offsets
        self._lengths = words.counts
        self._item_at = segment_ids(self._lengths).astype(np.int32)
        starts, hashes = self._seeds_of(words)
        skipped = self._waived(starts, hashes)
        added_coverage = _incremental_coverage(starts[skipped], min_match)
        self._credit = np.bincount(
            self._item_at[starts[skipped]], added_coverage, len(items)
        )
        starts = np.delete(starts, skipped)
        hashes = np.delete(hashes, skipped)
        order = np.argsort(hashes)
        self._places = starts[order]
        self._offsets = run_offsets(hashes[order])
        self._seeds = SortedKeys(hashes[order][self._offsets[:-1]])

    def words_of(self, item_idx: int) -> np.ndarray:
        """Return the word hashes of an item."""
        return self._words[self._firsts[item_idx] : self._firsts[item_idx + 1]]

    def candidates(self, docs: HashedWords) -> Iterator[tuple[int, int]]:
        """Yield sorted (document, item) index pairs whose shared seeds may reach ``min_coverage``."""
        starts, hashes = self._seeds_of(docs)
        hits, seed_idx = self._seeds.find(hashes)
        stride = len(self._item_at) + 1
        hit_docs = np.searchsorted(docs.offsets, starts[hits], "right") - 1
        hit_docs, seed_idx = np.divmod(distinct(hit_docs * stride + seed_idx), stride)
        n_matches = self._offsets[seed_idx + 1] - self._offsets[seed_idx]
        doc_offsets = run_offsets(hit_docs)
        for span in slice_by_weight(
            segment_sums(n_matches, doc_offsets, np.int64), SEED_MATCHES
        ):
            rows = slice(doc_offsets[span.start], doc_offsets[span.stop])
            positions = self._places[
                concat_ranges(self._offsets[seed_idx[rows]], n_matches[rows])
            ]
            match_keys = np.sort(
                np.repeat(hit_docs[rows], n_matches[rows]) * stride + positions
            )
            doc_idx = match_keys // stride
            item_idx = self._item_at[match_keys % stride]
            pair_offsets = run_offsets(doc_idx, item_idx)
            doc_idx = doc_idx[pair_offsets[:-1]]
            item_idx = item_idx[pair_offsets[:-1]]
            n_covered = (
                segment_sums(
                    _incremental_coverage(match_keys, self.min_match), pair_offsets
                )
                + self._credit[item_idx]
            )
            is_candidate = n_covered / self._lengths[item_idx] >= self.min_coverage
            yield from zip(
                doc_idx[is_candidate].tolist(),
                item_idx[is_candidate].tolist(),
                strict=True,
            )

    def _seeds_of(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.min_match + 1, 0)
        )
        return starts, KarpRabin(words.hashes).of(starts, self.min_match)

    def _waived(self, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of frequent seeds that can safely skip the join.

        For each item, skip as many as possible while their coverage stays below ``min_coverage``.
        """
        _, seed_idx, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        frequent = np.flatnonzero(counts[seed_idx] > COMMON_SEED_PLACES)
        item_idx = self._item_at[starts[frequent]]
        coverage_cumsum = lengths_to_offsets(
            _incremental_coverage(starts[frequent], self.min_match)
        )
        item_offsets = run_offsets(item_idx)
        n_covered = coverage_cumsum[1:] - coverage_cumsum[item_offsets[:-1]].repeat(
            np.diff(item_offsets)
        )
        return frequent[n_covered / self._lengths[item_idx] < self.min_coverage]


class _IndexedDocument:
    """A word sequence with a sorted seed index, so that tiling an item avoids a full scan."""

    def __init__(self, words: np.ndarray, min_match: int):
        self._words, self._min_match = words, min_match
        seeds = self._seeds_of(words)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[tuple[int, int, int]]:
        """Compute the document's ``greedy_tiles`` from only the spans sharing a seed with ``item``."""
        item_seeds = distinct(self._seeds_of(item))
        low, high = (
            np.searchsorted(self._seeds, item_seeds, side) for side in ("left", "right")
        )
        starts = np.sort(self._starts[concat_ranges(low, high - low)])
        added_coverage = _incremental_coverage(starts, self._min_match)
        positions = concat_ranges(
            starts + self._min_match - added_coverage, added_coverage
        )
        # Insert a zero sentinel, which represents no word, so that tiles cannot span omitted text.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt, positions = np.insert(self._words[positions], gaps, 0), np.insert(
            positions, gaps, -1
        )
        tiles = greedy_tiles(excerpt, item, self._min_match)
        return [
            (int(positions[excerpt_pos]), item_pos, length)
            for excerpt_pos, item_pos, length in tiles
        ]

    def _seeds_of(self, words: np.ndarray) -> np.ndarray:
        return KarpRabin(words).of(
            np.arange(len(words) - self._min_match + 1), self._min_match
        )


def _incremental_coverage(starts: np.ndarray, min_match: int) -> np.ndarray:
    """Count the words each seed covers beyond the preceding seeds. ``starts`` must be sorted."""
    return np.minimum(np.diff(starts, prepend=-min_match), min_match)


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return a materialized row for each document and each ``block`` in which it matches an item."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A tile needs at least one word, and coverage lies above 0 and up to 1"
        )
    texts = docs.select(row_key(docs).alias("key"), text_column(docs))
    matches = None
    for block_id, items in enumerate(_partition_benchmark(benchmark)):
        tile_func = partial(_tile_batches, _SeedIndex(items, min_match, min_coverage))
        block_matches = materialize(
            texts.mapInArrow(tile_func, _CONTAMINATION_SCHEMA)
        ).withColumn("block", F.lit(block_id))
        matches = block_matches if matches is None else matches.union(block_matches)
    return matches


def _partition_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks, each sorted by id.

    The block count grows until every block, excluding its largest item, fits in ``BLOCK_BYTES``.
    """
    items = benchmark.select(
        id_column(benchmark, "item_id"), text_column(benchmark)
    ).distinct()
    item_size = F.octet_length("text") + 8
    n_blocks = 1
    while True:
        block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_sizes = items.groupBy(block_col).agg(
            (F.sum(item_size) - F.max(item_size)).alias("load")
        )
        max_block_size = block_sizes.agg(F.max("load")).first()[0] or 0
        if max_block_size <= BLOCK_BYTES:
            break
        n_blocks = n_blocks * max_block_size // BLOCK_BYTES + 1
    for block_id in range(n_blocks):
        sort_keys = [("item_id", "ascending"), ("text", "ascending")]
        yield items.filter(block_col == block_id).toArrow().sort_by(
            sort_keys, null_placement="at_start"
        )


def _tile_batches(
    index: _SeedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each contaminated document's match count and best match, taking the first on a tie."""
    for batch in slice_text_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        results = []
        for doc_idx, pairs in groupby(index.candidates(words), itemgetter(0)):
            hashes = words.hashes[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            if matches := list(
                _find_covered_items(index, hashes, map(itemgetter(1), pairs))
            ):
                results.append(
                    (doc_idx, len(matches), *max(matches, key=itemgetter(1)))
                )
        if results:
            doc_indices, counts, item_indices, coverages, tilings = map(
                list, zip(*results, strict=True)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(doc_indices),
                    "n_items": counts,
                    "item_id": index.item_ids.take(item_indices),
                    "coverage": coverages,
                    "tiles": pa.array(tilings, _TILES_TYPE),
                }
            )


def _find_covered_items(
    index: _SeedIndex, doc_words: np.ndarray, item_indices: Iterator[int]
) -> Iterator[tuple[int, float, list[tuple[int, int, int]]]]:
    """Yield the index, coverage and tiles of each candidate item that reaches ``min_coverage``."""
    document = _IndexedDocument(doc_words, index.min_match)
    for item_idx in item_indices:
        tiles = document.tiles(index.words_of(item_idx))
        coverage = sum(length for _, _, length in tiles) / len(index.words_of(item_idx))
        if coverage >= index.min_coverage:
            yield item_idx, coverage, tiles
