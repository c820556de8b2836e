"""Small numpy and Arrow routines that the operators use inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, which keeps its arrays in the processor cache.
SLICE_BYTES = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the constants of SplitMix64."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each of the pieces that ``offsets`` cut all values into; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(edges)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches that weigh at most ``limit``; a heavier row stands alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text, none of which may be null."""
    return pc.binary_length(texts).to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the texts' offsets in it."""
    texts = texts.cast(pa.large_binary())
    _, index, data = texts.buffers()
    offsets = np.frombuffer(index, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for span in slice_by_weight(byte_lengths(batch["text"]), limit):
            yield batch[span]
        release_memory()


def release_memory() -> None:
    """Hand freed memory back. Python workers outlive their tasks and would keep their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def group_offsets(batch: pa.RecordBatch, key: str) -> np.ndarray:
    """The offsets of the runs of equal values in an integer column; null equals null."""
    column = batch[key]
    return run_offsets(column.fill_null(0).to_numpy(), np.asarray(column.is_null()))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` between groups. The caller bounds a group's size."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        last = int(group_offsets(rows, key)[-2])
        held = [rows[last:]]
        if last:
            yield rows[:last]
    yield from held
    release_memory()


class SortedKeys:
    """Well-mixed, distinct, sorted 64-bit keys, for looking up values that are mostly absent."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = 2 ** (len(keys).bit_length() + 3) - 1
        self._possible = np.zeros(self._mask + 1, bool)
        self._possible[keys.view(np.int64) & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of those values that are keys, and the positions of these keys."""
        tried = np.flatnonzero(self._possible[values.view(np.int64) & self._mask])
        places = np.searchsorted(self.keys[:-1], values[tried])
        found = self.keys[places] == values[tried]
        return tried[found], places[found]
