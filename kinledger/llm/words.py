"""Tokenize batches of texts directly from their Arrow buffers. Texts must not be null."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinledger.llm.arrays import (
    SLICE_BYTES,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_bytes,
)

SPACE_BYTE = ord(" ")

_FOLD_CASE_AND_SPACE = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + "     ").encode(),
)
_KEEP_ALPHANUMERIC = bytes(
    b if b > 127 or chr(b).isalnum() else SPACE_BYTE for b in range(256)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class HashedWords:
    """A tokenized batch: each word's hash and first eight bytes, and each text's word offset."""

    hashes: np.ndarray
    heads: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


class KarpRabin:
    """Karp-Rabin prefix hashes for hashing any contiguous span of a sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers, self._inverses = (
            np.cumprod(
                np.full(len(hashes), pow(_HASH_BASE, exponent, 2**64), np.uint64)
            )
            for exponent in (1, -1)
        )
        self._running = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._running[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans with the given starts and lengths."""
        difference = self._running[starts + lengths] - self._running[starts]
        return mix64(difference * self._inverses[starts])


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return _hash_words(*_translate_bytes(texts, _FOLD_CASE_AND_SPACE))


def tokenize_alphanumeric(texts: pa.Array) -> HashedWords:
    """Split texts into lowercase alphanumeric tokens."""
    return _hash_words(*normalize_text_bytes(texts))


def normalize_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, with spaces replacing punctuation and ending each text."""
    data, offsets = _translate_bytes(pc.utf8_lower(texts), _KEEP_ALPHANUMERIC)
    lead_idx = np.flatnonzero(data >= 0xC2)
    first, second = data[lead_idx], data[lead_idx + 1]
    # Blank out UTF-8 encoded Latin-1 symbols, general punctuation and CJK punctuation.
    data[lead_idx[first == 0xC2, None] + np.arange(2)] = SPACE_BYTE
    data[
        lead_idx[((first == 0xE2) | (first == 0xE3)) & (second == 0x80), None]
        + np.arange(3)
    ] = SPACE_BYTE
    return data, offsets


def distinct_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before spaces that follow a visible character and dictionary-encode the segments.

    Returns the distinct segments, the dictionary indices, and each text's offset into the indices.
    """
    data, offsets = text_bytes(texts)
    boundaries = _segment_starts(data, offsets)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return (
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(2, len(data), SLICE_BYTES):
        chunk = data[start - 2 : start + SLICE_BYTES]
        is_visible = (chunk[1:-1] > SPACE_BYTE) & (chunk[1:-1] < 0x7F)
        # Two-byte characters from U+00C0 onward are never whitespace.
        is_visible |= (chunk[:-2] >= 0xC3) & (chunk[:-2] <= 0xDF)
        is_boundary[start : start + len(is_visible)] = is_visible & (
            chunk[2:] == SPACE_BYTE
        )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, offsets = text_bytes(pc.binary_join_element_wise(texts, empty, space))
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Hash each space-delimited word, reading it in eight-byte blocks."""
    boundaries = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def read_and_hash(
        positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return block, mix64(
            block + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE)
        )

    prefixes, hashes = read_and_hash(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_idx] - 1) // 8
    word_idx = np.repeat(long_idx, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    _, tail_hashes = read_and_hash(
        starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
    )
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + segment_sums(tail_hashes, lengths_to_offsets(n_tail_blocks), np.uint64)
    )
    return HashedWords(hashes, prefixes, np.searchsorted(starts, offsets))
