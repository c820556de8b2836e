"""Exact byte-level BPE token counts, with long documents encoded in overlapping chunks.

The tokenizer splits text into words using a regex with no lookbehind, and encodes each word
independently. Two scans that start a word at the same character therefore agree from there on.
A chunk that starts the document, or has already been spliced on, has correct word boundaries
except near its truncated end. Any such boundary shared with the next chunk is a safe splice point.

A document that fits in one chunk needs no splicing. By the same reasoning it can be split before
any space that follows a visible character, so duplicate segments are encoded only once.
"""

import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kinledger.llm.arrays import (
    byte_lengths,
    run_offsets,
    slice_by_weight,
    segment_sums,
)
from kinledger.llm.corpus import id_column, make_text_udf, text_column
from kinledger.llm.words import distinct_segments

# Segments are deduplicated within text slices of this size.
MAX_SLICE_BYTES = 16 * 2**20
# Input bytes per tokenizer call. The tokenizer uses a few hundred bytes of memory per input byte.
ENCODE_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class _Chunk:
    """An encoded document chunk, with its word start offsets and the token count before each."""

    end: int
    tokens: int
    word_starts: np.ndarray
    tokens_before: np.ndarray

    def tokens_up_to(self, word_start: int) -> int:
        return int(self.tokens_before[np.searchsorted(self.word_starts, word_start)])


class ChunkedCounter:
    """Counts the tokens in a text while keeping only two encoded chunks in memory."""

    def __init__(self, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int):
        if not 0 < overlap_chars < chunk_chars:
            raise ValueError("The overlap must be positive and shorter than a chunk")
        self.tokenizer = tokenizer
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        # A chunk boundary can split a special token or a contraction such as 'll.
        self._reach = max([3, *(len(token.content) for token in added_tokens)])

    def count(self, text: str) -> int:
        """Return the same token count as encoding the whole text at once."""
        total = 0
        last_splice = 0
        overlap = self.overlap_chars
        left = self._encode(text, 0, self.chunk_chars)
        while left.end < len(text):
            start = max(last_splice, left.end - overlap)
            right = self._encode(text, start, left.end + max(self.chunk_chars, overlap))
            splice = (
                last_splice
                if start == last_splice
                else self._stable_boundary(left, right)
            )
            if splice is None:
                overlap *= 4
                continue
            total += left.tokens_up_to(splice) - left.tokens_up_to(last_splice)
            overlap = (
                self.overlap_chars
                if splice > last_splice
                else (right.end - last_splice) // 2
            )
            left, last_splice = right, splice
        return total + left.tokens - left.tokens_up_to(last_splice)

    def _stable_boundary(self, left: _Chunk, right: _Chunk) -> int | None:
        """Return the last shared word start unaffected by the truncation of ``left``, if any."""
        stable_starts = left.word_starts[left.word_starts < left.end - self._reach][:-1]
        common = np.intersect1d(stable_starts, right.word_starts, assume_unique=True)
        return int(common[-1]) if len(common) else None

    def _encode(self, text: str, start: int, end: int) -> _Chunk:
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        tokens_before = run_offsets(np.array(encoding.word_ids))
        offsets = encoding.offsets
        word_starts = np.array(
            [start + offsets[idx][0] for idx in tokens_before[:-1].tolist()], np.int64
        )
        return _Chunk(min(end, len(text)), len(encoding), word_starts, tokens_before)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizer.json``, rejecting tokenizers for which splicing may not be exact."""
    tokenizer = Tokenizer.from_file(path)
    pre_tok = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not (
            isinstance(pre_tok, ByteLevel)
            and pre_tok.use_regex
            and not pre_tok.add_prefix_space
        )
        or any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row of ``docs``, without a shuffle.

    No special tokens are added; one that appears literally in a text counts as one token. Null and
    empty texts have zero bytes and tokens. Texts are never truncated, and memory grows only with
    the longest word. Duplicate rows and null ids are preserved, empty input gives an empty result,
    and other columns are ignored.
    """
    counter = ChunkedCounter(load_tokenizer(tokenizer_path), chunk_chars, overlap_chars)
    count_udf = make_text_udf(partial(_count_texts, counter), "bigint", MAX_SLICE_BYTES)
    return docs.select(id_column(docs), text_column(docs)).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        count_udf(F.col("text")).alias("n_tokens"),
    )


def _count_texts(counter: ChunkedCounter, texts: pa.Array) -> pa.Array:
    # Spark allocates one core per task, so stop the tokenizer from starting a thread on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    needs_chunking = pc.utf8_length(texts).to_numpy() > counter.chunk_chars
    segments, segment_indices, offsets = distinct_segments(
        texts.filter(~needs_chunking)
    )
    tokens_per_segment = np.zeros(len(segments), np.int32)
    for span in slice_by_weight(byte_lengths(segments), ENCODE_BATCH_BYTES):
        batch = segments[span].to_pylist()
        encodings = counter.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        tokens_per_segment[span] = list(map(len, encodings))
    counts = np.zeros(len(texts), np.int64)
    counts[~needs_chunking] = segment_sums(
        tokens_per_segment[segment_indices], offsets, np.int32
    )
    counts[needs_chunking] = [
        counter.count(text.as_py()) for text in texts.filter(needs_chunking)
    ]
    return pa.array(counts)
