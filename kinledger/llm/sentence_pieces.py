"""SentencePiece BPE encoding and decoding, with an encoder based on a prefix table.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of that pair's text. Each prefix therefore has a unique last piece: among the pieces that
an Aho-Corasick automaton matches there, the one compatible with the last piece of the preceding
prefix. A single pass fills the table, and backtracking recovers the encoding.

No piece has a space after a non-space character, so words are encoded independently. Each task
sorts its distinct words and reuses the table entries for the prefix shared with the previous word.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kinledger.llm.arrays import (
    byte_lengths,
    release_memory,
    slice_by_weight,
    slice_text_batches,
)
from kinledger.llm.corpus import id_column, text_column
from kinledger.llm.words import distinct_segments

# Words are deduplicated within text slices of this size.
MAX_SLICE_BYTES = 8 * 2**20
# Distinct words are converted to Python strings in sub-batches of this size.
SUB_BATCH_BYTES = 2**17
# A task clears its pair and transition caches when they exceed this many entries.
MEMO_ENTRIES = 300_000

SPACE_MARK = "▁"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _BoundedCache(dict):
    """A bounded cache of method results. Uses a weak reference so it is freed with its owner."""

    def __init__(self, method: Callable):
        self._method = WeakMethod(method)

    def __missing__(self, key):
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        value = self[key] = self._method()(key)
        return value


class PrefixTableEncoder:
    """A BPE encoder with byte fallback. Pieces use plain spaces in place of ``SPACE_MARK``."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        piece_ids = [
            n
            for n in range(model.get_piece_size())
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
        ]
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(piece_ids)
        ]
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("The model has pieces that span several words")
        self._numbers = dict(zip(pieces, piece_ids, strict=True))
        self._scores = dict(zip(pieces, model.get_score(piece_ids), strict=True))
        self._bytes = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._states = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }
        self._steps = _BoundedCache(self._step)
        self._histories = _BoundedCache(self._history)
        self._may_follow: dict[str, dict[str, bool]] = {}
        self._reversed_ids = _BoundedCache(self._ids_backwards)

    def encode(self, texts: pa.Array) -> pa.ChunkedArray:
        """Return the token ids of each text."""
        return pa.chunked_array(list(self.in_portions(texts)), _TOKEN_IDS_TYPE)

    def in_portions(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield token ids in sub-batches, encoding each distinct word in ``texts`` only once."""
        normalized = map(self._normalize, _split_sub_batches(texts))
        words, word_indices, offsets = distinct_segments(
            pa.concat_arrays(list(normalized))
        )
        release_memory()
        order = pc.sort_indices(words).to_numpy()
        sorted_batches = (
            batch.to_pylist() for batch in _split_sub_batches(words.take(order))
        )
        encodings = pa.concat_arrays([*map(self._encode_words, sorted_batches)])
        ranks = np.argsort(order)
        for span in slice_by_weight(byte_lengths(texts), SUB_BATCH_BYTES):
            starts = offsets[span.start : span.stop + 1]
            ids = encodings.take(ranks[word_indices[starts[0] : starts[-1]]])
            yield pa.ListArray.from_arrays(
                ids.offsets.take(starts - starts[0]), ids.values
            )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._model.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_string()
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        if sum(map(len, self._may_follow.values())) > MEMO_ENTRIES:
            for cache in self._may_follow.values():
                cache.clear()
        transitions = self._steps
        reversed_ids = self._reversed_ids
        states = [""]
        last_pieces = [""]
        prev_word = ""
        encodings = []
        for word in words:
            end = 0
            for prev_char, curr_char in zip(prev_word, word, strict=False):
                if prev_char != curr_char:
                    break
                end += 1
            del states[end + 1 :], last_pieces[end + 1 :]
            state, prev_word = states[end], word
            for char in word[end:]:
                end += 1
                state, matches = transitions[state + char]
                for piece, length, pair_cache in matches:
                    prev_piece = last_pieces[end - length]
                    if (is_compatible := pair_cache.get(prev_piece)) is None:
                        is_compatible = pair_cache[prev_piece] = self._test_pair(
                            prev_piece, piece
                        )
                    if is_compatible:
                        break
                else:
                    piece = char
                states.append(state)
                last_pieces.append(piece)
            ids = []
            while end:
                piece = last_pieces[end]
                ids += reversed_ids[piece]
                end -= len(piece)
            ids.reverse()
            encodings.append(ids)
        return pa.array(encodings, _TOKEN_IDS_TYPE)

    def _step(self, text: str) -> tuple[str, list[tuple[str, int, dict[str, bool]]]]:
        """Return the next Aho-Corasick state and the merged pieces that end in it."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        state = next(suffix for suffix in suffixes if suffix in self._states)
        pieces = (
            s
            for s in suffixes[:-2]
            if s in self._scores and self._histories[s][-1][0] == s
        )
        return state, [(p, len(p), self._may_follow.setdefault(p, {})) for p in pieces]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as (first part, last part, next merge score) tuples."""
        parts, history = list(piece), []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores, default=-math.inf)
            history.append((parts[0], parts[-1], best_score))
            if best_score == -math.inf:
                return history
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]

    def _test_pair(self, first: str, second: str) -> bool:
        """Return whether both pieces form before any merge across them. Leftmost merges win ties."""
        if not first:
            return True
        left = iter(self._histories[first])
        right = iter(self._histories[second])
        (_, left_part, left_score), (right_part, _, right_score) = next(left), next(
            right
        )
        while True:
            boundary_score = self._scores.get(left_part + right_part, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_part, _, right_score = next(right)
            elif left_score > -math.inf:
                _, left_part, left_score = next(left)
            else:
                return True

    def _ids_backwards(self, piece: str) -> list[int]:
        if piece in self._numbers:
            return [self._numbers[piece]]
        return [self._bytes[byte] for byte in reversed(piece.encode())]


def load_model(path: str) -> SentencePieceProcessor:
    """Load a ``.model`` file and verify that ``PrefixTableEncoder`` matches it on sample pieces."""
    model = SentencePieceProcessor(model_file=path)
    vocab_size = model.get_piece_size()
    pieces = model.id_to_piece(
        [*range(min(vocab_size, 512)), *range(0, vocab_size, 64)]
    )
    sample = "".join(pieces).replace(SPACE_MARK, " ") + "\U0010fffd"
    if PrefixTableEncoder(model).encode(pa.array([sample]))[0].as_py() != model.encode(
        sample
    ):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    return model


def encode_documents(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id, ids`` for each row of ``docs``, without BOS/EOS tokens or a shuffle.

    ``with_decoded`` adds a ``decoded`` column by decoding the ids in the same pass. Null and empty
    texts have no ids and decode to an empty string. Runtime is linear in text length, even for a
    single long word. Duplicate rows and null ids are preserved, empty input gives an empty result,
    and other columns are ignored.
    """
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    encode = partial(_encode_batches, load_model(model_path), with_decoded)
    return docs.select(id_column(docs), text_column(docs)).mapInArrow(encode, schema)


def decode_ids(ids: Column, model_path: str) -> Column:
    """Decode each array of token ids to text. Null arrays decode to an empty string."""
    model = SentencePieceProcessor(model_file=model_path)

    def decode(lists: pa.Array) -> pa.Array:
        return _decode(model, lists)

    return F.arrow_udf(decode, "string")(F.coalesce(ids.cast("array<int>"), F.array()))


def _encode_batches(
    model: SentencePieceProcessor, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_text_batches(batches, MAX_SLICE_BYTES):
        encoder = encoder or PrefixTableEncoder(model)
        offset = 0
        for ids in encoder.in_portions(batch["text"]):
            rows = pa.record_batch(
                {"doc_id": batch["doc_id"].slice(offset, len(ids)), "ids": ids}
            )
            yield (
                rows.append_column("decoded", _decode(model, ids))
                if with_decoded
                else rows
            )
            offset += len(ids)
    del encoder
    release_memory()


def _split_sub_batches(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[span] for span in slice_by_weight(byte_lengths(texts), SUB_BATCH_BYTES)
    ] or [texts]


def _decode(model: SentencePieceProcessor, lists: pa.ListArray) -> pa.Array:
    ids = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    texts = [
        model.decode(ids[start:end]) if end > start else ""
        for start, end in pairwise(offsets)
    ]
    return pa.array(texts, pa.string())
