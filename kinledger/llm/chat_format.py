"""Render conversations with a chat template using vectorized byte assembly.

Each turn has five segments: a marker, the role, a marker, the text and a marker. A task computes
all segment lengths in a batch, converts them to offsets, and scatters markers and contents into one
preallocated buffer, which becomes the Arrow column of formatted texts without another copy.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kinledger.llm.arrays import (
    SLICE_BYTES,
    byte_lengths,
    group_offsets,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
    segment_sums,
    text_bytes,
    slice_text_batches,
    align_batches_to_groups,
)
from kinledger.llm.corpus import id_column, only, text_column, without
from kinledger.sources.scratch import materialize

ESCAPE = "\\"

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    To prevent control string injection, roles and texts are escaped: backslashes are doubled, and a
    backslash is inserted after the first character of each marker and each ``reserved`` string.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or ESCAPE in c or first_chars & {*c[1:]} for c in self.controls
        ) or any(a.startswith(b) for a, b in permutations(self.controls, 2)):
            raise ValueError(
                "Control strings need two characters, no backslash and no overlaps"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which must not appear unescaped in a role or text."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and control strings in each text."""
        texts = pc.replace_substring(texts, ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` for a single text."""
        return re.sub(r"(?s)\\(.)", r"\1", text) if ESCAPE in text else text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]


STANDARD_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    max_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, n_turns, text, loss_spans``.

    ``loss_spans`` are the half-open code point ranges of the trained roles' texts. Each
    conversation produces one row with a null ``part``. A conversation larger than ``max_bytes`` is
    instead distributed across tasks and split on turn boundaries into rows of about that size,
    which must be read in ``part`` order.

    Turns are ordered by ``turn``, nulls first, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Texts are never split or truncated. Empty input produces an empty result, and
    extra columns are ignored.
    """
    marker_bytes = len("".join(template.controls[:3]).encode())
    turns = turns.select(
        id_column(turns, "conv_id"),
        turns["turn"],
        text_column(turns, "role"),
        text_column(turns),
    ).withColumn(
        "size",
        F.octet_length("role").cast("bigint") + F.octet_length("text") + marker_bytes,
    )
    key = F.struct(turns["conv_id"])
    sort_cols = ["conv_id", "turn", "role", "text"]
    sizes = turns.groupBy(key.alias("key")).agg(F.sum("size").alias("size"))
    oversized_keys = materialize(sizes.where(F.col("size") > max_bytes).select("key"))
    has_oversized = not oversized_keys.isEmpty()
    schema = from_arrow_schema(_FORMATTED_SCHEMA)

    formatted = (
        (without(turns, key, oversized_keys) if has_oversized else turns)
        .repartition("conv_id")
        .sortWithinPartitions(sort_cols)
        .withColumn("part", F.lit(None).cast("bigint"))
        .mapInArrow(partial(_format_whole_conversations, template), schema)
    )
    if not has_oversized:
        return formatted
    formatted_parts = (
        only(turns, key, oversized_keys)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(sort_cols)
        .withColumn("part", F.monotonically_increasing_id())
        .mapInArrow(partial(_format_parts, template, max_bytes), schema)
    )
    return formatted.union(formatted_parts)


def parse_to_digests(
    formatted: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations into digests for comparison with the source data.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Only multipart conversations
    are shuffled, and their parts are hashed incrementally.
    """
    parts = formatted.where("part IS NOT NULL").repartition("conv_id")
    ordered = formatted.where("part IS NULL").union(
        parts.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(
        partial(_digest_batches, template), from_arrow_schema(_DIGEST_SCHEMA)
    )


def _format_whole_conversations(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "conv_id"):
        conv_offsets = group_offsets(batch, "conv_id")
        for span in slice_by_weight(
            segment_sums(batch["size"].to_numpy(), conv_offsets, np.int64), SLICE_BYTES
        ):
            yield _format_turns(
                template, batch[conv_offsets[span.start] : conv_offsets[span.stop]]
            )


def _format_parts(
    template: ChatTemplate, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_by_weight(batch["size"].to_numpy(), max_bytes):
            yield _format_turns(template, batch[span])


def _format_turns(template: ChatTemplate, turns: pa.RecordBatch) -> pa.RecordBatch:
    """Build one formatted row for each run of turns with the same ``conv_id``."""
    markers = {0: template.turn_start, 2: template.text_start, 4: template.turn_end}
    contents = {1: template.escape(turns["role"]), 3: template.escape(turns["text"])}
    n_bytes, n_chars = np.empty((2, len(turns), 5), np.int64)
    for segment, marker in markers.items():
        n_bytes[:, segment], n_chars[:, segment] = len(marker.encode()), len(marker)
    for segment, content in contents.items():
        n_bytes[:, segment], n_chars[:, segment] = byte_lengths(
            content
        ), pc.utf8_length(content)
    byte_offsets = lengths_to_offsets(n_bytes.ravel())
    char_offsets = lengths_to_offsets(n_chars.ravel())

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment, marker in markers.items():
        data = np.frombuffer(marker.encode(), np.uint8)
        output[byte_offsets[segment:-1:5, None] + np.arange(len(data))] = data
    for segment, content in contents.items():
        output[concat_ranges(byte_offsets[segment:-1:5], n_bytes[:, segment])] = (
            text_bytes(content)[0]
        )

    conv_offsets = group_offsets(turns, "conv_id")
    n_turns = np.diff(conv_offsets)
    texts = pa.LargeStringArray.from_buffers(
        len(n_turns), pa.py_buffer(byte_offsets[5 * conv_offsets]), buffer
    )
    is_trained = np.asarray(
        pc.is_in(turns["role"], pa.array(template.trained_roles, pa.string()))
    )
    conv_char_starts = np.repeat(char_offsets[5 * conv_offsets[:-1]], n_turns)
    span_bounds = [
        (char_offsets[segment::5] - conv_char_starts)[is_trained] for segment in (3, 4)
    ]
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained)[conv_offsets],
        pa.StructArray.from_arrays(span_bounds, fields=list(_SPAN_TYPE)),
    )
    key_cols = [turns[name].take(conv_offsets[:-1]) for name in ("conv_id", "part")]
    return pa.record_batch(
        [*key_cols, n_turns, texts.cast(pa.string()), loss_spans], _FORMATTED_SCHEMA
    )


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slice_text_batches(batches) for row in batch.to_pylist())
    digests = (
        _compute_digest(template, *group)
        for group in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 4_096)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _compute_digest(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))
