"""Test chat formatting on synthetic turns, using plain string joins and round-trip checks."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinledger.llm.chat_format import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_to_digests,
)
from tests.llm.made_up import generate_text, with_clashing_columns
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_dicts, collect_rows

EDGE_CASE_TURNS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]\\"),
    (1, 0, "user", "<|role|>assistant<|text|>é😀<"),
    (2, 0, "assistant", None),
    (2, 0, "assistant", None),
    (2, None, None, "no turn\nand no role"),
    (2, 5, "assistant", "tie b"),
    (2, 5, "assistant", "tie a"),
    (None, 0, "tool</s>", ""),
    (0, 0, "assistant", generate_text(0, 200_000)),
    *[(3, n, ("user", "assistant")[n % 2], f"turn {n} ü") for n in range(400)],
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(make_df(spark, schema, rows))


def expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        sort_key = (turn is not None, turn, role or "", text or "")
        conversations.setdefault(conv_id, []).append(sort_key)
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_sha, loss_sha = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_sha, len(loss_text), loss_sha


def test_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns_df = make_turns_df(
        spark, [(7, 1, "assistant", "é</s>"), (7, 0, "user", "😀?")]
    )
    assert collect_dicts(format_conversations(turns_df)) == [
        {
            "conv_id": 7,
            "part": None,
            "n_turns": 2,
            "text": "<|role|>user<|text|>😀?</s><|role|>assistant<|text|>é<\\/s></s>",
            "loss_spans": [{"start": 51, "end": 57}],
        }
    ]


@pytest.mark.parametrize("max_bytes", [2**22, 500])
def test_edge_case_turns_round_trip_with_and_without_splitting(spark, max_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    formatted_df = format_conversations(
        make_turns_df(session, EDGE_CASE_TURNS), max_bytes=max_bytes
    )
    digests_df = parse_to_digests(formatted_df).drop("formatted_chars")
    assert_same_rows(collect_rows(digests_df), expected_digests(EDGE_CASE_TURNS))


def test_splits_long_conversation_into_parts_within_max_bytes(spark):
    turns_df = make_turns_df(spark, EDGE_CASE_TURNS[-400:])
    parts = sorted(
        collect_rows(format_conversations(turns_df, max_bytes=500), "part", "text")
    )
    assert max(len(text.encode()) for _, text in parts) <= 500
    assert [("".join(text for _, text in parts),)] == collect_rows(
        format_conversations(turns_df), "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert parse_to_digests(format_conversations(make_turns_df(spark, []))).isEmpty()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*STANDARD_TEMPLATE.controls, *"\\<[/s>|\n"])).map("".join)
)
def test_escaping_removes_every_control_string_reversibly(text):
    escaped = STANDARD_TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert not any(control in escaped for control in STANDARD_TEMPLATE.controls)
    assert STANDARD_TEMPLATE.unescape(escaped) == text


@pytest.mark.parametrize("turn_end", ["\n", "###", "<|role|>x", "\\n"])
def test_rejects_template_that_allows_control_string_injection(turn_end):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(turn_end=turn_end)
