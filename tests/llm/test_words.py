"""Test the word tokenization and corpus helpers shared by the operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinledger.llm import corpus
from kinledger.llm.words import (
    distinct_segments,
    tokenize_alphanumeric,
    tokenize_whitespace,
)
from tests.llm.made_up import make_documents_df, make_labels_df
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    "a",
    "A",
    "abcdefgh",
    "é",
    "É",
    "😀",
    "\0",
    ".",
    " ",
    "\t",
    "\n",
    "\v",
    "\xa0",
    "\x1f",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_hashes_match_if_and_only_if_words_match(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    words = tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    assert words.counts.tolist() == list(map(len, expected))
    expected_words = [word for doc_words in expected for word in doc_words]
    assert (
        len({*zip(expected_words, words.hashes)})
        == len({*expected_words})
        == len({*words.hashes})
    )


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_concatenated_segments_reconstruct_texts(texts):
    segments, indices, offsets = distinct_segments(pa.array(texts))
    decoded_segments = segments.take(indices).to_pylist()
    assert [
        "".join(decoded_segments[start:end]) for start, end in zip(offsets, offsets[1:])
    ] == texts


def test_alphanumeric_tokenizer_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["“Été,”\xa0R2—D2。«x»", "été r2 d2 x"]))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(corpus, "SIEVE_WORDS", 1)
    docs_df = make_documents_df(spark, [(None, ""), *[(n, "") for n in range(300)]])
    keys_df = make_df(spark, "doc_id bigint", [(n,) for n in range(0, 300, 3)])
    matched_df, unmatched_df = (
        filter_fn(docs_df, docs_df["doc_id"], keys_df)
        for filter_fn in (corpus.only, corpus.without)
    )
    assert_same_rows(collect_rows(matched_df, "doc_id"), collect_rows(keys_df))
    assert_same_rows(
        collect_rows(matched_df) + collect_rows(unmatched_df), collect_rows(docs_df)
    )


def test_sample_respects_size_limit_and_excludes_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 1), (None, 1)]
    )
    assert_same_rows(
        collect_rows(corpus.sample_labelled_docs(docs_df, labels_df, 9)),
        [("a", 1), ("", 0)],
    )
    assert corpus.sample_labelled_docs(docs_df, labels_df, 1).count() == 1
