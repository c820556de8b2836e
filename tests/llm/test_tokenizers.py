"""Test token counts and SentencePiece ids against the reference libraries on synthetic edge cases."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinledger.llm import sentence_pieces
from kinledger.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from kinledger.llm.sentence_pieces import (
    PrefixTableEncoder,
    decode_ids,
    encode_documents,
    load_model,
)
from kinledger.llm.token_counts import ChunkedCounter, count_tokens, load_tokenizer
from tests.llm.made_up import EDGE_CASE_DOCS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\0\x1c\x85\xa0　▁😀\U0010fffd梦éa1-='.",
    *["\r\n", "'ll", "'s", " the", "ing", "<s>", "<0x41>", "<|", "<|endoftext|>"],
]


def generate_edge_case_texts(count, fragments=FRAGMENTS):
    rng = random.Random(0)
    return [
        "".join(
            f * rng.choice([1, 1, 2, 5, 23]) for f in rng.choices(fragments, k=i % 40)
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def model():
    return load_model(tokenizer_path(PIECE_MODEL))


@pytest.mark.parametrize("chunk, overlap", [(8, 1), (40, 20), (200, 64)])
def test_chunked_count_matches_full_text_count(tokenizer, chunk, overlap):
    counter = ChunkedCounter(tokenizer, chunk, overlap)
    for text in [
        *generate_edge_case_texts(300),
        "ab" * 3_000,
        " " * 3_000 + "x",
        generate_text(0, 500),
    ]:
        assert counter.count(text) == len(
            tokenizer.encode(text, add_special_tokens=False)
        )


def test_chunk_grows_only_for_words_longer_than_overlap(tokenizer, monkeypatch):
    counter = ChunkedCounter(tokenizer, 500, 64)
    chunk_sizes = []
    original_encode = counter._encode

    def encode_spy(text, start, end):
        chunk_sizes.append(end - start)
        return original_encode(text, start, end)

    monkeypatch.setattr(counter, "_encode", encode_spy)
    counter.count(generate_text(0, 5_000))
    assert max(chunk_sizes) == 564
    counter.count(f"{generate_text(0, 100)} {'x' * 2_000} {generate_text(1, 5_000)}")
    assert 2_000 < max(chunk_sizes) < 10_000 and chunk_sizes[-1] == 564


def test_token_counts_match_reference_tokenizer(spark, tokenizer):
    rows = [*EDGE_CASE_DOCS, *enumerate(generate_edge_case_texts(300), 100)]
    expected = [
        (
            n,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for n, text in rows
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(BYTE_TOKENIZER)
    )
    assert_same_rows(collect_rows(counts_df), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(tokenizer_path("word_bpe_49k.json"))


def test_prefix_table_encoder_matches_bpe_despite_cache_eviction(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "MEMO_ENTRIES", 5_000)
    pieces = [
        piece.replace("▁", " ") for piece in model.id_to_piece(list(range(len(model))))
    ]
    texts = (
        generate_edge_case_texts(500)
        + generate_edge_case_texts(300, pieces)
        + [" " * n + "a" for n in range(70)]
    )
    assert PrefixTableEncoder(model).encode(
        pa.array(texts)
    ).to_pylist() == model.encode(texts)


def test_encoding_and_decoding_match_sentencepiece(spark, model):
    rows = [*EDGE_CASE_DOCS, *enumerate(generate_edge_case_texts(100), 100)]
    expected = [(n, model.encode(text or "")) for n, text in rows]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), tokenizer_path(PIECE_MODEL), with_decoded=True
    )
    assert_same_rows(
        collect_rows(encoded_df), [(n, ids, model.decode(ids)) for n, ids in expected]
    )


def test_token_ids_decode_to_original_text(spark):
    rows = [(1, "  two  spaces\n"), (2, ""), (3, "😀 梦\0")]
    path = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_documents(make_documents_df(spark, rows), path).union(
        spark.sql("SELECT 4, NULL")
    )
    decoded_df = encoded_df.select("doc_id", decode_ids(F.col("ids"), path))
    assert_same_rows(collect_rows(decoded_df), [*rows, (4, "")])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_text_input_has_no_tokens(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert collect_rows(count_tokens(docs_df, tokenizer_path(BYTE_TOKENIZER))) == [
        (1, 0, 0)
    ] * len(rows)
    assert collect_rows(encode_documents(docs_df, tokenizer_path(PIECE_MODEL))) == [
        (1, [])
    ] * len(rows)
