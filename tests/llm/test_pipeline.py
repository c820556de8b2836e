"""Test the full pipeline and digest queries on a synthetic corpus with one defect type per stage."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from kinledger.llm import __main__ as command_line
from kinledger.llm import queries
from kinledger.llm.sentence_pieces import load_model
from kinledger.sources.scratch import materialize
from tests.llm.made_up import (
    TOXIC_WORDS,
    SYLLABLES,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}
BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 150, lang), lang, "web")
    for n, lang in enumerate(list(SYLLABLES) * 30)
]
CLEAN_DOCS += [
    (90, generate_text(90, 30_000), None, None),
    (None, generate_text(91, 50), "en", "web"),
]
REJECTED_DOCS_BY_STAGE = {
    "toxicity": [
        (n, replace_words(generate_text(n, 150), n, 5, TOXIC_WORDS), "en", "web")
        for n in range(100, 130)
    ],
    "language_id": [
        (200, None, "en", "web"),
        (201, "", None, None),
        (202, "это текст", None, ""),
    ],
    "near_dedup": [
        (300, replace_words(CLEAN_DOCS[0][1], 0, 1), "de", "web"),
        (301, *CLEAN_DOCS[1][1:]),
        CLEAN_DOCS[2],
    ],
    "decontamination": [
        (400, f"{generate_text(400, 99)} {BENCHMARK_ITEM}", "en", "web")
    ],
}
CORPUS = CLEAN_DOCS + [row for rows in REJECTED_DOCS_BY_STAGE.values() for row in rows]


def write_input_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        df = with_clashing_columns(make_df(spark, schema, tables.get(name, [])))
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(n, int(n >= 100)) for n in range(130)]
    tables = {"documents": CORPUS, "labels": labels, "benchmark": [(1, BENCHMARK_ITEM)]}
    return write_input_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def pieces():
    return load_model(queries.tokenizer_path(queries.PIECE_MODEL))


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = queries.read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(
            [row[:4] for row in collect_rows(docs_df.exceptAll(filtered_df))],
            REJECTED_DOCS_BY_STAGE[name],
        )
        docs_df = filtered_df


def test_pipeline_encodes_exactly_the_clean_documents(spark, folder, pieces):
    expected = [(doc_id, pieces.encode(text)) for doc_id, text, *_ in CLEAN_DOCS]
    assert_same_rows(collect_rows(corpus_pipeline.run(spark, folder)), expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path))
    assert encoded_df.columns == ["doc_id", "ids"] and encoded_df.isEmpty()


def test_held_out_labels_are_excluded_from_training(spark, folder):
    training_ids = collect_rows(
        queries.training_labels(spark, folder, "toxic"), "doc_id"
    )
    assert_same_rows(
        training_ids, [(n,) for n in range(130) if zlib.crc32(b"%d" % n) % 5]
    )


def test_digests_and_checksums_match_source_text(spark, folder, pieces):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded_docs = [
        (n, text or "", pieces.encode(text or "")) for n, text, *_ in CORPUS
    ]
    digests = [
        (n, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for n, text, ids in encoded_docs
    ]
    assert_same_rows(collect_rows(queries.piece_digests(spark, folder)), digests)
    checksums = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text, _ in encoded_docs
    ]
    sharded_df = queries.document_shards(spark, folder)
    assert_same_rows(
        collect_rows(sharded_df, "doc_id", "size", "text_crc32"), checksums
    )


def test_cli_saves_full_result(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["token_counts", "--data-dir", folder, "--save", f"{tmp_path}/counts"]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert counts_df.count() == len(CORPUS)
    assert collect_rows(counts_df.filter("over_limit"), "doc_id") == [(90,)]
