"""Test the toxicity models against held-out labels. The toxic words are synthetic."""

import numpy as np
import pytest

from kinledger.llm import queries
from kinledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.made_up import (
    TOXIC_WORDS,
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_words,
    make_labels_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, get_dataset_path

# Two individually benign words that are toxic only in this order.
RUDE = ["mip nog"]
HARMLESS = ["nog mip", "mip", "nog"]
DUPLICATED_TEXT = generate_text(999, 100)


def make_document_text(doc_id):
    return replace_words(
        generate_text(doc_id, 100),
        doc_id,
        4,
        {0: TOXIC_WORDS, 1: RUDE}.get(doc_id % 6, HARMLESS),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_document_text(n)) for n in range(240)]
    rows += [(n, f"{DUPLICATED_TEXT} zorbag skolp vrumkin") for n in range(300, 400)]
    labels_df = make_labels_df(
        spark, [(n, int(n % 6 < 2 or n >= 300)) for n, _ in rows]
    )
    return fit_toxicity(make_documents_df(spark, rows), labels_df)


def test_probabilities_sum_to_one_for_each_context(model):
    context_ids, next_word_ids = (
        np.searchsorted(model.words.keys, word_keys)
        for word_keys in np.divmod(model.pairs.keys, 2**32)
    )
    assert len(context_ids)
    for context_id in range(len(model.words.keys) + 1):
        log_probs = model.backoffs[:, [context_id]] + model.unigrams
        log_probs[:, next_word_ids[context_ids == context_id]] = model.bigrams[
            :, context_ids == context_id
        ]
        assert np.exp(log_probs).sum(axis=1) == pytest.approx([1, 1])


def test_classifies_unseen_texts_by_words_and_word_order(spark, model):
    docs_df = make_documents_df(
        spark, [(n, make_document_text(n)) for n in range(600, 720)]
    )
    scores = collect_rows(score_toxicity(docs_df, model), "doc_id", "score")
    assert {n for n, score in scores if score >= 0.5} == {
        n for n, _ in scores if n % 6 < 2
    }


def test_duplicate_toxic_training_docs_do_not_bias_benign_words(spark, model):
    docs_df = make_documents_df(
        spark, [(1, DUPLICATED_TEXT), (2, "You ZORBAG!"), (3, None)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(filtered_df), collect_rows(docs_df.filter("doc_id != 2"))
    )


def test_scores_edge_case_documents_without_truncating_long_texts(spark, model):
    rows = [*EDGE_CASE_DOCS, (10, generate_text(1, 50_000) + " skolp" * 2_500)]
    scores = collect_rows(
        score_toxicity(make_documents_df(spark, rows), model), "doc_id", "score"
    )
    assert_same_rows(
        [(n, score >= 0.5) for n, score in scores], [(n, n == 10) for n, _ in rows]
    )
    assert {score for n, score in scores if n in (1, 2, 3, 4)} == {0}


@pytest.mark.parametrize("marks", [[], [(7, 0), (1, 0)]])
def test_drops_no_rows_without_toxic_labels(spark, marks):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    model = fit_toxicity(docs_df, make_labels_df(spark, marks))
    assert drop_toxic(docs_df, model).count() == len(EDGE_CASE_DOCS)
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_meets_recall_and_false_positive_targets_on_held_out_documents(spark):
    labels_df = queries.read_table(spark, get_dataset_path("sf0.1"), "labels")
    held_out_df = queries.toxicity_scores(spark, get_dataset_path("sf0.1")).filter(
        "held_out"
    )
    positive_rates = dict(
        collect_rows(
            held_out_df.join(labels_df, "doc_id").groupBy("toxic").avg("predicted")
        )
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
