"""Test the linear-chain model against brute force and held-out labels. Low-quality text is synthetic."""

from itertools import product

import numpy as np
import pytest

from kinledger.llm import queries
from kinledger.llm.quality import fit_quality, forward_backward, score_quality
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, get_dataset_path


def generate_low_quality_text(seed, num_words):
    text = generate_text(seed, num_words)
    return text.replace(" ", " | ") if seed % 2 else text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    high_quality_docs = [(n, generate_text(n, 20 + n)) for n in range(80)]
    low_quality_docs = [
        (n, f"{generate_text(n, 8)}\n" * (n % 3 == 0) + generate_low_quality_text(n, n))
        for n in range(80, 140)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 80)) for n in range(140)])
    return fit_quality(
        make_documents_df(spark, high_quality_docs + low_quality_docs), labels_df
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 9)
    transitions = rng.normal(0, 1, (2, 2))
    is_first = np.isin(np.arange(9), [0, 5, 6])
    total_weight = 0
    marginals = np.zeros(9)
    pair_marginals = np.zeros((2, 2))
    for labels in map(np.array, product((0, 1), repeat=9)):
        transition_counts = np.zeros((2, 2))
        np.add.at(
            transition_counts, (np.roll(labels, 1)[~is_first], labels[~is_first]), 1
        )
        weight = np.exp(scores @ labels + (transition_counts * transitions).sum())
        total_weight += weight
        marginals += weight * labels
        pair_marginals += weight * transition_counts
    expected = (
        np.log(total_weight),
        marginals / total_weight,
        pair_marginals / total_weight,
    )
    assert all(
        map(np.allclose, forward_backward(scores, transitions, is_first), expected)
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    high_quality_text = generate_text(500, 96)
    low_quality_text = generate_low_quality_text(501, 96)
    scored_df = score_quality(
        make_documents_df(spark, [(1, f"{high_quality_text}\n\n{low_quality_text}")]),
        model,
    )
    [(_, score, line_scores)] = collect_rows(scored_df)
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 3 + [False] * 3
    lengths = [
        len(line) for line in f"{high_quality_text}\n{low_quality_text}".splitlines()
    ]
    assert score == pytest.approx(np.average(line_scores, weights=lengths))


def test_scores_every_edge_case_document(spark, model):
    scored_rows = collect_rows(
        score_quality(make_documents_df(spark, EDGE_CASE_DOCS), model)
    )
    assert_same_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in EDGE_CASE_DOCS]
    )
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)
    scores_by_id = {doc_id: scores for doc_id, *scores in scored_rows}
    assert scores_by_id[1] == scores_by_id[2] == scores_by_id[3] == [0, []]
    assert scores_by_id[6][0] > 0.9 and len(scores_by_id[6][1]) == 200_000 // 32


def test_empty_tables_produce_neutral_model_and_no_rows(spark):
    model = fit_quality(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    assert collect_rows(
        score_quality(make_documents_df(spark, [(1, "a\nb")]), model), "score"
    ) == [(0.5,)]
    assert collect_rows(
        score_quality(make_documents_df(spark, [(1, None)]), model), "score"
    ) == [(0.0,)]


def test_reaches_target_accuracy_on_held_out_documents(spark):
    labels_df = queries.read_table(spark, get_dataset_path("sf0.01"), "labels")
    held_out_df = queries.quality_scores(spark, get_dataset_path("sf0.01")).filter(
        "held_out"
    )
    predictions = collect_rows(
        held_out_df.join(labels_df, "doc_id"), "quality", "predicted"
    )
    assert np.mean([label == predicted for label, predicted in predictions]) >= 0.97
