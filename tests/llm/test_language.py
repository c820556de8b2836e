"""Test language identification from text, markup and URL signals, using synthetic data."""

import numpy as np
import pytest

from kinledger.llm import language, queries
from kinledger.llm.language import (
    fit_languages,
    identify_documents,
    identify_pages,
    keep_languages,
)
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_rows, get_dataset_path

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# A word with roughly the same frequency in every language.
SHARED_WORD = "kiwi"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 60, lang)} {SHARED_WORD}", lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    return fit_languages(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, None, "en"), (1, "text", None)])
    )


def test_markup_host_domain_and_suffix_resolve_ambiguous_text(spark, model):
    rows = [
        (0, f"https://a.one.example/{n}", generate_text(n, 30, "fr")) for n in range(40)
    ]
    rows += [
        (0, f"http://two.example:80/{n}", generate_text(n, 30, "en")) for n in range(80)
    ]
    cases = {
        1: ("https://user@A.one.example/x", SHARED_WORD, "fr"),
        2: ("//new.one.example", SHARED_WORD, "fr"),
        3: ("http://unseen.example", SHARED_WORD, "en"),
        4: ("http://unseen.de/", SHARED_WORD, "de"),
        5: ("http://unseen.example", f"<HTML xml:lang='fr-CA'>{SHARED_WORD}", "fr"),
        6: (
            None,
            f'<meta content="fr" http-equiv="Content-Language">{SHARED_WORD}',
            "fr",
        ),
        7: (
            "http://a.one.example",
            f'<html lang="fr"><p>{generate_text(500, 30, "de")}',
            "de",
        ),
        8: (
            "http://[",
            f"<script>{generate_text(1, 99, 'fr')}</script>{generate_text(501, 9)}<!-- é",
            "en",
        ),
        9: (
            "http://two.example",
            "<html lang=en>Это выдуманный текст на другом языке",
            "und",
        ),
        10: ("http://two.example", "<html lang=en>12 34", "und"),
        11: (None, None, "und"),
    }
    rows += [(n, url, html) for n, (url, html, _) in cases.items()]
    result_df = identify_pages(make_pages_df(spark, rows), model).filter("page_id > 0")
    assert dict(collect_rows(result_df, "page_id", "language")) == {
        n: row[2] for n, row in cases.items()
    }


def test_prior_is_smoothed_hierarchically_excluding_the_page_itself(spark, as_large):
    num_features = 2**language.BUCKET_BITS + 1
    uniform_model = language.LanguageModel(
        ["de", "en"], np.full((2, num_features), 50, np.float32)
    )
    rows = [(0, "http://one.example", "<html lang=en>text")] * 6 + [
        (1, "one.example", "text")
    ]
    declared_probs = np.array([1, 18, 0]) / 19
    prior = (6 * declared_probs + [0.5, 0.5, 0] + 1) / (7 + 3)
    for _ in ("suffix", "domain", "host"):
        prior = (6 * declared_probs + language.PRIOR_TEXTS * prior) / (
            6 + language.PRIOR_TEXTS
        )
    result_df = identify_pages(make_pages_df(spark, rows), uniform_model).filter(
        "page_id = 1"
    )
    expected = ("de", "en", float(prior[1] / prior[:2].sum()))
    assert_same_rows(
        collect_rows(result_df, "text_language", "language", "confidence"), [expected]
    )


def test_labels_every_edge_case_row_and_keeps_only_requested_languages(spark, model):
    rows = [*EDGE_CASE_DOCS, (9, generate_text(1, 40, "fr"))]
    docs_df = make_documents_df(spark, rows)
    expected_langs = ["und"] * 5 + ["en"] * 7 + ["fr"]
    actual = collect_rows(identify_documents(docs_df, model), "doc_id", "language")
    assert_same_rows(actual, [(n, lang) for (n, _), lang in zip(rows, expected_langs)])
    filtered_df = keep_languages(docs_df, model, ["en"])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(filtered_df),
        collect_rows(make_documents_df(spark, EDGE_CASE_DOCS[5:])),
    )


def test_empty_tables(spark, model):
    assert identify_pages(make_pages_df(spark, []), model).isEmpty()
    empty_model = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    assert collect_rows(
        identify_pages(make_pages_df(spark, [(1, "", "text")]), empty_model), "language"
    ) == [("und",)]


def test_detected_language_matches_declared_language_on_sample_dataset(spark):
    actual = collect_rows(
        queries.page_languages(spark, get_dataset_path("sf0.01")),
        "declared",
        "text_language",
    )
    assert np.mean([declared == detected for declared, detected in actual]) >= 0.98
