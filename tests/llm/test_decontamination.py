"""Test greedy string tiling against a brute-force search and on synthetic benchmark leaks."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kinledger.llm import decontamination
from kinledger.llm.arrays import mix64
from kinledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    greedy_tiles,
)
from kinledger.llm.words import tokenize_alphanumeric
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.made_up import make_df
from tests.support import assert_same_rows, collect_dicts, collect_rows


def make_passage(start, stop):
    return " ".join(f"q{n}" for n in range(start, stop))


def make_benchmark_df(spark, items):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


def brute_force_tiles(doc, item, min_match):
    doc, item, tiles = list(doc), list(item), []
    for length in range(len(item), min_match - 1, -1):
        for item_pos, doc_pos in product(
            range(len(item) - length + 1), range(len(doc) - length + 1)
        ):
            if doc[doc_pos : doc_pos + length] == item[item_pos : item_pos + length]:
                doc[doc_pos : doc_pos + length], item[item_pos : item_pos + length] = (
                    "d" * length,
                    "i" * length,
                )
                tiles.append((doc_pos, item_pos, length))
    return tiles


def test_greedy_tiles_match_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        doc, item = (
            rng.choices(range(rng.randint(1, 3)), k=rng.randint(1, 30)) for _ in "di"
        )
        min_match = rng.randint(1, 4)
        actual = greedy_tiles(mix64(np.array(doc)), mix64(np.array(item)), min_match)
        assert actual == brute_force_tiles(doc, item, min_match)


def test_reports_tiles_for_reordered_and_fragmented_item(spark):
    text = f"{make_passage(12, 20).upper()}, one two! {make_passage(0, 7)}; three {make_passage(7, 12)}"
    benchmark_df = make_benchmark_df(spark, [(5, make_passage(0, 20))])
    [report] = collect_dicts(
        contamination_report(make_documents_df(spark, [(1, text)]), benchmark_df)
    )
    assert (report["item_id"], report["coverage"]) == (5, 1)
    tiles = [tuple(tile.values()) for tile in report["tiles"]]
    assert tiles == [(0, 12, 8), (10, 0, 7), (18, 7, 5)]


def test_applies_coverage_threshold_with_small_blocks_and_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontamination, "SEED_MATCHES", 10)
    items = [(n, make_passage(0, 20)) for n in (3, 2, 2)] + [
        (None, make_passage(50, 60))
    ]
    items += [(4, None), (5, ""), (6, "th th th")]
    clean = [
        (20, make_passage(0, 9)),
        (21, f"{make_passage(0, 6)} " * 500),
        *EDGE_CASE_DOCS,
    ]
    leaks = [
        (22, make_passage(0, 10)),
        (23, f"{generate_text(0, 200_000)} {make_passage(0, 60)}"),
    ]
    docs_df = make_documents_df(
        spark, [*clean, *leaks, leaks[0], (9, make_passage(52, 60))]
    )
    report_df = contamination_report(docs_df, make_benchmark_df(spark, items)).drop(
        "tiles"
    )
    expected = [(22, True, 2, 2, 0.5)] * 2 + [
        (23, True, 3, None, 1.0),
        (9, True, 1, None, 0.8),
    ]
    assert_same_rows(
        collect_rows(report_df),
        expected + [(n, False, 0, None, None) for n, _ in clean],
    )
    decontaminated_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(decontaminated_df), collect_rows(make_documents_df(spark, clean))
    )


@pytest.mark.parametrize(
    "common_places, min_match, min_coverage", [(0, 2, 0.9), (2, 3, 0.5)]
)
def test_report_matches_brute_force_tiling_of_all_pairs(
    spark, monkeypatch, common_places, min_match, min_coverage
):
    monkeypatch.setattr(decontamination, "COMMON_SEED_PLACES", common_places)
    rng = random.Random(min_match)
    docs = [rng.choices(range(7), k=rng.randint(0, 60)) for _ in range(80)]
    items = [rng.choices(range(5), k=rng.randint(8, 16)) for _ in range(20)]
    expected = []
    for doc_id, doc in enumerate(docs):
        tilings = [brute_force_tiles(doc, item, min_match) for item in items]
        coverages = [
            sum(n for *_, n in tiles) / len(item) for tiles, item in zip(tilings, items)
        ]
        best_id = coverages.index(max(coverages))
        count = sum(coverage >= min_coverage for coverage in coverages)
        if count:
            expected.append(
                (doc_id, count, best_id, coverages[best_id], tilings[best_id])
            )

    def to_text_rows(sequences):
        return [
            (n, " ".join(f"w{word}" for word in words))
            for n, words in enumerate(sequences)
        ]

    tables = make_documents_df(spark, to_text_rows(docs)), make_benchmark_df(
        spark, to_text_rows(items)
    )
    report_df = contamination_report(*tables, min_match, min_coverage).filter(
        "contaminated"
    )
    actual = collect_rows(report_df.drop("contaminated"))
    assert 0 < len(expected) < len(docs)
    assert_same_rows(
        [(*row, [(*t.values(),) for t in tiles]) for *row, tiles in actual], expected
    )


def test_template_shared_by_all_items_yields_no_candidates_on_its_own():
    texts = [
        f"{make_passage(0, 9)} {make_passage(20 * n, 20 * n + 11)}"
        for n in range(1, 101)
    ]
    index = decontamination._SeedIndex(
        pa.table({"item_id": range(100), "text": texts}), 4, 0.5
    )
    assert np.diff(index._offsets).max() == 1
    docs = pa.array(
        [make_passage(0, 9), f"{make_passage(147, 151)} and {make_passage(0, 6)}"]
    )
    assert list(index.candidates(tokenize_alphanumeric(docs))) == [(1, 6)]


def test_full_benchmark_copy_is_not_rescanned_for_each_item(monkeypatch):
    texts = [make_passage(20 * n, 20 * n + 20) for n in range(300)]
    scanned_lengths = []

    def greedy_tiles_spy(doc, item, min_match):
        scanned_lengths.append(len(doc))
        return greedy_tiles(doc, item, min_match)

    monkeypatch.setattr(decontamination, "greedy_tiles", greedy_tiles_spy)
    index = decontamination._SeedIndex(
        pa.table({"item_id": range(300), "text": texts}), 4, 0.5
    )
    benchmark_dump = pa.record_batch({"key": [1], "text": ["\n".join(texts)]})
    [result] = decontamination._tile_batches(index, [benchmark_dump])
    assert result["n_items"].to_pylist() == [300] and scanned_lengths == [20] * 300


def test_document_span_counts_only_once_against_repetitive_item(spark):
    benchmark_df = make_benchmark_df(spark, [(1, f"{make_passage(0, 5)} " * 4)])
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, make_passage(0, 5))]), benchmark_df
        ).count()
        == 1
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        make_documents_df(spark, [(1, make_passage(0, 9))]),
        make_benchmark_df(spark, []),
    ).count()
    assert contamination_report(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d")])
    ).isEmpty()
