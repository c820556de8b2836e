"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations, product

import duckdb
import pyarrow as pa
import pytest

from kinledger.llm import chosen_path, near_duplicates, queries
from kinledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, get_dataset_path


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_groups(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and b not in groups[a]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    ]


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}w{n}" for n in range(count))


def test_groups_match_reference_sql_on_supplied_dataset(spark):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{get_dataset_path('sf0.01')}/documents.parquet'"
        )
        expected = conn.sql(queries.NEAR_DUPLICATES_SQL).fetchall()
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(
        collect_rows(queries.near_duplicates(spark, get_dataset_path("sf0.01"))),
        expected,
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = [make_numbered_words("a", n) for n in (81, 101, 126, 158)]
    texts += [
        "Word",
        "\tword\n",
        "É",
        "é",
        "a b a b a",
        "b a b",
        "a\xa0b",
        None,
        "",
        " ",
    ]
    actual = collect_rows(
        near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), shingle_words=2
        )
    )
    assert_same_rows(actual, brute_force_groups(enumerate(texts), 2))
    assert [row[2] for row in sorted(actual)] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
    ]


def test_splitting_preserves_matches_for_large_clusters_and_shared_passages(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TASK_NODE_SIZE", 30)
    monkeypatch.setattr(near_duplicates, "PIECE_DOCS", 8)
    monkeypatch.setattr(chosen_path, "LEAF_SIZE", 6)
    texts = [replace_words(generate_text(0, 120), n, 1 + n % 9) for n in range(100)]
    texts += [replace_words(text, 1_000 + n, 4) for n, text in enumerate(texts[8::9])]
    texts += [f"{generate_text(1, 70)} {generate_text(n, 30)}" for n in range(100, 200)]
    texts += [
        replace_words(text, 2_000 + n, 2) for n, text in enumerate(texts[-10:])
    ] + [texts[0]] * 60
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), shingle_words=2
    )
    assert_same_rows(collect_rows(groups_df), brute_force_groups(enumerate(texts), 2))


def test_templated_pages_share_tiles_only_when_a_match_is_possible(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE_DOCS", 4)
    template = make_numbered_words("t", 80)
    # The three unmodified templates form the main component. A page with 20 unique words matches
    # them exactly at the threshold, and the two pages with 10 unique words match each other.
    unique_word_counts = [0, 0, 0, 10, 10, *[20] * 20, *[21] * 40]
    texts = {
        n: f"{template} {make_numbered_words(n, count)}"
        for n, count in enumerate(unique_word_counts)
    }
    docs_df = make_documents_df(spark, texts.items()).selectExpr(
        "doc_id AS member", "text"
    )
    members_df = docs_df.selectExpr(
        "member",
        "0L AS anchor",
        "17L AS pieces",
        "1 AS n_bytes",
        "greatest(member, 2) component",
    )
    plan = chosen_path.JoinPlan.for_recall(1, 0.8, 0.999)
    tiles = near_duplicates._build_outlier_tiles(plan, members_df, docs_df).groupBy(
        "tile"
    )
    tile_members = collect_rows(tiles.agg({"member": "collect_set"}))
    candidate_pairs = {
        pair for _, members in tile_members for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= {(3, 4), *product(range(3), range(3, 25))}
    assert (
        max(right_id for _, right_id in candidate_pairs) == 24
        and len(candidate_pairs) < 25 * 24 / 2
    )


def test_pairs_at_threshold_reach_target_recall():
    plan = chosen_path.JoinPlan.for_recall(1, 0.8, 0.999)
    texts = [
        make_numbered_words(pair_id, count)
        for pair_id in range(2_000)
        for count in (40, 50)
    ]
    batch = pa.record_batch({"member": range(len(texts)), "text": texts})
    assignments = pa.Table.from_batches(
        chosen_path.descend(plan, chosen_path.sign(plan, [batch]))
    )
    assignments = {*zip(*assignments.to_pydict().values())}
    colliding_pairs = {
        member // 2 for node, member in assignments if (node, member ^ 1) in assignments
    }
    assert len(colliding_pairs) >= 0.999 * 2_000


def test_returns_one_row_per_edge_case_document(spark):
    expected = [(n, len(shingles(text, 5)), n, True) for n, text in EDGE_CASE_DOCS]
    long_near_duplicate = (10, replace_words(EDGE_CASE_DOCS[5][1], 0, 500))
    expected.append((10, len(shingles(long_near_duplicate[1], 5)), 6, False))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, [*EDGE_CASE_DOCS, long_near_duplicate])
    )
    assert_same_rows(collect_rows(groups_df), expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 200)
    expected = [(1, text), (4, None), (5, None), (None, text)]
    docs_df = make_documents_df(
        spark, [*expected, (1, text), (2, text.upper()), (3, replace_words(text, 0, 1))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df), collect_rows(make_documents_df(spark, expected))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_text_input_is_unchanged(spark, rows):
    assert (
        collect_rows(
            drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
