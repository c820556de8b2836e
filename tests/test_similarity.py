"""Tests for fuzzy matching against a brute-force reference, using synthetic names with injected typos."""

import math
import random
from itertools import combinations, product

import pytest

from kinledger.operators.fuzzy_names import fuzzy_match_names
from kinledger.operators.similar_records import COMPARED_FIELDS, find_similar_records
from tests.brute_force import fields_match, edit_distance, key_of
from tests.made_up import (
    make_base_row,
    make_feed_df,
    make_master_df,
    generate_edge_case_tables,
    make_record,
)
from tests.support import assert_same_rows, collect_rows, lower_size_thresholds


@pytest.fixture(params=["small", "large"], autouse=True)
def either_size(request, monkeypatch):
    if request.param == "large":
        lower_size_thresholds(monkeypatch)


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "x", "É", "😀", " "])
            + text[pos + rng.randrange(2) :]
        )
    return text


def full_name(row: dict) -> str | None:
    parts = [
        (row[name] or "").strip(" ").lower() for name in ("first_name", "last_name")
    ]
    return " ".join(parts) if all(parts) else None


def test_fuzzy_match_finds_names_of_any_length(spark):
    rng = random.Random(2)
    surnames = ["B", "Example", "Abcdefghijklmnopqrstuvwxyzab", "Long-Winded " * 6]

    def make_person() -> dict:
        return {
            "first_name": rng.choice(["Ada", "Ada", " ADA ", "Ad", "", None]),
            "last_name": add_typos(rng.choice(surnames), rng),
            "postcode": rng.choice(["N/A", "N/A", f"Q{rng.randrange(9)}", None]),
            "dob": rng.choice(["1990-01-01", None]),
            "city": rng.choice(["Nowhere", ""]),
        }

    feed = [make_record(0, n, **make_person()) for n in range(90)]
    master = [make_base_row(n // 2, **make_person()) for n in range(90)]
    min_distances: dict[tuple, int] = {}
    for incoming, stored in product(feed, master):
        shares_blocking_key = fields_match(
            incoming, stored, ["postcode"]
        ) or fields_match(incoming, stored, ["dob", "city"])
        if shares_blocking_key and full_name(incoming) and full_name(stored):
            pair = (*key_of(incoming), stored["entityid"])
            min_distances[pair] = min(
                min_distances.get(pair, 3),
                edit_distance(full_name(incoming), full_name(stored)),
            )
    assert set(min_distances.values()) == {0, 1, 2, 3}

    matches_df = fuzzy_match_names(
        make_feed_df(spark, feed + feed[:9]), make_master_df(spark, master)
    )
    assert_same_rows(
        collect_rows(matches_df),
        [(*pair, edits) for pair, edits in min_distances.items() if edits < 3],
    )


def test_similar_records_have_exact_scores_and_high_recall(spark):
    rng = random.Random(3)
    feed = generate_edge_case_tables()["user_feed"]
    for n in range(120):
        fields = dict.fromkeys(COMPARED_FIELDS, "")
        if n > 2:
            fields["last_name"] = "".join(
                random.Random(n // 4).choices("abcdefgh😀İ", k=14)
            )
            fields["address1"] = add_typos("The Shared Hostel, 1 Invented Road", rng)
        feed.append(make_record(n % 2, 1_000 + n, **fields))
    texts = {
        key_of(row): " ".join(row[name] for name in COMPARED_FIELDS).lower()
        for row in feed
        if fields_match(row, row, COMPARED_FIELDS)
    }
    trigrams = {
        key: {text[pos : pos + 3] for pos in range(len(text) - 2)}
        for key, text in texts.items()
    }
    similarities = {
        (*left, *right): len(trigrams[left] & trigrams[right])
        / len(trigrams[left] | trigrams[right])
        for left, right in combinations(sorted(trigrams), 2)
    }
    expected = {(*pair, score) for pair, score in similarities.items() if score >= 0.8}

    actual = collect_rows(find_similar_records(make_feed_df(spark, feed)))
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) > 100 and set(actual) <= expected
    assert len(false_negatives) <= math.ceil(0.05 * len(expected))
    assert all(pair[-1] < 1 for pair in false_negatives)
