"""Test learned weights and rules against brute force, and the match model on held-out labels."""

import math
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinledger.functions.pairs import PAIR_KEY
from kinledger.learning.match_model import MatchModel, cross_fit
from kinledger.plans import learning
from kinledger.rules import mask_of
from kinledger.schema import IDENTITY_FIELDS
from tests.brute_force import fields_match, key_of, find_linked_pairs
from tests.made_up import make_base_row, make_df, make_version_row, write_tables
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_rows,
    query_shared_cte,
    get_dataset_path,
)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train on the provided reviews and return their scores and the saved model's directory."""
    out_dir = tmp_path_factory.mktemp("trained")
    scored_df = learning.learn_match_classifier(
        spark, get_dataset_path("sf0.01"), str(out_dir)
    )
    return collect_rows(scored_df, "same_person", "match_prob"), f"{out_dir}/model"


def test_unlabelled_weights_match_brute_force_em(spark, odd_dir, as_large):
    records = {key_of(row): row for row in query_shared_cte("clean", odd_dir)}
    pairs = [
        (records[left], records[right])
        for left, right in find_linked_pairs([*records.values()])
    ]
    patterns = [
        {
            name: a[name] == b[name]
            for name in IDENTITY_FIELDS
            if None not in (a[name], b[name])
        }
        for a, b in pairs
    ]

    def likelihood(pattern: dict, agreement: dict) -> float:
        return math.prod(
            agreement[n] if same else 1 - agreement[n] for n, same in pattern.items()
        )

    def estimate_agreement(weights: list[float]) -> dict:
        return {
            name: (
                1 + sum(w for w, pattern in zip(weights, patterns) if pattern.get(name))
            )
            / (2 + sum(w for w, pattern in zip(weights, patterns) if name in pattern))
            for name in IDENTITY_FIELDS
        }

    prior, m, u = (
        0.5,
        dict.fromkeys(IDENTITY_FIELDS, 0.9),
        dict.fromkeys(IDENTITY_FIELDS, 0.1),
    )
    for _ in range(20):
        odds = [
            prior * likelihood(x, m) / ((1 - prior) * likelihood(x, u))
            for x in patterns
        ]
        posteriors = [value / (1 + value) for value in odds]
        prior = sum(posteriors) / len(posteriors)
        m, u = estimate_agreement(posteriors), estimate_agreement(
            [1 - p for p in posteriors]
        )
    expected = [(name, m[name], u[name], prior) for name in IDENTITY_FIELDS]
    assert_same_rows(
        collect_rows(learning.learn_weights_unlabelled(spark, odd_dir)), expected
    )


def test_learned_rules_match_greedy_search_over_pairs(spark, odd_dir):
    records = {key_of(row): row for row in query_shared_cte("clean", odd_dir)}
    uncovered = [
        (
            records[key_of(pair["here"])],
            records[key_of(pair["there"])],
            pair["same_person"],
        )
        for pair in query_shared_cte("labelled", odd_dir)
    ]

    def get_labels(fields: tuple) -> list[bool]:
        return [
            label
            for left, right, label in uncovered
            if fields_match(left, right, fields)
        ]

    def gain(fields: tuple) -> int:
        return sum(1 if label else -1 for label in get_labels(fields))

    candidates = list(combinations(sorted(IDENTITY_FIELDS), 2))
    expected = []
    while len(expected) < 8 and gain(best := max(candidates, key=gain)) > 0:
        expected.append(
            (len(expected) + 1, *best, *map(get_labels(best).count, (True, False)))
        )
        uncovered = [pair for pair in uncovered if not fields_match(*pair[:2], best)]
    assert len(expected) > 1
    assert_same_rows(collect_rows(learning.learn_match_rules(spark, odd_dir)), expected)


def test_classifier_is_accurate_out_of_sample(trained):
    scores, _ = trained
    positives, negatives = (
        [p for label, p in scores if label is target] for target in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert len(scores) == len(query_shared_cte("labelled", get_dataset_path("sf0.01")))
    assert concordant_pairs / (len(positives) * len(negatives)) >= 0.92
    assert sum(label == (p >= 0.5) for label, p in scores) / len(scores) >= 0.89


def test_pair_score_does_not_depend_on_its_own_label(spark):
    def score_pairs(first_label: bool) -> list[float]:
        rows = [
            ("a", n, "b", n, n % 2 == 1 if n else first_label, n % 4) for n in range(30)
        ]
        types = ["string", "bigint", "string", "bigint", "boolean", "int"]
        schema = ", ".join(
            map(" ".join, zip([*PAIR_KEY, "same_person", "agreeing"], types))
        )
        scored_df, _ = cross_fit(make_df(spark, schema, rows))
        return [p for _, p in sorted(collect_rows(scored_df, "left_id", "match_prob"))]

    scores = score_pairs(True)
    flipped_scores = score_pairs(False)
    assert scores[0] == flipped_scores[0] and scores != flipped_scores


def test_rules_from_saved_model_match_its_predictions(spark, trained):
    model = MatchModel.load(spark, trained[1])
    masks = [mask_of(fields, IDENTITY_FIELDS) for fields in model.as_rules().values()]
    patterns_df = spark.range(1, 2 ** len(IDENTITY_FIELDS))
    for pattern, probability in collect_rows(
        patterns_df.select("id", model.probability(F.col("id")))
    ):
        assert (probability >= 0.5) == any(pattern & mask == mask for mask in masks)


def test_resolved_persons_stay_within_clusters_and_match_held_out_labels(
    spark, tmp_path
):
    data_dir = get_dataset_path("sf0.01")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("user_feed", "dial_plans", "pair_reviews")
    }
    train_reviews = [
        r for r in tables.pop("pair_reviews") if (r["left_id"] + r["right_id"]) % 2
    ]
    persons_df = learning.learned_customer_clusters(
        spark, write_tables(tmp_path, **tables, pair_reviews=train_reviews)
    )
    rows = {key_of(row): row for row in collect_dicts(persons_df)}
    person_by_key = {
        key: (row["person_batch"], row["person_id"]) for key, row in rows.items()
    }
    root_by_key = {
        key: (row["root_batch"], row["root_id"]) for key, row in rows.items()
    }
    clusters = query_shared_cte("clusters", data_dir)
    assert root_by_key == {
        key_of(row): (row["root_batch"], row["root_id"]) for row in clusters
    }
    assert all(
        person <= key and root_by_key[person] == root_by_key[key]
        for key, person in person_by_key.items()
    )

    is_correct = [
        pair["same_person"]
        == (person_by_key[key_of(pair["here"])] == person_by_key[key_of(pair["there"])])
        for pair in query_shared_cte("labelled", data_dir)
        if (pair["here"]["id"] + pair["there"]["id"]) % 2 == 0
    ]
    assert sum(is_correct) / len(is_correct) >= 0.86


def test_version_matching_only_on_address_is_flagged_suspect(spark, trained, tmp_path):
    ada = {name: f"ada's {name}" for name in IDENTITY_FIELDS}
    address_fields = ["address1", "postcode", "city"]
    housemate = {
        name: f"bo's {name}" for name in IDENTITY_FIELDS if name not in address_fields
    }
    base_row = make_base_row(1, **ada)
    missing_base_row = make_base_row(2, **ada)
    master_rows = [
        base_row,
        *[make_version_row(base_row, userid=1, first_name=ada["first_name"].upper())]
        * 2,
        make_version_row(base_row, userid=2, **housemate),
        make_version_row(base_row, userid=3, **dict.fromkeys(IDENTITY_FIELDS)),
        make_version_row(missing_base_row, userid=4),
    ]
    data_dir = write_tables(tmp_path, user_master=master_rows)
    scored_df = learning.score_stored_versions(spark, data_dir, model_dir=trained[1])
    assert sorted(
        collect_rows(scored_df, "userid", "master_rows", "has_base_row", "is_suspect")
    ) == [
        (1, 2, True, False),
        (2, 1, True, True),
        (3, 1, True, True),
        (4, 1, False, False),
    ]


def test_scores_join_back_to_version_rows_and_agree_with_reviews(spark, trained):
    data_dir = get_dataset_path("sf0.01")
    key_cols = ["entityid", "userid", "load_date", *IDENTITY_FIELDS]
    scored_df = learning.score_stored_versions(spark, data_dir, model_dir=trained[1])
    versions_df = spark.read.parquet(f"{data_dir}/user_master.parquet").filter(
        "relatedid != -1"
    )
    assert_same_rows(
        collect_rows(scored_df, *key_cols, "master_rows"),
        collect_rows(versions_df.groupBy(key_cols).count()),
    )

    reviews_df = spark.read.parquet(f"{data_dir}/version_reviews.parquet").dropna(
        subset="same_person"
    )
    is_correct = (F.col("is_suspect") != F.col("same_person")).cast("int")
    assert (
        scored_df.join(reviews_df, ["entityid", "userid"])
        .agg(F.avg(is_correct))
        .first()[0]
        >= 0.85
    )
