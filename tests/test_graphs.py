"""Test connected components and bridge detection against brute-force implementations."""

import random
from collections import defaultdict

import pytest

from kinledger.operators.components import connected_components
from kinledger.plans.clusters import cluster_bridge_links, rule_removal_impact
from kinledger.rules import STANDARD_RULES
from tests.brute_force import key_of, find_linked_pairs, find_reachable_nodes
from tests.made_up import make_df
from tests.support import (
    assert_same_rows,
    collect_rows,
    query_shared_cte,
    lower_size_thresholds,
)


def test_connected_components_on_long_chain_large_star_and_sparse_graph(
    spark, as_large
):
    rng = random.Random(1)
    path = rng.sample(range(-1_000, 0), 1_000)
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 2**63 - 1) for leaf in range(1_000, 2_000)],
        (700, 700),
    ]
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]

    labels = collect_rows(
        connected_components(make_df(spark, "node bigint, hub bigint", edges))
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    for component, nodes in nodes_by_component.items():
        assert nodes == find_reachable_nodes(component, edges)


def test_rule_removal_impact_matches_reclustering_without_the_rule(spark, odd_dir):
    records = query_shared_cte("clean", odd_dir)
    links, expected = find_linked_pairs(records), []
    for rule in STANDARD_RULES:
        remaining_links = [
            pair for pair, matched_rules in links.items() if matched_rules != rule
        ]
        sizes = [
            len(cluster)
            for cluster in {
                find_reachable_nodes(key_of(row), remaining_links) for row in records
            }
        ]
        expected.append((rule, len(sizes), sizes.count(1), max(sizes)))
    assert len({row[1:] for row in expected}) > 3
    assert_same_rows(collect_rows(rule_removal_impact(spark, odd_dir)), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_bridges_are_the_links_whose_removal_splits_a_cluster(
    spark, odd_dir, monkeypatch, is_large
):
    if is_large:
        lower_size_thresholds(monkeypatch)
    links = find_linked_pairs(query_shared_cte("clean", odd_dir))
    expected = []
    for (left, right), rules in links.items():
        remaining_links = links.keys() - {(left, right)}
        if right not in (left_component := find_reachable_nodes(left, remaining_links)):
            expected.append(
                (
                    *left,
                    *right,
                    rules,
                    len(left_component),
                    len(find_reachable_nodes(right, remaining_links)),
                )
            )
    assert 10 < len(expected) < len(links)
    assert_same_rows(collect_rows(cluster_bridge_links(spark, odd_dir)), expected)
