"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

from kinledger.rules import STANDARD_RULES


def key_of(record: dict) -> tuple[str, int]:
    """Return a record's ``(batch, id)`` key."""
    return record["batch"], record["id"]


def fields_match(left: dict, right: dict, fields: Sequence[str]) -> bool:
    """Return whether all the given fields are non-null and equal in both rows."""
    return all(left[name] is not None and left[name] == right[name] for name in fields)


def find_linked_pairs(records: list[dict]) -> dict[tuple, str]:
    """Map each linked pair of record keys, smaller key first, to the rules it matches."""
    links = {}
    for left, right in combinations(sorted(records, key=key_of), 2):
        if matched_rules := [
            name
            for name, fields in STANDARD_RULES.items()
            if fields_match(left, right, fields)
        ]:
            links[key_of(left), key_of(right)] = ",".join(matched_rules)
    return links


def find_reachable_nodes(start: Hashable, edges: Iterable[tuple]) -> frozenset:
    """Return the nodes in the connected component of ``start``, including ``start`` itself."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return frozenset(visited)


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, in code points."""
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]
