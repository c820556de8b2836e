"""Graph algorithms that run in Python inside a task. Callers must bound the input size."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_COLUMNS = ["node", "hops", "source"]
BRANCH_COLUMNS = ["node", "parent", "via", "branch_size"]


def _rebatch(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def contract_edges(
    batches: Iterator[pa.RecordBatch], rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``node, hub`` for each chunk of edges, with one hub per connected component in it.

    The hub is the component's first node in a permutation of all ids determined by ``seed``.
    """
    multiplier = np.uint64(np.random.PCG64(seed).random_raw() | 1)
    for chunk in _rebatch(batches, rows):
        endpoints = np.concatenate([column.to_numpy() for column in chunk.columns])
        _, first_indices, ranks = np.unique(
            endpoints.view(np.uint64) * multiplier,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        hubs = label_components(len(nodes), *np.split(ranks, 2))
        yield pa.record_batch({"node": nodes, "hub": nodes[hubs]})


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges ``src, dst``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def shortest_paths(members: pa.Table) -> pa.Table:
    """Return ``PATH_COLUMNS`` for each node reachable from a source."""
    graph = _Graph(members)
    levels = graph.levels()
    nodes, _, _, sources = map(np.concatenate, zip(*levels, strict=True))
    hops = np.arange(len(levels)).repeat([len(level.nodes) for level in levels])
    return pa.table(
        [graph.node_ids[nodes], hops, graph.node_ids[sources]], PATH_COLUMNS
    )


def loose_branches(members: pa.Table) -> pa.Table:
    """Return ``BRANCH_COLUMNS`` for each BFS subtree attached by a bridge.

    A bridge is a two-node ``via`` group that is the subtree's only link to the rest of the graph.
    """
    graph = _Graph(members)
    levels = graph.levels()[1:]
    hubs = np.searchsorted(graph.node_ids, members["hub"].to_numpy())
    edge_labels = (
        np.random.PCG64(0).random_raw((len(members), 2))
        * (graph.nodes != hubs)[:, None]
    )
    subtree_xors, group_xors = np.zeros((2, len(members), 2), np.uint64)
    for target, indices in (
        (subtree_xors, graph.nodes),
        (subtree_xors, hubs),
        (group_xors, graph.groups),
    ):
        np.bitwise_xor.at(target, indices, edge_labels)
    subtree_sizes = np.ones(len(graph.node_ids), np.int64)
    for level in reversed(levels):
        np.bitwise_xor.at(subtree_xors, level.parents, subtree_xors[level.nodes])
        np.add.at(subtree_sizes, level.parents, subtree_sizes[level.nodes])
    nodes, parents, via_groups, _ = map(np.concatenate, zip(*levels, strict=True))
    branches = [
        graph.node_ids[nodes],
        graph.node_ids[parents],
        graph.group_ids[via_groups],
        subtree_sizes[nodes],
    ]
    is_bridge = (subtree_xors[nodes] == group_xors[via_groups]).all(axis=1)
    return pa.table(branches, BRANCH_COLUMNS).filter(is_bridge)


class _BfsLevel(NamedTuple):
    """The nodes at one BFS depth, each with its parent, connecting group and source."""

    nodes: np.ndarray
    parents: np.ndarray
    vias: np.ndarray
    sources: np.ndarray


class _Graph:
    """A bipartite graph of nodes and their groups, both densely indexed in id order."""

    def __init__(self, members: pa.Table):
        self.node_ids, self.nodes = np.unique(
            members["node"].to_numpy(), return_inverse=True
        )
        self.group_ids, self.groups = np.unique(
            members["group"].to_numpy(), return_inverse=True
        )
        self._sources = np.unique(self.nodes[members["is_source"].to_numpy()])

    def levels(self) -> list[_BfsLevel]:
        """Return the levels of a multi-source breadth-first search, ending with an empty level.

        Every level is ordered by source id, so ties go to the smallest source.
        """
        to_groups = _Arcs(self.nodes, self.groups)
        to_nodes = _Arcs(self.groups, self.nodes)
        to_nodes.visited[self._sources] = True
        levels = [_BfsLevel(*[self._sources] * 4)]
        while len((frontier := levels[-1]).nodes):
            frontier_indices, groups = to_groups.advance(frontier.nodes)
            group_indices, nodes = to_nodes.advance(groups)
            parent_indices = frontier_indices[group_indices]
            levels.append(
                _BfsLevel(
                    nodes,
                    frontier.nodes[parent_indices],
                    groups[group_indices],
                    frontier.sources[parent_indices],
                )
            )
        return levels


class _Arcs:
    """Directed edges in compressed sparse row (CSR) form, with a mask of visited destinations."""

    def __init__(self, src: np.ndarray, dst: np.ndarray):
        self._heads = dst[np.lexsort((dst, src))]
        self._counts = np.bincount(src)
        self._ends = np.cumsum(self._counts)
        self.visited = np.zeros(dst.max() + 1, bool)

    def advance(self, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Visit the unvisited neighbors of ``frontier``.

        Return the first ``frontier`` index that reaches each of them, and the neighbors themselves.
        """
        degrees = self._counts[frontier]
        frontier_indices = np.arange(len(frontier)).repeat(degrees)
        offsets = self._ends[frontier] - np.cumsum(degrees)
        neighbors = self._heads[
            np.arange(len(frontier_indices)) + offsets[frontier_indices]
        ]
        unique_neighbors, first_indices = np.unique(neighbors, return_index=True)
        first_indices = np.sort(first_indices[~self.visited[unique_neighbors]])
        self.visited[unique_neighbors] = True
        return frontier_indices[first_indices], neighbors[first_indices]
