"""Connected components by iterative graph contraction.

In each iteration, every task contracts each of its local components into one hub node. Nodes
that appear in several tasks link those tasks' hubs, and these links form the next, much smaller
graph. Hubs are chosen in a new random order each iteration, so even a long chain shrinks by a
constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
A component never has to fit in one partition: a giant one is distributed like any other edges.
"""

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinledger.operators.in_task import contract_edges
from kinledger.operators.skew import lookup_join
from kinledger.sources.scratch import materialize
from kinledger.sources.sizes import estimate_input_bytes, estimate_tasks_by_bytes

# Number of edges a task contracts at a time, which takes about 200 MB.
EDGES_PER_CHUNK = 2_000_000
# Minimum bytes of stored edges per task. Fewer partitions leave fewer cross-partition links.
MIN_TASK_BYTES = 4 * 2**20
# Maximum bytes per task, even if the session has few shuffle partitions.
MAX_TASK_BYTES = 8 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of the ``node, hub`` edges.

    Each component is labelled with the id of an arbitrary member.
    """
    edges = materialize(edges)
    labels_by_iteration = []
    for seed in count():
        contracted = materialize(_contract_edges(edges, seed))
        labels_by_iteration.append(
            contracted.filter("hub = component").select("node", "component")
        )
        remaining_edges = contracted.filter("hub != component").select(
            F.col("component").alias("node"), "hub"
        )
        if remaining_edges.isEmpty():
            break
        edges = materialize(remaining_edges.distinct())

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        merged = lookup_join(
            previous_labels,
            labels.toDF("component", "into"),
            ["component"],
            ["node"],
            "left",
        )
        component = F.coalesce("into", "component").alias("component")
        labels = materialize(merged.select("node", component))
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to rows that are unique by ``node``. Isolated nodes get their own id."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with every ``hub`` a task assigned it, and the minimum as ``component``."""
    num_partitions = max(
        estimate_tasks_by_bytes(edges, MIN_TASK_BYTES),
        math.ceil(estimate_input_bytes(edges) / MAX_TASK_BYTES),
    )
    if num_partitions == 1:
        partitioned = edges.select("node", "hub").coalesce(1)
    else:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, hub, hub, node) AS (node, hub)"
        )
        # Range partitioning co-locates a node's edges but splits high-degree nodes evenly.
        partitioned = symmetric_edges.repartitionByRange(
            num_partitions, "node", "hub"
        ).sortWithinPartitions("node")
    hubs = partitioned.mapInArrow(
        partial(contract_edges, rows=EDGES_PER_CHUNK, seed=seed),
        "node bigint, hub bigint",
    )
    if num_partitions > 1:
        hubs = hubs.repartition(num_partitions, "node")
    # A node has one row per chunk it appears in, so window partitions stay small.
    return hubs.withColumn(
        "component", F.min("hub").over(Window.partitionBy("node"))
    ).distinct()
