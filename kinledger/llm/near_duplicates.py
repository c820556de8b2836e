"""Near-duplicate document detection using a chosen-path set similarity join.

1. Compute all signatures in one pass. Link documents with identical shingle sets and keep one
   representative per set.
2. Partition the representatives by minwise tokens in independent trees. Count the members of each
   node and drop singletons. A node that fits in one task is finished there; a larger one is split
   further, unless its members are so similar that it would never shrink.
3. Merge the candidate groups of all trees by anchor and re-read only their texts. Compare the full
   sets within each group. A task emits spanning edges rather than every matching pair.
4. Compare a large group in chunks first, which connects most of it. Then compare the outliers
   (documents outside the largest component) with every chunk, so no cross-component edge is lost.
5. If there are many outliers, as with pages that share a template, first count the shingles each
   member shares with other components, and prune the comparisons that this count rules out.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinledger.llm import chosen_path
from kinledger.llm.chosen_path import JoinPlan
from kinledger.llm.corpus import (
    id_column,
    only,
    row_key,
    make_text_udf,
    text_column,
    with_group_totals,
    without,
)
from kinledger.operators.components import connected_components
from kinledger.sources.scratch import materialize

# Maximum number of members in a tree node that is processed within a single task.
TASK_NODE_SIZE = 1_024
# Approximate number of members sampled from a larger node to estimate its density.
DENSITY_SAMPLE_SIZE = 128
# Target document count and approximate maximum text size of each chunk of a group.
PIECE_DOCS = 128
CHUNK_BYTES = 2 * 2**20
# One in N documents of a large group is also assigned to a second chunk, to connect the chunks.
BRIDGE_ONE_IN = 8
# Above this many chunks of outliers, prefiltering a group is cheaper than comparing all its tiles.
MAX_UNSCREENED_CHUNKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    A document's shingles are its distinct runs of ``shingle_words`` words, split on ASCII whitespace
    with A to Z lowercased; a shorter text is one shingle. Documents match if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and
    that document is kept. There are no false positives. A pair exactly at the threshold is found
    with probability at least ``recall`` within ``chosen_path.PLANNED_DEPTH`` levels, and more
    similar pairs with higher probability.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows
    with the same id share a component. A row with a null id has no matches and no component, and is
    kept. Empty input gives an empty result, and other columns are ignored.
    """
    plan = JoinPlan.for_recall(shingle_words, threshold, recall)
    texts = docs.select(
        id_column(docs), F.xxhash64(row_key(docs)).alias("member"), text_column(docs)
    )
    signatures = materialize(
        texts.withColumn("n_bytes", F.octet_length("text")).mapInArrow(
            partial(chosen_path.sign, plan),
            "doc_id bigint, member bigint, n_bytes int, "
            "n_shingles bigint, fingerprint binary, signature binary",
        )
    )
    comparable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(F.struct("doc_id", "member", "n_bytes", "signature")).alias(
        "first"
    )
    sets = materialize(
        comparable.groupBy("fingerprint")
        .agg(representative, F.count("*").alias("copies"))
        .select("fingerprint", "copies", "first.*")
    )
    duplicate_sets = sets.filter("copies > 1").select(
        "fingerprint", F.col("doc_id").alias("hub")
    )
    duplicate_edges = comparable.join(duplicate_sets, "fingerprint").select(
        F.col("doc_id").alias("node"), "hub"
    )

    edges = _verify_candidate_edges(plan, _candidate_groups(plan, sets), texts)
    components = connected_components(edges.union(duplicate_edges))
    min_ids = with_group_totals(components, "component", F.min("node").alias("least"))
    component_id = F.coalesce("least", "doc_id")
    return signatures.join(min_ids, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share the kept id, keep one whose text sorts first.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold, recall)
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    unaffected_docs = without(docs, id_column(docs), affected_ids.select("doc_id"))
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    first_row = F.min_by(F.struct("*"), text_column(docs)).alias("row")
    deduplicated = (
        only(docs, id_column(docs), duplicate_ids)
        .groupBy(id_column(docs))
        .agg(first_row)
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _candidate_groups(plan: JoinPlan, sets: DataFrame) -> DataFrame:
    """Return ``member, n_bytes, anchor``, where members sharing an anchor form a candidate group."""
    sets = sets.select("member", "n_bytes", "signature")
    groups = []
    frontier = sets
    fits_task = F.col("size") <= TASK_NODE_SIZE
    while True:
        assignments = frontier.mapInArrow(
            partial(chosen_path.descend, plan), "node long, member long"
        )
        sizes = assignments.groupBy("node").agg(F.count("*").alias("size"))
        nodes = materialize(sizes.filter("size > 1"))
        groups.append(
            assignments.join(nodes.filter(fits_task), "node", "left_semi")
            .join(sets, "member")
            .repartition("node")
            .sortWithinPartitions("node", "member")
            .mapInArrow(
                partial(chosen_path.finish_trees, plan),
                "member long, n_bytes int, anchor long",
            )
        )
        if nodes.filter(~fits_task).isEmpty():
            break
        members = materialize(assignments.join(nodes.filter(~fits_task), "node"))
        members = members.join(_classify_large_nodes(plan, members, sets), "node").join(
            sets, "member"
        )
        groups.append(members.filter("dense").select("member", "n_bytes", "anchor"))
        frontier = materialize(
            members.filter("NOT dense").select("node", "member", "signature")
        )
        if frontier.isEmpty():
            break
    return materialize(reduce(DataFrame.union, groups).distinct())


def _classify_large_nodes(
    plan: JoinPlan, members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return ``node, dense, anchor`` for each node that is too large for one task."""
    sample = members.filter(
        F.pmod(F.xxhash64("node", "member"), F.col("size")) < DENSITY_SAMPLE_SIZE
    )

    def estimate_density(node_sample: pa.Table) -> pa.Table:
        return chosen_path.estimate_node_density(plan, node_sample)

    per_node = sample.join(sets, "member").groupBy("node")
    density = per_node.applyInArrow(estimate_density, "node long, dense boolean")
    anchors = members.groupBy("node").agg(F.min("member").alias("anchor"))
    return materialize(anchors.join(density, "node", "left").fillna({"dense": False}))


def _verify_candidate_edges(
    plan: JoinPlan, groups: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``node, hub`` edges between document ids that span the matches within each group."""
    texts = materialize(
        only(texts, texts["member"], groups.select("member")).distinct()
    )
    groups = with_group_totals(groups, "anchor", _chunk_count().alias("pieces"))
    large_groups = materialize(groups.filter("pieces > 1"))
    bridges = large_groups.filter(F.col("member") % BRIDGE_ONE_IN == 0)
    tiles = groups.select("member", _tile_id(_chunk_id("pieces"))).union(
        bridges.select("member", _tile_id(_chunk_id("pieces", seed=1)))
    )
    edges = _compare_tiles(plan, tiles, texts)
    if large_groups.isEmpty():
        return edges
    edges = materialize(edges)
    labelled = (
        large_groups.join(
            texts.select("member", F.col("doc_id").alias("node")), "member"
        )
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return edges.union(
        _compare_tiles(
            plan, _build_outlier_tiles(plan, materialize(labelled), texts), texts
        )
    )


def _build_outlier_tiles(
    plan: JoinPlan, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Build tiles pairing members outside a group's largest component with all possible matches."""
    largest_component = F.max(F.struct("count", "component"))["component"].alias("main")
    outlier_chunks = F.col("pieces") * (1 - F.max("count") / F.sum("count"))
    group_stats = materialize(
        members.groupBy("anchor", "pieces", "component")
        .count()
        .groupBy("anchor", "pieces")
        .agg(
            largest_component,
            (outlier_chunks > MAX_UNSCREENED_CHUNKS).alias("scattered"),
        )
        .drop("pieces")
    )
    members = members.join(group_stats, "anchor").withColumn(
        "stray", F.expr("component != main")
    )
    unscreened = members.filter("NOT scattered")
    tiles = _build_tile_grid("united", unscreened.filter("stray"), unscreened)
    if group_stats.filter("scattered").isEmpty():
        return tiles

    def prune_by_size(
        probes: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        min_sizes = materialize(
            probes.groupBy("anchor").agg(F.min("size").alias("smallest"))
        )
        return probes, candidates.join(min_sizes, "anchor").filter("reach >= smallest")

    # The smaller set in a match always has reach >= size, so skip pairs where neither member does.
    bounded = _with_size_bound(plan, members.filter("scattered"), texts)
    is_outlier = F.col("stray")
    is_probe = F.col("reach") >= F.col("size")
    outlier_sides = prune_by_size(bounded.filter(is_outlier & is_probe), bounded)
    main_sides = prune_by_size(
        bounded.filter(~is_outlier & is_probe), bounded.filter(is_outlier & ~is_probe)
    )
    return tiles.union(_build_tile_grid("stray", *outlier_sides)).union(
        _build_tile_grid("main", *main_sides)
    )


def _with_size_bound(plan: JoinPlan, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each member's set ``size`` and ``reach``, the size of the largest set it could match.

    Its overlap with a member of another component is limited to the shingles that also occur
    outside its own component. Members with no such shingles are dropped.
    """
    shingle_udf = make_text_udf(
        partial(chosen_path.shingle_lists, plan), "array<bigint>"
    )
    member_cols = ["anchor", "member", "n_bytes", "stray"]
    sets = materialize(
        members.join(texts, "member").select(
            *member_cols, "component", shingle_udf("text").alias("set")
        )
    )
    exploded = sets.select(
        "anchor", "member", "component", F.explode("set").alias("shingle")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = materialize(
        exploded.groupBy("anchor", "shingle").agg(spans_components).filter("crosses")
    )
    shared_by_member = exploded.join(
        shared_shingles, ["anchor", "shingle"], "left_semi"
    ).groupBy("anchor", "member")
    numerator, denominator = plan.threshold.as_integer_ratio()
    size_bound = F.expr(f"count * {numerator + denominator} DIV {numerator} - size")
    sizes = sets.select(*member_cols, F.size("set").alias("size"))
    return materialize(
        sizes.join(shared_by_member.count(), ["anchor", "member"]).withColumn(
            "reach", size_bound
        )
    )


def _build_tile_grid(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Build a tile for every pair of ``left`` and ``right`` chunks with the same anchor."""
    grid_rows = left.groupBy("anchor").agg(_chunk_count().alias("rows"))
    grid_columns = right.groupBy("anchor").agg(_chunk_count().alias("columns"))
    grid_shapes = materialize(grid_rows.join(grid_columns, "anchor"))
    grid_name = F.lit(name)

    def replicate(side: DataFrame, num_chunks_col: str) -> DataFrame:
        chunk_ids = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col(num_chunks_col) - 1)
        )
        return side.join(grid_shapes, "anchor").withColumn("other", chunk_ids)

    left_tiles = replicate(left, "columns").select(
        "member", _tile_id(grid_name, _chunk_id("rows"), "other")
    )
    right_tiles = replicate(right, "rows").select(
        "member", _tile_id(grid_name, "other", _chunk_id("columns"))
    )
    return left_tiles.union(right_tiles)


def _compare_tiles(plan: JoinPlan, tiles: DataFrame, texts: DataFrame) -> DataFrame:
    tile_texts = (
        tiles.join(texts, "member")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return tile_texts.mapInArrow(
        partial(chosen_path.confirm_links, plan), "node long, hub long"
    )


def _chunk_count() -> Column:
    return F.ceil(F.greatest(F.count("*") / PIECE_DOCS, F.sum("n_bytes") / CHUNK_BYTES))


def _chunk_id(num_chunks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("member", "anchor", F.lit(seed)), F.col(num_chunks_col))


def _tile_id(*key_parts: Column | str) -> Column:
    return F.xxhash64("anchor", *key_parts).alias("tile")
