"""Cluster near-duplicate texts from MinHash buckets, verifying each edge against the full shingle sets.

Candidate pairs are never materialized. Texts are compared within a task in *tiles* of bounded size, and each tile emits
only a spanning forest of its matches. The first pass compares each text with its *anchor* (``home``) and a few hundred
likely matches, which connects any number of near duplicates in linear work. The second pass runs the remaining
comparisons for every bucket that still spans multiple components, so no edge between colliding texts is missed.

Near duplicates collide in hundreds of buckets each, so the second pass is planned per *subgroup* rather than per text:
texts in the same group (``family``) and first-pass tile are aggregated into one row per bucket and compared together.

Pages that share a template collide without being similar, which would make the second pass quadratic, so its cost is
estimated first. If it is high, the remaining texts are rebucketed by their rarest shingles (prefix filtering). This
preserves every edge and separates texts that share only frequent shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wishlake.llm.batches import map_texts, run_starts, rebatch_by_key
from wishlake.llm.components import connected_components
from wishlake.llm.hashing import shingle_set
from wishlake.scratch import Workspace

# Target weight per block: at most about 500 texts or 8 MB. A text's weight is its shingle count plus a constant.
BLOCK_WEIGHT = 1_000_000
# Prefix filtering costs about as much as replicating each shingle set to this many tiles.
MAX_VISITS = 16
_TEXT_WEIGHT = 2_000
_MATRIX_COLUMNS = 2_048
_LINKS_PER_BATCH = 10_000
_PARTY = ["tile", "family"]


def cluster_texts(
    units: DataFrame,
    texts: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    threshold: float,
    shingle_words: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(place, first)`` for each unit in a non-singleton cluster; ``first`` is the cluster's minimum place.

    A unit is a span of one of ``texts``. ``units`` holds its ``place`` (doc, start, end), the ``digest`` of its shingle
    set and its MinHash ``keys``. Units with identical sets are deduplicated into one node up front, so exact duplicates
    add no search cost. ``assign_buckets`` maps ``(node, keys)`` to ``(node, bucket)``.
    """
    deduplicated = units.groupBy("digest").agg(
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        first("keys").alias("keys"),
    )
    nodes = workspace.stash(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    collisions = _find_bucket_collisions(
        assign_buckets(nodes.select("node", "keys")), workspace
    )
    candidates = (
        _assign_anchors(collisions)
        .join(nodes, "node")
        .select("node", "home", "place.*")
        .join(texts, "doc")
    )
    span_text = col("text").substr(col("start") + 1, col("end") - col("start"))
    shingles = map_texts(
        span_text, lambda text: shingle_set(text, shingle_words).tobytes(), "binary"
    )
    sets = candidates.select("node", "home", shingles.alias("shingles")).withColumn(
        "weight", length("shingles") / 8 + _TEXT_WEIGHT
    )
    roots = _find_verified_components(
        collisions, workspace.stash(sets, "sets"), Fraction(str(threshold)), workspace
    )

    labelled = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = labelled.groupBy("root").agg(
        F.min("place").alias("first"), F.sum("copies").alias("size")
    )
    canonical = labelled.join(
        workspace.stash(clusters.where("size > 1"), "clusters"), "root"
    ).select("digest", "first")
    return units.join(canonical, "digest").select("place", "first")


def _find_bucket_collisions(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(bucket, node, least)`` for buckets with multiple nodes; ``least`` is the bucket's minimum node id."""
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    shared_buckets = workspace.stash(sizes.where("size > 1").drop("size"), "buckets")
    return workspace.stash(members.join(shared_buckets, "bucket"), "colliding")


def _assign_anchors(collisions: DataFrame) -> DataFrame:
    """Assign each node an anchor (``home``), the minimum node id across its buckets."""
    return collisions.groupBy("node").agg(F.min("least").alias("home"))


def _find_verified_components(
    collisions: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    workspace: Workspace,
    may_split: bool = True,
) -> DataFrame:
    """Return ``(node, root)`` components over verified edges, covering every match between nodes sharing a bucket."""
    roots, node_state = _compare_with_anchors(sets, threshold, workspace)
    comparisons = _find_pending_comparisons(collisions, node_state, workspace)
    if comparisons.isEmpty():
        return roots

    pending = workspace.stash(
        node_state.join(comparisons.select(*_PARTY).distinct(), _PARTY, "left_semi"),
        "unsettled",
    )
    group_sizes = pending.groupBy("family").agg(
        _block_count().alias("blocks"), F.sum("weight").alias("load")
    )
    blocks = workspace.stash(group_sizes, "blocks")
    if may_split and _mean_visits(comparisons, blocks) > MAX_VISITS:
        pending_sets = workspace.stash(
            sets.drop("home").join(pending, "node", "left_semi"), "sets"
        )
        rare_collisions = _find_bucket_collisions(
            rare_shingle_buckets(pending_sets, threshold, workspace), workspace
        )
        reanchored_sets = workspace.stash(
            pending_sets.join(_assign_anchors(rare_collisions), "node"), "sets"
        )
        edges = _find_verified_components(
            rare_collisions, reanchored_sets, threshold, workspace, may_split=False
        )
    else:
        edges = _links_in_tiles(
            _assign_remaining_tiles(comparisons, pending, blocks, workspace),
            sets,
            threshold,
        )
    return connected_components(roots.union(edges), workspace)


def _compare_with_anchors(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Compare each node with its anchor and one block of that anchor's nodes. Return the roots and per-node state."""
    blocks = workspace.stash(
        sets.groupBy("home").agg(_block_count().alias("blocks")), "blocks"
    )
    tiled = sets.join(blocks, "home").select(
        "node", "home", "weight", xxhash64("home", _assign_block()).alias("tile")
    )
    anchors = blocks.select("home", _explode_blocks().alias("block")).select(
        col("home").alias("node"), xxhash64("home", "block").alias("tile")
    )
    roots = connected_components(
        _links_in_tiles(tiled.select("node", "tile").union(anchors), sets, threshold),
        workspace,
    )

    # Nodes in their anchor's component form one group and need not be compared with each other; the rest are "loose".
    root = coalesce("root", "node")
    is_unmatched = root != coalesce("home_root", "home")
    group_key = struct(
        when(is_unmatched, col("home")).otherwise(root).alias("head"),
        is_unmatched.alias("loose"),
    )
    labelled = tiled.join(roots, "node", "left").join(
        roots.toDF("home", "home_root"), "home", "left"
    )
    node_state = labelled.select(
        "node", "weight", "tile", root.alias("root"), group_key.alias("family")
    )
    return roots, workspace.stash(node_state, "state")


def _find_pending_comparisons(
    collisions: DataFrame, node_state: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the subgroups of each bucket that still needs comparisons, with their ``weight`` in that bucket."""
    aggs = (
        F.sum("weight").alias("weight"),
        F.min("root").alias("least_root"),
        F.max("root").alias("greatest_root"),
    )
    subgroups = workspace.stash(
        collisions.join(node_state, "node").groupBy("bucket", *_PARTY).agg(*aggs),
        "parties",
    )
    is_pending = (F.min("least_root") != F.max("greatest_root")) & (
        F.min("tile") != F.max("tile")
    )
    pending = workspace.stash(
        subgroups.groupBy("bucket").agg(is_pending.alias("open")).where("open"), "open"
    )
    return workspace.stash(
        subgroups.join(pending, "bucket", "left_semi").select(
            "bucket", *_PARTY, "weight"
        ),
        "meetings",
    )


def _mean_visits(meetings: DataFrame, blocks: DataFrame) -> float:
    """Estimate the replication factor: the weighted mean number of blocks a node is compared with per bucket."""
    bucket_groups = (
        meetings.groupBy("bucket", "family")
        .agg(F.sum("weight").alias("weight"))
        .join(blocks, "family")
    )
    skipped_weight = when(col("family.loose"), 0).otherwise(
        col("weight") * col("blocks")
    )
    shuffle_weight = F.sum("weight") * F.sum("blocks") - F.sum(skipped_weight)
    buckets = bucket_groups.groupBy("bucket").agg(
        shuffle_weight.alias("sent"), F.sum("weight").alias("held")
    )
    return buckets.agg(F.sum("sent") / F.sum("held")).first()[0]


def rare_shingle_buckets(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return ``(node, bucket)`` such that any two ``sets`` with similarity of at least ``threshold`` share a bucket.

    Uses prefix filtering (Xiao et al., 2008). With shingles sorted rarest first, the intersection of two sets lies in
    the suffixes starting at their first shared shingle. At threshold t, that suffix covers at least t of the larger set
    and 2t / (1 + t) of the smaller, so only shingles that start a long enough suffix become buckets.
    """
    numerator, denominator = threshold.as_integer_ratio()
    hashes = map_texts(
        "shingles", lambda data: np.frombuffer(data, np.int64), "array<long>"
    )
    postings = sets.select("node", explode(hashes).alias("bucket"))
    frequencies = workspace.stash(
        postings.groupBy("bucket").count().where("count > 1"), "frequencies"
    )
    by_frequency_desc = sort_array(collect_list(struct("count", "bucket")), asc=False)[
        "bucket"
    ]
    sorted_shingles = (
        postings.join(frequencies, "bucket")
        .groupBy("node")
        .agg(by_frequency_desc.alias("ordered"))
    )
    sizes = sets.select("node", (length("shingles") / 8).cast("long").alias("size"))

    suffix_len = col("commoner").cast("long") + 1
    size = col("size")
    prefix_shingles = (
        sorted_shingles.join(sizes, "node")
        .select("node", "size", posexplode("ordered").alias("commoner", "bucket"))
        .where(suffix_len * denominator >= size * numerator)
        .select(
            "node",
            "bucket",
            (suffix_len * (denominator + numerator) >= size * 2 * numerator).alias(
                "of_smaller"
            ),
        )
    )
    members = workspace.stash(prefix_shingles, "rare")
    candidate_buckets = workspace.stash(
        members.where("of_smaller").select("bucket").distinct(), "possible"
    )
    return members.join(candidate_buckets, "bucket", "left_semi").select(
        "node", "bucket"
    )


def _assign_remaining_tiles(
    meetings: DataFrame, pending: DataFrame, blocks: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(node, tile)`` pairing a group's blocks with its candidate blocks and, if ``loose``, with each other.

    Candidates from different groups share blocks, so a large group is not reshuffled for each small colliding group.
    """
    members = pending.select("node", "weight", "family", lit(False).alias("is_guest"))
    candidates = _find_cross_group_candidates(
        meetings, pending, blocks, workspace
    ).withColumn("is_guest", lit(True))
    assignments = workspace.stash(members.unionByName(candidates), "seats")
    is_candidate = col("is_guest")
    weight = col("weight")
    block_counts = assignments.groupBy("family").agg(
        _block_count(when(~is_candidate, weight)).alias("blocks"),
        _block_count(when(is_candidate, weight)).alias("guest_blocks"),
    )

    # Candidate blocks are numbered after the group's own blocks.
    block_id = when(
        is_candidate, col("blocks") + _assign_block("guest_blocks")
    ).otherwise(_assign_block())
    first_block = when(is_candidate | col("family.loose"), 0).otherwise(col("blocks"))
    last_block = (
        col("blocks") + when(is_candidate, 0).otherwise(col("guest_blocks")) - 1
    )
    pairs = (
        assignments.join(workspace.stash(block_counts, "blocks"), "family")
        .where(first_block <= last_block)
        .select(
            "node",
            "family",
            block_id.alias("own"),
            explode(sequence(first_block, last_block)).alias("met"),
        )
    )
    return pairs.select(
        "node",
        xxhash64("family", least("own", "met"), greatest("own", "met")).alias("tile"),
    )


def _find_cross_group_candidates(
    meetings: DataFrame, pending: DataFrame, blocks: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``(node, weight, family)`` for each higher-weight group that shares a bucket with a node's subgroup."""
    by_weight_desc = sort_array(collect_list(struct("load", "family")), asc=False)[
        "family"
    ]
    bucket_groups = (
        meetings.select("bucket", "family").distinct().join(blocks, "family")
    )
    buckets = workspace.stash(
        bucket_groups.groupBy("bucket").agg(by_weight_desc.alias("families")),
        "families",
    )
    larger_groups = F.slice(
        "families", 1, array_position("families", col("family")) - 1
    )
    bucket_targets = meetings.join(buckets, "bucket").select(
        *_PARTY, larger_groups.alias("hosts")
    )
    targets = bucket_targets.groupBy(*_PARTY).agg(
        array_distinct(flatten(collect_set("hosts"))).alias("hosts")
    )
    candidates = pending.join(workspace.stash(targets, "hosts"), _PARTY)
    return candidates.select("node", "weight", explode("hosts").alias("family"))


def _block_count(weight: Column | str = "weight") -> Column:
    return least(F.count(weight), ceil(F.sum(weight) / BLOCK_WEIGHT))


def _assign_block(count: str = "blocks") -> Column:
    return pmod(xxhash64("node"), count)


def _explode_blocks() -> Column:
    return explode(sequence(lit(0), col("blocks") - 1))


def _links_in_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges: list[tuple[int, int]] = []
        for tile in rebatch_by_key(batches, "tile", 1):
            shingles_by_node = dict(
                zip(tile["node"].to_pylist(), tile["shingles"].to_pylist(), strict=True)
            )
            nodes = list(shingles_by_node)
            adjacency = similar_pairs(
                [np.frombuffer(data, np.uint64) for data in shingles_by_node.values()],
                threshold,
            )
            edges += [
                (nodes[member], nodes[root])
                for member, root in _spanning_edges(adjacency)
            ]
            if len(edges) >= _LINKS_PER_BATCH:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    joined = tiles.join(sets, "node").select("tile", "node", "shingles")
    return (
        joined.repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(verify_candidates, "node long, root long")
    )


def similar_pairs(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose exact Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(members) for members in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    counts = np.diff(run_starts(values[order]), append=len(values))
    # Only values in multiple sets contribute to an intersection; they become the columns of an incidence matrix.
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for offset in range(0, len(counts), _MATRIX_COLUMNS):
        start, end = np.searchsorted(columns, (offset, offset + _MATRIX_COLUMNS))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, len(counts) - offset)), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - offset] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return (
        overlap * threshold.denominator
        >= (sizes[:, None] + sizes - overlap) * threshold.numerator
    )


def _spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(vertex, root)`` for each non-root vertex, where the root is the first vertex of its component."""
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        while frontier:
            unvisited[frontier] = False
            frontier = (
                (adjacency[frontier].any(axis=0) & unvisited).nonzero()[0].tolist()
            )
            yield from ((member, root) for member in frontier)


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )
