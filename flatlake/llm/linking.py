"""Verify bucketed candidate sets by exact Jaccard similarity and group them into connected components.

Sets that share a bucket are candidates, and are linked if their Jaccard similarity meets a threshold. The components
account for every link between candidates without enumerating the pairs of a large bucket:

1. Pairs from small buckets are enumerated, deduplicated across buckets, and verified.
2. Each member of a large bucket is verified against one pivot, which connects most of a near-duplicate cluster.
3. Overlapping large buckets are merged into a *bucket group* (the ``crowd`` column), which is split into blocks of
   bounded size. Block pairs (*tiles*) that can still add a link are compared by matrix multiplication, and each task
   emits only a spanning forest of its links.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlake.llm.arrays import (
    sizes_to_offsets,
    enumerate_lists,
    flatten_list_array,
    find_run_starts,
)
from flatlake.llm.workspace import Workspace, salted_join
from flatlake.operators.components import connected_components

MAX_SMALL_BUCKET_SIZE = 8
LINKS_PER_TASK = 1_000_000

# A set's weight is its token count plus SET_WEIGHT, which caps a block at about half a million tokens or 2,000 sets.
BLOCK_WEIGHT = 2**19
SET_WEIGHT = 256

# Tokens shared by more than this fraction of a tile's pairs are counted by dense matrix multiplication.
DENSE_FRACTION = 1 / 512
DENSE_COLUMNS = 1024

# Values of ``side`` in a bucket group. SETTLED sets are already connected to each other, and PASSIVE (non-probing)
# sets never form candidate pairs with each other.
OPEN, SETTLED, PASSIVE = range(3)


def link_candidates(
    space: Workspace,
    members: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Map each linked ``node`` to ``root``, the minimum node in its component. Roots themselves are omitted.

    ``members`` has ``bucket``, ``set_id`` and ``probes``; two members of a bucket are candidates if either probes.
    ``load_sets`` takes the required ``set_id``s and returns a materialized table covering at least those sets, with
    ``set_id``, the ``node`` that the set belongs to, and its distinct ``tokens``.
    """
    bucket_stats = space.store(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("set_id").alias("least"),
            F.max("set_id").alias("greatest"),
            F.min(F.when(F.col("probes"), F.col("set_id"))).alias("pivot"),
        )
        .filter((F.col("least") < F.col("greatest")) & F.col("pivot").isNotNull())
    )
    # Most buckets hold two sets and need no join, because the min and max already identify the pair.
    multi_pair_buckets = bucket_stats.filter(F.col("size") > 2).select(
        "bucket", "size", "pivot"
    )
    bucket_members = space.store(
        salted_join(members, multi_pair_buckets, ["bucket"], "set_id", count="size")
    )
    large_bucket_members = bucket_members.filter(F.col("size") > MAX_SMALL_BUCKET_SIZE)
    pairs = space.store(
        _generate_bucket_pairs(
            bucket_members.filter(F.col("size") <= MAX_SMALL_BUCKET_SIZE)
        )
        .union(bucket_stats.filter(F.col("size") == 2).select("greatest", "least"))
        .union(large_bucket_members.groupBy("set_id").agg(F.min("pivot")))
        .distinct()
    )
    sets = load_sets(
        pairs.select(
            F.explode(F.array("set_id", "other_id")).alias("set_id")
        ).distinct()
    )
    components = find_connected_components(space, _verify(pairs, sets, threshold))
    if large_bucket_members.isEmpty():
        return components
    tiles = _tiles(
        space,
        _assign_tile_sides(
            space, _group_large_buckets(space, large_bucket_members), sets, components
        ),
        sets,
    )
    tile_edges = tiles.groupBy("crowd", "row", "column").applyInArrow(
        lambda tile: _link_tile(tile, threshold), "node bigint, root bigint"
    )
    return find_connected_components(space, components.union(tile_edges))


def find_connected_components(space: Workspace, edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component. Roots themselves are omitted.

    Each task first contracts about ``LINKS_PER_TASK`` edges into stars, so few distributed iterations are needed.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            endpoints = pa.Table.from_batches(batch_list).columns
            yield from _contract_to_stars(
                endpoints[0].to_numpy(), endpoints[1].to_numpy()
            ).to_batches()

    stored_edges = space.store(edges)
    n_tasks = max(1, math.ceil(stored_edges.count() / LINKS_PER_TASK))
    star_edges = space.store(
        stored_edges.repartition(n_tasks).mapInArrow(
            contract_partition, "node bigint, root bigint"
        )
    )
    return star_edges if n_tasks == 1 else connected_components(star_edges)


def _contract_to_stars(src_nodes: np.ndarray, dst_nodes: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to its component's minimum node, using hooking and pointer jumping."""
    nodes, node_indices = np.unique(
        np.concatenate([src_nodes, dst_nodes]), return_inverse=True
    )
    src = node_indices[: len(src_nodes)]
    dst = node_indices[len(src_nodes) :]
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    is_non_root = nodes != nodes[parents]
    return pa.table({"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]})


def _generate_bucket_pairs(members: DataFrame) -> DataFrame:
    id_lists = (
        members.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("set_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    return (
        id_lists.select("ids", F.explode("ids").alias("set_id"))
        .select("set_id", F.explode("ids").alias("other_id"))
        .filter(F.col("other_id") < F.col("set_id"))
    )


def _meets_jaccard_threshold(common, total, threshold: Fraction):
    """Check the threshold in integer arithmetic, given intersection size ``common`` and summed set sizes ``total``."""
    return (
        common * (threshold.numerator + threshold.denominator)
        >= total * threshold.numerator
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    left_sets = sets.select("set_id", "node", "tokens")
    right_sets = left_sets.toDF("other_id", "other_node", "other_tokens")
    intersection_size = F.size(F.array_intersect("tokens", "other_tokens")).cast(
        "bigint"
    )
    total_size = F.size("tokens").cast("bigint") + F.size("other_tokens")
    return (
        salted_join(
            pairs.filter(F.col("set_id") != F.col("other_id")),
            right_sets,
            ["other_id"],
            "set_id",
        )
        .join(left_sets, "set_id")
        .filter(_meets_jaccard_threshold(intersection_size, total_size, threshold))
        .select("node", "other_node")
    )


def _group_large_buckets(
    space: Workspace, large_bucket_members: DataFrame
) -> DataFrame:
    """Merge overlapping large buckets into groups, returning ``crowd`` (the group id), ``set_id`` and ``probes``.

    Near-duplicates share many buckets, so merging those buckets avoids repeated comparisons. However, a few shared
    members can also chain buckets together. If a merged group would have more pairs than its individual buckets,
    each bucket remains a separate group.
    """
    roots = find_connected_components(
        space, large_bucket_members.select("set_id", "pivot").distinct()
    ).toDF("set_id", "crowd")
    # Shuffling a set to a tile costs about as much as comparing it with a full block.
    unmerged_cost = F.sum(F.greatest("size", F.lit(BLOCK_WEIGHT // SET_WEIGHT))).alias(
        "effort"
    )
    merged = space.store(
        large_bucket_members.groupBy("set_id")
        .agg(F.bool_or("probes").alias("probes"), unmerged_cost)
        .join(roots, "set_id", "left")
        .withColumn("crowd", F.coalesce("crowd", "set_id"))
    )
    group_flags = space.store(
        merged.groupBy("crowd").agg(
            (F.pow(F.count("*"), 2) <= F.sum("effort")).alias("is_compact")
        )
    )
    flagged = salted_join(merged, group_flags, ["crowd"], "set_id")
    unmerged = large_bucket_members.join(
        flagged.filter(~F.col("is_compact")), "set_id", "left_semi"
    ).select("bucket", "set_id", "probes")
    return (
        flagged.filter(F.col("is_compact"))
        .select("crowd", "set_id", "probes")
        .union(unmerged)
    )


def _assign_tile_sides(
    space: Workspace, bucket_groups: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span multiple components, with ``side``, ``weight`` and current ``root``."""
    members = space.store(
        bucket_groups.join(
            sets.select(
                "set_id", "node", (F.size("tokens") + SET_WEIGHT).alias("weight")
            ),
            "set_id",
        )
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    unresolved_groups = space.store(
        members.groupBy("crowd", "root")
        .agg(F.count_if("probes").alias("n_probing"))
        .groupBy("crowd")
        .agg(
            F.max_by("root", "n_probing").alias("main_root"),
            F.count("*").alias("n_roots"),
        )
        .filter(F.col("n_roots") > 1)
    )
    side = (
        F.when(F.col("root") == F.col("main_root"), SETTLED)
        .when(F.col("probes"), OPEN)
        .otherwise(PASSIVE)
    )
    joined = salted_join(members, unresolved_groups, ["crowd"], "set_id")
    return joined.select("set_id", "crowd", side.alias("side"), "weight", "root")


def _tiles(space: Workspace, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash-partition each side of a group into blocks, and replicate each set to every tile that uses its block."""
    group_window = Window.partitionBy("crowd")
    block_layout = space.store(
        members.groupBy("crowd", "side")
        .agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("n_blocks"))
        .withColumn(
            "first_block",
            F.sum("n_blocks").over(group_window.orderBy("side")) - F.col("n_blocks"),
        )
        .withColumn("all_blocks", F.sum("n_blocks").over(group_window))
    )
    block = F.col("block")
    other_block = F.col("partner")
    first_block = F.col("first_block")
    # Only OPEN sets are compared within their own side. The others skip all of their side's blocks.
    n_skipped_blocks = F.when(F.col("side") == OPEN, 0).otherwise(F.col("n_blocks"))
    return (
        salted_join(members, block_layout, ["crowd", "side"], "set_id")
        .join(sets.select("set_id", "tokens"), "set_id")
        .withColumn("block", first_block + F.pmod(F.xxhash64("set_id"), "n_blocks"))
        .withColumn(
            "partner",
            F.explode(F.sequence(F.lit(0), F.col("all_blocks") - n_skipped_blocks - 1)),
        )
        .withColumn(
            "partner",
            F.when(other_block < first_block, other_block).otherwise(
                other_block + n_skipped_blocks
            ),
        )
        .select(
            "crowd",
            F.least(block, other_block).alias("row"),
            F.greatest(block, other_block).alias("column"),
            (block <= other_block).alias("in_row"),
            (block >= other_block).alias("in_column"),
            "root",
            "tokens",
        )
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    rows = tile.filter(tile["in_row"])
    columns = tile.filter(tile["in_column"])
    (row_tokens, row_sizes), (column_tokens, column_sizes) = flatten_list_array(
        rows["tokens"]
    ), flatten_list_array(columns["tokens"])
    intersection_sizes = _count_intersections(
        row_tokens, row_sizes, column_tokens, column_sizes
    )
    is_similar = _meets_jaccard_threshold(
        intersection_sizes, row_sizes[:, None] + column_sizes, threshold
    )
    row_roots = rows["root"].to_numpy()
    column_roots = columns["root"].to_numpy().copy()
    src_nodes, dst_nodes = [], []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        # All columns that match this row become connected, so later rows need only one edge to them.
        matched_roots = np.unique(column_roots[is_similar[row]])
        column_roots[is_similar[row]] = matched_roots[0]
        src_nodes += [row_roots[row]] * len(matched_roots)
        dst_nodes += matched_roots.tolist()
    return _contract_to_stars(
        np.array(src_nodes, np.int64), np.array(dst_nodes, np.int64)
    )


def _count_intersections(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    vocabulary, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = codes[: len(left)], codes[len(left) :]
    (left_set_indices, _), (right_set_indices, _) = enumerate_lists(
        left_sizes
    ), enumerate_lists(right_sizes)
    right_counts = np.bincount(right, minlength=len(vocabulary))
    n_pairs = np.bincount(left, minlength=len(vocabulary)) * right_counts
    intersection_sizes = np.zeros((len(left_sizes), len(right_sizes)), np.int64)

    is_dense = n_pairs > DENSE_FRACTION * intersection_sizes.size
    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    left_columns = dense_indices[left]
    right_columns = dense_indices[right]
    n_dense = int(is_dense.sum())
    for start in range(0, n_dense, DENSE_COLUMNS):
        width = min(DENSE_COLUMNS, n_dense - start)
        left_matrix = _build_indicator_matrix(
            left_set_indices, left_columns - start, (len(left_sizes), width)
        )
        right_matrix = _build_indicator_matrix(
            right_set_indices, right_columns - start, (len(right_sizes), width)
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int32)

    is_sparse = ((n_pairs > 0) & ~is_dense)[left]
    sparse_tokens = left[is_sparse]
    sparse_set_indices = left_set_indices[is_sparse]
    postings = right_set_indices[np.argsort(right)]
    posting_offsets = sizes_to_offsets(right_counts)
    for start, end in itertools.pairwise(
        [*find_run_starts(sparse_set_indices), len(sparse_tokens)]
    ):
        tokens = sparse_tokens[start:end]
        token_indices, positions = enumerate_lists(right_counts[tokens])
        matched_sets = postings[posting_offsets[tokens][token_indices] + positions]
        intersection_sizes[sparse_set_indices[start]] += np.bincount(
            matched_sets, minlength=len(right_sizes)
        )
    return intersection_sizes


def _build_indicator_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix
