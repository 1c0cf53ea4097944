"""Connect 64-bit fingerprints within a given Hamming distance using a forest of BK-trees.

If the bits are split into ``radius + 1`` blocks, two fingerprints within the radius must match on
at least one block. A *shard* groups the fingerprints with the same ``bits`` under a ``mask``, so
each fingerprint is only queried against the trees of its own shards. Oversized shards are split
recursively on the bits where their members differ. This bounds tree size without losing any edges,
whether a shard is oversized because of corpus size or skew from one huge near-duplicate cluster.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from recordflow.functions.columns import in_set
from recordflow.llm.components import EDGE_SCHEMA, DisjointSets
from recordflow.operators.joins import lookup_join
from recordflow.sources.workspace import stage

_SHARD_KEY = ("mask", "bits")
_ALL_BITS = (1 << 64) - 1


def distance(left: int, right: int) -> int:
    """Return the Hamming distance between two 64-bit integers."""
    return ((left ^ right) & _ALL_BITS).bit_count()


@dataclass
class BKTree:
    """BK-tree where node ``n`` stores ``values[n]`` and ``children[n]`` maps distance to child."""

    values: list[int] = field(default_factory=list)
    children: list[dict[int, int]] = field(default_factory=list)

    def add(self, value: int) -> None:
        """Insert a value as a leaf, following the edge that matches its distance at each node."""
        new_node, node = len(self.values), 0
        while node != new_node:
            node = self.children[node].setdefault(
                distance(value, self.values[node]), new_node
            )
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Yield all values within ``radius``, pruning subtrees using the triangle inequality."""
        stack = [0] if self.values else []
        while stack:
            node = stack.pop()
            node_distance = distance(value, self.values[node])
            if node_distance <= radius:
                yield self.values[node]
            for edge_distance, child in self.children[node].items():
                if abs(edge_distance - node_distance) <= radius:
                    stack.append(child)


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    max_tree_size: int = 2048,
    max_broadcast_trees: int = 64,
) -> DataFrame:
    """Return edges (``EDGE_SCHEMA``) connecting distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``radius``.

    Each tree has at most ``max_tree_size`` nodes. The ``max_broadcast_trees`` largest trees are the
    most expensive to search, so they are broadcast to distribute that work across all tasks. The
    product of the two limits bounds the broadcast size. Every other tree is searched by the task
    that builds it.
    """
    if radius < 0 or max_tree_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and tree_size must be at least 2 ** radius"
        )
    shards = _build_shards(fingerprints, radius, max_tree_size)
    sizes = shards.select("shard_id", size("members").alias("size"))
    largest_shards = sizes.orderBy(desc("size"), "shard_id").take(max_broadcast_trees)
    is_large = in_set("shard_id", (row.shard_id for row in largest_shards))
    tree_col = arrow_udf(_build_pickled_trees, "binary")("members")
    tree_rows = shards.filter(is_large).select(*_SHARD_KEY, tree_col).collect()
    trees_by_shard = {(mask, bits): bytes(pickled) for mask, bits, pickled in tree_rows}
    large_shard_edges = _search_broadcast(fingerprints, trees_by_shard, radius)
    return large_shard_edges.union(
        _search_within_shards(shards.filter(~is_large), radius)
    )


def _refine_masks(mask: int, radius: int) -> list[int]:
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = (unmasked_bits[offset :: radius + 1] for offset in range(radius + 1))
    # Spark integers are signed, so bit 63 is the sign bit.
    return [
        mask | sum(1 << bit if bit < 63 else -1 << bit for bit in block)
        for block in blocks
    ]


def _build_shards(
    fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Build shards of 2 to ``max_tree_size`` fingerprints, collected in a ``members`` column."""

    @arrow_udf("array<bigint>")
    def refine_masks_udf(masks: pa.Array) -> pa.Array:
        refined_masks = [_refine_masks(mask, radius) for mask in masks.to_pylist()]
        return pa.array(refined_masks, pa.list_(pa.int64()))

    completed_dfs = []
    common_mask = bitwise_not(bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")))
    pending_df = fingerprints.withColumn(
        "finer", lit(_refine_masks(0, radius)).cast("array<bigint>")
    )
    while True:
        members = pending_df.select("fingerprint", explode("finer").alias("mask"))
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        # Deduplicate: oversized shards containing the same cluster split into identical subshards.
        members = members.distinct() if completed_dfs else members
        shard_stats = members.groupBy(*_SHARD_KEY).agg(
            count("*").alias("size"), common_mask.alias("agreed")
        )
        oversized = shard_stats.filter(col("size") > max_tree_size)
        if oversized.isEmpty():
            break
        oversized = stage(
            oversized.select(*_SHARD_KEY, refine_masks_udf("agreed").alias("finer"))
        )
        members = stage(lookup_join(members, oversized, _SHARD_KEY, "left"))
        completed_dfs.append(members.filter(col("finer").isNull()).drop("finer"))
        pending_df = members.filter(col("finer").isNotNull())
    return stage(
        reduce(DataFrame.unionByName, completed_dfs, members)
        .groupBy(*_SHARD_KEY)
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .withColumn("shard_id", monotonically_increasing_id())
    )


def _build_pickled_trees(shards: pa.Array) -> pa.Array:
    pickled_trees = []
    for members in shards:
        tree = BKTree()
        for value in members.as_py():
            tree.add(value)
        pickled_trees.append(pickle.dumps((tree.values, tree.children)))
    return pa.array(pickled_trees, pa.binary())


def _search_broadcast(
    fingerprints: DataFrame, trees_by_shard: dict[tuple[int, int], bytes], radius: int
) -> DataFrame:
    broadcast_trees = fingerprints.sparkSession.sparkContext.broadcast(trees_by_shard)
    masks = {mask for mask, _ in trees_by_shard}

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pickled_trees = broadcast_trees.value
        union_find = DisjointSets()
        load_tree = cache(
            lambda shard_key: BKTree(*pickle.loads(pickled_trees[shard_key]))
        )
        for batch in batches:
            for value in batch["fingerprint"].to_pylist():
                for shard_key in pickled_trees.keys() & {
                    (mask, value & mask) for mask in masks
                }:
                    for neighbour in load_tree(shard_key).within(value, radius):
                        if neighbour < value:
                            union_find.link(value, neighbour)
        yield union_find.links()

    return fingerprints.mapInArrow(search_partition, EDGE_SCHEMA)


def _search_within_shards(shards: DataFrame, radius: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            union_find = DisjointSets()
            for members in batch["members"]:
                tree = BKTree()
                for value in members.as_py():
                    for neighbour in tree.within(value, radius):
                        union_find.link(value, neighbour)
                    tree.add(value)
            yield union_find.links()

    return shards.select("members").mapInArrow(search_partition, EDGE_SCHEMA)
