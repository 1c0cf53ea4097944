"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from recordflow import settings
from recordflow.operators.joins import lookup_join
from recordflow.sources.workspace import stage

EDGE_SCHEMA = "node bigint, other bigint"


class DisjointSets:
    """Union-find structure that reduces any number of edges in a task to a spanning forest."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def link(self, node: int, other: int) -> None:
        """Merge the sets containing the two nodes."""
        roots = self._root(node), self._root(other)
        self._parents[max(roots)] = min(roots)

    def links(self) -> pa.RecordBatch:
        """Return an edge from each node to the smallest node in its set, using ``EDGE_SCHEMA``."""
        nodes = list(self._parents)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array(map(self._root, nodes), pa.int64()),
        ]
        return pa.record_batch(columns, names=["node", "other"])

    def _root(self, node: int) -> int:
        parents = self._parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node's ID.

    Each iteration contracts every node into its lowest-hash neighbour, which shrinks even a long
    chain by a constant fraction (Łącki et al., 2018). Each iteration is materialized in the shared
    directory. Once the remaining edge count fits in a single task, union-find computes the result.
    """
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    edges = stage(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    if edges.count() <= settings.ROWS_PER_SPAN.get(edges.sparkSession):
        return stage(
            edges.coalesce(1)
            .mapInArrow(_link_to_roots, EDGE_SCHEMA)
            .toDF("node", "component")
        )

    def priority(col_name: str) -> Column:
        return struct(
            xxhash64(col_name, lit(seed)).alias("hash"), col(col_name).alias("id")
        )

    leader = F.min(least(priority("node"), priority("other")))["id"].alias("leader")
    leaders = stage(
        edges.union(edges.select("other", "node")).groupBy("node").agg(leader)
    )
    partly_contracted = (
        lookup_join(edges, leaders, ["node"])
        .select("other", "leader")
        .toDF("node", "other")
    )
    contracted = (
        lookup_join(partly_contracted, leaders, ["node"])
        .select("other", "leader")
        .toDF("node", "other")
    )
    leader_components = connected_components(contracted, seed + 1).toDF(
        "leader", "component"
    )
    members = lookup_join(leaders, leader_components, ["leader"], "left")
    return stage(
        members.select("node", coalesce("component", "leader").alias("component"))
    )


def _link_to_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = DisjointSets()
    for batch in batches:
        for node, other in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            union_find.link(node, other)
    yield union_find.links()
