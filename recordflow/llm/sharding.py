"""Assign documents to shards that are balanced by bytes, tokens and rows simultaneously.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): groups of identical
texts are assigned, largest first, to the shard whose residual capacity has the highest dot product
with their load. A bounded number of the largest groups are assigned up front. The rest are
hash-partitioned into *lanes*, each of which fills its share of the remaining capacity in one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from recordflow.llm.rows import with_running_aggregates
from recordflow.llm.text import to_utf8_bytes, word_count
from recordflow.operators.joins import lookup_join
from recordflow.operators.split_window import count_before
from recordflow.sources.workspace import stage

_LOAD_COLUMNS = ("size", "tokens", "rows")
_ASSIGNMENT_SCHEMA = "group binary, shard int"
# Threshold on a group's summed normalized loads ("bulk"). Fewer than 300,000 groups can exceed it.
_EPSILON = 1e-5


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    token_count: Column | None = None,
    carry: Mapping[str, Column] | None = None,
    lane_groups: int = 8192,
) -> DataFrame:
    """Return per-row ``doc_id``, ``size``, ``tokens``, ``shard``, ``slot`` and ``carry`` columns.

    ``size`` is the text's byte length plus one, and ``tokens`` is ``token_count`` (by default the
    word count). ``slot`` is the zero-based index within a shard, ordered by ``doc_id``, nulls first.
    Identical texts, including duplicate rows, always share a shard even if they exceed its capacity;
    the remaining shards are then balanced among themselves. Null text is treated as empty, other
    columns are ignored, and empty input produces an empty result. At most ``lane_groups`` groups
    are assigned up front on the driver, and each lane holds roughly that many groups.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text, carry = to_utf8_bytes("text"), carry or {}
    token_count = (
        word_count("text") if token_count is None else coalesce(token_count, lit(0))
    )
    sizes_df = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            unhex(sha2(text, 256)).alias("group"),
            "doc_id",
            (length(text).cast("bigint") + 1).alias("size"),
            token_count.cast("bigint").alias("tokens"),
            *(column.alias(name) for name, column in carry.items()),
        )
    )
    load_aggs = (
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    )
    assignments_df = _assign_groups(
        stage(sizes_df.groupBy("group").agg(*load_aggs)), num_shards, lane_groups
    )
    sharded_df = stage(lookup_join(sizes_df, stage(assignments_df), ["group"]))
    indexed_df = with_running_aggregates(
        sharded_df, ["shard"], ["doc_id", "group", "row"], slot=count_before()
    )
    return indexed_df.select("doc_id", "size", "tokens", "shard", "slot", *carry)


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write each row's ``slot`` and full ``document`` to a new table partitioned by ``shard``."""
    sharded_df = assign_shards(docs, num_shards, carry={"document": struct("*")})
    sharded_df.select("shard", "slot", "document").write.partitionBy("shard").parquet(
        path
    )


def assign_bins_by_dot_product(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``loads`` to a bin, updating ``residual`` capacity in place."""
    bins = np.empty(len(loads), np.int32)
    for i, load in enumerate(loads):
        bins[i] = best_bin = (residual @ load).argmax()
        residual[best_bin] -= load
    return bins


def _assign_groups(
    groups_df: DataFrame, num_shards: int, lane_groups: int
) -> DataFrame:
    num_groups, *sums = groups_df.agg(count("*"), *map(F.sum, _LOAD_COLUMNS)).first()
    totals = [float(total or 1) for total in sums]
    normalized_load = sum(
        col(name) / total for name, total in zip(_LOAD_COLUMNS, totals)
    )
    large_groups_df = groups_df.filter(normalized_load > _EPSILON)
    top_groups = (
        large_groups_df.orderBy(normalized_load.desc(), "group")
        .limit(lane_groups)
        .toArrow()
    )
    capacity = _shard_capacity(
        _build_load_matrix(top_groups), np.array(totals), num_shards
    )
    residual = np.ones((num_shards, len(_LOAD_COLUMNS)))
    bins = assign_bins_by_dot_product(
        np.minimum(_build_load_matrix(top_groups) / capacity, 1), residual
    )
    initial_assignments = pa.table({"group": top_groups["group"], "shard": bins})
    assigned_df = groups_df.sparkSession.createDataFrame(
        initial_assignments, _ASSIGNMENT_SCHEMA
    )
    free_capacity = np.maximum(residual, 1e-12)

    def assign_lane_groups(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by([("bulk", "descending"), ("group", "ascending")])
        loads = _build_load_matrix(groups) / capacity
        # Rotate the tie-breaking order per lane so that rounding errors do not accumulate.
        shard_order = np.roll(
            np.arange(num_shards, dtype=np.int32), groups["lane"][0].as_py()
        )
        lane_capacity = (
            free_capacity[shard_order] / free_capacity.sum(axis=0) * loads.sum(axis=0)
        )
        shard_ids = shard_order[assign_bins_by_dot_product(loads, lane_capacity)]
        return pa.table({"group": groups["group"], "shard": shard_ids})

    lane = pmod(xxhash64("group"), lit(math.ceil(num_groups / lane_groups) or 1))
    unassigned_df = groups_df.join(broadcast(assigned_df), "group", "left_anti")
    lanes = unassigned_df.withColumns({"lane": lane, "bulk": normalized_load}).groupBy(
        "lane"
    )
    return assigned_df.union(lanes.applyInArrow(assign_lane_groups, _ASSIGNMENT_SCHEMA))


def _build_load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS]).astype(
        float
    )


def _shard_capacity(
    top_loads: np.ndarray, totals: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return the balanced per-shard capacity after giving each oversized group its own shard."""
    sorted_loads = -np.sort(-top_loads, axis=0)[: num_shards - 1]
    remaining_loads = totals - np.vstack(
        [np.zeros_like(totals), sorted_loads.cumsum(axis=0)]
    )
    capacities = (
        remaining_loads / (num_shards - np.arange(len(remaining_loads)))[:, None]
    )
    return np.maximum(capacities.min(axis=0), 1)
