"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the rows that are nonzero in it. A term's upper
bound is its maximum contribution to a score. Terms whose bounds sum to less than the current k-th
best score are *non-essential*: no row can reach the top k on those terms alone. Only the essential
terms' posting lists are traversed; non-essential ones are probed for the remaining candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
)

from recordflow.functions.columns import ColumnOrName, as_column
from recordflow.operators.reduce import top_n_per_group
from recordflow.sources.workspace import stage

# Vectors with a squared norm below this limit have inner products that fit in 64 bits.
_SCORE_LIMIT = 1 << 62


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each vector component to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite value, or has a norm large
    enough for its scores to overflow 64 bits.
    """
    scaled = transform(as_column(vector), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < float(_SCORE_LIMIT), transform(scaled, lambda x: floor(x))
    )


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by :func:`quantize`. Each
    pair of a corpus shard (about ``shard_rows`` rows) and a query block (about ``block_queries``
    queries) is searched in one task, and the per-shard results are merged. ``skip_own_id`` excludes
    rows with the same id as the query.

    Ties go to the smaller id. Rows with a null id or vector are dropped, and shorter vectors are
    zero-padded. Duplicate corpus rows match separately, and each duplicate query gets its own
    results. Other columns are ignored, and the result is empty if either input is empty.
    """
    corpus, num_shards = _partition_rows(corpus, "shard", shard_rows)
    queries, num_blocks = _partition_rows(queries, "block", block_queries)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results: list[tuple] = []
        index = ShardIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
        query_keys = zip(block["row"].to_pylist(), block["vec_id"].to_pylist())
        for (row, vec_id), query in zip(
            query_keys, _to_matrix(block["vector"], index.dimensions)
        ):
            matches = index.search(query, k, vec_id if skip_own_id else None)
            results += [(row, vec_id, *match) for match in matches]
        columns = np.array(results, np.int64).reshape(-1, 4).T
        return pa.table(list(columns), names=["query", "query_id", "vec_id", "score"])

    def replicate_rows(col_name: str, count: int, df: DataFrame) -> DataFrame:
        return df.withColumn(col_name, explode(sequence(lit(0), lit(count - 1))))

    candidates = (
        replicate_rows("shard", num_shards, queries)
        .groupBy("shard", "block")
        .cogroup(replicate_rows("block", num_blocks, corpus).groupBy("shard", "block"))
        .applyInArrow(
            search_shard, "query bigint, query_id bigint, vec_id bigint, score bigint"
        )
    )
    top_k = top_n_per_group(candidates, ["query"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


class _Postings:
    """A term's posting list, stored as a dense column without row ids if most rows are nonzero."""

    def __init__(self, column: np.ndarray) -> None:
        rows = np.flatnonzero(column)
        self._dense = 2 * len(rows) > len(column)
        self._rows = slice(None) if self._dense else rows
        self._weights = np.ascontiguousarray(column[self._rows])

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to the score of every row in the posting list."""
        scores[self._rows] += query_weight * self._weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weights for the given rows."""
        if self._dense:
            return self._weights[rows]
        positions = np.minimum(np.searchsorted(self._rows, rows), len(self._rows) - 1)
        return np.where(self._rows[positions] == rows, self._weights[positions], 0)


class ShardIndex:
    """A shard's inverted index and score bounds. ``traversed`` counts full posting list scans."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.dimensions = vectors.shape[1]
        self.traversed = 0
        self._ids, self._vectors = ids, vectors
        self._postings = [_Postings(column) for column in vectors.T]
        self._lowest = vectors.min(0, initial=0)
        self._highest = vectors.max(0, initial=0)

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None = None
    ) -> list[tuple[int, int]]:
        """Return the ids and scores of the top ``k`` rows, excluding ``skip_id``."""
        eligible = np.flatnonzero(self._ids != skip_id)
        bounds = np.maximum(query * self._lowest, query * self._highest)
        active_terms = np.flatnonzero((query != 0) & (self._lowest < self._highest))
        order = active_terms[np.argsort(bounds[active_terms])]
        terms = list(zip(order.tolist(), query[order].tolist(), bounds[order].tolist()))
        remaining_bound = sum(bound for _, _, bound in terms)
        threshold = -2 * _SCORE_LIMIT

        scores = np.zeros(len(self._ids), np.int64)
        num_essential = 0
        while terms and remaining_bound >= threshold:
            term, query_weight, bound = terms.pop()
            self._postings[term].traverse(scores, query_weight)
            remaining_bound = remaining_bound - bound
            num_essential = num_essential + 1
            if num_essential.bit_count() == 1 and len(eligible) >= k:
                threshold = max(
                    threshold, self._kth_of_leaders(scores, eligible, query, k)
                )
        self.traversed += num_essential

        rows, scores = eligible, scores[eligible]
        for term, query_weight, bound in reversed(terms):
            candidates = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[candidates]
            scores = scores[candidates] + query_weight * self._postings[term].probe(
                rows
            )
            remaining_bound -= bound
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return list(zip(self._ids[rows[top_k]].tolist(), scores[top_k].tolist()))

    def _kth_of_leaders(
        self,
        partial_scores: np.ndarray,
        eligible: np.ndarray,
        query: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th best score by fully scoring the top candidates."""
        count = min(4 * k, len(eligible))
        top_candidates = eligible[
            np.argpartition(partial_scores[eligible], -count)[-count:]
        ]
        return int(np.sort(self._vectors[top_candidates] @ query)[-k])


def _partition_rows(
    df: DataFrame, col_name: str, target_size: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into buckets of about ``target_size``, using row ids to spread duplicates."""
    valid_df = df.select(col("vec_id").cast("bigint"), "vector").dropna()
    indexed_df = stage(valid_df.withColumn("row", monotonically_increasing_id()))
    num_buckets = math.ceil(indexed_df.count() / target_size) or 1
    return (
        indexed_df.withColumn(col_name, pmod(F.hash("row"), lit(num_buckets))),
        num_buckets,
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = max(int(lengths.max(initial=0)), width or 0)
    matrix = np.zeros((len(lengths), max_length), np.int64)
    matrix[np.arange(max_length) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
