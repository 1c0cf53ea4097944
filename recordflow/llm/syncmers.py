"""Fingerprint documents with closed syncmers (Edgar, 2021), and match passages by position.

A *k-mer* is a substring of ``k`` code points. It is a closed syncmer if its minimum-hash substring
of ``s`` code points (s-mer) is its first or last. This depends only on the k-mer, so a passage has
the same anchors wherever it occurs. About ``2 / (k - s + 1)`` of all positions are anchors, and
every passage of ``2k - s - 1`` code points contains at least one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_zip,
    arrow_udf,
    col,
    count_if,
    inline,
    lag,
    size,
    struct,
)

from recordflow.functions.columns import ColumnOrName, as_column
from recordflow.llm.text import decoded, to_udf_input
from recordflow.operators.joins import lookup_join
from recordflow.sources.workspace import stage

# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: ColumnOrName, k: int = 24, s: int = 8) -> Column:
    """Return all of a text's anchors as a struct of ``positions`` (in code points) and ``hashes``.

    Null is treated as empty. A text too short to contain a syncmer gets one anchor at position 0
    that hashes the entire text, so identical texts always match and distinct short texts do not.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")

    @arrow_udf("positions array<int>, hashes array<bigint>")
    def anchors_udf(texts: pa.Array) -> pa.Array:
        syncmers = [closed_syncmers(text, k, s) for text in decoded(texts)]
        positions = pa.array(
            [positions for positions, _ in syncmers], pa.list_(pa.int32())
        )
        hashes = pa.array([hashes for _, hashes in syncmers], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([positions, hashes], ["positions", "hashes"])

    return anchors_udf(to_udf_input(text))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Jaccard similarity, from 0 to 1, between the anchors of two fingerprints."""
    hashes = as_column(left)["hashes"], as_column(right)["hashes"]
    return size(array_intersect(*hashes)) / size(array_union(*hashes))


def find_duplicate_passages(
    docs: DataFrame, min_length: int = 100, k: int = 24, s: int = 8
) -> DataFrame:
    """Find passages of at least ``min_length`` code points that also occur in a lower-id document.

    Returns ``doc_id``, ``start``, ``length``, ``origin_id`` and ``origin_start``. Each anchor is
    matched only to its first occurrence in the corpus, so output grows linearly, not quadratically,
    with the number of copies. A passage spans from its first anchor to the end of its last. Rows
    with a null id are ignored, and duplicate rows count once.
    """
    fingerprints_df = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", fingerprint("text", k, s).alias("found")
    )
    exploded_anchors = inline(arrays_zip("found.positions", "found.hashes")).alias(
        "position", "hash"
    )
    anchors_df = stage(fingerprints_df.select("doc_id", exploded_anchors))
    origins_df = (
        anchors_df.groupBy("hash")
        .agg(
            F.min(struct("doc_id", "position")).alias("origin"),
            F.max("doc_id").alias("last"),
        )
        .filter(col("last") > col("origin.doc_id"))
    )
    shift = (col("position") - col("origin.position")).alias("shift")
    matches_df = (
        lookup_join(anchors_df, stage(origins_df.drop("last")), ["hash"])
        .select("doc_id", col("origin.doc_id").alias("origin_id"), shift, "position")
        .filter(col("doc_id") != col("origin_id"))
        .distinct()
    )
    # A passage's anchors share an alignment diagonal, and each overlaps or adjoins the previous one.
    diagonal_window = Window.partitionBy("doc_id", "origin_id", "shift").orderBy(
        "position"
    )
    is_new_passage = col("position") - lag("position").over(diagonal_window) > k
    length = F.max("position") - F.min("position") + k
    origin_start = (col("start") - col("shift")).alias("origin_start")
    return (
        matches_df.withColumn("passage", count_if(is_new_passage).over(diagonal_window))
        .groupBy("doc_id", "origin_id", "shift", "passage")
        .agg(F.min("position").alias("start"), length.alias("length"))
        .filter(col("length") >= max(min_length, k + 1))
        .select("doc_id", "start", "length", "origin_id", origin_start)
    )


def closed_syncmers(text: str, k: int, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the anchors in ``text``."""
    smer_hashes = rolling_hashes(text, s)
    min_hashes = _reduce_sliding_windows(smer_hashes, k - s + 1, np.minimum)
    positions = np.flatnonzero(
        (smer_hashes[: len(min_hashes)] == min_hashes)
        | (smer_hashes[k - s :] == min_hashes)
    )
    if not len(positions):
        return np.zeros(1, np.int32), np.frombuffer(
            xxhash.xxh64_digest(text.encode()), np.int64
        )
    hashes = smer_hashes[positions + (k - s)]
    for offset in range(0, k - s, s):
        hashes = _combine_hashes(hashes, smer_hashes[positions + offset])
    return positions.astype(np.int32), hashes.view(np.int64)


def rolling_hashes(text: str, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (
        _reduce_sliding_windows(code_points, length, _combine_hashes) * _HASH_MULTIPLIER
    )


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    hashes = earlier * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += later
    return hashes


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
