"""Propagate trust and distrust over the host graph using only DataFrame operations.

Reputable sites rarely link to spam, so trust propagates forward along links from trusted seeds
(TrustRank; Gyöngyi et al., 2004), and distrust propagates backward from blocked seeds to the hosts
that link to them (Anti-TrustRank; Krishnan and Raj, 2006). Both are personalised PageRank and are
computed in the same loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from recordflow.operators.joins import lookup_join, prepare_lookup
from recordflow.sources.workspace import stage

# Number of iterations between writing scores to the shared directory to truncate their lineage.
_CHECKPOINT_INTERVAL = 5

_NODE_KEY = ("host", "trusted")


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for every ``host`` reachable from a seed.

    ``links`` holds edges from ``host`` to ``target``. Each seed is a ``host`` that is either
    ``trusted`` or blocked. Every seed starts with a score of 1 regardless of the seed count, so
    thresholds are independent of graph size. Score that reaches a dangling node is not
    redistributed. Self-links and rows with nulls are ignored, and duplicate rows count once.
    """
    pairs = (
        links.select("host", "target").filter(col("host") != col("target")).distinct()
    )
    forward = struct("host", "target", lit(True).alias("trusted"))
    backward = struct(
        col("target").alias("host"),
        col("host").alias("target"),
        lit(False).alias("trusted"),
    )
    unweighted_edges = stage(pairs.select(inline(array(forward, backward))))
    weights = stage(
        unweighted_edges.groupBy(*_NODE_KEY).agg((damping / count("*")).alias("share"))
    )
    edges = stage(lookup_join(unweighted_edges, weights, _NODE_KEY))
    scores = stage(
        seeds.select(*_NODE_KEY).dropna().distinct().withColumn("score", lit(1.0))
    )
    restarts = scores.withColumn("score", lit(1.0 - damping))
    trust, distrust = (
        F.sum(when(col("trusted") == is_trusted, col("score")).otherwise(0.0))
        for is_trusted in (True, False)
    )

    # Seeds plus targets bound the score rows in every iteration, so the size is measured only once.
    reachable = edges.select("target", "trusted", lit(1.0)).union(scores).distinct()
    contribution = col("score") * col("share")
    with prepare_lookup(
        edges, reachable.toDF(*scores.columns), _NODE_KEY, rounds
    ) as join_edges:
        for iteration in range(1, rounds + 1):
            contribs = join_edges(scores).select("target", "trusted", contribution)
            scores = (
                restarts.union(contribs)
                .groupBy(*_NODE_KEY)
                .agg(F.sum("score").alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < rounds:
                scores = stage(scores)
        return stage(
            scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))
        )
