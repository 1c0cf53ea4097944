"""Rank products by running PageRank on the transitions between each user's consecutive orders."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from recordflow.operators.joins import prepare_lookup
from recordflow.operators.shop_orders import REQUEST_SORT_COLUMNS
from recordflow.operators.split_window import (
    group_sum,
    last_before,
    with_running_aggregates,
)
from recordflow.sources.workspace import stage

# Stage the scores to truncate their lineage, and check convergence, after this many iterations.
ITERATIONS_PER_STAGE = 4


def product_transitions(orders: DataFrame) -> DataFrame:
    """Return edges from each ``source`` product to the next ordered, with probability ``share``."""
    lagged = with_running_aggregates(
        orders, ["user_id"], REQUEST_SORT_COLUMNS, source=last_before("product_id")
    )
    transitions = lagged.filter(col("source") != col("product_id"))
    edges = stage(
        transitions.groupBy("source", "product_id").agg(count("*").alias("weight"))
    )
    with_totals = with_running_aggregates(
        edges, ["source"], ["product_id"], outgoing=group_sum("weight")
    )
    probability = col("weight") / col("outgoing")
    return with_totals.select("source", "product_id", probability.alias("share"))


def compute_pagerank(
    orders: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's PageRank ``score`` on the transition graph.

    The random walk follows an edge with probability ``damping``. Otherwise, or at a dangling node,
    it teleports to a random product. Every score is within the relative ``tolerance`` of its
    stationary value: if no score changes by more than a fraction e of the per-product teleport
    mass, the relative error is at most 2e / (1 - e).
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance must be positive")
    orders = stage(orders.select("user_id", "product_id", *REQUEST_SORT_COLUMNS))
    # Zero-weight self-loops keep every product in the result of each iteration.
    self_loops = (
        orders.select("product_id").distinct().withColumn("source", col("product_id"))
    )
    edges = stage(
        product_transitions(orders).unionByName(
            self_loops.withColumn("share", lit(0.0))
        )
    )
    scores = stage(
        edges.groupBy("source").agg(
            lit(1.0).alias("score"), (F.max("share") > 0).alias("leads_on")
        )
    )
    teleport_outflow = col("score") * when(col("leads_on"), 1 - damping).otherwise(1.0)
    (total, teleport_mass), max_delta = (
        scores.agg(F.sum("score"), avg(teleport_outflow)).first(),
        math.inf,
    )
    threshold = tolerance / (2 + tolerance)
    # Each iteration scales the delta by roughly ``damping``.
    estimated_iterations = ITERATIONS_PER_STAGE + (
        math.log(threshold, damping) if damping else 0
    )
    with prepare_lookup(edges, scores, ["source"], estimated_iterations) as join_edges:
        while total and max_delta > threshold:
            for _ in range(ITERATIONS_PER_STAGE):
                scores = _update_scores(join_edges(scores), damping, teleport_mass)
            scores = stage(scores)
            total, teleport_mass, max_delta = scores.agg(
                F.sum("score"), avg(teleport_outflow), F.max("moved")
            ).first()
    return scores.select("source", col("score") / lit(total)).toDF(
        "product_id", "score"
    )


def _update_scores(
    scored_edges: DataFrame, damping: float, teleport_mass: float
) -> DataFrame:
    """Run one PageRank iteration. ``moved`` is each score's change relative to teleport mass."""

    def self_loop_value(name: str) -> Column:
        return F.max(when(col("source") == col("product_id"), col(name)))

    score = teleport_mass + damping * F.sum(col("score") * col("share"))
    updated_scores = scored_edges.groupBy("product_id").agg(
        score.alias("score"),
        self_loop_value("leads_on").alias("leads_on"),
        (F.abs(score - self_loop_value("score")) / teleport_mass).alias("moved"),
    )
    return updated_scores.withColumnRenamed("product_id", "source")
