"""Recommend products based on the orders of similar users.

Users are segmented by label propagation on the bipartite user-product graph, and each user is
recommended their segment's most popular products. There are no user-user or product-product joins,
so the cost scales only with the number of distinct purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from recordflow.operators.joins import lookup_join
from recordflow.operators.reduce import keep_first, top_n_per_group
from recordflow.operators.split_window import count_before, with_running_aggregates
from recordflow.sources.workspace import stage

# Fallback segment of all users, used to pad short lists. Regular segment IDs are non-negative.
_GLOBAL_SEGMENT = -1


def recommend_products(
    orders: DataFrame, count: int = 5, iterations: int = 2
) -> DataFrame:
    """Return each user's top ``count`` unpurchased products, ranked in ``place``.

    Products with at least two buyers in the user's segment rank first, by buyer count within the
    segment. All other products follow, by overall order count.
    """
    purchases = stage(
        orders.groupBy("user_id", "product_id").agg(F.count("*").alias("orders"))
    )
    product_stats = stage(
        purchases.groupBy("product_id").agg(
            F.count("*").alias("buyers"), F.sum("orders").alias("popularity")
        )
    )
    segments = _seed_segments(purchases, product_stats)
    for _ in range(iterations):
        segments = _propagate_labels(purchases, segments)
    segment_products = _segment_sales(purchases, segments).filter(col("buyers") > 1)
    candidates = stage(
        segment_products.select(
            "segment", "product_id", (-col("buyers")).alias("demerit")
        ).unionByName(
            product_stats.select(
                lit(_GLOBAL_SEGMENT).alias("segment"),
                "product_id",
                (-col("popularity")).alias("demerit"),
            )
        )
    )
    ranked = with_running_aggregates(
        candidates, ["segment"], ["demerit", "product_id"], rank=count_before()
    )
    return _top_unpurchased_products(
        purchases, segments, stage(ranked.drop("demerit")), count
    )


def _seed_segments(purchases: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Initialize each user's segment from their highest-weighted product.

    The TF-IDF-style weight favors products the user orders often and that some, but not all, other
    users also order.
    """
    user_count = purchases.select("user_id").distinct().count()
    weight = col("orders") * log(user_count / col("buyers")) * log("buyers")
    votes = lookup_join(purchases, product_stats, ["product_id"]).select(
        "user_id",
        shiftrightunsigned(xxhash64("product_id"), 1).alias("segment"),
        weight.alias("votes"),
    )
    return _top_voted_segments(votes)


def _propagate_labels(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    """Label each product with the segment that orders it most, then reassign users by vote."""
    product_segments = keep_first(
        _segment_sales(purchases, segments),
        ["product_id"],
        [-col("orders"), "segment"],
        all_buyers=F.sum("buyers"),
    )
    affinity = ((col("buyers") - 1) / col("all_buyers")).alias("loyalty")
    return _top_voted_segments(
        lookup_join(
            purchases,
            stage(product_segments.select("product_id", "segment", affinity)),
            ["product_id"],
        )
        .groupBy("user_id", "segment")
        .agg(F.sum(col("orders") * col("loyalty")).alias("votes"))
    )


def _top_voted_segments(votes: DataFrame) -> DataFrame:
    """Return the ``segment`` with the most votes for each user."""
    # Round so that floating-point summation order does not affect tie-breaking.
    order_by = [-F.round("votes", 9), "segment"]
    return stage(keep_first(votes, ["user_id"], order_by).drop("votes"))


def _segment_sales(purchases: DataFrame, segments: DataFrame) -> DataFrame:
    return (
        lookup_join(purchases, segments, ["user_id"])
        .groupBy("segment", "product_id")
        .agg(F.count("*").alias("buyers"), F.sum("orders").alias("orders"))
    )


def _top_unpurchased_products(
    purchases: DataFrame, segments: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Select each user's recommendations from their segment's ranking and the global ranking.

    For a user with k purchased products, the top ``count`` unpurchased ones lie within the first
    ``count`` + k ranks, so looking up only those ranks is exact. Each purchase row generates one of
    the k extra ranks, which avoids skew from users with many purchases.
    """
    base_ranks = segments.select(
        "user_id", explode(lit(list(range(count)))).alias("rank")
    )
    numbered = with_running_aggregates(
        purchases, ["user_id"], ["product_id"], number=count_before()
    )
    extra_ranks = numbered.select("user_id", (col("number") + count).alias("rank"))
    lookup_keys = lookup_join(
        base_ranks.unionByName(extra_ranks), segments, ["user_id"]
    ).withColumn("segment", explode(array("segment", lit(_GLOBAL_SEGMENT))))
    candidates = lookup_join(lookup_keys, rankings, ["segment", "rank"])
    order_by = [col("segment") == _GLOBAL_SEGMENT, "rank"]
    deduplicated = keep_first(candidates, ["user_id", "product_id"], order_by)
    unpurchased = deduplicated.join(purchases, ["user_id", "product_id"], "left_anti")
    recommendations = top_n_per_group(unpurchased, ["user_id"], order_by, count)
    return recommendations.select("user_id", "place", "product_id")
