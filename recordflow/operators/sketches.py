"""Compute key and size statistics by shuffling small sketches and histograms instead of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from recordflow.functions.clock import to_utc_date
from recordflow.operators.joins import lookup_join
from recordflow.operators.reduce import top_n_per_group
from recordflow.sources.workspace import stage

# Each task builds a partial sketch. These are first merged in this many groups (tree aggregation),
# so that no single task has to merge all of them.
MERGE_GROUPS = 512


def _merge_group_id() -> Column:
    return spark_partition_id() % MERGE_GROUPS


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.filter(col("record_key").isNotNull())


def estimate_distinct_keys(records: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate each topic's distinct key count per UTC day and overall (``span`` is ``all``).

    The HyperLogLog standard error is about ``1.04 / sqrt(2 ** precision)``: 0.8 percent by default.
    """
    # The sketch skips empty byte strings, so hash the keys first to ensure empty keys are counted.
    daily = _drop_null_keys(records).groupBy(
        "topic", to_utc_date("appended_at").alias("day"), _merge_group_id()
    )
    sketches = daily.agg(
        F.count("*").alias("records"),
        hll_sketch_agg(xxhash64("record_key"), precision).alias("sketch"),
    )
    with_span = sketches.withColumn(
        "span", explode(array(col("day").cast("string"), lit("all")))
    )
    return with_span.groupBy("topic", "span").agg(
        F.sum("records").alias("keyed_records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_keys"),
    )


def estimate_heavy_keys(
    records: DataFrame, count: int = 10, tracked: int = 10_000
) -> DataFrame:
    """Estimate each topic's top ``count`` keys using a frequent-items sketch of ``tracked`` keys.

    The error is less than ``3.5 / tracked`` of the topic's keyed records. Without heavy hitters,
    the sketch evicts nearly all keys, so such topics fall back to exact counts.
    """
    keys = _drop_null_keys(records).select(
        "topic", F.hex("record_key").alias("key_hex")
    )
    partial_sketches = keys.groupBy("topic", _merge_group_id()).agg(
        F.count("*").alias("records"),
        expr(f"approx_top_k_accumulate(key_hex, {tracked})").alias("sketch"),
    )
    top_keys = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {count})"
    )
    merged = stage(
        partial_sketches.groupBy("topic").agg(
            F.sum("records").alias("keyed_records"), top_keys.alias("top")
        )
    )
    covered_records = aggregate(
        "top.count", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    is_complete = (F.size("top") == count) | (covered_records == col("keyed_records"))
    estimates = merged.filter(is_complete).select(
        "topic", "keyed_records", inline("top").alias("key_hex", "estimate")
    )
    fallback_topics = merged.filter(~is_complete).drop("top")
    if not fallback_topics.isEmpty():
        grouped_keys = lookup_join(keys, fallback_topics, ["topic"]).groupBy(
            "topic", "keyed_records", "key_hex"
        )
        estimates = estimates.unionByName(
            grouped_keys.agg(F.count("*").alias("estimate"))
        )
    ranked = top_n_per_group(estimates, ["topic"], [desc("estimate"), "key_hex"], count)
    return ranked.select("topic", "place", "keyed_records", "key_hex", "estimate")


def size_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of record value size for each topic.

    Sizes have such low cardinality that an exact histogram is smaller than a quantile sketch: n
    distinct sizes require at least n * n / 2 bytes of values.
    """
    size = octet_length("record_value").cast("bigint").alias("size_bytes")
    histogram = (
        records.filter(col("record_value").isNotNull()).groupBy("topic", size).count()
    )
    topic_window = Window.partitionBy("topic")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(topic_window.orderBy("size_bytes")),
            "records": F.sum("count").over(topic_window),
        }
    )
    return (
        cumulative.withColumn("pct", explode(lit(list(percentiles))))
        .filter(col("reached") * 100 >= col("records") * col("pct"))
        .groupBy("topic", "pct", "records")
        .agg(F.min("size_bytes").alias("size_bytes"))
    )
