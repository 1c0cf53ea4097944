"""Sessionize or debounce events that occur close together in time.

Time is divided into buckets as wide as the allowed gap. Rows with the same key and bucket always
belong to the same burst, so any number of them can be pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, stack, struct

from recordflow.functions.clock import (
    duration_micros,
    micros_between,
    time_bucket_index,
)


def merge_sessions(
    intervals: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge intervals (``first_at``, ``last_at``, ``messages``) at most ``gap`` apart into sessions.

    An interval can be a single event or a whole session, so the output can be merged again.
    """
    session_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    ]
    window = Window.partitionBy(*key).orderBy("first_at")
    active_until = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*key, time_bucket_index("first_at", gap))
        .agg(*session_aggs)
        .withColumn(
            "after_pause",
            micros_between(active_until, "first_at") > duration_micros(gap),
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(*key, "session")
        .agg(*session_aggs)
        .drop("session")
    )


def debounce_events(
    events: DataFrame,
    prior_events: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Drop events at most ``gap`` after another with the same key, even if that one was dropped.

    ``order`` is the timestamp column followed by tie-breakers. ``prior_events`` holds the key and
    timestamp of events that precede all of ``events``.
    """
    time_col = order[0]
    bucket = time_bucket_index(time_col, gap)
    row_struct = struct(
        *order, *(name for name in events.columns if name not in (*key, *order))
    )
    # Only the first event in a bucket can be kept, and only its predecessor can suppress it. So emit
    # each event twice: as a candidate in its own bucket, and as a prior timestamp in the next one.
    null = lit(None)
    stacked = stack(lit(2), bucket, row_struct, null, bucket + 1, null, col(time_col))
    prior_times = prior_events.select(
        *key,
        explode(array(bucket, bucket + 1)).alias("_slot"),
        col(time_col).alias("_before"),
    )
    buckets = (
        events.select(*key, stacked.alias("_slot", "_row", "_before"))
        .unionByName(prior_times, allowMissingColumns=True)
        .groupBy(*key, "_slot")
        .agg(F.min("_row").alias("_row"), F.max("_before").alias("_before"))
    )
    starts_burst = col("_before").isNull() | (
        micros_between("_before", f"_row.{time_col}") > duration_micros(gap)
    )
    debounced = buckets.filter(col("_row").isNotNull() & starts_burst)
    return debounced.select(*key, "_row.*").select(*events.columns)
