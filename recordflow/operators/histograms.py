"""Compute latency percentiles from cumulative histogram buckets.

Each bucket is a counter of the requests whose latency is at most the upper bound in its ``le`` label.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    get,
    lag,
    lit,
    regexp_extract,
    size,
    when,
)

from recordflow.functions.clock import HOUR, time_bucket_start
from recordflow.functions.columns import with_columns_no_pushdown
from recordflow.functions.sample_lines import DECIMAL, label_text, sort_label_pairs
from recordflow.operators.series import (
    LABELLED_TARGET_KEY,
    counter_deltas,
    filter_finite_samples,
    newest,
)
from recordflow.schemas import TARGET_KEY

LATENCY_BUCKETS = "request_latency_seconds_bucket"

_LE_LABEL_PATTERN = rf'\Ale="({DECIMAL}|\+Inf)"\z'
_INFINITY = float("inf")
_BUCKET_KEY = (*TARGET_KEY, "label_pairs")


def _bucket_samples(samples: DataFrame, metric: str) -> DataFrame:
    buckets = filter_finite_samples(samples, metric).withColumn(
        "label_pairs", sort_label_pairs("label_pairs")
    )
    return buckets.select(*_BUCKET_KEY, "sample_ts", "sample_value")


def _with_bound(buckets: DataFrame) -> DataFrame:
    """Split ``label_pairs`` into ``bound`` and ``label_text``.

    Rows without exactly one valid ``le`` label are dropped.
    """
    with_le = with_columns_no_pushdown(
        buckets, le=F.filter("label_pairs", lambda p: p.rlike(_LE_LABEL_PATTERN))
    )
    le_pair = get("le", 0)
    return with_le.filter(size("le") == 1).select(
        *(name for name in buckets.columns if name != "label_pairs"),
        regexp_extract(le_pair, _LE_LABEL_PATTERN, 1).cast("double").alias("bound"),
        label_text(array_remove("label_pairs", le_pair)).alias("label_text"),
    )


def interpolate_percentiles(
    buckets: DataFrame, histogram_key: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``requests`` and the linearly interpolated ``latency_s`` per histogram and ``pct``.

    ``buckets`` has one ``count`` per histogram and ``bound``. Counts are made monotonic with a
    running maximum, since buckets may be sampled at different times. A percentile in the ``+Inf``
    bucket is capped at the highest finite bound. Histograms with no requests, no ``+Inf`` bucket
    or no finite bound produce no rows.
    """
    histogram_window = Window.partitionBy(*histogram_key)
    ordered_window = histogram_window.orderBy("bound")
    bound, count = col("bound"), col("count")
    bucket_ranges = buckets.withColumn(
        "count", F.max(count).over(ordered_window)
    ).withColumns(
        {
            "lower_bound": lag(bound, 1, 0.0).over(ordered_window),
            "lower_count": lag(count, 1, 0.0).over(ordered_window),
            "requests": F.max(when(bound == _INFINITY, count)).over(histogram_window),
            "least_bound": F.min(bound).over(histogram_window),
        }
    )
    lower_bound = col("lower_bound")
    lower_count = col("lower_count")
    rank = col("requests") * col("pct") / 100
    interpolated = lower_bound + (bound - lower_bound) * (rank - lower_count) / (
        count - lower_count
    )
    latency = when(bound == _INFINITY, lower_bound).otherwise(interpolated)
    return (
        bucket_ranges.filter((col("requests") > 0) & (col("least_bound") < _INFINITY))
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter((lower_count < rank) & (rank <= count))
        .select(*histogram_key, "pct", "requests", latency.alias("latency_s"))
    )


def current_percentiles(
    samples: DataFrame,
    metric: str = LATENCY_BUCKETS,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute each histogram's percentiles from the latest sample of each of its buckets."""
    # Labels are parsed only after deduplication; a second pass merges equal bounds such as 1 and 1.0.
    latest_buckets = _with_bound(newest(_bucket_samples(samples, metric), _BUCKET_KEY))
    counts = newest(latest_buckets, [*LABELLED_TARGET_KEY, "bound"]).withColumnRenamed(
        "sample_value", "count"
    )
    return interpolate_percentiles(counts, LABELLED_TARGET_KEY, percentiles)


def fleet_percentiles(
    samples: DataFrame,
    metric: str = LATENCY_BUCKETS,
    percentiles: Sequence[int] = (99,),
    interval: timedelta = HOUR,
) -> DataFrame:
    """Compute each job's percentiles across all its instances from per-interval bucket increases."""
    histogram_key = ["job_name", "window_start"]
    increases = (
        counter_deltas(_bucket_samples(samples, metric), _BUCKET_KEY)
        .groupBy(
            "job_name",
            time_bucket_start("sample_ts", interval).alias("window_start"),
            "label_pairs",
        )
        .agg(F.sum("step").alias("step"))
    )
    counts = (
        _with_bound(increases)
        .groupBy(*histogram_key, "bound")
        .agg(F.sum("step").alias("count"))
    )
    return interpolate_percentiles(counts, histogram_key, percentiles)
