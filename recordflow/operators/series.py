"""Metric time series operators: merging, deduplication, health, rates, outliers and trends.

A series is identified by its job, instance, metric and labels. Only finite values are used. If a
series has multiple values at the same timestamp, the maximum is kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from recordflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    duration_micros,
    micros_between,
    shift,
    time_bucket_start,
    to_utc_date,
)
from recordflow.functions.columns import is_finite
from recordflow.functions.sample_lines import label_text, sort_label_pairs
from recordflow.operators.joins import lookup_join
from recordflow.operators.reduce import keep_last, medians
from recordflow.operators.scrapes import scraped_samples, is_successful_scrape
from recordflow.operators.split_window import SplitWindow, last_before
from recordflow.schemas import SERIES_KEY, TARGET_KEY
from recordflow.sources.workspace import stage

SAMPLE_COLUMNS = (*SERIES_KEY, "sample_ts", "sample_value")

# Columns that identify a series within a single metric.
LABELLED_TARGET_KEY = (*TARGET_KEY, "label_text")

# Maps each dashboard column to its source counter metric.
DASHBOARD_COUNTERS = {
    "requests": "requests_total",
    "errors": "request_errors_total",
    "latency_sum": "request_latency_seconds_sum",
    "latency_count": "request_latency_seconds_count",
}


def with_label_text(stored_samples: DataFrame) -> DataFrame:
    """Add ``label_text`` to metric store rows, whose ``label_pairs`` may be unsorted."""
    return stored_samples.withColumn("label_text", label_text("label_pairs"))


def filter_finite_samples(samples: DataFrame, metric: str | None = None) -> DataFrame:
    """Return the samples with a finite value, optionally restricted to one metric."""
    if metric is not None:
        samples = samples.filter(col("metric_name") == metric)
    return samples.filter(is_finite("sample_value"))


def one_per_time(
    samples: DataFrame, series: Sequence[str], by_sorting: bool = False
) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the maximum value.

    ``by_sorting`` uses less memory before a window operation, which can reuse the same sort.
    """
    key = [*series, "sample_ts"]
    if by_sorting:
        return keep_last(samples.select(*key, "sample_value"), key, ["sample_value"])
    return samples.groupBy(*key).agg(F.max("sample_value").alias("sample_value"))


def newest(samples: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the latest sample for each key."""
    return keep_last(samples, key, ["sample_ts", "sample_value"])


def merge_samples(samples: DataFrame) -> DataFrame:
    """Merge samples by series and timestamp, setting ``origin`` to ``both`` if origins differ."""
    min_origin = F.min("origin")
    max_origin = F.max("origin")
    return samples.groupBy(*SERIES_KEY, "sample_ts").agg(
        F.max("sample_value").alias("sample_value"),
        when(min_origin == max_origin, min_origin).otherwise("both").alias("origin"),
    )


def counter_deltas(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compute each counter sample's increase since the previous one, regardless of the time gap.

    A decrease is treated as a counter reset (``restart``), so its ``step`` is the value itself. The
    first sample of a series produces no row.
    """
    value = col("sample_value")
    previous = col("previous")
    window = SplitWindow(samples, series, ["sample_ts"])
    if window.has_heavy_ties:
        # Many tied timestamps would skew one task, so a shuffle with partial aggregation pays off.
        samples = one_per_time(samples, series)
    deduplicate = partial(one_per_time, by_sorting=True)
    lagged = window.with_columns(
        samples, {"previous": last_before(value)}, reduce_ties=deduplicate
    )
    return lagged.filter(previous.isNotNull()).select(
        *series,
        "sample_ts",
        when(value < previous, value).otherwise(value - previous).alias("step"),
        (value < previous).alias("restart"),
    )


def counter_rates(
    samples: DataFrame, metric: str, interval: timedelta = MINUTE
) -> DataFrame:
    """Compute counter increase and rate per interval, assigning each delta to its later sample."""
    return (
        counter_deltas(filter_finite_samples(samples, metric), LABELLED_TARGET_KEY)
        .groupBy(
            *LABELLED_TARGET_KEY,
            time_bucket_start("sample_ts", interval).alias("window_start"),
        )
        .agg(
            F.sum("step").alias("increase"),
            (F.sum("step") / interval.total_seconds()).alias("rate_per_s"),
            count_if("restart").alias("restarts"),
        )
    )


def target_health(samples: DataFrame, interval: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute availability and last state per target and interval from the 0/1 ``up`` metric."""
    up_samples = samples.filter(
        (col("metric_name") == "up") & col("sample_value").isin(0, 1)
    )
    return (
        one_per_time(up_samples, TARGET_KEY)
        .groupBy(
            *TARGET_KEY, time_bucket_start("sample_ts", interval).alias("window_start")
        )
        .agg(
            count("*").alias("scrapes"),
            avg("sample_value").alias("up_share"),
            (max_by("sample_value", "sample_ts") == 1).alias("last_up"),
        )
    )


def dashboard_metrics(scrapes: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute each target's health, errors and mean latency for every interval with a scrape."""
    key = [*TARGET_KEY, "hour_start"]
    hour_start = time_bucket_start("scraped_at", interval).alias("hour_start")
    health = (
        scrapes.select(
            "scrape_id",
            *TARGET_KEY,
            hour_start,
            is_successful_scrape().cast("int").alias("up"),
        )
        .distinct()
        .groupBy(*key)
        .agg(count("*").alias("scrapes"), avg("up").alias("up_share"))
    )
    counters = filter_finite_samples(
        scraped_samples(scrapes, list(DASHBOARD_COUNTERS.values()))
    )
    samples = stage(
        counters.withColumn("sample_ts", col("scraped_at")).select(*SAMPLE_COLUMNS)
    )

    def sum_deltas(metric: str) -> Column:
        return F.sum(when(col("metric_name") == metric, col("step")))

    traffic = (
        counter_deltas(samples, SERIES_KEY)
        .groupBy(
            *TARGET_KEY, time_bucket_start("sample_ts", interval).alias("hour_start")
        )
        .agg(
            *(
                sum_deltas(metric).alias(name)
                for name, metric in DASHBOARD_COUNTERS.items()
            )
        )
    )
    joined = health.join(traffic, key, "left").fillna(0, list(DASHBOARD_COUNTERS))
    return joined.withColumns(
        {
            "error_share": try_divide("errors", "requests"),
            "mean_latency_s": try_divide("latency_sum", "latency_count"),
        }
    ).drop("latency_sum", "latency_count")


def count_series(stored_samples: DataFrame) -> DataFrame:
    """Count active series, new series and samples per job, metric and UTC day."""
    series_key = [*TARGET_KEY, "metric_name", "label_pairs"]
    daily_counts = (
        stored_samples.withColumn("label_pairs", sort_label_pairs("label_pairs"))
        .groupBy(*series_key, to_utc_date("sample_ts").alias("sample_day"))
        .agg(count_distinct("sample_ts").alias("samples"))
        .withColumn(
            "first_day", F.min("sample_day").over(Window.partitionBy(*series_key))
        )
    )
    return daily_counts.groupBy("job_name", "metric_name", "sample_day").agg(
        count("*").alias("active_series"),
        count_if(col("sample_day") == col("first_day")).alias("new_series"),
        F.sum("samples").alias("samples"),
    )


def find_outliers(
    samples: DataFrame, metric: str, mad_threshold: float = 5, min_samples: int = 10
) -> DataFrame:
    """Find samples over ``mad_threshold`` median absolute deviations (MAD) from the series median.

    Both medians are exact. Series with fewer than ``min_samples`` samples or zero MAD are excluded.
    """
    series_key = LABELLED_TARGET_KEY
    values = stage(one_per_time(filter_finite_samples(samples, metric), series_key))
    series_medians = medians(values, series_key, "sample_value").filter(
        col("size") >= min_samples
    )
    baselines = stage(series_medians.select(*series_key, col("median").alias("usual")))
    abs_deviation = F.abs(col("sample_value") - col("usual"))
    deviations = stage(
        lookup_join(values, baselines, series_key).withColumn("distance", abs_deviation)
    )
    series_mads = medians(deviations, series_key, "distance").select(
        *series_key, col("median").alias("spread")
    )
    return (
        lookup_join(
            deviations, stage(series_mads.filter(col("spread") > 0)), series_key
        )
        .filter(col("distance") > mad_threshold * col("spread"))
        .drop("distance")
    )


def forecast_growth(
    samples: DataFrame, metric: str, horizon: timedelta = DAY
) -> DataFrame:
    """Fit a linear regression to each series and extrapolate ``horizon`` past its last sample."""
    series_key = LABELLED_TARGET_KEY
    values = filter_finite_samples(samples, metric)
    # Offset by each series' last timestamp and minimum value to preserve floating-point precision.
    origins = values.groupBy(*series_key).agg(
        F.max("sample_ts").alias("last_ts"), F.min("sample_value").alias("least")
    )
    hours = micros_between("last_ts", "sample_ts") / duration_micros(HOUR)
    relative_value = col("sample_value") - col("least")
    regressions = (
        lookup_join(one_per_time(values, series_key), stage(origins), series_key)
        .groupBy(*series_key, "last_ts", "least")
        .agg(
            count("*").alias("samples"),
            regr_slope(relative_value, hours).alias("slope"),
            regr_intercept(relative_value, hours).alias("intercept"),
        )
    )
    forecast = col("least") + col("intercept") + col("slope") * (horizon / HOUR)
    return regressions.filter(col("samples") >= 2).select(
        *series_key,
        "samples",
        col("slope").alias("bytes_per_hour"),
        shift("last_ts", horizon).alias("forecast_at"),
        forecast.alias("forecast_bytes"),
    )
