"""Jobs that collect, store and aggregate broker and service metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from recordflow.loaders.metrics import RETENTION, MergedSamples, SampleCollector
from recordflow.operators import histograms, scrapes, series
from recordflow.plans.running import run_available_now, run_with_restarts, job_folder
from recordflow.sources.stored import write_report
from recordflow.sources.tables import read_table
from recordflow.streaming.metrics import MetricsRelay, OutageTracker, Resampler
from recordflow.streaming.retention import RetainedSamples


def metrics_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scrape bodies into a table of samples tagged by job and target."""
    collector = SampleCollector(spark, job_folder(spark, "collected-samples"))
    collector.load(read_table(spark, data_dir, "scrape_bodies"))
    return collector.samples().drop("labels")


def metrics_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scrapes and export the latest sample of each series as text for downstream scrapers."""
    relay = MetricsRelay(spark, job_folder(spark, "relayed-metrics"))
    return run_with_restarts(relay, data_dir, "scrape_bodies")


def metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly scraped samples from all jobs into the metric store, preserving their tags."""
    store = MergedSamples(spark, job_folder(spark, "merged-samples"))
    store.load(
        read_table(spark, data_dir, "scrape_bodies"),
        read_table(spark, data_dir, "metric_samples"),
    )
    return store.read()


def metrics_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample a stream to the last sample per series in each 30-second window."""
    resampler = Resampler(spark, job_folder(spark, "resampled-metrics"))
    return run_available_now(resampler, data_dir, "metric_samples")


def metrics_retain(
    spark: SparkSession,
    data_dir: str,
    *,
    retention: timedelta = RETENTION,
    as_of: datetime | None = None,
) -> DataFrame:
    """Delete samples older than the retention period from a copy of the metric store."""
    store = RetainedSamples(spark, job_folder(spark, "metric-store"))
    run_available_now(store, data_dir, "metric_samples")
    store.expire(retention, as_of)
    return series.with_label_text(store.result()).select(*series.SAMPLE_COLUMNS)


def metrics_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's scrape success rate and last state per five-minute window."""
    return series.target_health(read_table(spark, data_dir, "metric_samples"))


def metrics_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each error counter's per-second rate in one-minute windows, handling resets."""
    return series.counter_rates(_samples(spark, data_dir), "request_errors_total")


def metrics_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's latency percentiles from its latest histogram buckets."""
    return histograms.current_percentiles(read_table(spark, data_dir, "metric_samples"))


def fleet_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's hourly p99 latency across all its instances."""
    hourly = histograms.fleet_percentiles(read_table(spark, data_dir, "metric_samples"))
    return hourly.drop("pct").withColumnsRenamed(
        {"window_start": "hour_start", "latency_s": "p99_s"}
    )


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw scrapes into hourly health, error and latency metrics for the dashboard."""
    metrics = series.dashboard_metrics(read_table(spark, data_dir, "scrape_bodies"))
    return write_report(metrics, job_folder(spark, "dashboard"))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new series per job, metric and day to track cardinality growth."""
    return series.count_series(read_table(spark, data_dir, "metric_samples"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a target was not scraped at its scheduled interval."""
    return scrapes.find_scrape_gaps(read_table(spark, data_dir, "scrape_bodies"))


def target_outages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an outage when a target fails three consecutive scrapes, and close it on recovery."""
    tracker = OutageTracker(spark, job_folder(spark, "outages"))
    return run_with_restarts(tracker, data_dir, "scrape_bodies", unused=["body_text"])


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each queue's baseline depth and flag outlier samples."""
    return series.find_outliers(_samples(spark, data_dir), "queue_depth")


def disk_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each target's disk growth trend and forecast its usage one day ahead."""
    return series.forecast_growth(_samples(spark, data_dir), "disk_used_bytes")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.with_label_text(read_table(spark, data_dir, "metric_samples"))
