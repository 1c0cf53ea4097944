"""Streaming metrics jobs: export the latest values, downsample series and track outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.clock import HOUR, duration_micros, time_bucket_start
from recordflow.functions.sample_lines import format_sample_line
from recordflow.loaders.metrics import SAMPLE_SCHEMA
from recordflow.operators.joins import lookup_join
from recordflow.operators.scrapes import (
    SCRAPE_ORDER,
    find_outages,
    scraped_samples,
    is_successful_scrape,
)
from recordflow.operators.series import (
    SAMPLE_COLUMNS,
    filter_finite_samples,
    newest,
    with_label_text,
)
from recordflow.operators.time_range import TimeRange
from recordflow.schemas import SERIES_KEY, TARGET_KEY
from recordflow.sources.batches import MergeTable
from recordflow.sources.stored import DayPartitionedTable, Report
from recordflow.sources.workspace import scratch_scope, stage
from recordflow.streaming.job import StreamJob


class MetricsRelay(StreamJob):
    """Maintains the latest sample of every scraped series and exports them as text files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._newest = MergeTable(spark, f"{folder}/newest", SAMPLE_SCHEMA, newest)
        self.export = Report(
            spark, f"{folder}/export", "line string", file_format="text"
        )

    def writer(self, scrapes: DataFrame) -> DataStreamWriter:
        return scrapes.filter(is_successful_scrape()).writeStream.foreachBatch(
            self._relay
        )

    def result(self) -> DataFrame:
        return self._newest.merged().withColumn("line", format_sample_line())

    def _relay(self, scrapes: DataFrame, batch_id: int) -> None:
        self._newest.upsert(filter_finite_samples(scraped_samples(scrapes)), batch_id)
        self.export.replace(self.result())


class Resampler(StreamJob):
    """Downsamples each series to its latest sample per interval, including late samples.

    The output is nearly as large as the input, so it is stored in a table, not in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: timedelta = timedelta(seconds=30),
    ) -> None:
        super().__init__(spark, folder)
        self.interval = interval
        self._samples = MergeTable(
            spark,
            f"{folder}/samples",
            f"{SAMPLE_SCHEMA}, window_start timestamp",
            lambda samples: newest(samples, [*SERIES_KEY, "window_start"]),
        )

    def writer(self, raw_samples: DataFrame) -> DataStreamWriter:
        window_start = time_bucket_start("sample_ts", self.interval).alias(
            "window_start"
        )
        samples = with_label_text(filter_finite_samples(raw_samples)).select(
            *SAMPLE_COLUMNS, window_start
        )
        return samples.writeStream.foreachBatch(self._samples.upsert)

    def result(self) -> DataFrame:
        return self._samples.merged().select(
            *SERIES_KEY, "window_start", "sample_ts", "sample_value"
        )


class OutageTracker(StreamJob):
    """Tracks open and closed outages: at least ``min_failures`` consecutive failed scrapes.

    A late scrape can extend, split or close an earlier outage, but not one that ended before the
    preceding successful scrape. Each batch therefore recomputes its targets' outages from that
    success, the *anchor*. Scrapes are partitioned by scrape date and outages by recovery date, so
    a batch reads only the partitions since its anchors and rewrites only those with changes.
    """

    def __init__(self, spark: SparkSession, folder: str, min_failures: int = 3) -> None:
        super().__init__(spark, folder)
        self.failures = min_failures
        target_schema = "job_name string, instance_name string"
        scrape_schema = (
            f"scrape_id bigint, {target_schema}, scraped_at timestamp, failed boolean"
        )
        sort_key_type = "struct<scraped_at: timestamp, scrape_id: bigint>"
        self._failed = DayPartitionedTable(
            spark, f"{folder}/failures", scrape_schema, "scraped_at"
        )
        self._succeeded = DayPartitionedTable(
            spark, f"{folder}/successes", scrape_schema, "scraped_at"
        )
        self._targets = MergeTable(
            spark,
            f"{folder}/targets",
            f"{target_schema}, first_at timestamp, first_success {sort_key_type}, last_success {sort_key_type}",
            lambda df: df.groupBy(*TARGET_KEY).agg(
                F.min("first_at").alias("first_at"),
                F.min("first_success").alias("first_success"),
                F.max("last_success").alias("last_success"),
            ),
        )
        self._outages = DayPartitionedTable(
            spark,
            f"{folder}/outages",
            f"first_scrape_id bigint, {target_schema}, down_at timestamp, alert_at timestamp, "
            "failed_scrapes bigint, recovered_at timestamp",
            "recovered_at",
        )

    def writer(self, scrapes: DataFrame) -> DataStreamWriter:
        attempts = scrapes.withColumn("failed", ~is_successful_scrape()).to(
            self._failed.schema
        )
        return attempts.writeStream.foreachBatch(self._track)

    def result(self) -> DataFrame:
        return self._outages.read()

    @scratch_scope()
    def _track(self, scrapes: DataFrame, batch_id: int) -> None:
        attempts = stage(scrapes.distinct())
        is_failed = col("failed")
        anchor = col("anchor")
        batch_range = TimeRange.of(attempts, "scraped_at")
        if batch_range is None:
            return
        self._failed.append(attempts.filter(is_failed), batch_id)
        self._succeeded.append(attempts.filter(~is_failed), batch_id)
        anchors = self._find_anchors(attempts)

        def filter_after_anchor(
            df: DataFrame, time_column: str, id_column: str
        ) -> DataFrame:
            sort_key = struct(
                col(time_column).alias("scraped_at"), col(id_column).alias("scrape_id")
            )
            filtered_df = lookup_join(df, anchors, TARGET_KEY).filter(
                anchor.isNull() | (sort_key > anchor)
            )
            return filtered_df.select(*df.columns)

        # Between a target's anchor and its first scrape in the batch there are only failures.
        scan_start = coalesce(
            "anchor.scraped_at", least("first_at", "since.scraped_at")
        )
        failures = self._failed.read(TimeRange.of(anchors, scan_start).onward())
        recent_scrapes = failures.union(
            self._succeeded.read(batch_range.onward())
        ).distinct()
        updated_outages = find_outages(
            stage(filter_after_anchor(recent_scrapes, *SCRAPE_ORDER)), self.failures
        )
        stale_outages = filter_after_anchor(
            self._outages.read(batch_range.onward()), "down_at", "first_scrape_id"
        )
        self._outages.exchange(stale_outages, updated_outages)

        success_sort_key = when(~is_failed, struct(*SCRAPE_ORDER))
        state_columns = {
            "first_at": col("scraped_at"),
            "first_success": success_sort_key,
            "last_success": success_sort_key,
        }
        self._targets.upsert(attempts.withColumns(state_columns), batch_id)

    def _find_anchors(self, attempts: DataFrame) -> DataFrame:
        """Find each target's first scrape in the batch (``since``) and the last success before it."""
        sort_key = struct(*SCRAPE_ORDER)
        since = col("since")
        last_success = col("last_success")
        batch_targets = attempts.groupBy(*TARGET_KEY).agg(
            F.min(sort_key).alias("since")
        )
        target_state = batch_targets.join(
            self._targets.merged(), list(TARGET_KEY), "left"
        )
        anchors = stage(
            target_state.withColumn("anchor", when(last_success < since, last_success))
        )
        lookback = HOUR
        # Only late scrapes precede their target's last success. Widen the lookback to find anchors.
        is_late = col("anchor").isNull() & (col("first_success") < since)
        while late_range := TimeRange.of(anchors.filter(is_late), "since.scraped_at"):
            successes = self._succeeded.read(
                TimeRange(late_range.first - duration_micros(lookback), late_range.last)
            )
            prior_successes = lookup_join(
                successes, anchors.filter(is_late), TARGET_KEY
            ).filter(sort_key < since)
            found_anchors = prior_successes.groupBy(*TARGET_KEY).agg(
                F.max(sort_key).alias("found")
            )
            joined_df = anchors.join(found_anchors, list(TARGET_KEY), "left")
            anchors = stage(
                joined_df.withColumn("anchor", coalesce("anchor", "found")).drop(
                    "found"
                )
            )
            lookback *= 8
        return anchors
