"""Writable copies of the metric store and the log, with time-based retention.

Each copy ingests only new files and is partitioned by day, so expiring old rows leaves the files
of later partitions untouched.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.clock import to_epoch_micros, duration_micros
from recordflow.operators.joins import lookup_join
from recordflow.operators.time_range import TimeRange
from recordflow.schemas import TOPIC_PARTITION_KEY, TABLE_SCHEMAS
from recordflow.sources.batches import BatchTable
from recordflow.sources.stored import DayPartitionedTable
from recordflow.sources.workspace import stage
from recordflow.streaming.job import StreamJob


class _DailyCopy(StreamJob):
    def __init__(
        self, spark: SparkSession, folder: str, table: str, time_column: str
    ) -> None:
        super().__init__(spark, folder)
        self.table = DayPartitionedTable(
            spark, f"{folder}/{table}", TABLE_SCHEMAS[table], time_column
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.table.append)

    def result(self) -> DataFrame:
        return self.table.read()

    def _aged(self, retention: timedelta, as_of: datetime | None) -> TimeRange:
        """Return the time range more than ``retention`` before ``as_of`` (default: latest row)."""
        if as_of is not None:
            as_of_micros = to_epoch_micros(as_of)
        else:
            latest_day_range = TimeRange.of(
                self.table.read_days(self.table.days()[-1:]), self.table.time
            )
            as_of_micros = latest_day_range.last if latest_day_range else 0
        return TimeRange(last=as_of_micros - duration_micros(retention) - 1)


class RetainedSamples(_DailyCopy):
    """A copy of the metric store."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "metric_samples", "sample_ts")

    def expire(self, retention: timedelta, as_of: datetime | None = None) -> None:
        """Drop partitions before the cutoff without reading them; rewrite the boundary partition."""
        expired_range = self._aged(retention, as_of)
        days = self.table.days(expired_range)
        self.table.drop_days(days[:-1])
        boundary_df = self.table.read_days(days[-1:])
        if not boundary_df.filter(expired_range.covers("sample_ts")).isEmpty():
            self.table.replace_days(
                days[-1:], boundary_df.filter(~expired_range.covers("sample_ts"))
            )


class RetainedLog(_DailyCopy):
    """A copy of the log. ``offsets`` tracks each partition's offset range, even when empty."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "topic_records", "appended_at")
        schema = (
            "topic string, partition_id bigint, start_offset bigint, end_offset bigint"
        )
        self.offsets = BatchTable(spark, f"{folder}/offsets", schema)

    def expire(
        self,
        committed_offsets: DataFrame,
        retention: timedelta,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Delete the records before each partition's first unexpired record and return a report.

        For each partition, the report has the ``removed`` and ``kept`` record counts and its
        ``start_offset`` and ``end_offset``. Based on ``committed_offsets``, it also counts records
        deleted before being consumed (``lost_unread``) and the groups affected (``losing_groups``).
        """
        expired_range = self._aged(retention, as_of)
        # Save the end offsets before deleting the records they are derived from.
        offsets = self._save_offsets(expired_range)
        days = self.table.days(expired_range)
        offset = col("record_offset")
        candidates = lookup_join(
            self.table.read_days(days), offsets, TOPIC_PARTITION_KEY
        )
        min_committed = committed_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(
            F.min("next_offset").alias("next_offset")
        )
        deletion_stats = stage(
            lookup_join(
                candidates.filter(offset < col("start_offset")),
                min_committed,
                TOPIC_PARTITION_KEY,
                "left",
            )
            .groupBy(*TOPIC_PARTITION_KEY)
            .agg(
                count("*").alias("removed"),
                count_if(offset >= col("next_offset")).alias("lost_unread"),
                F.max(offset).alias("last_removed"),
            )
        )
        if not deletion_stats.isEmpty():
            self.table.replace_days(
                days, candidates.filter(offset >= col("start_offset"))
            )

        lagging_groups = committed_offsets.join(
            deletion_stats, list(TOPIC_PARTITION_KEY)
        ).filter("next_offset <= last_removed")
        report = offsets.join(deletion_stats, list(TOPIC_PARTITION_KEY), "left")
        for name, df in {
            "kept": self.table.read(),
            "losing_groups": lagging_groups,
        }.items():
            counts = df.groupBy(*TOPIC_PARTITION_KEY).agg(count("*").alias(name))
            report = report.join(counts, list(TOPIC_PARTITION_KEY), "left")
        report_columns = (
            "removed",
            "kept",
            "start_offset",
            "end_offset",
            "losing_groups",
            "lost_unread",
        )
        return report.select(*TOPIC_PARTITION_KEY, *report_columns).fillna(0)

    def _save_offsets(self, expired_range: TimeRange) -> DataFrame:
        record_offsets = self.table.read().select(
            *TOPIC_PARTITION_KEY,
            when(~expired_range.covers("appended_at"), col("record_offset")).alias(
                "start_offset"
            ),
            (col("record_offset") + 1).alias("end_offset"),
        )
        all_offsets = record_offsets.unionByName(
            self.offsets.read().drop("start_offset"), allowMissingColumns=True
        )
        end_offset = F.max("end_offset")
        start_offset = coalesce(F.min("start_offset"), end_offset).alias("start_offset")
        self.offsets.replace(
            all_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(
                start_offset, end_offset.alias("end_offset")
            )
        )
        return self.offsets.read()
