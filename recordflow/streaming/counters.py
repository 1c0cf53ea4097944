"""Running counts computed by stateful streaming aggregation and upserted into a table.

There is no watermark by default, so late rows are always counted. The state store holds one small
row per result row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.streaming import DataStreamWriter

from recordflow import settings
from recordflow.functions.clock import HOUR, MINUTE, format_interval
from recordflow.operators.polls import count_polls
from recordflow.operators.topic_stats import total_bytes
from recordflow.sources.batches import MergeTable
from recordflow.streaming.job import StreamJob


class _CountingJob(StreamJob):
    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        # Every state partition writes files in every micro-batch and AQE cannot coalesce them,
        # so a partition count tuned for large batch shuffles would be far too high.
        num_partitions = settings.STATE_PARTITIONS.get(spark)
        self.query_settings["spark.sql.shuffle.partitions"] = str(num_partitions)

        def get_latest_counts(df: DataFrame) -> DataFrame:
            # Counts never decrease, so the maximum is the latest value.
            max_counts = (
                F.max(name).alias(name) for name in df.columns if name not in key
            )
            return df.groupBy(*key).agg(*max_counts)

        self._table = MergeTable(spark, f"{folder}/counts", schema, get_latest_counts)

    def result(self) -> DataFrame:
        return self._table.merged()

    def _upsert_changes(self, counts: DataFrame) -> DataStreamWriter:
        return counts.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, changes: DataFrame, batch_id: int) -> None:
        if self._table.is_replay(batch_id):
            # The table already has this batch, but it must still run to update Spark's state store.
            changes.write.format("noop").save(mode="append")
        self._table.upsert(changes, batch_id)


class PollCounter(_CountingJob):
    """Counts records, empty polls, end-of-partition events and errors per consumer run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "run_id bigint, group_id string, received bigint, empty_polls bigint, "
            "partition_ends bigint, errors bigint"
        )
        super().__init__(spark, folder, schema, key=["run_id", "group_id"])

    def writer(self, polls: DataFrame) -> DataStreamWriter:
        return self._upsert_changes(count_polls(polls))


class ThroughputCounter(_CountingJob):
    """Counts records and bytes per topic over sliding windows of event time (the send time).

    ``lateness`` sets the watermark delay: a window that far behind the latest event time is evicted
    from state, and late records for it are dropped. Note that a single producer whose clock runs
    ahead also advances the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
        lateness: timedelta | None = None,
    ) -> None:
        schema = (
            "topic string, window_start timestamp, records bigint, value_bytes bigint"
        )
        super().__init__(spark, folder, schema, key=["topic", "window_start"])
        self.length = length
        self.slide = slide
        self.lateness = lateness

    def writer(self, records: DataFrame) -> DataStreamWriter:
        events = records.withColumn("sent_at", coalesce("record_ts", "appended_at"))
        if self.lateness is not None:
            events = events.withWatermark("sent_at", format_interval(self.lateness))
        window = F.window(
            "sent_at", format_interval(self.length), format_interval(self.slide)
        )
        counts = events.groupBy("topic", window).agg(
            count("*").alias("records"),
            total_bytes("record_value").alias("value_bytes"),
        )
        return self._upsert_changes(
            counts.withColumn("window_start", col("window.start"))
        )
