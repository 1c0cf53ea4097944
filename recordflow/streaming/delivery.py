"""Exactly-once delivery: idempotent publishing, retry deduplication and lost send detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.clock import MINUTE, shift, time_bucket_index
from recordflow.functions.columns import ColumnOrName
from recordflow.operators.delivery import FLUSH_TIMEOUT, has_producer_sequence
from recordflow.operators.time_range import TimeRange
from recordflow.schemas import APPEND_ORDER, SEND_KEY, TABLE_SCHEMAS
from recordflow.sources.batches import BatchTable, MergeTable
from recordflow.sources.stored import DayPartitionedTable
from recordflow.sources.topics import TopicStore
from recordflow.streaming.debounce import Debouncer
from recordflow.streaming.job import StreamJob

_SEND_SCHEMA = "producer_id bigint, producer_seq bigint, topic string"


class StreamPublisher(StreamJob):
    """Publishes a message stream idempotently, so a batch replayed after a crash is written once.

    The job must be the only writer to ``topics``. ``on_published`` is called with each batch's ID
    and record count after the records are written and before the checkpoint is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: TopicStore,
        order: Sequence[str],
        spread: ColumnOrName | None = None,
        on_published: Callable[[int, int], None] | None = None,
    ) -> None:
        super().__init__(spark, topics.path)
        self.topics = topics
        self.order = order
        self.spread = spread
        self.on_published = on_published

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.foreachBatch(self._publish)

    def result(self) -> DataFrame:
        return self.topics.replay()

    def _publish(self, messages: DataFrame, batch_id: int) -> None:
        record_count = self.topics.publish(
            messages, self.order, spread=self.spread, batch_id=batch_id
        )
        if self.on_published:
            self.on_published(batch_id, record_count)


class RetryFilter(Debouncer):
    """Copies a log, removing duplicates caused by producer retries.

    A duplicate is dropped if the previous occurrence was appended at most ``dedup_window`` earlier.
    Records may arrive out of order by up to ``lateness``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dedup_window: timedelta = 10 * MINUTE,
        lateness: timedelta = timedelta(0),
    ) -> None:
        schema = TABLE_SCHEMAS["topic_records"]
        super().__init__(
            spark, folder, schema, SEND_KEY, APPEND_ORDER, dedup_window, lateness
        )
        self.clean = BatchTable(spark, f"{folder}/clean", schema)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.foreachBatch(self.feed)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        self.clean.append(df, batch_id)

    def result(self) -> DataFrame:
        return self.clean.read().unionByName(self.pending())


class DeliveryMonitor(StreamJob):
    """Tracks sends that have no matching record appended within the timeout.

    A record confirms its send if it was appended between ``clock_lead`` before ``sent_at`` and
    ``timeout`` after it. Either stream may run ahead by any amount: an unconfirmed send is flagged
    immediately and cleared when its record arrives. Each batch reads only the stored rows near its
    own time range.
    """

    _ATTEMPT = ("producer_id", "producer_seq", "topic", "sent_at", "send_error")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = FLUSH_TIMEOUT,
        clock_lead: timedelta = 5 * MINUTE,
    ) -> None:
        super().__init__(spark, folder)
        self.timeout = timeout
        self.clock_lead = clock_lead
        self._arrivals = DayPartitionedTable(
            spark,
            f"{folder}/arrivals",
            f"{_SEND_SCHEMA}, appended_at timestamp",
            "appended_at",
        )
        self._verdicts = MergeTable(
            spark,
            f"{folder}/verdicts",
            f"{_SEND_SCHEMA}, sent_at timestamp, send_error string, confirmed boolean",
            lambda df: df.groupBy(*self._ATTEMPT).agg(
                F.max("confirmed").alias("confirmed")
            ),
        )

    def writer(self, send_log: DataFrame, records: DataFrame) -> DataStreamWriter:
        arrivals = records.filter(has_producer_sequence()).select(
            *SEND_KEY, "appended_at"
        )
        events = send_log.select(*self._ATTEMPT).unionByName(
            arrivals, allowMissingColumns=True
        )
        return events.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self._verdicts.merged().filter(~col("confirmed")).drop("confirmed")

    def _match(self, events: DataFrame, batch_id: int) -> None:
        batch_range = TimeRange.of(events, coalesce("sent_at", "appended_at"))
        if batch_range is None:
            return
        lookup_range = batch_range.widened(self.timeout + self.clock_lead)
        self._arrivals.append(events.filter(col("appended_at").isNotNull()), batch_id)
        new_sends = events.filter(col("sent_at").isNotNull()).select(*self._ATTEMPT)
        flagged_sends = (
            self.result()
            .filter(lookup_range.covers("sent_at"))
            .withColumn("listed", lit(True))
        )
        attempts = new_sends.unionByName(flagged_sends, allowMissingColumns=True)
        statuses = self._confirm(attempts, self._arrivals.read(lookup_range))
        # Only two cases change the result: a flagged send is confirmed, or a new send is not.
        is_changed = col("confirmed") == col("listed").isNotNull()
        self._verdicts.upsert(statuses.filter(is_changed), batch_id)

    def _confirm(self, attempts: DataFrame, arrivals: DataFrame) -> DataFrame:
        # The confirmation window is one bucket wide, so it spans the end of one bucket and the start
        # of the next. Each bucket's min and max timestamps thus suffice for any number of duplicates.
        bucket_width = self.timeout + self.clock_lead
        bucket_bounds = arrivals.groupBy(
            *SEND_KEY, time_bucket_index("appended_at", bucket_width)
        ).agg(F.min("appended_at").alias("first"), F.max("appended_at").alias("last"))
        window_bounds = (
            shift("sent_at", -self.clock_lead),
            shift("sent_at", self.timeout),
        )
        is_on_time = col("first").between(*window_bounds) | col("last").between(
            *window_bounds
        )
        unique_sends = attempts.groupBy(*SEND_KEY).agg(
            *(F.max(name).alias(name) for name in ("sent_at", "send_error", "listed"))
        )
        return (
            unique_sends.join(bucket_bounds, list(SEND_KEY), "left")
            .groupBy(*unique_sends.columns)
            .agg((count_if(is_on_time) > 0).alias("confirmed"))
        )
