"""Stateful stream debouncing: deduplicate rows by key and time gap across batches and restarts."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, unix_micros, when
from pyspark.sql.types import TimestampType

from recordflow.functions.clock import duration_micros, time_bucket_index
from recordflow.operators.bursts import debounce_events
from recordflow.sources.batches import BatchTable
from recordflow.streaming.job import StreamJob

# Number of time buckets that max_gap + lateness is split into when summarizing a batch.
_SLOTS = 16

# Buckets are assigned round-robin to this many groups. A prime spreads out periodic timestamps.
_GROUPS = 67


class LateRowsError(RuntimeError):
    """Raised when incoming rows are no newer than the latest finalized row."""


class Debouncer(StreamJob):
    """Base job that drops a row if it follows another with the same ``key`` within ``max_gap``.

    ``order`` is the timestamp column followed by tiebreakers. Rows with a null key column are
    always emitted. For finalized (``settled``) rows, the state retains only the keys and
    timestamps from roughly the last ``max_gap``.

    Emitted rows cannot be retracted, so three rules make the result independent of batch
    boundaries. A run reads all pending files as one batch, regardless of how rows are distributed
    across them. Rows at or within ``lateness`` of the latest timestamp are buffered until later
    rows arrive or the input ends. A row no newer than the latest finalized row fails the job with
    a :class:`LateRowsError`.

    Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it keeps an arbitrary duplicate rather
    than the first, and a dropped duplicate does not extend the state timeout.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        max_gap: timedelta,
        lateness: timedelta,
    ) -> None:
        super().__init__(spark, folder)
        self.batch_limits = {}
        self.memory = BatchTable(
            spark, f"{folder}/recent", f"{schema}, settled boolean"
        )
        self._key = key
        self._order = order
        self._time = order[0]
        self._pause, self._lateness = max_gap, lateness

    @abstractmethod
    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write debounced rows idempotently, skipping a replayed ``batch_id``."""

    def feed(self, batch_df: DataFrame, batch_id: int) -> None:
        """Debounce a micro-batch together with the buffered rows.

        Spark rescans a micro-batch, with all its columns, each time it is used, so all the
        statistics needed up front are collected in a single aggregation.
        """
        # Odd IDs are reserved for end-of-input flushes.
        commit_id = 2 * batch_id
        if self.memory.is_replay(commit_id):
            return
        batch_df = batch_df.to(self.memory.schema).withColumn("settled", lit(False))
        state_df = self.memory.read()
        event_time = unix_micros(self._time)
        has_null_key = greatest(lit(False), *(col(name).isNull() for name in self._key))
        summary = self._summarize(
            batch_df.union(state_df).withColumn("unkeyed", has_null_key)
        )
        pending_times = _summary_timestamps(summary, settled=False)
        finalized_times = _summary_timestamps(summary, settled=True)
        if (
            pending_times
            and finalized_times
            and min(pending_times) <= max(finalized_times)
        ):
            oldest, last_finalized = map(
                TimestampType().fromInternal, (min(pending_times), max(finalized_times))
            )
            raise LateRowsError(
                f"{self.folder} got a row of {oldest} after it had settled those up to "
                f"{last_finalized}; start it in a new folder with a greater lateness"
            )
        watermark = max(pending_times + finalized_times, default=0) - duration_micros(
            self._lateness
        )
        keyed_df = batch_df.filter(~has_null_key).union(state_df)
        is_final = col("settled") | (event_time < watermark)
        output_df = self._passing(keyed_df.filter(is_final))
        if any(group.unkeyed for group in summary):
            output_df = output_df.unionByName(
                batch_df.filter(has_null_key).drop("settled")
            )
        # Buffered and future rows follow all finalized rows, so any finalized time is a safe bound.
        finalized_until = max(
            [*finalized_times, *(ts for ts in pending_times if ts < watermark)],
            default=watermark,
        )
        self._settle(
            output_df,
            keyed_df.filter(
                event_time >= finalized_until - duration_micros(self._pause)
            ),
            is_final,
            commit_id,
        )

    def finish(self) -> None:
        commit_id = self.memory.next_batch_id()
        if commit_id % 2:
            self._settle(self.pending(), self.memory.read(), lit(True), commit_id)

    def pending(self) -> DataFrame:
        """Return buffered rows that will be emitted unless an earlier row for their key arrives."""
        state_df = self.memory.read()
        is_flushed = self.memory.next_batch_id() % 2 == 0
        return self._passing(state_df.limit(0) if is_flushed else state_df)

    def _summarize(self, df: DataFrame) -> list[Row]:
        """Collect ``first`` and ``last`` timestamps, in microseconds, for a bounded set of groups.

        Adjacent time buckets map to different groups, so the latest buckets' maxima are included.
        """
        bucket = time_bucket_index(
            self._time, (self._pause + self._lateness) / _SLOTS or self._pause
        )
        grouped = df.groupBy("unkeyed", "settled", pmod(bucket, lit(_GROUPS)))
        event_time = unix_micros(self._time)
        return grouped.agg(
            F.min(event_time).alias("first"), F.max(event_time).alias("last")
        ).collect()

    def _passing(self, df: DataFrame) -> DataFrame:
        pending_df = df.filter(~col("settled")).drop("settled")
        finalized_df = df.filter("settled")
        return debounce_events(
            pending_df, finalized_df, self._key, self._order, self._pause
        )

    def _settle(
        self,
        output_df: DataFrame,
        state_df: DataFrame,
        is_final: Column,
        commit_id: int,
    ) -> None:
        """Publish the output, then save state, keeping only key and timestamp of finalized rows."""
        # Write the output first so that a replay after a failure sees the previous state.
        self.publish(output_df, commit_id)
        payload_columns = state_df.drop(*self._key, self._time, "settled").columns
        buffered_payload = {
            name: when(~is_final, col(name)) for name in payload_columns
        }
        self.memory.replace(
            state_df.withColumns({**buffered_payload, "settled": is_final}), commit_id
        )
        self.memory.vacuum()


def _summary_timestamps(summary: Sequence[Row], settled: bool) -> list[int]:
    """Return the min and max timestamps of keyed summary groups with the given ``settled`` flag."""
    matching_groups = [
        group for group in summary if not group.unkeyed and group.settled == settled
    ]
    return [
        ts
        for group in matching_groups
        for ts in (group.first, group.last)
        if ts is not None
    ]
