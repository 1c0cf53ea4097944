"""Streaming jobs that fan the chat topic out to subscribers and sessionize its messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.clock import MINUTE
from recordflow.functions.text import safe_folder_name
from recordflow.operators.bursts import merge_sessions
from recordflow.operators.chat import fan_out, with_chat_line
from recordflow.operators.messages import CHAT_TOPIC
from recordflow.operators.payloads import Field, extract_fields
from recordflow.operators.records import repartition_for_write, filter_by_topics
from recordflow.operators.time_range import TimeRange
from recordflow.schemas import RECORD_ID_COLUMNS
from recordflow.sources.batches import BatchTable, MergeTable
from recordflow.streaming.job import StreamJob


class ChatFanOut(StreamJob):
    """Writes, for each subscriber, the messages that arrived while its subscription was active."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscriptions: DataFrame,
        topic: str = CHAT_TOPIC,
    ) -> None:
        super().__init__(spark, folder)
        self.subscriptions = filter_by_topics(subscriptions, topic)
        self.topic = topic
        self._screens = BatchTable(
            spark,
            f"{folder}/screens",
            "group_id string, partition_id bigint, record_offset bigint, line string, "
            "group_folder string",
            partition_by=["group_folder"],
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        messages = filter_by_topics(records, self.topic).select(
            *RECORD_ID_COLUMNS, "appended_at", "record_value"
        )
        return messages.writeStream.foreachBatch(self._show)

    def result(self) -> DataFrame:
        return self._screens.read().drop("group_folder")

    def screen(self, group_id: str) -> DataFrame:
        """Return the messages delivered to one subscriber, reading only its partitions."""
        in_group = (col("group_folder") == safe_folder_name(lit(group_id))) & (
            col("group_id") == group_id
        )
        return self._screens.read().filter(in_group).drop("group_folder")

    def _show(self, messages: DataFrame, batch_id: int) -> None:
        period = TimeRange.of(messages, "appended_at")
        if period is None:
            return
        deliveries = fan_out(with_chat_line(messages), self.subscriptions, period)
        output_df = repartition_for_write(deliveries, "group_id", "partition_id")
        self._screens.append(
            output_df.withColumn("group_folder", safe_folder_name("group_id")), batch_id
        )


class ChatSessionizer(StreamJob):
    """Groups each user's messages into sessions, split on inactivity longer than ``session_gap``.

    Sessions are never finalized, because a late message can merge two of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session_gap: timedelta = 30 * MINUTE,
        topic: str = CHAT_TOPIC,
    ) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self._sessions = MergeTable(
            spark,
            f"{folder}/sessions",
            "user_name string, first_at timestamp, last_at timestamp, messages bigint",
            lambda partial_sessions: merge_sessions(
                partial_sessions, ["user_name"], session_gap
            ),
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        messages = extract_fields(
            filter_by_topics(records, self.topic), [Field("user_name", "user")]
        )
        partial_sessions = messages.dropna(subset="user_name").select(
            "user_name",
            col("appended_at").alias("first_at"),
            col("appended_at").alias("last_at"),
            lit(1).alias("messages"),
        )
        return partial_sessions.writeStream.foreachBatch(self._sessions.upsert)

    def result(self) -> DataFrame:
        return self._sessions.merged()
