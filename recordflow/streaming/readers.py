"""Streaming consumers that copy, format or decode topics, or keep the latest value per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.render import format_consumed_line
from recordflow.functions.text import safe_folder_name
from recordflow.operators.payloads import Field, decode_json
from recordflow.operators.records import filter_by_topics
from recordflow.operators.reduce import keep_last
from recordflow.schemas import APPEND_ORDER, TABLE_SCHEMAS
from recordflow.sources.batches import MergeTable
from recordflow.sources.decoded import DecodedTable
from recordflow.sources.folders import encode_folder_name
from recordflow.streaming.job import StreamJob


class LogCopier(StreamJob):
    """Copies every record of a stream into a Parquet table exactly once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = f"{folder}/records"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").options(path=self.output)

    def result(self) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS["topic_records"]).parquet(
            self.output
        )


class ScheduledCopier(LogCopier):
    """Copies a log in runs that stop after ``time_limit``, and records each run's outcome.

    A run can only stop between batches, so batches are sized to take a small fraction of the limit.
    """

    # About 5% of one core's copy throughput per second.
    _BATCH_BYTES_PER_CORE_SECOND = 1 << 19

    def __init__(self, spark: SparkSession, folder: str, time_limit: timedelta) -> None:
        super().__init__(spark, folder)
        self.time_limit = time_limit
        core_seconds = (
            spark.sparkContext.defaultParallelism * time_limit.total_seconds()
        )
        batch_bytes = max(1, int(core_seconds * self._BATCH_BYTES_PER_CORE_SECOND))
        self.batch_limits = {"maxBytesPerTrigger": batch_bytes}

    def run(self, records: DataFrame) -> bool:
        """Run once and return whether all pending input was processed."""
        started_at = lit(datetime.now(timezone.utc)).alias("started_at")
        finished = self.drain(records, time_limit=self.time_limit)
        outcome_columns = current_timestamp().alias("ended_at"), lit(finished).alias(
            "finished"
        )
        run_df = self.spark.range(1, numPartitions=1).select(
            started_at, *outcome_columns
        )
        run_df.write.parquet(f"{self.folder}/runs", mode="append")
        return finished

    def runs(self) -> DataFrame:
        """Return the run history, with columns ``started_at``, ``ended_at`` and ``finished``."""
        return self.spark.read.parquet(f"{self.folder}/runs")


class TopicSubscriber(LogCopier):
    """Writes each subscribed topic to its own folder, including topic partitions added later."""

    def __init__(self, spark: SparkSession, folder: str, topics: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self.topics = topics

    def writer(self, records: DataFrame) -> DataStreamWriter:
        topic_records = filter_by_topics(records, *self.topics).withColumn(
            "topic_folder", safe_folder_name("topic")
        )
        return super().writer(topic_records).partitionBy("topic_folder")

    def result(self) -> DataFrame:
        return super().result().drop("topic_folder")


class LinePrinter(StreamJob):
    """Writes one formatted line per topic record. Each group has its own output and checkpoint."""

    def __init__(
        self, spark: SparkSession, folder: str, topic: str, group: str
    ) -> None:
        super().__init__(spark, f"{folder}/{encode_folder_name(group)}")
        self.topic = topic
        self.output = f"{self.folder}/lines"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        lines = filter_by_topics(records, self.topic).select(
            "partition_id", "record_offset", format_consumed_line().alias("line")
        )
        return lines.writeStream.format("parquet").options(path=self.output)

    def result(self) -> DataFrame:
        schema = "partition_id bigint, record_offset bigint, line string"
        return self.spark.read.schema(schema).parquet(self.output)


class JsonTopicDecoder(StreamJob):
    """Decodes a topic's JSON values into a table and quarantines records that fail to decode."""

    def __init__(
        self, spark: SparkSession, folder: str, topic: str, fields: Sequence[Field]
    ) -> None:
        super().__init__(spark, folder)
        self.topic, self.fields = topic, fields
        schema = ", ".join(f"`{field.column}` {field.sql_type}" for field in fields)
        self.table = DecodedTable(spark, f"{folder}/records", schema)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        decoded_df = decode_json(filter_by_topics(records, self.topic), self.fields)
        return decoded_df.writeStream.foreachBatch(self.table.append)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestByKey(StreamJob):
    """Maintains the latest value per key of a topic; a null value (tombstone) deletes the key.

    Tombstones are retained, so an older record arriving late cannot restore a deleted key.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str) -> None:
        super().__init__(spark, folder)
        self.topic = topic
        self._table = MergeTable(
            spark,
            f"{folder}/latest",
            "record_key binary, record_value binary, partition_id bigint, record_offset bigint, "
            "appended_at timestamp",
            lambda df: keep_last(df, ["record_key"], APPEND_ORDER),
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        keyed_df = filter_by_topics(records, self.topic).filter(
            col("record_key").isNotNull()
        )
        return keyed_df.to(self._table.schema).writeStream.foreachBatch(
            self._table.upsert
        )

    def result(self) -> DataFrame:
        return self._table.merged().filter(col("record_value").isNotNull())
