"""Republish a topic in another format using a caller-supplied deserializer and serializer."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from recordflow.operators.records import filter_by_topics
from recordflow.operators.serde import try_convert_value
from recordflow.schemas import RECORD_SCHEMA
from recordflow.sources.batches import BatchTable
from recordflow.sources.topics import TopicStore
from recordflow.sources.workspace import scratch_scope, stage
from recordflow.streaming.job import StreamJob


class TopicConverter(StreamJob):
    """Publishes ``dumps(loads(value))`` for each record in ``source`` to ``target``, exactly once.

    Keys, partitions and ordering are preserved, and null values pass through unchanged. If either
    function raises, the record is written to ``quarantine`` with its raw bytes and the error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: str,
        target: str,
        loads: Callable[[bytes], Any],
        dumps: Callable[[Any], bytes | None],
    ) -> None:
        super().__init__(spark, folder)
        self.source = source
        self.target = target
        self._loads = loads
        self._dumps = dumps
        self.topics = TopicStore(
            spark, f"{folder}/topics", headers="source_offset bigint"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{RECORD_SCHEMA}, error string"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return filter_by_topics(records, self.source).writeStream.foreachBatch(
            self._convert
        )

    def result(self) -> DataFrame:
        """Return each source record's partition, offset, ``status``, and written key and value."""
        published = self.topics.replay().withColumn(
            "record_offset", col("source_offset")
        )
        id_columns = ("partition_id", "record_offset")
        payload_columns = ("record_key", "record_value")
        converted_df, quarantined_df = (
            df.select(*id_columns, lit(status).alias("status"), *payload_columns)
            for status, df in (
                ("published", published),
                ("quarantined", self.quarantine.read()),
            )
        )
        return converted_df.union(quarantined_df)

    @scratch_scope()
    def _convert(self, records: DataFrame, batch_id: int) -> None:
        outcome = try_convert_value("record_value", self._loads, self._dumps)
        results_df = stage(records.withColumn("outcome", outcome)).select(
            "*", "outcome.*"
        )
        failed = col("error").isNotNull()
        self.quarantine.append(results_df.filter(failed), batch_id)
        target_columns = {"topic": lit(self.target), "record_value": col("value")}
        converted_df = results_df.filter(~failed).withColumns(target_columns)
        messages = converted_df.withColumnRenamed("record_offset", "source_offset")
        self.topics.publish(messages, ["source_offset"], batch_id=batch_id)
