"""Publish to order topics by ingesting request bodies or redriving dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from recordflow.functions.text import to_text
from recordflow.operators.messages import ORDERS_TOPIC, to_messages
from recordflow.operators.payloads import repair_dead_letters
from recordflow.operators.shop_orders import REQUEST_SORT_COLUMNS, validate_requests
from recordflow.schemas import TABLE_SCHEMAS
from recordflow.sources.batches import BatchTable
from recordflow.sources.topics import TopicStore
from recordflow.sources.workspace import scratch_scope, stage


class OrderIngestor:
    """Publishes JSON object and array request bodies unchanged, and stores the rest as rejected."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.topics = TopicStore(spark, f"{folder}/topics", headers="request_id bigint")
        self.refused = BatchTable(
            spark, f"{folder}/refused", TABLE_SCHEMAS["order_requests"]
        )

    @scratch_scope()
    def load(self, requests: DataFrame) -> int:
        """Ingest unprocessed requests and return the number published."""
        key_columns = ["request_id"]
        deduplicated = requests.dropDuplicates(key_columns)
        unprocessed = self.refused.missing(
            self.topics.missing(deduplicated, key_columns), key_columns
        )
        validated = stage(validate_requests(unprocessed))
        self.refused.append(validated.filter(~col("accepted")))
        accepted = validated.filter("accepted")
        messages = to_messages(
            accepted, ORDERS_TOPIC, "body_text", sent_at="received_at"
        )
        return self.topics.publish(messages, REQUEST_SORT_COLUMNS)

    def answers(self) -> DataFrame:
        """Return each request's response status and, if accepted, its record offset and value."""
        published = self.topics.replay().select(
            "request_id",
            lit(True).alias("accepted"),
            lit(201).alias("http_status"),
            "record_offset",
            to_text("record_value").alias("value_text"),
        )
        rejected = self.refused.read().select(
            "request_id", lit(False).alias("accepted"), lit(400).alias("http_status")
        )
        return published.unionByName(rejected, allowMissingColumns=True)


class DeadLetterRedrive:
    """Publishes repairable dead letters to ``<topic>-retry`` and quarantines the rest.

    Both outputs retain the source record's topic, partition and offset.
    """

    _ORIGIN = {
        "topic": "origin_topic",
        "partition_id": "origin_partition",
        "record_offset": "origin_offset",
    }
    _REPORT = (
        "origin_topic string, origin_partition bigint, origin_offset bigint, repair string, "
        "member_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.topics = TopicStore(spark, f"{folder}/topics", headers=self._REPORT)
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{self._REPORT}, record_key binary, record_value binary",
        )

    @scratch_scope()
    def load(self, records: DataFrame) -> int:
        """Redrive or quarantine unprocessed dead letters and return the number recovered."""
        key_columns = list(self._ORIGIN.values())
        dead_letters = repair_dead_letters(records).withColumnsRenamed(self._ORIGIN)
        unprocessed = stage(
            self.quarantine.missing(
                self.topics.missing(dead_letters, key_columns), key_columns
            )
        )
        is_unrepairable = col("repair") == "none"
        self.quarantine.append(unprocessed.filter(is_unrepairable))
        retry_topic = concat("origin_topic", lit("-retry"))
        messages = to_messages(
            unprocessed.filter(~is_unrepairable),
            retry_topic,
            "value_text",
            key="record_key",
            sent_at="record_ts",
        )
        return self.topics.publish(messages, ["origin_partition", "origin_offset"])

    def outcomes(self) -> DataFrame:
        """Return each dead letter's repair type and recovered object.

        Rows are keyed by the original topic, partition and offset.
        """
        report_columns = [*self._ORIGIN.values(), "repair", "member_count"]
        recovered = self.topics.replay().select(
            *report_columns, to_text("record_value").alias("value_text")
        )
        quarantined = self.quarantine.read().select(*report_columns)
        processed = recovered.unionByName(quarantined, allowMissingColumns=True)
        return processed.withColumnsRenamed(
            {new: old for old, new in self._ORIGIN.items()}
        )
