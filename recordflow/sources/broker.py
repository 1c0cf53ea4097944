"""Read from and write to a live broker with Spark's Kafka connector.

The connector is not bundled with PySpark: start Spark with the ``spark-sql-kafka-0-10`` package.
Its sink provides at-least-once delivery, so the producer id and sequence number are sent as record
headers to let consumers deduplicate.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.text import to_bytes
from recordflow.schemas import RECORD_ID_COLUMNS, TOPIC_PARTITION_KEY
from recordflow.sources.batches import COMPRESSIONS

CONNECTOR = "kafka"
ACKS = ("0", "1", "all")

# "earliest", "latest", or the next offset to read for every partition of every topic.
StartingOffsets = str | Mapping[str, Mapping[int, int]]


@dataclass(frozen=True)
class Broker:
    """Connection and producer settings for a Kafka broker.

    ``client_options`` are passed through to the Kafka client under their native names, for example
    ``linger.ms``, ``fetch.min.bytes`` or security settings.
    """

    servers: Sequence[str]
    compression: str = "snappy"
    acks: str = "all"
    retries: int = 10
    retry_backoff_ms: int = 300
    client_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.servers, str) or not self.servers:
            raise ValueError("servers must be a list of host:port addresses")
        if self.compression not in COMPRESSIONS:
            raise ValueError(
                f"compression must be one of {COMPRESSIONS}, not {self.compression!r}"
            )
        if self.acks not in ACKS:
            raise ValueError(f"acks must be one of {ACKS}, not {self.acks!r}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Broker | None:
        """The broker that the ``spark.recordflow.broker.*`` settings describe, if they name one.

        Settings under ``spark.recordflow.broker.client.`` become the ``client_options``.
        """

        def get_with_prefix(prefix: str, conf: Mapping[str, str]) -> dict[str, str]:
            return {
                key.removeprefix(prefix): conf[key]
                for key in conf
                if key.startswith(prefix)
            }

        broker_conf = get_with_prefix("spark.recordflow.broker.", spark.conf.getAll)
        if not broker_conf.get("servers"):
            return None
        return cls(
            servers=broker_conf["servers"].split(","),
            compression=broker_conf.get("compression", cls.compression),
            acks=broker_conf.get("acks", cls.acks),
            retries=int(broker_conf.get("retries", cls.retries)),
            retry_backoff_ms=int(
                broker_conf.get("retryBackoffMs", cls.retry_backoff_ms)
            ),
            client_options=get_with_prefix("client.", broker_conf),
        )

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.compression.type": self.compression,
            "kafka.acks": self.acks,
            "kafka.retries": str(self.retries),
            "kafka.retry.backoff.ms": str(self.retry_backoff_ms),
            # An idempotent producer requires acks=all and at least one retry.
            "kafka.enable.idempotence": str(
                self.acks == "all" and self.retries > 0
            ).lower(),
            **self._connection(),
        }

    def reader_options(
        self,
        topics: Sequence[str],
        group_id: str | None = None,
        start: StartingOffsets = "earliest",
        records_per_batch: int | None = None,
    ) -> dict[str, str]:
        """Return the Kafka source options. ``start`` is ignored once a checkpoint exists."""
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": start if isinstance(start, str) else json.dumps(start),
            "includeHeaders": "true",
            **self._connection(),
        }
        if group_id is not None:
            options["kafka.group.id"] = group_id
        if records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(records_per_batch)
        return options

    def publish(self, records: DataFrame, keep_order: bool = False) -> None:
        """Publish a batch of records. Any ``partition_id`` they specify must exist on the broker.

        Tasks write in parallel, so ordering is not guaranteed. ``keep_order`` writes each topic
        partition in ``record_offset`` order, which limits it to a single task.
        """
        if keep_order:
            records = records.repartition(*TOPIC_PARTITION_KEY).sortWithinPartitions(
                *RECORD_ID_COLUMNS
            )
        to_connector_rows(records).write.save(
            format=CONNECTOR, mode="append", **self.writer_options()
        )

    def stream_writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a Kafka stream writer. The caller must set a checkpoint location and start it."""
        return (
            to_connector_rows(records)
            .writeStream.format(CONNECTOR)
            .options(**self.writer_options())
        )

    def replay(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        group_id: str | None = None,
        start: StartingOffsets = "earliest",
    ) -> DataFrame:
        """Read ``topics`` as a batch, from ``start`` to the latest offsets."""
        options = self.reader_options(topics, group_id, start)
        return from_connector_rows(spark.read.load(format=CONNECTOR, **options))

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        group_id: str | None = None,
        start: StartingOffsets = "earliest",
        records_per_batch: int | None = None,
    ) -> DataFrame:
        """Read ``topics`` as a streaming DataFrame that any streaming job can consume."""
        options = self.reader_options(topics, group_id, start, records_per_batch)
        return from_connector_rows(spark.readStream.load(format=CONNECTOR, **options))

    def _connection(self) -> dict[str, str]:
        options = {"bootstrap.servers": ",".join(self.servers), **self.client_options}
        return {f"kafka.{name}": value for name, value in options.items()}


def to_connector_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema.

    Without a ``partition_id`` column, the Kafka client assigns partitions. The producer's
    timestamp, id and sequence number are written to headers as decimal strings.
    """
    header_columns = {"record_ts": unix_micros("record_ts")} | {
        name: col(name)
        for name in ("producer_id", "producer_seq")
        if name in records.columns
    }
    headers = array(
        *(
            struct(
                lit(name).alias("key"), to_bytes(column.cast("string")).alias("value")
            )
            for name, column in header_columns.items()
        )
    )
    partition = col("partition_id") if "partition_id" in records.columns else lit(None)
    return records.select(
        "topic",
        partition.cast("int").alias("partition"),
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        headers.alias("headers"),
    )


def from_connector_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``topic_records`` schema.

    Records from other producers lack these headers, so their ``record_ts`` falls back to the
    broker timestamp.
    """

    def get_last_header(name: str) -> Column:
        return try_element_at(
            F.filter("headers", lambda entry: entry["key"] == name), lit(-1)
        )

    def parse_long_header(name: str) -> Column:
        return get_last_header(name)["value"].cast("string").try_cast("bigint")

    record_ts = when(get_last_header("record_ts").isNull(), col("timestamp"))
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        record_ts.otherwise(timestamp_micros(parse_long_header("record_ts"))).alias(
            "record_ts"
        ),
        col("timestamp").alias("appended_at"),
        parse_long_header("producer_id").alias("producer_id"),
        parse_long_header("producer_seq").alias("producer_seq"),
    )
