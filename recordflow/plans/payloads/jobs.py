"""Jobs that decode, profile and repair record payloads."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.loaders.orders import DeadLetterRedrive
from recordflow.operators.messages import ORDERS_TOPIC
from recordflow.operators.payloads import measure_schema_drift, flatten_payloads
from recordflow.operators.records import hex_fields, presence_flags, transcode_values
from recordflow.operators.serde import (
    Serde,
    length_prefixed_serde,
    read_frame,
    write_frame_text,
)
from recordflow.plans.running import run_with_restarts, job_folder
from recordflow.sources.tables import read_table, read_topic
from recordflow.streaming.conversion import TopicConverter
from recordflow.streaming.schema_evolution import MAX_COLUMNS, EvolvingTable


def field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each key and value is present, since some consumers treat empty as null."""
    return presence_flags(read_table(spark, data_dir, "topic_records"))


def utf8_transcode(
    spark: SparkSession, data_dir: str, *, fail_on_invalid: bool = False
) -> DataFrame:
    """Decode each value as UTF-8 in strict and replacement modes, then re-encode the text."""
    return transcode_values(
        read_table(spark, data_dir, "topic_records"), fail_on_invalid
    )


def json_decode_dynamic(
    spark: SparkSession, data_dir: str, *, topic: str = ORDERS_TOPIC
) -> DataFrame:
    """Flatten arbitrary JSON without a schema, returning each leaf value with its path."""
    return flatten_payloads(
        read_topic(spark, data_dir, topic), ["partition_id", "record_offset"]
    )


def custom_serde(
    spark: SparkSession, data_dir: str, *, serde: Serde | None = None
) -> DataFrame:
    """Serialize and deserialize each order draft, by default in a length-prefixed binary format."""
    serde = serde or length_prefixed_serde(
        "user_name string, item_name string, quantity bigint"
    )
    fields = ["user_name", "item_name", "quantity"]
    serialized = serde.serialize(read_table(spark, data_dir, "order_drafts"), fields)
    value_hex = F.hex("record_value").alias("value_hex")
    return serde.deserialize(serialized).select("draft_id", value_hex, *fields)


def topic_convert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "probe-frames",
    target: str = "probe-readings",
    loads: Callable[[bytes], Any] = read_frame,
    dumps: Callable[[Any], bytes | None] = write_frame_text,
) -> DataFrame:
    """Republish a topic in another format, quarantining values that fail conversion.

    By default, converts binary probe frames to text.
    """
    folder = job_folder(spark, "converted", source, target)
    converter = TopicConverter(spark, folder, source, target, loads, dumps)
    results = run_with_restarts(converter, data_dir, "topic_records", topic=source)
    return results.select("partition_id", "record_offset", "status", *hex_fields())


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, *, topic: str = ORDERS_TOPIC
) -> DataFrame:
    """Repair and republish orders that were rejected only for their encoding or envelope."""
    redrive = DeadLetterRedrive(spark, job_folder(spark, "dead-letters", topic))
    redrive.load(read_topic(spark, data_dir, topic))
    return redrive.outcomes().drop("topic")


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's JSON fields and types over time to detect schema drift."""
    return measure_schema_drift(read_table(spark, data_dir, "topic_records"))


def payload_schema_evolve(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = ORDERS_TOPIC,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Stream a JSON topic into a typed table whose schema evolves with new fields and types."""
    table = EvolvingTable(
        spark, job_folder(spark, "evolving-table", topic), topic, max_columns
    )
    return run_with_restarts(table, data_dir, "topic_records", topic=topic)
