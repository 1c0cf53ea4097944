"""Filter, project, repartition and sort records. Shuffle-free operators also support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    is_valid_utf8,
    octet_length,
    shiftright,
)

from recordflow.functions.routing import partition_for
from recordflow.functions.text import to_text
from recordflow.operators.split_window import count_before, with_running_aggregates
from recordflow.schemas import RECORD_ID_COLUMNS


def filter_by_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Return the records whose topic exactly matches one of ``topics``."""
    return records.filter(col("topic").isin(*topics))


def text_fields() -> list[Column]:
    """Decode key and value as ``key_text`` and ``value_text``, using U+FFFD for invalid bytes."""
    return [
        to_text("record_key").alias("key_text"),
        to_text("record_value").alias("value_text"),
    ]


def hex_fields() -> list[Column]:
    """Hex-encode key and value losslessly as ``key_hex`` and ``value_hex``."""
    return [
        F.hex("record_key").alias("key_hex"),
        F.hex("record_value").alias("value_hex"),
    ]


def record_metadata(records: DataFrame) -> DataFrame:
    """Select each record's ID columns and timestamp, with its key and value decoded as text."""
    return records.select(*RECORD_ID_COLUMNS, "record_ts", *text_fields())


def presence_flags(records: DataFrame) -> DataFrame:
    """Flag whether the key and value are non-null (``has_*``) and non-empty (``*_filled``)."""
    flags = []
    for field in ("key", "value"):
        payload = col(f"record_{field}")
        flags.append(payload.isNotNull().alias(f"has_{field}"))
        flags.append(
            (payload.isNotNull() & (octet_length(payload) > 0)).alias(f"{field}_filled")
        )
    return records.select(*RECORD_ID_COLUMNS, *flags)


def compare_partitioners(records: DataFrame, num_partitions: int) -> DataFrame:
    """Return the partitions that the CRC32 and Murmur2 partitioners would assign to each record."""

    def assign_partition(key_hash: str) -> Column:
        return partition_for(
            "record_key", num_partitions, "record_offset", key_hash
        ).cast("int")

    return records.select(
        *RECORD_ID_COLUMNS,
        assign_partition("crc32").alias("crc_partition"),
        assign_partition("murmur2").alias("murmur_partition"),
    )


def transcode_values(records: DataFrame, fail_on_invalid: bool = False) -> DataFrame:
    """Decode non-null values in strict and replacement modes, and report the re-encoded size."""
    strict = to_text("record_value", "fail" if fail_on_invalid else "null")
    lenient = to_text("record_value")
    return records.filter(col("record_value").isNotNull()).select(
        *RECORD_ID_COLUMNS,
        is_valid_utf8(col("record_value").cast("string")).alias("is_valid"),
        strict.alias("strict_text"),
        lenient.alias("lenient_text"),
        char_length(lenient).cast("bigint").alias("char_count"),
        octet_length(lenient).cast("bigint").alias("encoded_bytes"),
    )


def with_receive_ordinal(records: DataFrame) -> DataFrame:
    """Add a zero-based ``ordinal`` within each topic, ordered by offset and then by partition."""
    order_by = ["record_offset", "partition_id"]
    return with_running_aggregates(records, ["topic"], order_by, ordinal=count_before())


def repartition_for_write(records: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance records so small output partitions get few files and large ones get many tasks.

    Each task gets whole blocks of 2 ** 18 offsets, which lets later reads skip files by offset.
    """
    with_block = records.withColumn("_block", shiftright("record_offset", 18))
    return with_block.hint("rebalance", *partition_columns, "_block").drop("_block")


def sort_by_partition_offset(records: DataFrame) -> DataFrame:
    """Sort records by offset within each topic partition. Large partitions span multiple tasks."""
    return records.orderBy(*RECORD_ID_COLUMNS)
