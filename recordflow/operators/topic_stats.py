"""Topic and partition statistics for a record log: size, skew, offset gaps and late records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    inline,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
)

from recordflow.functions.clock import MINUTE, duration_micros, micros_between
from recordflow.functions.routing import partition_for
from recordflow.operators.split_window import (
    last_before,
    max_before,
    with_running_aggregates,
)
from recordflow.schemas import RECORD_ID_COLUMNS, TOPIC_PARTITION_KEY
from recordflow.sources.workspace import stage


def total_bytes(column: str) -> Column:
    """Sum the byte length of a binary column, treating nulls as 0."""
    return coalesce(F.sum(octet_length(column)), lit(0))


def offset_range_aggregates() -> list[Column]:
    """Return the per-partition aggregates ``records``, ``first_offset`` and ``next_offset``."""
    return [
        count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("next_offset"),
    ]


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Return each partition's ``first_offset`` (inclusive) and ``end_offset`` (exclusive)."""
    offset_ranges = records.groupBy(*TOPIC_PARTITION_KEY).agg(
        *offset_range_aggregates()
    )
    return offset_ranges.select(
        *TOPIC_PARTITION_KEY, "first_offset", col("next_offset").alias("end_offset")
    )


def list_topics(records: DataFrame) -> DataFrame:
    """List non-empty topics with their partition count, record count and latest append time."""
    return records.groupBy("topic").agg(
        count_distinct("partition_id").alias("partition_count"),
        count("*").alias("records"),
        F.max("appended_at").alias("last_appended_at"),
    )


def describe_partitions(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return per-partition record count, offset range, distinct keys, bytes and ``extra_aggs``."""
    return records.groupBy(*TOPIC_PARTITION_KEY).agg(
        *offset_range_aggregates(),
        count_distinct("record_key").alias("distinct_keys"),
        total_bytes("record_key").alias("key_bytes"),
        total_bytes("record_value").alias("value_bytes"),
        *extra_aggs,
    )


def measure_skew(records: DataFrame) -> DataFrame:
    """Return each topic's largest partition, that partition's hottest key and the split key count.

    ``skew`` is the largest partition's record count divided by the mean. Ties are broken by the
    lowest partition id and the lowest key.
    """
    key_counts = records.groupBy("topic", "record_key", "partition_id").agg(
        count("*").alias("n")
    )
    has_key = col("record_key").isNotNull()
    key_rank = when(has_key, struct(-col("n"), "record_key"))
    partition_stats = key_counts.groupBy(*TOPIC_PARTITION_KEY).agg(
        F.sum("n").alias("records"),
        min_by(struct("record_key", "n"), key_rank).alias("top"),
    )
    partition_rank = struct(-col("records"), "partition_id")
    topic_stats = partition_stats.groupBy("topic").agg(
        min_by(struct("partition_id", "top"), partition_rank).alias("busiest"),
        (F.max("records") / avg("records")).alias("skew"),
    )
    # A key is split if it appears in more than one partition. Reading the same columns of
    # key_counts as the other branch lets Spark scan and shuffle the log only once.
    key_flags = key_counts.groupBy("topic", "record_key").agg(
        (F.max("n") < F.sum("n")).alias("split")
    )
    split_key_counts = key_flags.groupBy("topic").agg(
        count_if(has_key & col("split")).alias("split_keys")
    )
    return topic_stats.join(split_key_counts, "topic").select(
        "topic",
        col("busiest.partition_id").alias("busiest_partition"),
        "skew",
        F.hex("busiest.top.record_key").alias("top_key_hex"),
        col("busiest.top.n").alias("top_key_records"),
        "split_keys",
    )


def compare_partition_counts(
    records: DataFrame, partition_counts: Sequence[int]
) -> DataFrame:
    """Simulate the distribution of each topic's keyed records for each candidate partition count.

    ``skew`` is the largest partition's record count divided by the mean. Adding partitions stops
    helping once ``busiest_records`` nears ``top_key_records``, since a key maps to one partition.
    """
    keyed_records = records.filter(col("record_key").isNotNull())
    key_counts = keyed_records.groupBy("topic", "record_key").agg(count("*").alias("n"))
    candidates = key_counts.withColumn(
        "partitions", explode(lit(list(partition_counts)))
    )
    target_partition = partition_for("record_key", col("partitions"), spread=lit(0))
    partition_stats = candidates.groupBy("topic", "partitions", target_partition).agg(
        F.sum("n").alias("records"), F.max("n").alias("top_key_records")
    )
    return partition_stats.groupBy("topic", "partitions").agg(
        count("*").alias("used_partitions"),
        F.max("records").alias("busiest_records"),
        F.max("top_key_records").alias("top_key_records"),
        (F.max("records") / F.sum("records") * col("partitions")).alias("skew"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the records of each partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Only bitmaps that contain or follow
    a gap are unpacked.
    """
    offset = col("record_offset")
    previous = col("previous")
    base = col("base")
    offset_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps = records.groupBy(
        *TOPIC_PARTITION_KEY, offset.bitwiseAND(-64).alias("base")
    ).agg(bit_or(offset_bit).alias("bits"), F.max(offset).alias("last"))
    present_offsets = F.filter(
        sequence(base, base + 63), lambda _, index: getbit("bits", index) == 1
    )
    offset_pairs = (
        with_running_aggregates(
            stage(bitmaps), TOPIC_PARTITION_KEY, ["base"], previous=last_before("last")
        )
        .filter((col("bits") != -1) | (previous + 1 < base))
        .withColumn("record_offset", present_offsets)
        .withColumn("previous", array_prepend(offset, previous))
        .select(*TOPIC_PARTITION_KEY, inline(arrays_zip("previous", "record_offset")))
    )
    return offset_pairs.filter(previous + 1 < offset).select(
        *TOPIC_PARTITION_KEY,
        (previous + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - previous).alias("missing"),
    )


def find_late_records(
    records: DataFrame, tolerance: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return records more than ``tolerance`` behind their partition's running maximum timestamp."""
    timestamped = records.filter(col("record_ts").isNotNull()).select(
        *RECORD_ID_COLUMNS, "record_ts"
    )
    return (
        with_running_aggregates(
            timestamped,
            TOPIC_PARTITION_KEY,
            ["record_offset"],
            newest_before=max_before("record_ts"),
        )
        .withColumn("late_us", micros_between("record_ts", "newest_before"))
        .filter(col("late_us") > duration_micros(tolerance))
    )
