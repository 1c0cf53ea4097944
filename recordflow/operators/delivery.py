"""Audit producer sends: totals, delivery reports, losses, duplicates and ordering.

An *attempt* is a distinct row of the send log. Its *copies* are the stored records with the same
topic, producer and sequence number; a retried send has several and a lost one has none.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from recordflow.functions.clock import MINUTE, duration_micros, micros_between, shift
from recordflow.operators.joins import lookup_join
from recordflow.operators.reduce import keep_first, percentile_rank, values_at_ranks
from recordflow.operators.split_window import max_before, with_running_aggregates
from recordflow.schemas import APPEND_ORDER, TOPIC_PARTITION_KEY, SEND_KEY
from recordflow.sources.workspace import stage

FLUSH_TIMEOUT = timedelta(seconds=10)


def has_producer_sequence() -> Column:
    """Return whether a record has both a producer id and a sequence number."""
    return col("producer_id").isNotNull() & col("producer_seq").isNotNull()


def count_attempts(send_log: DataFrame) -> DataFrame:
    """Aggregate send attempts per topic, whether or not they were delivered."""
    attempts = send_log.select(*SEND_KEY, "send_error", "value_bytes").distinct()
    return attempts.groupBy("topic").agg(
        count("*").alias("attempts"),
        count_distinct("producer_id").alias("producers"),
        count("send_error").alias("failed_sends"),
        coalesce(F.sum("value_bytes"), lit(0)).alias("value_bytes"),
    )


def match_attempts(send_log: DataFrame, records: DataFrame) -> DataFrame:
    """Return each attempt with its number of ``copies`` and the first copy's position and time."""
    record_positions = records.filter(has_producer_sequence()).select(
        *SEND_KEY, *APPEND_ORDER
    )
    first_copies = keep_first(
        record_positions,
        SEND_KEY,
        APPEND_ORDER,
        copies=count("*"),
        appended_at=F.min("appended_at"),
    )
    # Both sides have one row per send and are already partitioned by the join key.
    attempts = send_log.dropDuplicates(list(SEND_KEY))
    return attempts.join(first_copies, list(SEND_KEY), "left").fillna({"copies": 0})


def build_delivery_reports(send_log: DataFrame, records: DataFrame) -> DataFrame:
    """Build one report per attempt, with its first copy's partition and offset or an error code."""
    error_code = coalesce("send_error", lit("NOT_DELIVERED"))
    return match_attempts(send_log, records).select(
        "producer_id",
        "producer_seq",
        "topic",
        "partition_id",
        "record_offset",
        "copies",
        when(col("copies") == 0, error_code).alias("error_code"),
    )


def count_undelivered(
    send_log: DataFrame, records: DataFrame, flush_timeout: timedelta = FLUSH_TIMEOUT
) -> DataFrame:
    """Count each producer's attempts still undelivered ``flush_timeout`` after its last send."""
    flush_deadlines = send_log.groupBy("producer_id").agg(
        shift(F.max("sent_at"), flush_timeout).alias("flush_end")
    )
    attempts = match_attempts(send_log.select(*SEND_KEY), records).select(
        *SEND_KEY, "appended_at"
    )
    never_delivered = col("appended_at").isNull()
    return (
        lookup_join(attempts, stage(flush_deadlines), ["producer_id"])
        .groupBy("producer_id")
        .agg(
            count("*").alias("attempts"),
            count_if(never_delivered | (col("appended_at") > col("flush_end"))).alias(
                "undelivered"
            ),
            count_if(never_delivered).alias("never_delivered"),
        )
        .withColumn("failed", col("undelivered") > 0)
    )


def deduplicate_retries(records: DataFrame) -> DataFrame:
    """Keep the first copy of each send and add its number of ``copies``.

    Records are never deduplicated by payload, and those without a producer id or sequence number
    are treated as unique.
    """
    first_copies = keep_first(
        records.filter(has_producer_sequence()),
        SEND_KEY,
        APPEND_ORDER,
        copies=count("*"),
    )
    unsequenced = records.filter(~has_producer_sequence()).withColumn("copies", lit(1))
    return unsequenced.unionByName(first_copies)


def measure_clock_skew(records: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Measure each producer's clock skew relative to the log, in microseconds; negative if behind.

    Uses the median per producer, so occasional delayed or retried records do not distort it.
    """
    skews = records.filter(col("producer_id").isNotNull()).select(
        "producer_id", micros_between("appended_at", "record_ts").alias("lead")
    )
    medians = values_at_ranks(
        skews, ["producer_id"], "lead", ahead_us=percentile_rank(50)
    )
    is_skewed = (F.abs("ahead_us") > duration_micros(tolerance)).alias("is_off")
    return medians.select(
        "producer_id", col("size").alias("records"), "ahead_us", is_skewed
    )


def audit_producers(records: DataFrame) -> DataFrame:
    """Count duplicate, missing and out-of-order sends per topic and producer, from the log alone."""
    sends = records.filter(has_producer_sequence()).select(
        *SEND_KEY, "partition_id", "record_offset"
    )
    with_max_seq = with_running_aggregates(
        sends,
        [*TOPIC_PARTITION_KEY, "producer_id"],
        ["record_offset"],
        ahead=max_before("producer_seq"),
    )
    totals = with_max_seq.groupBy("topic", "producer_id").agg(
        count("*").alias("records"),
        count_distinct("producer_seq").alias("sends"),
        (F.max("producer_seq") - F.min("producer_seq")).alias("reach"),
        count_if(col("ahead") > col("producer_seq")).alias("reordered"),
    )
    return totals.select(
        "topic",
        "producer_id",
        "records",
        "sends",
        (col("records") - col("sends")).alias("repeats"),
        (col("reach") - col("sends") + 1).alias("missing"),
        "reordered",
    )
