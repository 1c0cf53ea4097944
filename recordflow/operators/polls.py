"""Analyze consumer poll logs for errors, redeliveries, skipped records and latency.

A poll returns a record, an error, an end-of-partition event, or nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from recordflow.functions.clock import (
    MINUTE,
    duration_micros,
    micros_between,
    to_utc_date,
)
from recordflow.operators.offset_index import with_range_record_count
from recordflow.operators.reduce import percentile_rank, values_at_ranks
from recordflow.operators.split_window import (
    count_before,
    last_before,
    with_running_aggregates,
)
from recordflow.schemas import RECORD_ID_COLUMNS, GROUP_PARTITION_KEY
from recordflow.sources.workspace import stage

END_OF_PARTITION = "PARTITION_EOF"
ERROR_MODES = ("split", "skip", "fail")


class PollError(RuntimeError):
    """Raised when a consumer logged a poll error and ``on_error`` is ``"fail"``."""


def _is_record() -> Column:
    return col("error_code").isNull() & col("record_offset").isNotNull()


def _is_error(ignored_codes: Sequence[str] = (END_OF_PARTITION,)) -> Column:
    return col("error_code").isNotNull() & ~col("error_code").isin(list(ignored_codes))


def deliveries(polls: DataFrame) -> DataFrame:
    """Return polls that delivered a record with a non-null topic, partition and offset."""
    return polls.filter(_is_record()).dropna(subset=list(RECORD_ID_COLUMNS))


def split_errors(
    polls: DataFrame,
    on_error: str = "split",
    ignored_codes: Sequence[str] = (END_OF_PARTITION,),
) -> DataFrame:
    """Classify each run's polls as records or errors, dropping empty polls and ``ignored_codes``.

    Adds the ``outcome`` (``record`` or ``error``), the record's ``ordinal`` in its run, and
    ``after_error``, which flags rows that a fail-fast consumer would never reach.
    ``on_error`` is ``"split"`` to keep errors, ``"skip"`` to drop them or ``"fail"`` to raise.

    Raises:
        PollError: ``on_error`` is ``"fail"`` and there is an error.
    """
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")
    is_error = _is_error(ignored_codes)
    if on_error == "fail" and (
        first_error := polls.filter(is_error).orderBy("run_id", "poll_no").first()
    ):
        raise PollError(
            f"poll {first_error.poll_no} of run {first_error.run_id}: {first_error.error_code!r}"
        )
    numbered = with_running_aggregates(
        polls.filter(_is_record() | is_error),
        ["run_id"],
        ["poll_no"],
        ordinal=count_before(_is_record()),
        errors_before=count_before(is_error),
    )
    classified = numbered.withColumns(
        {
            "outcome": when(_is_record(), "record").otherwise("error"),
            "ordinal": when(_is_record(), col("ordinal")),
            "after_error": col("errors_before") > 0,
        }
    ).drop("errors_before")
    return classified.filter(_is_record()) if on_error == "skip" else classified


def count_polls(polls: DataFrame) -> DataFrame:
    """Count polls by outcome for each run and group. Supports batch and streaming input."""
    is_empty = col("error_code").isNull() & col("record_offset").isNull()
    return polls.groupBy("run_id", "group_id").agg(
        count_if(_is_record()).alias("received"),
        count_if(is_empty).alias("empty_polls"),
        count_if(col("error_code") == END_OF_PARTITION).alias("partition_ends"),
        count_if(_is_error()).alias("errors"),
    )


def find_stalls(
    polls: DataFrame, max_poll_interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return polls made more than ``max_poll_interval`` after the previous poll in their run.

    The broker treats such a consumer as failed and reassigns its partitions within the group.
    """
    poll_times = polls.select("run_id", "poll_no", "group_id", "polled_at")
    return (
        with_running_aggregates(
            poll_times, ["run_id"], ["poll_no"], stalled_since=last_before("polled_at")
        )
        .withColumn("stall_us", micros_between("stalled_since", "polled_at"))
        .filter(col("stall_us") > duration_micros(max_poll_interval))
    )


def _count_received_records(polls: DataFrame) -> DataFrame:
    """Return the delivery count (``times``) and first poll time per group and record."""
    grouped = deliveries(polls).groupBy("group_id", *RECORD_ID_COLUMNS)
    return grouped.agg(
        count("*").alias("times"), F.min("polled_at").alias("first_polled_at")
    )


def audit_consumption(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Count redeliveries and skipped records per consumer group and partition."""
    stored_ids = records.select(*RECORD_ID_COLUMNS, lit(True).alias("is_stored"))
    consumed_ranges = (
        _count_received_records(polls)
        .join(stored_ids, list(RECORD_ID_COLUMNS), "left")
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            F.sum("times").alias("deliveries"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.sum(col("times") - 1).alias("redelivered"),
            count("is_stored").alias("received"),
        )
    )
    end_offset = col("last_offset") + 1
    return (
        with_range_record_count(
            consumed_ranges, records, "first_offset", end_offset, "stored"
        )
        .withColumn("skipped", col("stored") - col("received"))
        .drop("stored", "received")
    )


def daily_latency_percentiles(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of send-to-first-delivery latency per group and topic."""
    send_times = records.filter(col("record_ts").isNotNull()).select(
        *RECORD_ID_COLUMNS, "record_ts"
    )
    latencies = stage(
        _count_received_records(polls)
        .join(send_times, list(RECORD_ID_COLUMNS))
        .select(
            "group_id",
            "topic",
            to_utc_date("first_polled_at").alias("poll_day"),
            micros_between("record_ts", "first_polled_at").alias("latency_us"),
        )
    )
    return values_at_ranks(
        latencies,
        ["group_id", "topic", "poll_day"],
        "latency_us",
        p50_us=percentile_rank(50),
        p99_us=percentile_rank(99),
        max_us=percentile_rank(100),
    ).withColumnRenamed("size", "records")
