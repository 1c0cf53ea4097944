"""Jobs that track consumer groups: offsets, lag, errors and latency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordflow.functions.clock import HOUR, MINUTE, shift
from recordflow.loaders.positions import PositionTable
from recordflow.operators import lag, polls, positions
from recordflow.operators.backlog import plan_fetches
from recordflow.operators.records import hex_fields
from recordflow.operators.topic_stats import offset_range_aggregates, total_bytes
from recordflow.plans.running import (
    run_available_now,
    run_with_restarts,
    iter_run_streams,
    job_folder,
)
from recordflow.plans.topics.jobs import topic_repartition
from recordflow.schemas import RECORD_ID_COLUMNS, TOPIC_PARTITION_KEY, POSITION_SCHEMA
from recordflow.sources.stored import write_report
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import scratch_scope, stage
from recordflow.streaming.counters import PollCounter
from recordflow.streaming.groups import ConsumerGroupFanOut
from recordflow.streaming.readers import ScheduledCopier

# Explicit offset resets as (group_id, topic, partition_id, next_offset).
OFFSET_RESETS = (("line-printer", "test-topic", 0, 100),)


def start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and save each group's starting offsets from its commits or its reset policy."""
    start_offsets = _position_table(spark, data_dir, "start-positions").resolve(
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "topic_records"),
    )
    return start_offsets.withColumnRenamed("next_offset", "start_offset")


def read_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each group's records, starting at its committed offset in each partition."""
    records = read_table(spark, data_dir, "topic_records")
    pending = positions.read_from_offsets(
        records, _load_committed_offsets(spark, data_dir)
    )
    return pending.select("group_id", *RECORD_ID_COLUMNS, *hex_fields())


def bounded_read(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Return each subscribed group's next ``limit`` records per partition, like a single poll."""
    next_batch = positions.next_batch_per_group(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "subscriptions"),
        _load_committed_offsets(spark, data_dir),
        limit,
    )
    value_hex = F.hex("record_value").alias("value_hex")
    return next_batch.select("group_id", *RECORD_ID_COLUMNS, "batch_index", value_hex)


def advance_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    resets: Sequence[tuple[str, str, int, int]] = OFFSET_RESETS,
) -> DataFrame:
    """Advance the committed offsets past the consumed records and apply explicit resets."""
    consumed = polls.deliveries(read_table(spark, data_dir, "poll_results"))
    resets_df = spark.createDataFrame(list(resets), POSITION_SCHEMA).coalesce(1)
    return _position_table(spark, data_dir, "positions").advance(consumed, resets_df)


def drain_and_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    time_limit: timedelta = 10 * MINUTE,
    until_done: bool = True,
) -> DataFrame:
    """Copy the log in scheduled, time-limited runs and summarize the copy by partition.

    The ``runs`` table next to the copy records whether each run completed. If ``until_done`` is
    false, any remaining backlog is left for the next call.
    """
    copier = ScheduledCopier(spark, job_folder(spark, "drained-log"), time_limit)
    with scratch_scope():
        for stream in iter_run_streams(copier, data_dir, "topic_records", deliveries):
            while not copier.run(stream) and until_done:
                continue
    value_bytes = total_bytes("record_value").alias("value_bytes")
    return (
        copier.result()
        .groupBy(*TOPIC_PARTITION_KEY)
        .agg(*offset_range_aggregates(), value_bytes)
    )


def subscriptions_follow_stream(
    spark: SparkSession, data_dir: str, *, joined_ago: timedelta = 48 * HOUR
) -> DataFrame:
    """Stream the log to each subscribed group from its committed offsets or by its reset policy.

    A new group is treated as having joined ``joined_ago`` before the latest record. Partitions
    where a group has no starting offset are listed in the ``unread-partitions`` report.
    """
    records = read_table(spark, data_dir, "topic_records")
    joined_at = records.agg(shift(F.max("appended_at"), -joined_ago)).scalar()
    commits = read_table(spark, data_dir, "offset_commits").filter(
        col("committed_at") < joined_at
    )
    fan_out = ConsumerGroupFanOut(spark, job_folder(spark, "followed-subscriptions"))
    fan_out.admit(
        read_table(spark, data_dir, "subscriptions"),
        positions.latest_committed_offsets(commits),
        records.filter(col("appended_at") < joined_at),
    )
    write_report(
        fan_out.unread_partitions(records), f"{fan_out.folder}/unread-partitions"
    )
    consumed = run_with_restarts(fan_out, data_dir, "topic_records")
    return consumed.select(
        "group_id",
        *RECORD_ID_COLUMNS,
        "basis",
        F.hex("record_value").alias("value_hex"),
    )


def backlog_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    max_records: int = 500,
    max_bytes: int = 16_384,
) -> DataFrame:
    """Split each group's backlog into consecutive fetches limited by record count and bytes."""
    records = read_table(spark, data_dir, "topic_records")
    return plan_fetches(
        records, _load_committed_offsets(spark, data_dir), max_records, max_bytes
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag and flag out-of-range offsets."""
    return lag.measure_lag(
        _load_committed_offsets(spark, data_dir),
        read_table(spark, data_dir, "topic_records"),
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each group's hourly lag to show when it fell behind and caught up."""
    commits = read_table(spark, data_dir, "offset_commits")
    return lag.hourly_lag(commits, read_table(spark, data_dir, "topic_records"))


def positions_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets needed to replay each partition from the start of any day."""
    return positions.daily_replay_offsets(read_table(spark, data_dir, "topic_records"))


def positions_translate(
    spark: SparkSession, data_dir: str, *, partitions: int = 3
) -> DataFrame:
    """Repartition the topics and translate each group's offsets so that no records are skipped."""
    offset_map = topic_repartition(spark, data_dir, partitions=partitions)
    return positions.translate(_load_committed_offsets(spark, data_dir), offset_map)


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a group's offset and count the records it reprocesses."""
    commits = read_table(spark, data_dir, "offset_commits")
    return lag.find_rewinds(commits, read_table(spark, data_dir, "topic_records"))


def poll_error_split(
    spark: SparkSession, data_dir: str, *, on_error: str = "split"
) -> DataFrame:
    """Write consumed records and poll errors to separate folders, numbering each run's records."""
    labelled = polls.split_errors(read_table(spark, data_dir, "poll_results"), on_error)
    report = write_report(
        labelled, job_folder(spark, "polls"), partition_by=["outcome"]
    )
    return report.select(
        "run_id", "poll_no", "outcome", "error_code", "ordinal", "after_error"
    )


def consumed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts per consumer run, separating records from errors and notices."""
    counter = PollCounter(spark, job_folder(spark, "consumed-totals"))
    return run_available_now(counter, data_dir, "poll_results")


def consumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether restarts caused a consumer group to reprocess or skip records."""
    poll_results = read_table(spark, data_dir, "poll_results")
    return polls.audit_consumption(
        poll_results, read_table(spark, data_dir, "topic_records")
    )


def reader_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find poll intervals over five minutes, which cause a consumer to lose its partitions."""
    return polls.find_stalls(read_table(spark, data_dir, "poll_results"))


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles from a record's send to its first delivery to a group."""
    poll_results = read_table(spark, data_dir, "poll_results")
    return polls.daily_latency_percentiles(
        poll_results, read_table(spark, data_dir, "topic_records")
    )


def _load_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        positions.latest_committed_offsets(
            read_table(spark, data_dir, "offset_commits")
        )
    )


def _position_table(spark: SparkSession, data_dir: str, name: str) -> PositionTable:
    table = PositionTable(spark, job_folder(spark, name))
    table.apply_commits(read_table(spark, data_dir, "offset_commits"))
    return table
