"""Resolve consumer group positions, read from them, and compute the next offsets to commit.

A *position* is a row of ``group_id``, ``topic``, ``partition_id`` and ``next_offset``, the offset
of the next record to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    max_by,
    when,
)

from recordflow.functions.clock import to_utc_date
from recordflow.operators.joins import lookup_join
from recordflow.operators.offset_filters import is_already_consumed, in_offset_ranges
from recordflow.operators.offset_index import (
    OFFSET_BLOCK_SIZE,
    with_range_record_count,
    with_segment_start,
)
from recordflow.operators.reduce import top_n_per_group
from recordflow.operators.topic_stats import partition_offset_ranges
from recordflow.schemas import GROUP_PARTITION_KEY, TOPIC_PARTITION_KEY
from recordflow.sources.workspace import stage


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if it was a rewind."""
    latest_offset = max_by("next_offset", "commit_id").alias("next_offset")
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(latest_offset)


def normalize_reset_policy() -> Column:
    """Normalize ``reset_policy`` to ``earliest``, ``latest`` (the default if null) or ``error``."""
    policy = coalesce("reset_policy", lit("latest"))
    return when(policy.isin("earliest", "latest"), policy).otherwise("error")


def resolve_starting_offsets(
    subscriptions: DataFrame, committed: DataFrame, records: DataFrame
) -> DataFrame:
    """Resolve each group's starting offset, and its ``basis``, for every partition of its topic.

    A ``committed`` offset takes precedence. Otherwise the subscription's ``reset_policy`` selects
    ``earliest`` or ``latest`` (the default). Any other policy results in basis ``error`` and a
    null offset.
    """
    policy = normalize_reset_policy()
    basis = when(col("next_offset").isNotNull(), "saved").otherwise(policy)
    reset_offset = when(policy == "earliest", col("first_offset")).when(
        policy == "latest", col("end_offset")
    )
    start_offset = coalesce("next_offset", reset_offset).alias("next_offset")
    return (
        subscriptions.join(partition_offset_ranges(records), "topic")
        .join(committed, list(GROUP_PARTITION_KEY), "left")
        .select(*GROUP_PARTITION_KEY, start_offset, basis.alias("basis"))
    )


def read_from_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the records at or after each group's positions, one row per group and record.

    Partitions where a group has no position are skipped for that group. A position with a null
    offset reads the whole partition.
    """
    start_offsets = positions.select(*GROUP_PARTITION_KEY, "next_offset")
    candidates = records.filter(in_offset_ranges(start_offsets, col("next_offset")))
    pending = lookup_join(candidates, start_offsets, TOPIC_PARTITION_KEY).filter(
        is_pending()
    )
    return pending.select("group_id", *records.columns)


def filter_unconsumed(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return a single group's unconsumed records, including whole partitions with no position.

    Supports streaming input, so a file stream can start from committed or resolved positions.
    """
    candidates = records.filter(~is_already_consumed(positions))
    joined = lookup_join(
        candidates,
        positions.select(*TOPIC_PARTITION_KEY, "next_offset"),
        TOPIC_PARTITION_KEY,
        "left",
    )
    return joined.filter(is_pending()).select(*records.columns)


def is_pending() -> Column:
    """Match rows where ``next_offset`` is null or ``record_offset`` is at or after it."""
    return col("next_offset").isNull() | (col("record_offset") >= col("next_offset"))


def _fan_out_to_groups(
    records: DataFrame, subscriptions: DataFrame, committed: DataFrame
) -> DataFrame:
    """Replicate each record per subscribed group and attach the group's committed offset, if any."""
    group_records = lookup_join(
        records, subscriptions.select("group_id", "topic"), ["topic"]
    )
    return lookup_join(group_records, committed, GROUP_PARTITION_KEY, "left")


def next_batch_per_group(
    records: DataFrame, subscriptions: DataFrame, committed: DataFrame, limit: int
) -> DataFrame:
    """Return the next ``limit`` records per subscribed group and partition, with a ``batch_index``.

    A group with no committed offset starts at the earliest record. Records are first counted per
    offset block, without reading payloads, to find the blocks each group needs. This avoids
    scanning, replicating and sorting the rest of the backlog.
    """
    block_end = col("record_offset").bitwiseOR(OFFSET_BLOCK_SIZE - 1)
    subscribed = records.filter(in_offset_ranges(subscriptions))
    block_counts = subscribed.groupBy(
        *TOPIC_PARTITION_KEY, block_end.alias("record_offset")
    ).count()
    pending_blocks = _fan_out_to_groups(block_counts, subscriptions, committed).filter(
        is_pending()
    )
    # The first block may already be consumed, so only later blocks count toward the limit.
    min_pending = when(col("place") > 1, col("count")).otherwise(0)
    running_total = F.sum(min_pending).over(
        Window.partitionBy(*GROUP_PARTITION_KEY).orderBy("record_offset")
    )
    required_blocks = stage(
        top_n_per_group(
            pending_blocks, GROUP_PARTITION_KEY, ["record_offset"], limit + 1
        )
        .withColumn("sure_before", running_total - min_pending)
        .filter(col("sure_before") < limit)
        .select(*GROUP_PARTITION_KEY, "next_offset", block_end.alias("_block"))
    )
    start_offset = greatest(
        F.min("next_offset"), F.min("_block") - (OFFSET_BLOCK_SIZE - 1)
    )
    scan_ranges = required_blocks.groupBy(*GROUP_PARTITION_KEY).agg(
        start_offset.alias("from"), F.max("_block").alias("to")
    )
    candidates = records.filter(in_offset_ranges(scan_ranges, col("from"), col("to")))
    group_records = lookup_join(
        candidates.withColumn("_block", block_end),
        required_blocks,
        [*TOPIC_PARTITION_KEY, "_block"],
    )
    batch = top_n_per_group(
        group_records.filter(is_pending()),
        GROUP_PARTITION_KEY,
        ["record_offset"],
        limit,
    )
    batch_index = (col("place").cast("bigint") - 1).alias("batch_index")
    return batch.select("group_id", *records.columns, batch_index)


def offsets_to_commit(processed: DataFrame) -> DataFrame:
    """Return the highest processed offset plus one for each group and partition."""
    next_offset = (F.max("record_offset") + 1).alias("next_offset")
    return processed.groupBy(*GROUP_PARTITION_KEY).agg(next_offset)


def advance(
    committed: DataFrame, processed: DataFrame, resets: DataFrame | None = None
) -> DataFrame:
    """Return the next positions to commit, with the previous ``saved_offset`` and their ``basis``.

    Processing only moves a position forward. An entry in ``resets`` overrides it in either direction.
    """

    def select_offset_as(positions: DataFrame, alias: str) -> DataFrame:
        return positions.select(*GROUP_PARTITION_KEY, col("next_offset").alias(alias))

    resets = committed.limit(0) if resets is None else resets
    candidates = (
        select_offset_as(committed, "saved_offset")
        .join(
            select_offset_as(offsets_to_commit(processed), "processed"),
            list(GROUP_PARTITION_KEY),
            "full",
        )
        .join(select_offset_as(resets, "reset"), list(GROUP_PARTITION_KEY), "full")
    )
    max_offset = greatest("saved_offset", "processed")
    basis = (
        when(col("reset").isNotNull(), "explicit")
        .when(max_offset == col("saved_offset"), "kept")
        .otherwise("processed")
    )
    return candidates.select(
        *GROUP_PARTITION_KEY,
        "saved_offset",
        coalesce("reset", max_offset).alias("next_offset"),
        basis.alias("basis"),
    )


def translate(positions: DataFrame, offset_mapping: DataFrame) -> DataFrame:
    """Translate each group's offsets to the repartitioned copy of its topics.

    ``offset_mapping`` maps each record's original topic, partition and offset to ``new_partition``
    and ``new_offset``. A group resumes at its first unconsumed record in each new partition, so
    none are lost. ``rereads`` counts the already consumed records after that point.
    """
    segments = (
        with_segment_start(offset_mapping, positions, "next_offset")
        .groupBy(
            *TOPIC_PARTITION_KEY, col("stretch").alias("record_offset"), "new_partition"
        )
        .agg(count("*").alias("records"), F.min("new_offset").alias("first"))
    )
    subscriptions = positions.select("group_id", "topic").distinct()
    end_offset = F.sum("records")
    pending_count = F.sum(when(is_pending(), col("records")).otherwise(0))
    start_offset = coalesce(F.min(when(is_pending(), col("first"))), end_offset)
    return (
        _fan_out_to_groups(segments, subscriptions, positions)
        .groupBy("group_id", "topic", "new_partition")
        .agg(
            start_offset.alias("next_offset"),
            pending_count.alias("pending_records"),
            (end_offset - start_offset - pending_count).alias("rereads"),
        )
        .withColumnRenamed("new_partition", "partition_id")
    )


def daily_replay_offsets(records: DataFrame) -> DataFrame:
    """Return the offset to replay from for each partition and each day in the log.

    ``start_offset`` is the lowest offset sent on or after ``from_day``, or the end offset if none.
    """
    daily_offsets = records.groupBy(
        *TOPIC_PARTITION_KEY, to_utc_date("record_ts").alias("from_day")
    ).agg(
        F.min("record_offset").alias("least"), F.max("record_offset").alias("greatest")
    )
    # These windows and the list of days stay small: at most two rows per calendar day.
    partition_window = Window.partitionBy(*TOPIC_PARTITION_KEY)
    log_days = records.agg(collect_set(to_utc_date("appended_at"))).scalar()
    partitions = (
        daily_offsets.select(*TOPIC_PARTITION_KEY)
        .distinct()
        .withColumn("days", log_days)
    )
    date_spine = partitions.select(
        *TOPIC_PARTITION_KEY,
        explode("days").alias("from_day"),
        lit(True).alias("asked"),
    )
    start_offset = coalesce(
        F.min("least").over(partition_window.orderBy(desc_nulls_last("from_day"))),
        "end_offset",
    )
    replay_ranges = (
        daily_offsets.unionByName(date_spine, allowMissingColumns=True)
        .withColumn("end_offset", F.max("greatest").over(partition_window) + 1)
        .withColumn("start_offset", start_offset)
        .filter("asked")
        .select(*TOPIC_PARTITION_KEY, "from_day", "start_offset", "end_offset")
    )
    with_counts = with_range_record_count(
        replay_ranges, records, "start_offset", "end_offset", "replay_records"
    )
    return with_counts.drop("end_offset")
