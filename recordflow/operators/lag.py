"""Compute current and historical consumer group lag, and detect offset rewinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from recordflow.functions.clock import HOUR, shift, time_bucket_start
from recordflow.operators.offset_index import records_from, with_range_record_count
from recordflow.operators.split_window import last_before, with_running_aggregates
from recordflow.operators.topic_stats import partition_offset_ranges
from recordflow.schemas import GROUP_PARTITION_KEY, TOPIC_PARTITION_KEY
from recordflow.sources.workspace import stage


def measure_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each position's lag behind the partition's end offset, in offsets and in records.

    ``status`` is ``behind`` or ``current``; ``expired`` or ``ahead`` for a position outside the
    stored range; or ``no_records``.
    """
    saved_offset = col("next_offset")
    end_offset = col("end_offset")
    status = (
        when(end_offset.isNull(), "no_records")
        .when(saved_offset < col("first_offset"), "expired")
        .when(saved_offset > end_offset, "ahead")
        .when(saved_offset == end_offset, "current")
        .otherwise("behind")
    )
    return (
        positions.join(
            records_from(records, positions, "next_offset"),
            [*TOPIC_PARTITION_KEY, "next_offset"],
        )
        .join(partition_offset_ranges(records), list(TOPIC_PARTITION_KEY), "left")
        .select(
            *GROUP_PARTITION_KEY,
            saved_offset.alias("saved_offset"),
            end_offset,
            (end_offset - least(saved_offset, end_offset)).alias("lag_offsets"),
            col("records_from").alias("pending_records"),
            col("oldest_from").alias("oldest_pending_at"),
            status.alias("status"),
        )
    )


def hourly_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute lag per group and topic at the end of every hour in which any record was appended.

    Both inputs are pre-aggregated to one row per partition and hour, so later steps scale with the
    time range rather than the data volume.
    """

    def hour_end(timestamp_column: str) -> Column:
        return shift(time_bucket_start(timestamp_column, HOUR), HOUR).alias("hour_end")

    end_offsets = stage(
        records.groupBy(*TOPIC_PARTITION_KEY, hour_end("appended_at")).agg(
            (F.max("record_offset") + 1).alias("end_offset")
        )
    )
    last_commit = struct(
        F.max("commit_id"), max_by("next_offset", "commit_id").alias("offset")
    )
    hourly_commits = commits.groupBy(
        *GROUP_PARTITION_KEY, hour_end("committed_at")
    ).agg(last_commit.alias("commit"))
    hours = end_offsets.agg(collect_set("hour_end")).scalar()
    positions = _running_max(hourly_commits, GROUP_PARTITION_KEY, "commit", hours)
    lag = greatest(col("end_offset") - col("commit.offset"), lit(0))
    return (
        positions.join(
            _running_max(end_offsets, TOPIC_PARTITION_KEY, "end_offset", hours),
            [*TOPIC_PARTITION_KEY, "hour_end"],
            "left",
        )
        .groupBy("group_id", "topic", "hour_end")
        .agg(
            count("*").alias("partition_count"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def _running_max(
    hourly: DataFrame, keys: tuple[str, ...], column: str, hours: Column
) -> DataFrame:
    """Return each group's running max of ``column`` at each of ``hours``, omitting leading nulls."""
    groups = hourly.select(*keys).distinct().withColumn("hours", hours)
    hour_spine = groups.select(
        *keys, explode("hours").alias("hour_end"), lit(True).alias("asked")
    )
    return (
        hourly.unionByName(hour_spine, allowMissingColumns=True)
        .withColumn(
            column, F.max(column).over(Window.partitionBy(*keys).orderBy("hour_end"))
        )
        .filter(col("asked") & col(column).isNotNull())
        .drop("asked")
    )


def find_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return commits that rewound a group's offset, with the number of records each would replay."""
    with_previous_offset = with_running_aggregates(
        commits,
        GROUP_PARTITION_KEY,
        ["commit_id"],
        from_offset=last_before("next_offset"),
    )
    rewinds = with_previous_offset.filter(
        col("next_offset") < col("from_offset")
    ).select(
        "commit_id",
        *GROUP_PARTITION_KEY,
        "committed_at",
        "from_offset",
        col("next_offset").alias("to_offset"),
    )
    return with_range_record_count(
        rewinds, records, "to_offset", "from_offset", "replayed_records"
    )
