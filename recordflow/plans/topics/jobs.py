"""Jobs that store, copy, describe and profile topics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, current_timestamp, lit

from recordflow.functions.clock import DAY, shift
from recordflow.functions.render import format_record_block
from recordflow.functions.text import safe_folder_name
from recordflow.operators import forecasts, sketches, topic_stats
from recordflow.operators.compaction import compact_log
from recordflow.operators.handlers import Handler, RunningChecksum, handle_in_order
from recordflow.operators.messages import (
    ORDERS_TOPIC,
    PURCHASES_TOPIC,
    build_purchase_messages,
    route_to_existing_partitions,
)
from recordflow.operators.positions import latest_committed_offsets
from recordflow.operators.records import (
    compare_partitioners,
    hex_fields,
    sort_by_partition_offset,
    record_metadata,
    with_receive_ordinal,
)
from recordflow.operators.time_range import split_by_range
from recordflow.plans.running import run_available_now, run_with_restarts, job_folder
from recordflow.schemas import APPEND_ORDER, RECORD_ID_COLUMNS, LOG_HEADERS_SCHEMA
from recordflow.sources.broker import Broker, from_connector_rows, to_connector_rows
from recordflow.sources.stored import write_report
from recordflow.sources.tables import read_table, read_topic
from recordflow.sources.topics import TopicStore
from recordflow.sources.workspace import new_folder_path, stage
from recordflow.streaming.counters import ThroughputCounter
from recordflow.streaming.readers import LatestByKey, TopicSubscriber
from recordflow.streaming.retention import RetainedLog

logger = logging.getLogger(__name__)

SUBSCRIBED_TOPICS = ("purchases", "depot.notes", "probe-frames", "retired-feed")


def topics_subscribe(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] = SUBSCRIBED_TOPICS,
    start: str = "earliest",
) -> DataFrame:
    """Subscribe to multiple topics and write each to its own folder."""
    job = TopicSubscriber(
        spark, job_folder(spark, "subscribed-topics", *sorted(topics)), topics
    )
    records = run_available_now(job, data_dir, "topic_records", start=start)
    return records.select(*RECORD_ID_COLUMNS, "record_ts", *hex_fields())


def topic_replay(
    spark: SparkSession, data_dir: str, *, topic: str = ORDERS_TOPIC
) -> DataFrame:
    """Return all stored records of a topic as text, without using or updating committed offsets."""
    return record_metadata(read_topic(spark, data_dir, topic))


def topic_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the whole log to text files for reading and searching, in offset order per partition.

    Each record is formatted as a block with its ordinal in the topic and its timestamp. Empty
    fields are omitted.
    """
    numbered = with_receive_ordinal(read_table(spark, data_dir, "topic_records"))
    block = format_record_block("ordinal", show_time=True, empty_is_absent=True).alias(
        "block"
    )
    blocks = stage(numbered.select(*RECORD_ID_COLUMNS, block))
    sort_by_partition_offset(blocks).select("block").write.text(
        new_folder_path(spark, "printed-log")
    )
    return blocks


def topic_archive(
    spark: SparkSession, data_dir: str, *, compression: str = "zstd"
) -> DataFrame:
    """Archive the whole log to a compressed table that supports replaying individual partitions."""
    folder = job_folder(spark, "archive")
    store = TopicStore(
        spark, folder, headers=LOG_HEADERS_SCHEMA, compression=compression
    )
    store.archive(read_table(spark, data_dir, "topic_records"))
    return _select_full_records(store.replay())


def topic_compact(
    spark: SparkSession,
    data_dir: str,
    *,
    grace: timedelta = DAY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a compacted copy of the log with only the latest record per key in each partition.

    Tombstones are retained for ``grace``, relative to ``as_of`` or, by default, the latest record.
    """
    records = read_table(spark, data_dir, "topic_records")
    as_of_ts = (
        records.agg(F.max("appended_at")).scalar() if as_of is None else lit(as_of)
    )
    compacted = compact_log(records, shift(as_of_ts, -grace)).withColumn(
        "topic_folder", safe_folder_name("topic")
    )
    return _select_full_records(
        write_report(compacted, job_folder(spark, "compacted-log"), ["topic_folder"])
    )


def topic_expire(
    spark: SparkSession,
    data_dir: str,
    *,
    retention: timedelta = 7 * DAY,
    as_of: datetime | None = None,
) -> DataFrame:
    """Truncate each partition's expired prefix in a log copy and report unconsumed records lost."""
    retained_log = RetainedLog(spark, job_folder(spark, "retained-log"))
    run_available_now(retained_log, data_dir, "topic_records")
    committed_offsets = stage(
        latest_committed_offsets(read_table(spark, data_dir, "offset_commits"))
    )
    return retained_log.expire(committed_offsets, retention, as_of)


def topic_append(spark: SparkSession, data_dir: str, *, batches: int = 2) -> DataFrame:
    """Append the drafts to a copy of the purchases topic, from each partition's end offset."""
    store = TopicStore(
        spark,
        job_folder(spark, "appended-purchases"),
        headers=f"{LOG_HEADERS_SCHEMA}, draft_id bigint",
    )
    new_drafts = store.missing(
        read_table(spark, data_dir, "order_drafts"), ["draft_id"]
    )
    if store.is_new:
        store.archive(read_topic(spark, data_dir, PURCHASES_TOPIC))
    routed = route_to_existing_partitions(
        build_purchase_messages(new_drafts), store.ends(), spread="draft_id"
    )
    timestamped = routed.withColumn("appended_at", current_timestamp())
    for batch in split_by_range(timestamped, "draft_id", batches):
        store.publish(batch, ["draft_id"])
    appended = store.replay().filter(col("draft_id").isNotNull())
    return appended.select("draft_id", "partition_id", "record_offset")


def topic_repartition(
    spark: SparkSession, data_dir: str, *, partitions: int = 3
) -> DataFrame:
    """Repartition each topic by key into a new topic and return the offset mapping.

    Consumers use the mapping from old to new (partition, offset) to migrate committed offsets.
    """
    folder = job_folder(spark, "repartitioned", partitions)
    headers = f"{LOG_HEADERS_SCHEMA}, old_partition bigint, old_offset bigint"
    store = TopicStore(
        spark, f"{folder}/topics", partitions=partitions, headers=headers
    )
    renames = {"partition_id": "old_partition", "record_offset": "old_offset"}
    records = read_table(spark, data_dir, "topic_records").withColumnsRenamed(renames)
    sort_columns = [renames.get(name, name) for name in APPEND_ORDER]
    store.publish(
        records,
        sort_columns,
        spread="old_partition",
        identity=["topic", *renames.values()],
    )
    offset_map = store.replay().select("topic", *renames.values(), *renames)
    report = offset_map.toDF(*RECORD_ID_COLUMNS, "new_partition", "new_offset")
    return write_report(report, f"{folder}/position-map")


def broker_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str | None = None,
    start: str = "earliest",
) -> DataFrame:
    """Publish the log to the broker named in ``spark.recordflow.broker.servers`` and read it back.

    Each partition is sent in the order of its offsets, so no deletion overtakes its value. Without
    that setting this is a dry run, as the column ``sent`` shows: the rows that would be sent are
    written to a folder and decoded from there, and have no offsets.
    """
    records = read_table(spark, data_dir, "topic_records")
    broker = Broker.from_session(spark)
    if broker:
        broker.publish(records, keep_order=True)
        topics = records.agg(collect_set("topic")).first()[0]
        received = broker.replay(spark, topics, group, start) if topics else records
    else:
        logger.warning("no broker is set, so nothing is sent")
        unsent = write_report(
            to_connector_rows(records), new_folder_path(spark, "unsent-records")
        )
        null_metadata = {
            "offset": lit(None).cast("bigint"),
            "timestamp": lit(None).cast("timestamp"),
        }
        received = from_connector_rows(unsent.withColumns(null_metadata))
    sent = lit(broker is not None).alias("sent")
    return received.select(
        *RECORD_ID_COLUMNS,
        "record_ts",
        "producer_id",
        "producer_seq",
        *hex_fields(),
        sent,
    )


def latest_by_key_stream(
    spark: SparkSession, data_dir: str, *, topic: str = PURCHASES_TOPIC
) -> DataFrame:
    """Maintain a table of a topic's latest value per key, treating null values as tombstones."""
    job = LatestByKey(spark, job_folder(spark, "latest-by-key", topic), topic)
    latest = run_with_restarts(job, data_dir, "topic_records", topic=topic)
    return latest.select(*hex_fields(), "partition_id", "record_offset", "appended_at")


def each_record_in_order(
    spark: SparkSession, data_dir: str, *, handler: Handler | None = None
) -> DataFrame:
    """Run a handler on every record, in offset order within each topic partition.

    The default handler computes a count and a running checksum for comparing copies of a log.
    """
    return handle_in_order(
        read_table(spark, data_dir, "topic_records"), handler or RunningChecksum()
    )


def route_by_key(
    spark: SparkSession, data_dir: str, *, partitions: int = 3
) -> DataFrame:
    """Compare how client partitioners route each record, before mixing clients on one topic."""
    return compare_partitioners(
        read_table(spark, data_dir, "topic_records"), partitions
    )


def topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the non-empty topics with their size and latest activity."""
    return topic_stats.list_topics(read_table(spark, data_dir, "topic_records"))


def topic_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, offset range, distinct keys and bytes of each topic partition."""
    return topic_stats.describe_partitions(read_table(spark, data_dir, "topic_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps within each partition, which consumers must not wait for."""
    return topic_stats.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records more than ten minutes out of order, to help choose a watermark delay."""
    return topic_stats.find_late_records(read_table(spark, data_dir, "topic_records"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's partition skew and find the hot key in its busiest partition."""
    return topic_stats.measure_skew(read_table(spark, data_dir, "topic_records"))


def partition_count_advice(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[int] = (1, 3, 6, 12, 24, 48),
) -> DataFrame:
    """Compare each topic's key distribution for candidate partition counts, before resizing it."""
    records = read_table(spark, data_dir, "topic_records")
    return topic_stats.compare_partition_counts(records, candidates)


def throughput_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record and byte counts per topic over one-hour sliding windows of send time."""
    job = ThroughputCounter(spark, job_folder(spark, "throughput"))
    unused_columns = ["record_offset", "record_key", "producer_id", "producer_seq"]
    return run_with_restarts(job, data_dir, "topic_records", unused=unused_columns)


def throughput_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hourly throughput forecasts on each topic's last two days, for capacity planning."""
    return forecasts.forecast_throughput(read_table(spark, data_dir, "topic_records"))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct keys per day and overall, for sizing keyed state."""
    return sketches.estimate_distinct_keys(read_table(spark, data_dir, "topic_records"))


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's ten most frequent keys, to find hot keys that overload a partition."""
    return sketches.estimate_heavy_keys(read_table(spark, data_dir, "topic_records"))


def value_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value size percentiles per topic, for choosing batch and fetch sizes."""
    return sketches.size_percentiles(read_table(spark, data_dir, "topic_records"))


def _select_full_records(records: DataFrame) -> DataFrame:
    header_columns = "record_ts", "appended_at", "producer_id", "producer_seq"
    return records.select(*RECORD_ID_COLUMNS, *header_columns, *hex_fields())
