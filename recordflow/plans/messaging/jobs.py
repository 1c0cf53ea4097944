"""Jobs that produce and consume purchases, text lines, food orders, posts and chat messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from recordflow.functions import documents as doc
from recordflow.functions.render import format_delivered_line, format_produced_line
from recordflow.functions.text import to_text
from recordflow.loaders.positions import BlockPrinter
from recordflow.operators import messages, payloads
from recordflow.operators.positions import latest_committed_offsets
from recordflow.operators.records import filter_by_topics, text_fields
from recordflow.operators.topic_stats import describe_partitions
from recordflow.plans.running import run_available_now, run_with_restarts, job_folder
from recordflow.sources.decoded import DecodedReport
from recordflow.sources.lines import lines_from_column, lines_from_files
from recordflow.sources.stored import write_report
from recordflow.sources.tables import read_table, read_topic
from recordflow.sources.topics import TopicStore
from recordflow.sources.workspace import new_folder_path, stage
from recordflow.streaming.chat import ChatFanOut, ChatSessionizer
from recordflow.streaming.readers import JsonTopicDecoder, LinePrinter

SAMPLE_USERS = tuple(f"user{index}" for index in range(6))
SAMPLE_PRODUCTS = tuple(f"product{index}" for index in range(5))

_LINE_ORDER = ("input_id", "line_no")
_LINE_HEADERS = "input_id bigint, line_no bigint"


def purchases_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchase events keyed by user to three partitions, then summarize each partition.

    A minimal end-to-end example: encode, partition, assign offsets, store, replay and decode.
    """
    # Event ids may be duplicated, so use the source file and row index as a tiebreaker.
    tiebreaker = xxhash64("_metadata.file_path", "_metadata.row_index")
    events = read_table(spark, data_dir, "events").withColumn("place", tiebreaker)
    topics = TopicStore(spark, new_folder_path(spark, "purchase-events"), partitions=3)
    purchases = messages.build_purchase_event_messages(events)
    topics.publish(purchases, ["event_id", "place"], spread="event_id")
    cents = doc.as_cents(doc.member("document", "value"))
    records = doc.with_parsed_json(topics.replay(), "record_value").withColumn(
        "cents", cents
    )
    summary = describe_partitions(
        records, coalesce(F.sum("cents"), lit(0)).alias("cents")
    )
    return summary.drop("topic", "key_bytes", "value_bytes")


def purchases_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases keyed by user, so each user's purchases stay ordered in one partition.

    Returns the stored records, each with its producer log line.
    """
    folder = job_folder(spark, "purchases")
    topics = TopicStore(spark, folder, partitions=3, headers="draft_id bigint")
    purchases = messages.build_purchase_messages(
        read_table(spark, data_dir, "order_drafts")
    )
    topics.publish(purchases, ["draft_id"], spread="draft_id", identity=["draft_id"])
    return topics.replay().select(
        "draft_id",
        "partition_id",
        "record_offset",
        *text_fields(),
        "record_ts",
        format_produced_line().alias("line"),
    )


def purchases_generate(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    users: Sequence[str] = SAMPLE_USERS,
    products: Sequence[str] = SAMPLE_PRODUCTS,
    seed: int = 0,
) -> DataFrame:
    """Publish random purchases for load testing, by default one per order draft."""
    if count is None:
        count = read_table(spark, data_dir, "order_drafts").count()
    topics = TopicStore(
        spark, new_folder_path(spark, "random-purchases"), headers="seq bigint"
    )
    topics.publish(
        messages.random_purchases(spark, count, users, products, seed), ["seq"]
    )
    return topics.replay().select("seq", "topic", *text_fields())


def purchases_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "purchase-printer",
    start: str = "earliest",
) -> DataFrame:
    """Read the purchases topic as a consumer group, printing each record once across a restart."""
    topic = messages.PURCHASES_TOPIC
    printer = LinePrinter(spark, job_folder(spark, "printed-purchases"), topic, group)
    return run_with_restarts(
        printer, data_dir, "topic_records", topic=topic, start=start
    )


def lines_publish(
    spark: SparkSession, data_dir: str, *, text_folder: str | None = None
) -> DataFrame:
    """Publish the non-empty lines of text inputs, keyed by line number within each input.

    Reads the files in ``text_folder`` if given, otherwise the inputs of the ``lines`` program. The
    number of lines sent per input is written alongside the topics.
    """
    if text_folder is None:
        lines = _read_console_lines(spark, data_dir, "lines", keep_empty=False)
        topic = coalesce("topic", lit(messages.LINES_TOPIC))
        line_messages = messages.build_line_messages(lines, topic, "started_at")
        headers = "input_id bigint"
    else:
        lines = lines_from_files(spark, text_folder, keep_empty=False)
        line_messages = messages.build_line_messages(lines)
        headers = "input_id string"
    folder = job_folder(spark, "typed-lines" if text_folder is None else "file-lines")
    topics = TopicStore(spark, f"{folder}/topics", partitions=3, headers=headers)
    topics.publish(line_messages, _LINE_ORDER, identity=["input_id"])
    records = topics.replay()
    write_report(
        records.groupBy("input_id").agg(F.count("*").alias("sent")), f"{folder}/totals"
    )
    return records.select(
        "input_id", *text_fields(), "topic", "partition_id", "record_offset"
    )


def lines_consume(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = messages.LINES_TOPIC,
    group: str = "line-printer",
) -> DataFrame:
    """Print a consumer group's pending records as numbered blocks, then commit its offsets.

    The first run starts from the offsets in the commit log; later runs resume from the job's own.
    """
    commits = filter_by_topics(read_table(spark, data_dir, "offset_commits"), topic)
    printer = BlockPrinter(
        spark, job_folder(spark, "printed-lines", topic, group), topic, group
    )
    if not printer.blocks.batch_ids():
        printer.positions.save(
            latest_committed_offsets(commits.filter(col("group_id") == group))
        )
    printer.consume(read_table(spark, data_dir, "topic_records"))
    return printer.blocks.read()


def console_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a new three-partition topic: publish unkeyed lines and write them back as text."""
    folder = new_folder_path(spark, "console")
    topics = TopicStore(spark, f"{folder}/topics", partitions=3, headers=_LINE_HEADERS)
    topics.create()
    lines = _read_console_lines(spark, data_dir, "console")
    line_messages = messages.to_messages(
        lines, messages.POSTS_TOPIC, "line", sent_at="started_at"
    )
    topics.publish(line_messages, _LINE_ORDER)
    records = topics.replay().select(
        *_LINE_ORDER,
        to_text("record_value").alias("value_text"),
        col("record_key").isNull().alias("key_is_null"),
        "partition_id",
        "record_offset",
    )
    records.select("value_text").write.text(f"{folder}/output")
    return records


def food_orders_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each food order a UUID, publish it as unkeyed JSON and write a delivery report."""
    folder = job_folder(spark, "food-orders")
    topics = TopicStore(spark, f"{folder}/topics", headers="draft_id bigint")
    orders = messages.build_food_order_messages(
        read_table(spark, data_dir, "order_drafts")
    )
    topics.publish(orders, ["draft_id"], identity=["draft_id"])
    reports = payloads.extract_fields(
        topics.replay(), payloads.FOOD_ORDER_FIELDS
    ).select(
        "draft_id",
        *(field.column for field in payloads.FOOD_ORDER_FIELDS),
        "partition_id",
        "record_offset",
        format_delivered_line("order_id").alias("report"),
    )
    return write_report(reports, f"{folder}/delivery-reports").drop("report")


def food_orders_track(
    spark: SparkSession, data_dir: str, *, start: str = "earliest"
) -> DataFrame:
    """Stream the orders topic, decode each order and quarantine malformed records with a status."""
    topic = messages.ORDERS_TOPIC
    decoder = JsonTopicDecoder(
        spark, job_folder(spark, "tracked-orders"), topic, payloads.FOOD_ORDER_FIELDS
    )
    return run_with_restarts(
        decoder, data_dir, "topic_records", topic=topic, start=start
    )


def posts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp posts with the author's local time and publish them as unkeyed JSON."""
    topics = TopicStore(spark, job_folder(spark, "posts"), headers="post_id bigint")
    posts = messages.build_post_messages(read_table(spark, data_dir, "post_drafts"))
    topics.publish(posts, ["post_id"], identity=["post_id"])
    return payloads.extract_fields(topics.replay(), payloads.POST_FIELDS).select(
        "post_id",
        to_text("record_value").alias("value_text"),
        "author",
        "post_text",
        "created_at",
    )


def posts_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the entire posts topic into a typed table, quarantining invalid records.

    No offsets are committed, so every run is a full refresh.
    """
    schema = "author string, post_text string, created_at timestamp_ntz"
    table = DecodedReport(spark, job_folder(spark, "decoded-posts"), schema)
    table.replace(
        payloads.decode_posts(read_topic(spark, data_dir, messages.POSTS_TOPIC))
    )
    return table.decoded()


def chat_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each chat line with its sender's name, preserving input order."""
    topics = TopicStore(spark, job_folder(spark, "chat"), headers=_LINE_HEADERS)
    chat_messages = messages.build_chat_messages(
        _read_console_lines(spark, data_dir, "chat")
    )
    topics.publish(chat_messages, ["started_at", *_LINE_ORDER], identity=["input_id"])
    records = payloads.extract_fields(topics.replay(), payloads.CHAT_FIELDS)
    return records.select(*_LINE_ORDER, "record_offset", "user_name", "message")


def chat_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each chat message to every client that is subscribed when it arrives."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    job = ChatFanOut(spark, job_folder(spark, "chat-screens"), subscriptions)
    return run_with_restarts(job, data_dir, "topic_records", topic=job.topic)


def chat_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's chat messages, closing a session after a gap of over 30 minutes."""
    job = ChatSessionizer(spark, job_folder(spark, "chat-sessions"))
    return run_available_now(job, data_dir, "topic_records")


def _read_console_lines(
    spark: SparkSession, data_dir: str, program: str, keep_empty: bool = True
) -> DataFrame:
    inputs = read_table(spark, data_dir, "console_inputs").filter(
        col("program_name") == program
    )
    # Numbering scans the lines several times, so stage them to split the text only once.
    return stage(lines_from_column(inputs, "typed_text", keep_empty))
