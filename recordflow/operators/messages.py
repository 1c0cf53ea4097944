"""Build messages: rows with a topic, key, value and send time, ready to be published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    when,
)

from recordflow.functions.clock import format_local_timestamp
from recordflow.functions.columns import ColumnOrName, as_column, is_finite
from recordflow.functions.documents import json_object
from recordflow.functions.identifiers import draw, order_id
from recordflow.functions.routing import partition_for
from recordflow.functions.text import to_bytes
from recordflow.operators.joins import lookup_join

# Topic names shared by producers and consumers.
PURCHASES_TOPIC = "purchases"
LINES_TOPIC = "test-topic"
ORDERS_TOPIC = "orders"
POSTS_TOPIC = "my_test_topic"
CHAT_TOPIC = "chat-room"


def to_messages(
    df: DataFrame,
    topic: Column | str,
    value: ColumnOrName,
    *,
    key: ColumnOrName | None = None,
    sent_at: ColumnOrName | None = None,
) -> DataFrame:
    """Add the message columns to ``df``, encoding text as UTF-8.

    A string ``topic`` is a literal topic name. If ``key`` is omitted, the key is null, not empty.
    """
    return df.withColumns(
        {
            "topic": lit(topic),
            "record_key": to_bytes(lit(None) if key is None else key),
            "record_value": to_bytes(value),
            "record_ts": (
                lit(None).cast("timestamp") if sent_at is None else as_column(sent_at)
            ),
        }
    )


def build_purchase_messages(drafts: DataFrame) -> DataFrame:
    """Build one message per draft, keyed by user so a user's purchases share a partition."""
    return to_messages(
        drafts, PURCHASES_TOPIC, "item_name", key="user_name", sent_at="placed_at"
    )


def build_purchase_event_messages(events: DataFrame) -> DataFrame:
    """Build one JSON message per purchase event, keyed by user. NaN (invalid JSON) becomes null."""
    payload = json_object(
        event_id="event_id",
        user_id="user_id",
        value=when(is_finite("value"), col("value")),
    )
    purchases = events.filter(col("event_type") == "purchase")
    return to_messages(
        purchases, PURCHASES_TOPIC, payload, key=col("user_id").cast("string")
    )


def random_purchases(
    spark: SparkSession,
    count: int,
    users: Sequence[str],
    products: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` purchases numbered by ``seq``, reproducible from ``seed`` on any cluster."""
    sequence_df = spark.range(count).toDF("seq")
    user = draw(users, "seq", f"user {seed}")
    product = draw(products, "seq", f"product {seed}")
    return to_messages(sequence_df, PURCHASES_TOPIC, product, key=user)


def build_line_messages(
    lines: DataFrame,
    topic: Column | str = LINES_TOPIC,
    sent_at: ColumnOrName | None = None,
) -> DataFrame:
    """Build one message per line, keyed by its line number within the input."""
    return to_messages(
        lines, topic, "line", key=col("line_no").cast("string"), sent_at=sent_at
    )


def build_food_order_messages(drafts: DataFrame) -> DataFrame:
    """Build one unkeyed JSON order per draft, with a deterministic UUID based on the draft ID."""
    payload = json_object(
        order_id=order_id("draft_id"),
        user="user_name",
        item="item_name",
        quantity="quantity",
    )
    return to_messages(drafts, ORDERS_TOPIC, payload, sent_at="placed_at")


def build_post_messages(posts: DataFrame) -> DataFrame:
    """Build one unkeyed JSON message per post, timestamped in the author's local time."""
    payload = json_object(
        author="author",
        content="post_text",
        created_at=format_local_timestamp("written_at"),
    )
    return to_messages(posts, POSTS_TOPIC, payload)


def build_chat_messages(lines: DataFrame) -> DataFrame:
    """Build one unkeyed JSON message with the sender and text of each line, including empty lines."""
    payload = json_object(message="line", user="user_name")
    return to_messages(lines, CHAT_TOPIC, payload, sent_at="started_at")


def route_to_existing_partitions(
    messages: DataFrame,
    partitions: DataFrame,
    spread: ColumnOrName,
    key_hash: str = "crc32",
) -> DataFrame:
    """Assign messages to their topic's existing partitions, whose IDs need not be contiguous.

    ``partitions`` has one row per ``topic`` and ``partition_id``. The key's hash indexes into the
    sorted partition IDs. Topics with no partitions default to partition 0.
    """
    topic_partitions = partitions.groupBy("topic").agg(
        sort_array(collect_list("partition_id")).alias("_choices")
    )
    index = partition_for("record_key", array_size("_choices"), spread, key_hash).cast(
        "int"
    )
    partition_id = coalesce(get("_choices", index), lit(0))
    joined = lookup_join(messages, topic_partitions, ["topic"], "left")
    return joined.withColumn("partition_id", partition_id).drop("_choices")
