"""Input table schemas and key column definitions."""

TOPIC_PARTITION_KEY = ("topic", "partition_id")
RECORD_ID_COLUMNS = (*TOPIC_PARTITION_KEY, "record_offset")
GROUP_PARTITION_KEY = ("group_id", *TOPIC_PARTITION_KEY)
SEND_KEY = ("producer_id", "producer_seq", "topic")
TARGET_KEY = ("job_name", "instance_name")
SERIES_KEY = (*TARGET_KEY, "metric_name", "label_text")

# Sort columns that give a topic's append order across its partitions.
APPEND_ORDER = ("appended_at", "partition_id", "record_offset")

RECORD_SCHEMA = (
    "topic string, partition_id bigint, record_offset bigint, "
    "record_key binary, record_value binary, record_ts timestamp"
)
LOG_HEADERS_SCHEMA = "appended_at timestamp, producer_id bigint, producer_seq bigint"
POSITION_SCHEMA = (
    "group_id string, topic string, partition_id bigint, next_offset bigint"
)

TABLE_SCHEMAS = {
    # The message log, one row per topic, partition and offset. record_ts is the producer timestamp
    # and appended_at the log append time. A retried send is stored again with its producer_seq.
    "topic_records": f"{RECORD_SCHEMA}, {LOG_HEADERS_SCHEMA}",
    # Producer logs, one row per producer_id and producer_seq. May contain exact duplicates.
    "send_attempts": (
        "producer_id bigint, producer_seq bigint, topic string, sent_at timestamp, "
        "value_bytes bigint, acks string, send_error string"
    ),
    # Consumer logs, one row per run_id and poll_no. An empty poll has no partition or offset.
    "poll_results": (
        "run_id bigint, poll_no bigint, group_id string, polled_at timestamp, topic string, "
        "partition_id bigint, record_offset bigint, error_code string"
    ),
    # The offset commit log. The highest commit_id per group and partition is the current commit.
    "offset_commits": f"commit_id bigint, {POSITION_SCHEMA}, committed_at timestamp",
    # One row per consumer group. left_at is null while the group is active.
    "subscriptions": (
        "group_id string, topic string, reset_policy string, joined_at timestamp, "
        "left_at timestamp"
    ),
    # Text input to the "lines", "chat" and "console" producers, one row per run.
    "console_inputs": (
        "input_id bigint, program_name string, topic string, user_name string, "
        "started_at timestamp, typed_text string"
    ),
    # Unpublished purchases and food orders, to be published in draft_id order.
    "order_drafts": (
        "draft_id bigint, user_name string, item_name string, quantity bigint, placed_at timestamp"
    ),
    # Unpublished posts. written_at is the author's local time.
    "post_drafts": "post_id bigint, author string, post_text string, written_at timestamp_ntz",
    # Request bodies posted to the shop. May contain exact duplicates.
    "order_requests": "request_id bigint, received_at timestamp, body_text string",
    # Responses from the products and users services, each expected to be a JSON array.
    "catalog_pages": "page_id bigint, service_name string, fetched_at timestamp, body_text string",
    # Raw metric scrapes with their scheduled interval in seconds. May contain exact duplicates.
    "scrape_bodies": (
        "scrape_id bigint, job_name string, instance_name string, scraped_at timestamp, "
        "interval_s int, http_status int, body_text string"
    ),
    # The metric store. label_pairs holds LABEL="text" pairs in any order.
    "metric_samples": (
        "job_name string, instance_name string, metric_name string, label_pairs array<string>, "
        "sample_ts timestamp, sample_value double"
    ),
    # User events, of which only purchases are used. May contain duplicate rows and ids.
    "events": "event_id bigint, user_id bigint, event_type string, value double",
    # A product table to export, one row per p_partkey.
    "part": "p_partkey bigint, p_name string, p_retailprice double",
}

# The arrival time column of each table that is read as a stream.
ARRIVAL_TIME_COLUMNS = {
    "topic_records": "appended_at",
    "order_requests": "received_at",
    "catalog_pages": "fetched_at",
    "scrape_bodies": "scraped_at",
}
