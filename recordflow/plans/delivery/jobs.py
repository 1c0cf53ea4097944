"""Jobs that account for every send and deliver each only once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import delivery, forecasts
from recordflow.operators.messages import build_purchase_messages
from recordflow.operators.records import text_fields
from recordflow.plans.running import run_available_now, run_with_restarts, job_folder
from recordflow.schemas import RECORD_ID_COLUMNS
from recordflow.sources.stored import write_report
from recordflow.sources.tables import read_table
from recordflow.sources.topics import TopicStore
from recordflow.sources.workspace import new_folder_path
from recordflow.streaming.delivery import DeliveryMonitor, RetryFilter, StreamPublisher
from recordflow.streaming.job import deliver


class _RecoveryDrill(RuntimeError):
    """Stops a publisher on purpose at the worst moment."""


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one receipt for every send, saying where it landed or why it did not."""
    receipts = delivery.build_delivery_reports(
        *_read_sends_and_records(spark, data_dir)
    )
    return write_report(receipts, job_folder(spark, "receipts"))


def produced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what was sent to each topic, by attempts rather than deliveries."""
    return delivery.count_attempts(read_table(spark, data_dir, "send_attempts"))


def undelivered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sender's records still undelivered after its final flush; any is a failure."""
    return delivery.count_undelivered(*_read_sends_and_records(spark, data_dir))


def delivery_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stream of sends with that of stored records, and flag sends not stored in time."""
    watch = DeliveryMonitor(spark, job_folder(spark, "delivery-watch"))
    return run_available_now(watch, data_dir, "send_attempts", "topic_records")


def dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first copy of every record that was sent again, by sender and sequence number."""
    records = read_table(spark, data_dir, "topic_records").drop(
        "record_key", "record_ts"
    )
    sends = delivery.deduplicate_retries(records)
    value_hex = F.hex("record_value").alias("value_hex")
    return sends.select(
        *RECORD_ID_COLUMNS, "producer_id", "producer_seq", value_hex, "copies"
    )


def dedupe_retries_stream(
    spark: SparkSession, data_dir: str, *, lateness: timedelta = timedelta(0)
) -> DataFrame:
    """Drop retried copies from a live log, remembering each send for only ten minutes."""
    job = RetryFilter(spark, job_folder(spark, "clean-log"), lateness=lateness)
    clean = run_with_restarts(job, data_dir, "topic_records")
    return clean.select(
        *RECORD_ID_COLUMNS, "producer_id", "producer_seq", "appended_at"
    )


def publish_once(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3
) -> DataFrame:
    """Publish the drafts as a stream, with a recovery drill that shows that each lands only once.

    The first batch is stopped after its records are stored but before its progress is saved. The
    restarted publisher gets that batch again and must not store it twice.
    """

    def interrupt(batch_id: int, records: int) -> None:
        raise _RecoveryDrill(
            f"stopping after batch {batch_id} stored {records} records"
        )

    folder = new_folder_path(spark, "streamed-purchases")
    topics = TopicStore(spark, folder, partitions=3, headers="draft_id bigint")
    drill = StreamPublisher(
        spark, topics, ["draft_id"], "draft_id", on_published=interrupt
    )
    publisher = StreamPublisher(spark, topics, ["draft_id"], "draft_id")
    drafts = read_table(spark, data_dir, "order_drafts")
    for number, landed in enumerate(deliver(drafts, "draft_id", deliveries)):
        if number == 0:
            try:
                drill.drain(build_purchase_messages(landed))
            except StreamingQueryException as failure:
                if _RecoveryDrill.__name__ not in str(failure):
                    raise
        publisher.drain(build_purchase_messages(landed))
    return topics.replay().select(
        "draft_id", *text_fields(), "partition_id", "record_offset"
    )


def producer_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check from the log alone which senders had records lost, repeated or reordered."""
    return delivery.audit_producers(read_table(spark, data_dir, "topic_records"))


def sender_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the senders whose clocks are off, which explains late records and false timeouts."""
    return delivery.measure_clock_skew(read_table(spark, data_dir, "topic_records"))


def send_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn how likely a send is to be lost, given its acknowledgement setting, size and topic."""
    return forecasts.predict_send_loss(*_read_sends_and_records(spark, data_dir))


def _read_sends_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    send_log = read_table(spark, data_dir, "send_attempts")
    return send_log, read_table(spark, data_dir, "topic_records")
