"""Test that retry and order deduplication is independent of file layout, batching and restarts."""

import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from recordflow import settings
from recordflow.plans.delivery.jobs import dedupe_retries_stream
from recordflow.plans.shop.jobs import shop_notifications_stream
from recordflow.streaming.delivery import RetryFilter
from recordflow.streaming.shop import OrderNotifier
from tests.support import Inbox, at, make_dataframe, collect_sorted_rows


def record(seconds, number, key):
    return ("t", number, 0, None, b"v", None, at(seconds), 1, key)


def order(seconds, number, key):
    return (
        number,
        at(seconds),
        json.dumps({"productId": "1", "userId": str(key), "quantity": 1}),
    )


# Maps each job to (input table, row factory, row ID column, inactivity gap in seconds).
JOBS = {
    dedupe_retries_stream: ("topic_records", record, "partition_id", 600),
    shop_notifications_stream: ("order_requests", order, "request_id", 10),
}


def reference_debounce(events, gap_seconds):
    last_seen, emitted = {}, []
    for seconds, number, key in sorted(events):
        if key not in last_seen or seconds - last_seen[key] > gap_seconds:
            emitted.append((number,))
        last_seen[key] = seconds
    return sorted(emitted)


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
@pytest.mark.parametrize("job", JOBS)
def test_deduplicates_interleaved_files_and_out_of_order_ties(
    spark, tmp_path, configure, job, files_per_batch
):
    table, make_row, id_column, gap_seconds = JOBS[job]
    configure(settings.STATE_DIR, tmp_path / "state")
    configure(settings.FILES_PER_BATCH.name, files_per_batch)
    rng, split_time = Random(5), 10 * gap_seconds
    events = [
        (rng.randrange(40) * gap_seconds // 2, n, rng.randrange(9))
        for n in range(2, 150)
    ]
    # Restart between two rows with the same key and timestamp; the row to keep arrives second.
    first_run = [
        *(event for event in events if event[0] < split_time),
        (split_time, 1, 99),
    ]
    second_run = [
        *(event for event in events if event[0] >= split_time),
        (split_time, 0, 99),
    ]
    inbox = Inbox(spark, tmp_path / f"{table}.parquet", table)
    written_events = []
    for run_events in (first_run, second_run):
        written_events += run_events
        for file_index in range(3):
            inbox.land(make_row(*event) for event in run_events[file_index::3])
        assert collect_sorted_rows(
            job(spark, str(tmp_path)), id_column
        ) == reference_debounce(written_events, gap_seconds)


def test_row_beyond_allowed_lateness_fails_the_job(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", "topic_records")
    inbox.land([record(100, 0, 7), record(200, 1, 8)])
    inbox.land([record(50, 2, 7)])
    with pytest.raises(StreamingQueryException, match="LateRowsError"):
        RetryFilter(spark, str(tmp_path / "strict")).drain(inbox.stream())
    lenient_job = RetryFilter(
        spark, str(tmp_path / "patient"), lateness=timedelta(seconds=150)
    )
    lenient_job.drain(inbox.stream())
    assert collect_sorted_rows(lenient_job.result(), "partition_id") == [(1,), (2,)]


def test_pending_orders_are_flushed_at_end_of_input(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", "order_requests")
    inbox.land([order(0, 1, 7), order(5, 2, 7), order(60, 3, 7)])
    notifier = OrderNotifier(spark, str(tmp_path / "job"))
    notifier.drain(inbox.stream())
    assert collect_sorted_rows(notifier.outbox.replay(), "request_id") == [(1,)]
    notifier.finish()
    notifier.finish()
    assert collect_sorted_rows(notifier.outbox.replay(), "request_id") == [(1,), (3,)]
    inbox.land([order(5, 2, 7), order(65, 4, 7), order(99, 5, 7)])
    notifier.drain(inbox.stream())
    assert collect_sorted_rows(notifier.result(), "request_id") == [(1,), (3,), (5,)]


@pytest.mark.parametrize("other_key, passes", [(7, 3), (None, 4)])
def test_batch_scan_count_is_bounded(spark, tmp_path, other_key, passes):
    records = [record(100 * n, n, n if n % 2 else other_key) for n in range(40)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    # As with a streaming micro-batch, filters are not pushed down to the source.
    batch_df = make_dataframe(spark, "topic_records", records).coalesce(1)
    RetryFilter(spark, str(tmp_path)).feed(
        batch_df.mapInArrow(count_rows, batch_df.schema), 0
    )
    assert rows_read.value == passes * len(records)


def test_handles_null_keys_null_timestamps_duplicates_and_empty_batches(
    spark, tmp_path
):
    null_time_rows = [
        ("t", n, 0, None, b"v", None, None, 1, key) for n, key in [(8, 7), (9, None)]
    ]
    batches = [
        [],
        null_time_rows,
        2 * [record(0, 0, 7), record(0, 1, None), record(900, 2, 8)],
        [],
        # Rows with a null key are never late and do not advance the watermark.
        [record(-5000, 3, None), record(5000, 4, None)],
        [record(600, 5, 7), record(900, 6, 8)],
    ]
    job = RetryFilter(spark, str(tmp_path))
    for batch_id, records in enumerate(batches):
        job.feed(make_dataframe(spark, "topic_records", records), batch_id)
    expected = [(number, b"v") for number in (0, 1, 1, 2, 3, 4, 9)]
    assert collect_sorted_rows(job.result(), "partition_id", "record_value") == expected
    job.finish()
    assert collect_sorted_rows(job.result(), "partition_id", "record_value") == expected
    assert job.pending().isEmpty()


# With the longer gap, the latest row is aggregated together with the last row before the gap.
@pytest.mark.parametrize("silence", [5000, 67 * 600])
def test_state_retains_keys_from_before_a_long_gap(spark, tmp_path, silence):
    job = RetryFilter(spark, str(tmp_path))
    first_batch = [record(100 * n, n, n) for n in range(31)] + [
        record(3000 + silence, 31, 31)
    ]
    job.feed(make_dataframe(spark, "topic_records", first_batch), 0)
    state = dict(collect_sorted_rows(job.memory.read(), "producer_seq", "record_value"))
    assert set(range(24, 32)) <= set(state) <= set(range(23, 32))
    assert [key for key, value in state.items() if value] == [31]
    job.feed(
        make_dataframe(
            spark, "topic_records", [record(3001, 32, 24), record(3001, 33, 25)]
        ),
        1,
    )
    assert collect_sorted_rows(job.result(), "partition_id") == [
        (number,) for number in range(33)
    ]
