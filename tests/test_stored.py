"""Test that reports and day-partitioned tables are plain Parquet and skip unaffected partitions."""

import json
from datetime import timedelta

import pytest

from recordflow import settings
from recordflow.loaders.catalog import PriceHistory
from recordflow.plans.delivery.jobs import delivery_receipts
from recordflow.plans.metrics.jobs import metrics_retain
from recordflow.plans.topics.jobs import topic_expire
from recordflow.sources import folders
from recordflow.sources.stored import DayPartitionedTable, Report, write_report
from recordflow.streaming.delivery import DeliveryMonitor
from recordflow.streaming.metrics import OutageTracker
from recordflow.streaming.shop import UserTotals
from tests.support import (
    Inbox,
    at,
    list_data_files,
    make_dataframe,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86_400
READING_SCHEMA = "id bigint, time timestamp"


def get_partition_days(files):
    return {file.split("/")[0].removeprefix("day=") for file in files}


def corrupt_files(directory):
    """Corrupt every data file under a temporary test directory so that any read fails."""
    files = list(directory.rglob("part-*"))
    assert files
    for file in files:
        file.write_bytes(b"ruined for this test")


def test_parquet_reader_sees_only_current_report(
    spark, sample_data, tmp_path, configure
):
    configure(settings.STATE_DIR, tmp_path)
    delivery_receipts(spark, sample_data)
    receipts_df = delivery_receipts(spark, sample_data)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "receipts"))
    ) == collect_sorted_rows(receipts_df)


def test_report_replace_deletes_only_its_own_files(spark, tmp_path):
    def make_report_df(*ids):
        return make_dataframe(
            spark, "id bigint, part string", [(n, f"p{n}") for n in ids]
        )

    write_report(make_report_df(1, 2), str(tmp_path), ["part"])
    original_files = list_data_files(tmp_path)
    (tmp_path / "_notes.txt").write_text("not the library's")
    report = Report(spark, str(tmp_path), "id bigint, part string", ["part"])
    report.replace(make_report_df(2, 3))
    report.replace(report.read().filter("id = 3"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(3, "p3")]
    (backup_dir,) = (tmp_path / folders.REPLACED_FOLDER).iterdir()
    assert (
        list_data_files(backup_dir) == original_files
        and (tmp_path / "_notes.txt").exists()
    )


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_crash_during_partition_swap_loses_no_data(spark, tmp_path, monkeypatch, moves):
    def open_table():
        return DayPartitionedTable(spark, str(tmp_path), READING_SCHEMA, "time")

    def move_or_crash(*args):
        if next(allowed_moves, None) is None:
            raise RuntimeError("planned crash")
        original_move(*args)

    open_table().append(
        make_dataframe(
            spark, READING_SCHEMA, [(1, at(0)), (2, at(SECONDS_PER_DAY)), (3, None)]
        ),
        0,
    )
    original_move = folders.move
    allowed_moves = iter(range(moves))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned crash"
    ):
        patch.setattr(folders, "move", move_or_crash)
        open_table().exchange(
            make_dataframe(spark, READING_SCHEMA, [(3, None)]),
            make_dataframe(spark, READING_SCHEMA, [(3, at(SECONDS_PER_DAY))]),
        )
    assert collect_sorted_rows(open_table().read()) == [
        (1, at(0)),
        (2, at(SECONDS_PER_DAY)),
        (3, at(SECONDS_PER_DAY)),
    ]


def test_replayed_batch_appends_only_missing_partitions(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path), READING_SCHEMA, "time")
    rows = [(1, at(-1)), (2, at(0))]
    table.append(make_dataframe(spark, READING_SCHEMA, rows[:1]), 4)
    table.append(make_dataframe(spark, READING_SCHEMA, rows), 4)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id", "time") == rows


def test_retention_does_not_rewrite_unexpired_partitions(spark, tmp_path, configure):
    configure(settings.STATE_DIR, tmp_path / "state")
    store_dir = tmp_path / "state" / "metric-store" / "metric_samples"
    inbox = Inbox(spark, tmp_path / "metric_samples.parquet", "metric_samples")

    def ingest_and_apply_retention(*sample_times):
        inbox.land(("j", "i", "m", [], at(seconds)) for seconds in sample_times)
        retained_df = metrics_retain(spark, str(tmp_path), retention=timedelta(days=3))
        return [
            (sample_ts - at(0)).total_seconds()
            for (sample_ts,) in collect_sorted_rows(retained_df, "sample_ts")
        ]

    assert (
        len(
            ingest_and_apply_retention(
                0,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 5,
                SECONDS_PER_DAY + 5,
                2 * SECONDS_PER_DAY,
            )
        )
        == 5
    )
    files_before = list_data_files(store_dir)
    assert ingest_and_apply_retention(4 * SECONDS_PER_DAY + 5) == [
        SECONDS_PER_DAY + 5,
        SECONDS_PER_DAY + 5,
        2 * SECONDS_PER_DAY,
        4 * SECONDS_PER_DAY + 5,
    ]
    files_after = list_data_files(store_dir)
    assert get_partition_days(files_before & files_after) == {
        "2025-03-05"
    } and "2025-03-03" not in get_partition_days(files_after)
    assert (
        len(ingest_and_apply_retention()) == 4
        and list_data_files(store_dir) == files_after
    )


def test_fully_expired_topic_partition_preserves_end_offset(spark, tmp_path, configure):
    configure(settings.STATE_DIR, tmp_path / "state")
    Inbox(spark, tmp_path / "offset_commits.parquet", "offset_commits").land([])
    records_inbox = Inbox(spark, tmp_path / "topic_records.parquet", "topic_records")
    records_inbox.land(
        [
            ("t", 0, 6, None, None, None, at(0)),
            ("t", 1, 0, None, None, None, at(8 * SECONDS_PER_DAY)),
        ]
    )
    assert collect_sorted_rows(topic_expire(spark, str(tmp_path)))[0] == (
        "t",
        0,
        1,
        0,
        7,
        7,
        0,
        0,
    )
    second_run_rows = collect_sorted_rows(
        topic_expire(spark, str(tmp_path), as_of=at(20 * SECONDS_PER_DAY))
    )
    assert second_run_rows == [("t", 0, 0, 0, 7, 7, 0, 0), ("t", 1, 1, 0, 1, 1, 0, 0)]


def test_new_price_does_not_read_or_rewrite_old_partitions(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))

    def load_prices(*days):
        pages = [
            (
                day,
                "products",
                at(day * SECONDS_PER_DAY),
                json.dumps([{"id": "1", "price": day}]),
            )
            for day in days
        ]
        history.load(make_dataframe(spark, "catalog_pages", pages))

    load_prices(0, 1, 2)
    files_before = list_data_files(tmp_path / "periods")
    corrupt_files(tmp_path / "quotes")
    load_prices(3)
    assert get_partition_days(files_before - list_data_files(tmp_path / "periods")) == {
        "open"
    }
    assert collect_sorted_rows(history.read(), "price_cents") == [
        (0,),
        (100,),
        (200,),
        (300,),
    ]


def test_new_outage_does_not_read_or_rewrite_old_partitions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", "scrape_bodies")
    tracker = OutageTracker(spark, str(tmp_path / "job"))

    def ingest_scrapes(*days):
        scrape_times = [
            day * SECONDS_PER_DAY + second for day in days for second in range(4)
        ]
        inbox.land(
            (n, "j", "i", at(n), 10, 200 if n % 4 == 3 else 500) for n in scrape_times
        )
        tracker.drain(inbox.stream())

    ingest_scrapes(0, 1)
    files_before = list_data_files(tmp_path / "job" / "outages")
    for table_name in ("failures", "successes"):
        corrupt_files(tmp_path / "job" / table_name / "day=2025-03-03")
    ingest_scrapes(2)
    assert files_before < list_data_files(tmp_path / "job" / "outages")
    assert collect_sorted_rows(tracker.result(), "first_scrape_id") == [
        (0,),
        (SECONDS_PER_DAY,),
        (2 * SECONDS_PER_DAY,),
    ]


def test_user_totals_read_only_ledger_partitions_in_batch(spark, tmp_path):
    body = '{"productId": "1", "userId": "1", "quantity": 2}'
    inbox = Inbox(spark, tmp_path / "inbox", "order_requests")
    inbox.land((day, at(day * SECONDS_PER_DAY), body) for day in range(3))
    totals = UserTotals(spark, str(tmp_path / "job"))
    totals.drain(inbox.stream())
    corrupt_files(tmp_path / "job" / "ledger" / "day=2025-03-04")
    inbox.land([(0, at(0), body), (9, at(2 * SECONDS_PER_DAY), body)])
    totals.drain(inbox.stream())
    assert collect_sorted_rows(totals.result(), "order_count") == [(4,)]


def test_delivery_monitor_prunes_arrival_partitions_outside_batch_window(
    spark, tmp_path
):
    table_names = "send_attempts", "topic_records"
    sends_inbox, records_inbox = (
        Inbox(spark, tmp_path / name, name) for name in table_names
    )
    records_inbox.land(
        ("t", 0, day, None, None, None, at(day * SECONDS_PER_DAY), 1, day)
        for day in (0, 2)
    )
    monitor = DeliveryMonitor(spark, str(tmp_path / "job"))
    monitor.drain(sends_inbox.stream(), records_inbox.stream())
    corrupt_files(tmp_path / "job" / "arrivals" / "day=2025-03-03")
    sends_inbox.land(
        (1, producer_seq, "t", at(2 * SECONDS_PER_DAY - 1)) for producer_seq in (2, 3)
    )
    monitor.drain(sends_inbox.stream(), records_inbox.stream())
    assert collect_sorted_rows(monitor.result(), "producer_seq") == [(3,)]
