"""Tests for consumer starting offsets, progress across restarts and predicate pushdown."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from recordflow import settings
from recordflow.loaders.positions import PositionTable
from recordflow.operators import offset_filters
from recordflow.operators.positions import read_from_offsets, filter_unconsumed
from recordflow.plans import running
from recordflow.plans.index import load_reference_sql
from recordflow.plans.messaging.jobs import food_orders_track, purchases_consume
from recordflow.plans.payloads.jobs import topic_convert_stream
from recordflow.plans.readers import jobs
from recordflow.plans.topics.jobs import topics_subscribe
from recordflow.schemas import POSITION_SCHEMA
from recordflow.sources.tables import read_topic
from recordflow.streaming.conversion import TopicConverter
from recordflow.streaming.groups import ConsumerGroupFanOut
from tests.support import (
    Inbox,
    assert_tables_equal,
    at,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def state(configure, tmp_path):
    configure(settings.STATE_DIR, tmp_path / "state")
    return tmp_path / "state"


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory for per-table landing directories under ``tmp_path``."""
    return lambda table: Inbox(spark, tmp_path / f"{table}.parquet", table)


def record(partition, offset, value=b"v", topic="t", seconds=0):
    return topic, partition, offset, b"k", value, None, at(seconds)


def test_start_positions_does_not_rewind_advanced_positions(spark, sample_data, state):
    expected = run_sql(load_reference_sql(jobs.advance_positions), sample_data)
    assert_tables_equal(jobs.advance_positions(spark, sample_data), expected)
    jobs.start_positions(spark, sample_data)
    stored = PositionTable(spark, str(state / "positions")).read()
    assert_tables_equal(stored, expected.select(stored.columns))
    assert_tables_equal(jobs.advance_positions(spark, sample_data), expected)


def test_only_newer_commit_updates_stored_position(spark, tmp_path, inbox, state):
    commits = inbox("offset_commits")
    polls = inbox("poll_results")
    commits.land([(5, "g", "t", 0, 50)])
    polls.land([])

    def advance_and_collect(*resets):
        stored = jobs.advance_positions(spark, str(tmp_path), resets=resets)
        return collect_sorted_rows(stored, "saved_offset", "next_offset", "basis")

    assert advance_and_collect(("g", "t", 0, 10)) == [(50, 10, "explicit")]
    commits.land([(4, "g", "t", 0, 40)])
    assert advance_and_collect() == [(50, 10, "explicit")]
    commits.land([(6, "g", "t", 0, 20)])
    assert advance_and_collect() == [(20, 20, "kept")]


def test_timed_out_runs_leave_backlog_and_are_marked_unfinished(
    spark, tmp_path, inbox, state
):
    log = inbox("topic_records")
    zero_timeout = timedelta(0)
    for offset in range(5):
        log.land([record(0, offset)])
    partial_totals = jobs.drain_and_resume(
        spark, str(tmp_path), time_limit=zero_timeout, until_done=False
    )
    assert 0 < partial_totals.first().records < 5
    totals = jobs.drain_and_resume(spark, str(tmp_path), time_limit=zero_timeout)
    assert collect_sorted_rows(totals) == [("t", 0, 5, 0, 5, 5)]
    runs = collect_sorted_rows(spark.read.parquet(str(state / "drained-log" / "runs")))
    assert len(runs) > 1 and [run[2] for run in runs] == [False] * (len(runs) - 1) + [
        True
    ]


def test_single_batch_run_finishes_regardless_of_time_limit(
    spark, tmp_path, inbox, state
):
    inbox("topic_records").land([record(0, 0)])
    jobs.drain_and_resume(spark, str(tmp_path), time_limit=timedelta(0))
    assert collect_sorted_rows(
        spark.read.parquet(str(state / "drained-log" / "runs")), "finished"
    ) == [(True,)]


@pytest.mark.parametrize(
    "job, topic",
    [
        (topics_subscribe, "purchases"),
        (purchases_consume, "purchases"),
        (food_orders_track, "orders"),
    ],
)
def test_latest_starting_offsets_persist_across_restarts(
    spark, tmp_path, inbox, state, job, topic
):
    log = inbox("topic_records")
    log.land([record(0, 1, topic=topic)])
    assert job(spark, str(tmp_path), start="latest").collect() == []
    log.land(record(*position, topic=topic) for position in [(0, 0), (0, 2), (1, 0)])
    consumed = job(spark, str(tmp_path), start="latest")
    assert collect_sorted_rows(consumed, "partition_id", "record_offset") == [
        (0, 2),
        (1, 0),
    ]


def test_multi_file_source_restarts_without_copying(
    spark, tmp_path, inbox, monkeypatch
):
    monkeypatch.delattr(running, "deliver")
    log = inbox("topic_records")
    for offset in range(4):
        log.land([record(0, offset, topic="purchases")])
    (log.folder / "1.parquet").rename(log.folder / "1-odd, name.parquet")
    row_counts = []
    original_drain = running.StreamJob.drain

    def drain_and_count(job, *streams):
        original_drain(job, *streams)
        row_counts.append(job.result().count())

    monkeypatch.setattr(running.StreamJob, "drain", drain_and_count)
    purchases_consume(spark, str(tmp_path))
    assert row_counts == [1, 4]


def test_consumer_groups_keep_starting_offsets_as_records_arrive(
    spark, tmp_path, inbox, state
):
    reset_policies = {
        "early": "earliest",
        "late": None,
        "saved": "none",
        "odd": "Latest",
    }
    inbox("subscriptions").land(
        (group, "t", policy) for group, policy in reset_policies.items()
    )
    inbox("offset_commits").land(
        [(1, "saved", "t", 0, 1, at(0)), (2, "saved", "t", 0, 9, at(1))]
    )
    log = inbox("topic_records")
    job_options = {"joined_ago": timedelta(0)}
    log.land([record(0, 0), record(0, 1), record(0, 0, topic="other", seconds=1)])
    jobs.subscriptions_follow_stream(spark, str(tmp_path), **job_options)
    log.land([record(0, 2, seconds=5), record(1, 7, seconds=6)])
    consumed = jobs.subscriptions_follow_stream(spark, str(tmp_path), **job_options)
    assert collect_sorted_rows(
        consumed, "group_id", "partition_id", "record_offset", "basis"
    ) == [
        *(
            ("early", *position, "earliest")
            for position in [(0, 0), (0, 1), (0, 2), (1, 7)]
        ),
        *(("late", *position, "latest") for position in [(0, 2), (1, 7)]),
        *(("saved", *position, "saved") for position in [(0, 1), (0, 2)]),
    ]
    job_dir = state / "followed-subscriptions"
    assert ConsumerGroupFanOut(spark, str(job_dir)).read_by("late").count() == 2
    unread_partitions = spark.read.parquet(str(job_dir / "unread-partitions"))
    assert collect_sorted_rows(unread_partitions) == [
        ("odd", "t", 0),
        ("odd", "t", 1),
        ("saved", "t", 1),
    ]


def test_frames_are_converted_to_text_exactly_once_across_restart(
    spark, tmp_path, inbox
):
    log = inbox("topic_records")
    for offset, value in enumerate(
        [b"\0\0\1\0\x07\xff", b"\xff" * 4, None, b"", b"abc"]
    ):
        log.land([record(0, offset, value, "probe-frames"), record(0, offset)])
    assert collect_sorted_rows(topic_convert_stream(spark, str(tmp_path))) == [
        (0, 0, "published", "6B", b"256:7,255".hex().upper()),
        (0, 1, "published", "6B", b"4294967295:".hex().upper()),
        (0, 2, "published", "6B", None),
        (0, 3, "quarantined", "6B", ""),
        (0, 4, "quarantined", "6B", "616263"),
    ]


def test_decode_and_encode_failures_are_quarantined(spark, tmp_path, inbox):
    log = inbox("topic_records")
    log.land(
        record(2, offset, value) for offset, value in enumerate([b"x", b"300", b"7"])
    )
    job = TopicConverter(
        spark, str(tmp_path / "job"), "t", "new", int, lambda n: bytes([n])
    )
    job.drain(log.stream())
    assert collect_sorted_rows(job.topics.replay()) == [
        ("new", 2, 0, b"k", b"\x07", None, 2)
    ]
    errors = dict(collect_sorted_rows(job.quarantine.read(), "record_value", "error"))
    assert "invalid literal" in errors[b"x"] and "range" in errors[b"300"]


def pushed_filters(df, capsys):
    """Return the filters pushed down to the Parquet scans that read ``record_value``."""
    df.explain("formatted")
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", capsys.readouterr().out
    )
    return " ".join(
        filters for filters, read_schema in scans if "record_value" in read_schema
    )


def test_offset_filters_are_pushed_down(
    spark, sample_data, capsys, configure, monkeypatch
):
    configure("spark.sql.maxMetadataStringLength", 100_000)
    monkeypatch.setattr("recordflow.operators.backlog.stage", lambda df: df)
    records = read_topic(spark, sample_data, "test-topic")
    reader_jobs = jobs.read_from_positions, jobs.backlog_catch_up, jobs.bounded_read
    unconsumed = filter_unconsumed(
        records, make_dataframe(spark, POSITION_SCHEMA, [("g", "test-topic", 0, 5)])
    )
    for df in (unconsumed, *(job(spark, sample_data) for job in reader_jobs)):
        filters = pushed_filters(df, capsys)
        assert "EqualTo(topic," in filters and re.search(
            r"GreaterThan\w*\(record_offset,", filters
        )
    assert "LessThanOrEqual(record_offset," in filters


@pytest.mark.parametrize("max_ranges", [1, 2, 6])
def test_exceeding_max_ranges_widens_filter_without_changing_results(
    spark, monkeypatch, max_ranges
):
    monkeypatch.setattr(offset_filters, "MAX_RANGES", max_ranges)
    partitions = [
        (topic, partition_id) for topic in ("it's", "é\\") for partition_id in range(3)
    ]
    records = make_dataframe(
        spark,
        "topic_records",
        [(*partition, n) for partition in partitions for n in range(8)],
    )
    start_offsets = [
        ("g", *partition, start) for start, partition in enumerate(partitions, 1)
    ]
    positions = make_dataframe(spark, POSITION_SCHEMA, start_offsets)
    expected = sorted(
        (topic, p, n) for _, topic, p, start in start_offsets for n in range(start, 8)
    )
    for pending in (
        read_from_offsets(records, positions),
        filter_unconsumed(records, positions),
    ):
        assert (
            collect_sorted_rows(pending, "topic", "partition_id", "record_offset")
            == expected
        )
    matched_count = records.filter(
        offset_filters.in_offset_ranges(positions, col("next_offset"))
    ).count()
    assert matched_count == {1: 42, 2: 33, 6: 27}[max_ranges]
