"""Test handlers, bounded reads, error modes and serializers against plain Python equivalents."""

import struct
import zlib
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from recordflow import settings
from recordflow.operators.backlog import plan_fetches
from recordflow.operators.handlers import StatefulRecordHandler, StatelessRecordHandler
from recordflow.operators.polls import PollError, split_errors
from recordflow.operators.records import sort_by_partition_offset
from recordflow.operators.serde import Serde
from recordflow.plans.payloads.jobs import custom_serde, utf8_transcode
from recordflow.plans.readers.jobs import (
    backlog_catch_up,
    bounded_read,
    read_from_positions,
)
from recordflow.plans.topics.jobs import each_record_in_order
from recordflow.schemas import (
    RECORD_ID_COLUMNS,
    GROUP_PARTITION_KEY,
    TOPIC_PARTITION_KEY,
    POSITION_SCHEMA,
    RECORD_SCHEMA,
)
from recordflow.sources.tables import read_table
from tests.support import (
    at,
    collect_dicts,
    make_dataframe,
    group_rows,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
)


@pytest.fixture(params=["whole", "cut"])
def whole_or_cut(request):
    if request.param == "cut":
        request.getfixturevalue("as_if_large")


def sort_by_offset(rows):
    return sorted(rows, key=lambda row: row["record_offset"])


def test_checksums_are_cumulative_per_partition(spark, odd_data, whole_or_cut):
    expected = []
    log = sort_by_offset(read_table_rows(odd_data, "topic_records"))
    for partition, records in group_rows(log, *TOPIC_PARTITION_KEY).items():
        concatenated = b""
        for index, record in enumerate(records):
            concatenated += record["record_value"] or b""
            expected.append(
                (*partition, record["record_offset"], index, zlib.crc32(concatenated))
            )
    assert collect_sorted_rows(each_record_in_order(spark, odd_data)) == sort_rows(
        expected
    )


def test_stateful_handler_processes_each_partition_in_offset_order(
    spark, odd_data, as_if_large
):
    def deduplicate_by_key(seen_keys, record):
        if record["record_key"] in seen_keys:
            return seen_keys, None
        seen_keys.add(record["record_key"])
        return seen_keys, record

    schema = "topic string, partition_id bigint, record_offset bigint"
    handler = StatefulRecordHandler(deduplicate_by_key, schema, initial=set())
    records_by_key = group_rows(
        sort_by_offset(read_table_rows(odd_data, "topic_records")),
        *TOPIC_PARTITION_KEY,
        "record_key",
    )
    expected = [
        (*key[:2], records[0]["record_offset"])
        for key, records in records_by_key.items()
    ]
    assert collect_sorted_rows(
        each_record_in_order(spark, odd_data, handler=handler)
    ) == sort_rows(expected)


def test_stateless_handler_splits_topic_partition_across_tasks(
    spark, odd_data, as_if_large
):
    def add_task_id(record):
        return {**record, "task": TaskContext.get().partitionId()}

    schema = "topic string, partition_id bigint, record_offset bigint, task int"
    handler = StatelessRecordHandler(add_task_id, schema)
    rows = collect_sorted_rows(each_record_in_order(spark, odd_data, handler=handler))
    log = read_table(spark, odd_data, "topic_records")
    assert [row[:3] for row in rows] == collect_sorted_rows(log, *RECORD_ID_COLUMNS)
    assert len({(*row[:2], row[3]) for row in rows}) > len({row[:2] for row in rows})


def test_sorts_records_by_partition_and_offset(spark, odd_data):
    records = read_table(spark, odd_data, "topic_records").select(*RECORD_ID_COLUMNS)
    assert list(
        map(tuple, sort_by_partition_offset(records).collect())
    ) == collect_sorted_rows(records)


def greedy_reads(pending, max_records, max_bytes):
    rows = []
    for group_partition, records in group_rows(
        sort_by_offset(pending), *GROUP_PARTITION_KEY
    ).items():
        fetches = [[]]
        for record in records:
            total_bytes = (
                sum(fetched["size"] for fetched in fetches[-1]) + record["size"]
            )
            if fetches[-1] and (
                len(fetches[-1]) == max_records or total_bytes > max_bytes
            ):
                fetches.append([])
            fetches[-1].append(record)
        for fetch_no, fetch in enumerate(fetches, 1):
            offsets = fetch[0]["record_offset"], fetch[-1]["record_offset"] + 1
            rows.append(
                (
                    *group_partition,
                    fetch_no,
                    *offsets,
                    len(fetch),
                    sum(r["size"] for r in fetch),
                )
            )
    return sort_rows(rows)


def test_backlog_is_packed_greedily_into_fetches(spark, odd_data, whole_or_cut):
    pending = collect_dicts(read_from_positions(spark, odd_data))
    sized_records = [
        {**record, "size": len(record["value_hex"] or "") // 2} for record in pending
    ]
    assert collect_sorted_rows(backlog_catch_up(spark, odd_data)) == greedy_reads(
        sized_records, 500, 16384
    )


@pytest.mark.parametrize("limits", [(1, 100), (3, 0), (5, 12), (40, 60), (400, 10**9)])
def test_plans_fetches_across_span_and_batch_boundaries(
    spark, as_if_large, configure, limits
):
    configure(settings.ROWS_PER_SPAN.name, 40)
    rng = Random(2)
    log = [
        {"topic": "t", "partition_id": 0, "record_offset": offset}
        | {
            "size": (size := rng.choice([0, 0, 0, 1, 2, 6, 12, 70])),
            "record_value": b"x" * size,
        }
        for offset in rng.sample(range(5000), 1200)
    ]
    start_offsets = [0, 0, log[0]["record_offset"], *rng.sample(range(5000), 9), 5000]
    positions = [
        (f"g{index}", "t", 0, start) for index, start in enumerate(start_offsets)
    ]
    pending = [
        {"group_id": group, **record}
        for group, _, _, start in positions
        for record in log
        if record["record_offset"] >= start
    ]
    fetches = plan_fetches(
        make_dataframe(spark, RECORD_SCHEMA, log),
        make_dataframe(spark, POSITION_SCHEMA, positions),
        *limits,
    )
    assert collect_sorted_rows(fetches) == greedy_reads(pending, *limits)


def test_bounded_read_is_prefix_of_longer_read(spark, odd_data):
    longer = bounded_read(spark, odd_data, limit=5000)
    shorter = bounded_read(spark, odd_data, limit=17)
    assert collect_sorted_rows(shorter) == collect_sorted_rows(
        longer.filter("batch_index < 17")
    )


def test_poll_errors_are_skipped_or_raised_depending_on_mode(spark):
    polls = make_dataframe(
        spark,
        "poll_results",
        [
            (1, 0, "g", at(0), "t", 0, 7, None),
            (1, 1, "g", at(0), "t", 0, 8, "PARTITION_EOF"),
            (1, 2, "g", at(0), None, None, None, "TRANSPORT"),
            (1, 3, "g", at(0), "t", 0, 8, None),
        ],
    )
    valid_rows = collect_sorted_rows(
        split_errors(polls, "skip"), "poll_no", "ordinal", "after_error"
    )
    assert valid_rows == [(0, 0, False), (3, 1, True)]
    assert split_errors(polls.filter("poll_no < 2"), "fail").count() == 1
    with pytest.raises(PollError, match="poll 2 of run 1: 'TRANSPORT'"):
        split_errors(polls, "fail")


def test_strict_transcoding_raises_on_invalid_utf8(spark, odd_data):
    with pytest.raises(PySparkException, match="INVALID_UTF8"):
        utf8_transcode(spark, odd_data, fail_on_invalid=True).collect()


def test_python_serde_matches_built_in_serde(spark, odd_data):
    def dumps(draft):
        payload = b""
        for text in (draft["user_name"], draft["item_name"]):
            encoded = (text or "").encode()
            payload += struct.pack(">i", -1 if text is None else len(encoded)) + encoded
        quantity = draft["quantity"]
        return payload + (
            b"\0" if quantity is None else struct.pack(">bq", 1, quantity)
        )

    def loads(payload):
        draft = {}
        for name in ("user_name", "item_name"):
            (length,) = struct.unpack_from(">i", payload)
            draft[name] = None if length < 0 else payload[4 : 4 + length].decode()
            payload = payload[4 + max(length, 0) :]
        return {
            **draft,
            "quantity": struct.unpack(">q", payload[1:])[0] if payload[0] else None,
        }

    serde = Serde.from_python(
        dumps, loads, "user_name string, item_name string, quantity bigint"
    )
    expected = custom_serde(spark, odd_data)
    assert collect_sorted_rows(
        custom_serde(spark, odd_data, serde=serde)
    ) == collect_sorted_rows(expected)
