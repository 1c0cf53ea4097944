"""Round-trip tests for jobs whose exact output is unspecified."""

import json
import math
import uuid
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from recordflow.plans.delivery.jobs import publish_once
from recordflow.plans.messaging import jobs as messaging
from recordflow.plans.shop.jobs import shop_catalog_export
from recordflow.plans.topics.jobs import topic_append
from tests.support import (
    at,
    collect_dicts,
    group_rows,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


@pytest.fixture
def drafts(odd_data):
    return sorted(
        read_table_rows(odd_data, "order_drafts"), key=lambda draft: draft["draft_id"]
    )


def test_random_purchases_are_uniform_and_independent(spark, odd_data):
    count = 6000
    rows = collect_sorted_rows(
        messaging.purchases_generate(spark, odd_data, count=count)
    )
    assert [row[:2] for row in rows] == [(seq, "purchases") for seq in range(count)]
    pair_counts = Counter(row[2:] for row in rows)
    assert len(pair_counts) == 30
    assert all(
        abs(observed - count / 30) < 5 * math.sqrt(count / 30)
        for observed in pair_counts.values()
    )
    repeat_count = sum(
        previous[2] == current[2] for previous, current in pairwise(rows)
    )
    assert abs(repeat_count - count / 6) < 5 * math.sqrt(count / 6)


def test_random_purchases_depend_only_on_the_seed(spark, odd_data, drafts, configure):
    def generate(seed):
        return collect_sorted_rows(
            messaging.purchases_generate(spark, odd_data, users="ab", seed=seed)
        )

    baseline = generate(1)
    assert len(baseline) == len(drafts) and {row[2] for row in baseline} == {"a", "b"}
    configure("spark.sql.leafNodeDefaultParallelism", 3)
    assert generate(1) == baseline != generate(2)


def test_console_lines_round_trip_unkeyed_and_evenly_partitioned(
    spark, tmp_path, as_if_large
):
    texts = {-1: "a\n\n \nb\r\n", 2: "same\n" * 300 + "last", 3: None, 4: "", 5: "\n"}
    inputs = [
        (input_id, "console", None, None, at(0), text)
        for input_id, text in texts.items()
    ]
    stored = messaging.console_round_trip(
        spark, write_tables(tmp_path, console_inputs=inputs)
    )
    expected_lines = {-1: ["a", "", " ", "b\r"], 2: ["same"] * 300 + ["last"], 5: [""]}
    rows = collect_sorted_rows(stored)
    assert [row[:4] for row in rows] == [
        (input_id, line_no, line, True)
        for input_id, lines in expected_lines.items()
        for line_no, line in enumerate(lines)
    ]
    for partition in range(3):
        offsets = [row[5] for row in rows if row[4] == partition]
        assert offsets == list(range(len(offsets))) and len(offsets) >= len(rows) / 5


def test_lines_publish_reads_text_files_from_directory(spark, odd_data, tmp_path):
    (tmp_path / "typed.txt").write_text("first\n\nsecond\nthird\n")
    stored = messaging.lines_publish(spark, odd_data, text_folder=str(tmp_path))
    assert collect_sorted_rows(stored.drop("input_id")) == [
        ("0", "first", "test-topic", 2, 0),
        ("1", "second", "test-topic", 2, 1),
        ("2", "third", "test-topic", 1, 0),
    ]


def test_food_orders_round_trip_in_order_with_deterministic_ids(
    spark, odd_data, drafts, as_if_large
):
    rows = collect_sorted_rows(messaging.food_orders_publish(spark, odd_data))
    assert [(row[0], *row[2:]) for row in rows] == [
        (
            draft["draft_id"],
            draft["user_name"],
            draft["item_name"],
            draft["quantity"],
            0,
            offset,
        )
        for offset, draft in enumerate(drafts)
    ]
    assert len({row[1] for row in rows}) == len(drafts)
    assert all(uuid.UUID(row[1]).version == 4 for row in rows)
    assert collect_sorted_rows(messaging.food_orders_publish(spark, odd_data)) == rows


def test_posts_round_trip_regardless_of_session_time_zone(spark, odd_data, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    stored = {
        row[0]: row[1:]
        for row in collect_sorted_rows(messaging.posts_publish(spark, odd_data))
    }
    posts = read_table_rows(odd_data, "post_drafts")
    assert len(stored) == len(posts)
    for post in posts:
        timestamp = post["written_at"] and post["written_at"].isoformat(
            timespec="seconds"
        )
        expected_fields = [
            ("author", post["author"]),
            ("content", post["post_text"]),
            ("created_at", timestamp),
        ]
        value_text, *decoded = stored[post["post_id"]]
        assert list(json.loads(value_text).items()) == expected_fields
        assert decoded == [value for _, value in expected_fields]


def test_publisher_interrupted_after_write_stores_each_draft_once(
    spark, odd_data, drafts
):
    expected, end_offsets = [], Counter()
    for draft in drafts:
        key = draft["user_name"]
        partition = (draft["draft_id"] if key is None else zlib.crc32(key.encode())) % 3
        expected.append(
            (
                draft["draft_id"],
                key,
                draft["item_name"],
                partition,
                end_offsets[partition],
            )
        )
        end_offsets[partition] += 1
    assert collect_sorted_rows(publish_once(spark, odd_data)) == expected


def test_append_to_empty_topic_writes_to_partition_0(spark, tmp_path, drafts):
    appended = topic_append(
        spark, write_tables(tmp_path, order_drafts=drafts[:-1]), batches=3
    )
    expected = [
        (draft["draft_id"], 0, offset) for offset, draft in enumerate(drafts[:-1])
    ]
    assert collect_sorted_rows(appended) == expected


def test_exported_pages_contain_each_product_once(spark, odd_data):
    parts = sorted(
        read_table_rows(odd_data, "part"), key=lambda part: part["p_partkey"]
    )
    expected = group_rows(
        ({"page": part["p_partkey"] // 100, **part} for part in parts), "page"
    )
    pages = collect_dicts(shop_catalog_export(spark, odd_data))
    assert sort_rows((page["page_no"],) for page in pages) == list(expected)
    for page in pages:
        page_parts = expected[page["page_no"],]
        ids = [part["p_partkey"] for part in page_parts]
        assert (page["entries"], page["first_id"], page["last_id"]) == (
            len(ids),
            ids[0],
            ids[-1],
        )
        for entry, part in zip(json.loads(page["body_text"]), page_parts, strict=True):
            price = part["p_retailprice"]
            price = price if price is not None and math.isfinite(price) else None
            expected_fields = [
                ("id", str(part["p_partkey"])),
                ("name", part["p_name"]),
                ("price", price),
            ]
            assert list(entry.items()) == expected_fields
