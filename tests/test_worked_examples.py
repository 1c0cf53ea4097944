"""Test jobs against hand-computed results, using small inputs on both sides of each boundary."""

import json
import math
from datetime import date

import pytest

from recordflow.plans.index import all_jobs
from tests.support import (
    arrow_table,
    assert_tables_equal,
    at,
    side_by_side,
    write_tables,
)

HOUR, DAY = 3600, 86_400
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def record(
    partition, offset, stored=0, sent=None, key=None, value=None, send=(None, None)
):
    return (
        "t",
        partition,
        offset,
        key,
        value,
        None if sent is None else at(sent),
        at(stored),
        *send,
    )


def samples(metric, points, *labels, instance="i"):
    return [
        ("j", instance, metric, list(labels), at(seconds), value)
        for seconds, value in points
    ]


def make_histogram_bucket_rows(seconds, bucket_counts, instance="i"):
    metric = "request_latency_seconds_bucket"
    return [
        ("j", instance, metric, [f'le="{le}"'], at(seconds), count)
        for le, count in bucket_counts.items()
    ]


def make_scrape_row(seconds, status=200, *values):
    metric_names = "requests_total request_errors_total".split()
    metric_names += ["request_latency_seconds_sum", "request_latency_seconds_count"]
    body = "\n".join(f"{name} {value}" for name, value in zip(metric_names, values))
    return seconds, "j", "i", at(seconds), 10, status, body


def make_offset_commit_rows(*commits):
    return [
        (n, group, "t", partition, offset, at(seconds))
        for n, (group, partition, offset, seconds) in enumerate(commits, 1)
    ]


def polls(*poll_results):
    return [
        (1, seq, "g", at(seconds), "t", 0, *rest)
        for seq, (seconds, *rest) in enumerate(poll_results)
    ]


def order(request_id, seconds, product_id="1", quantity=1, user="1"):
    body = {"productId": product_id, "userId": user, "quantity": quantity}
    return request_id, at(seconds), json.dumps(body)


def make_price_snapshot_row(seconds, price):
    return seconds, "products", at(seconds), json.dumps([{"id": "1", "price": price}])


def example(expected, **tables):
    return tables, expected


SPARSE_LOG = [record(0, offset, stored=10 * offset) for offset in (5, 6, 9)]
DEPTHS = list(enumerate([8, 9, 9, 10, 10, 10, 11, 11, 15, 16]))

EXAMPLES = {
    "metrics_health": example(
        metric_samples=samples(
            "up", [(0, 1), (0, 0), (8, 1), (9, 1), (299, 0), (300, 1)]
        )
        + samples("up", [(310, 2)]),
        expected=[("j", "i", at(0), 4, 0.75, False), ("j", "i", at(300), 1, 1.0, True)],
    ),
    "metrics_error_rate": example(
        metric_samples=samples(
            "request_errors_total",
            [(0, 10), (10, 15), (20, 3), (30, math.nan), (59, 8), (60, 14), (60, 9)],
        ),
        expected=[
            ("j", "i", "", at(0), 13, 13 / 60, 1),
            ("j", "i", "", at(60), 6, 0.1, 0),
        ],
    ),
    "metrics_latency": example(
        metric_samples=make_histogram_bucket_rows(0, {0.1: 50, 0.5: 90, "+Inf": 100})
        + make_histogram_bucket_rows(0, {1: 5}, "k")
        + make_histogram_bucket_rows(1, {1: 20, 3: 100, "+Inf": 99}, "k"),
        expected=[
            *(
                ("j", "i", "", pct, 100, latency)
                for pct, latency in {50: 0.1, 90: 0.5, 99: 0.5}.items()
            ),
            *(
                ("j", "k", "", pct, 100, latency)
                for pct, latency in {50: 1.75, 90: 2.75, 99: 2.975}.items()
            ),
        ],
    ),
    "fleet_latency_hourly": example(
        metric_samples=make_histogram_bucket_rows(0, {1: 10, 2: 10, "+Inf": 10})
        + make_histogram_bucket_rows(HOUR, {1: 50, 2: 60, "+Inf": 60})
        + make_histogram_bucket_rows(0, {1: 900, 2: 900, "+Inf": 900}, "restarted")
        + make_histogram_bucket_rows(HOUR, {1: 40, 2: 50, "+Inf": 50}, "restarted"),
        expected=[("j", at(HOUR), 100, 1.95)],
    ),
    "monitoring_dashboard": example(
        scrape_bodies=[
            *[make_scrape_row(0, 200, 100, 1, 5, 100)] * 2,
            make_scrape_row(60, 200, 140, 3, 7, 120),
            make_scrape_row(120, 500, 999),
            make_scrape_row(HOUR - 1, None),
            make_scrape_row(HOUR, 200, 10, 3, 7, 120),
        ],
        expected=[
            ("j", "i", at(0), 4, 0.5, 40, 2, 0.05, 0.1),
            ("j", "i", at(HOUR), 1, 1, 10, 0, 0, None),
        ],
    ),
    "series_cardinality": example(
        metric_samples=samples("m", [(0, 1), (DAY, 1)], 'a="1"', 'b="2"')
        + samples("m", [(0, 2), (5, 2)], 'b="2"', 'a="1"')
        + samples("m", [(DAY - 1, 1)])
        + samples("m", [(DAY, None)], instance="k"),
        expected=[("j", "m", MONDAY, 2, 2, 3), ("j", "m", TUESDAY, 2, 1, 2)],
    ),
    "scrape_gaps": example(
        scrape_bodies=[
            make_scrape_row(0),
            make_scrape_row(15),
            make_scrape_row(31, 500),
            make_scrape_row(31, 500),
            make_scrape_row(56),
        ],
        expected=[(15, "j", "i", at(15), at(31), 1), (31, "j", "i", at(31), at(56), 2)],
    ),
    "metric_anomalies": example(
        metric_samples=samples("queue_depth", DEPTHS)
        + samples("queue_depth", DEPTHS[1:], instance="too few"),
        expected=[("j", "i", "", at(9), 16, 10, 1)],
    ),
    "disk_growth_forecast": example(
        metric_samples=samples(
            "disk_used_bytes", [(0, 100), (HOUR, 300), (2 * HOUR, 200)]
        )
        + samples("disk_used_bytes", [(0, 1), (0, 2)], instance="one sample"),
        expected=[("j", "i", "", 3, 50, at(26 * HOUR), 1450)],
    ),
    "consumer_lag": example(
        topic_records=SPARSE_LOG,
        offset_commits=make_offset_commit_rows(
            *(
                (group, 0, offset, 0)
                for group, offset in zip("aabcd", [9, 6, 10, 11, 4])
            ),
            ("e", 1, 3, 0),
        ),
        expected=[
            ("a", "t", 0, 6, 10, 4, 2, at(60), "behind"),
            ("b", "t", 0, 10, 10, 0, 0, None, "current"),
            ("c", "t", 0, 11, 10, 0, 0, None, "ahead"),
            ("d", "t", 0, 4, 10, 6, 3, at(50), "expired"),
            ("e", "t", 1, 3, None, None, 0, None, "no_records"),
        ],
    ),
    "consumer_lag_history": example(
        topic_records=[record(0, 0, 10), record(0, 1, 20), record(0, 7, HOUR)],
        offset_commits=make_offset_commit_rows(("a", 0, 1, 30), ("a", 1, 5, HOUR)),
        expected=[("a", "t", at(HOUR), 1, 1, 1), ("a", "t", at(2 * HOUR), 2, 7, 7)],
    ),
    "positions_at_time": example(
        topic_records=[
            *(
                record(0, offset, sent=sent)
                for offset, sent in {0: -1, 1: 0, 3: DAY, 4: 20}.items()
            ),
            record(1, 4, stored=DAY),
        ],
        expected=[
            ("t", 0, MONDAY, 1, 3),
            ("t", 0, TUESDAY, 3, 2),
            ("t", 1, MONDAY, 5, 0),
            ("t", 1, TUESDAY, 5, 0),
        ],
    ),
    "commit_rewinds": example(
        topic_records=SPARSE_LOG,
        offset_commits=make_offset_commit_rows(
            *(("a", 0, offset, 0) for offset in (9, 9, 5, 10))
        ),
        expected=[(3, "a", "t", 0, at(0), 9, 5, 2)],
    ),
    "consumption_audit": example(
        topic_records=[record(0, offset) for offset in (2, 4, 6, 7)],
        poll_results=polls((0, 1), (0, 2), (0, 2), (0, 4, "TIMED_OUT"), (0, 6)),
        expected=[("g", "t", 0, 4, 1, 6, 1, 1)],
    ),
    "end_to_end_latency": example(
        topic_records=[
            *(record(0, offset, sent=10) for offset in range(3)),
            record(0, 3),
        ],
        poll_results=polls((9, 0), (12, 1), (99, 1), (15, 2), (20, 3)),
        expected=[("g", "t", MONDAY, 3, 2_000_000, 5_000_000, 5_000_000)],
    ),
    "reader_stalls": example(
        poll_results=polls((0, 0), (300, 1), (601, 2)),
        expected=[(1, 2, "g", at(601), at(300), 301_000_000)],
    ),
    "produced_totals": example(
        send_attempts=[
            *[(1, 0, "t", at(0), 5)] * 2,
            (1, 1, "t", at(0), None, "all", "TIMED_OUT"),
            (2, 0, "t", at(0), 7),
            (3, 0, "T", at(0), None),
        ],
        expected=[("t", 3, 2, 1, 12), ("T", 1, 1, 0, 0)],
    ),
    "undelivered_count": example(
        send_attempts=[
            *((1, seq, "t", at(seq)) for seq in range(3)),
            (2, 0, "t", at(0)),
        ],
        topic_records=[
            record(0, 0, 12, send=(1, 0)),
            record(0, 1, 12.000001, send=(1, 1)),
            record(0, 2, 0, send=(2, 0)),
        ],
        expected=[(1, 3, 2, 1, True), (2, 1, 0, 0, False)],
    ),
    "dedupe_retries": example(
        topic_records=[
            record(1, 0, 5, value=b"a", send=(1, 0)),
            record(0, 4, 5, value=b"b", send=(1, 0)),
            record(0, 3, DAY, value=b"c", send=(1, 0)),
            *(record(0, offset, send=(1, None)) for offset in (5, 6)),
        ],
        expected=[
            ("t", 0, 4, 1, 0, "62", 3),
            *(("t", 0, offset, 1, None, None, 1) for offset in (5, 6)),
        ],
    ),
    "producer_order_audit": example(
        topic_records=[
            *(
                record(0, offset, send=(1, seq))
                for offset, seq in enumerate([0, 3, 1, 3])
            ),
            record(1, 9, send=(1, 0)),
        ],
        expected=[("t", 1, 5, 3, 2, 1, 1)],
    ),
    "sender_clock_skew": example(
        topic_records=[
            *(
                record(0, offset, sent=skew, send=(1, offset))
                for offset, skew in enumerate([61, 500, -3])
            ),
            record(1, 0, sent=-60, send=(2, 0)),
        ],
        expected=[(1, 3, 61_000_000, True), (2, 1, -60_000_000, False)],
    ),
    "partition_skew": example(
        topic_records=[
            *(
                record(0, offset, key=key)
                for offset, key in enumerate([b"b", b"b", b"a", b"a", None, b"c"])
            ),
            *(record(1, offset, key=key) for offset, key in enumerate([b"a", None])),
        ],
        expected=[("t", 0, 1.5, "61", 2, 1)],
    ),
    # The CRC-32 of "0" is 17 modulo 48, and that of "2" is 13.
    "partition_count_advice": example(
        topic_records=[
            record(0, offset, key=key)
            for offset, key in enumerate([*[b"0"] * 3, b"2", None])
        ],
        expected=[
            ("t", 1, 1, 4, 3, 1),
            *(("t", n, 2, 3, 3, 0.75 * n) for n in (3, 6, 12, 24, 48)),
        ],
    ),
    "positions_translate": example(
        topic_records=[
            record(0, 0, 0, key=b"0"),
            record(1, 0, 1, key=b"0"),
            record(0, 1, 2, key=b"0"),
            record(1, 1, 3, key=b"2"),
        ],
        offset_commits=make_offset_commit_rows(("a", 0, 2, 0)),
        expected=[("a", "t", 2, 1, 1, 1), ("a", "t", 1, 0, 1, 0)],
    ),
    "late_records": example(
        topic_records=[
            record(0, offset, sent=sent)
            for offset, sent in enumerate([1000, 400, None, 399])
        ],
        expected=[("t", 0, 3, at(399), at(1000), 601_000_000)],
    ),
    "topic_describe": example(
        topic_records=[
            record(0, 3, key=b"a", value=b"xyz"),
            record(0, 7, key=b""),
            record(0, 8, value=b"v"),
            record(0, 9, key=b"a"),
        ],
        expected=[("t", 0, 4, 3, 10, 2, 2, 4)],
    ),
    "field_presence": example(
        topic_records=[record(0, 0, key=b"", value=b" "), record(0, 1, value=b"")],
        expected=[
            ("t", 0, 0, True, False, True, True),
            ("t", 0, 1, False, False, True, False),
        ],
    ),
    "topic_dump": example(
        topic_records=[record(2, 7, sent=0.0019, key=b"", value=b"hi")],
        expected=[
            (
                *("t", 2, 7),
                "Received message #0\n  Topic: t\n  Partition: 2\n  Offset: 7\n"
                "  Timestamp: 1740960000001\n  Payload: hi",
            )
        ],
    ),
    "topic_compact": example(
        topic_records=[
            record(0, 0, DAY, key=b"a", value=b"deleted long ago"),
            record(0, 1, -1, key=b"a"),
            record(0, 2, 5, key=b"", value=b"deleted lately"),
            record(0, 3, 0, key=b""),
            record(0, 4, -9),
            record(1, 0, -9, key=b"a", value=b""),
        ],
        expected=[
            ("t", 0, 3, None, at(0), None, None, "", None),
            ("t", 0, 4, None, at(-9), None, None, None, None),
            ("t", 1, 0, None, at(-9), None, None, "61", ""),
        ],
    ),
    "topic_expire": example(
        topic_records=[
            *(
                record(0, offset, stored)
                for offset, stored in {1: -DAY, 3: -1, 5: 0, 6: -DAY}.items()
            ),
            record(0, 7, 7 * DAY),
            record(1, 4, -1),
        ],
        offset_commits=make_offset_commit_rows(
            ("a", 0, 2, 0), ("b", 0, 3, 0), ("c", 0, 4, 0)
        ),
        expected=[("t", 0, 2, 3, 5, 8, 2, 1), ("t", 1, 1, 0, 5, 5, 0, 0)],
    ),
    "shop_daily_revenue": example(
        catalog_pages=[
            make_price_snapshot_row(10, 19.99),
            make_price_snapshot_row(DAY, 0.125),
        ],
        order_requests=[
            order(1, 9),
            *[order(2, 10, quantity=2)] * 2,
            order(3, DAY, quantity=3),
        ],
        expected=[(MONDAY, "1", 2, 3, 1, 3998), (TUESDAY, "1", 1, 3, 0, 39)],
    ),
    "shop_top_products": example(
        order_requests=[
            *(order(n, 0, str(n)) for n in range(11)),
            order(11, 0, "9", user="2"),
        ],
        expected=[
            (MONDAY, 1, "9", 2, 2),
            *(
                (MONDAY, rank, product_id, 1, 1)
                for rank, product_id in enumerate("0 1 10 2 3 4 5 6 7".split(), 2)
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_example(name):
        tables, expected = EXAMPLES[name]
        result_df = all_jobs()[name](spark, write_tables(base_dir / name, **tables))
        return result_df.toArrow(), arrow_table(
            result_df.schema.toNullable().toDDL(), expected
        )

    with side_by_side(request, run_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(request, results, name):
    assert_tables_equal(*results[request.node.name].result())
