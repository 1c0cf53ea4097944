"""Small input tables of edge-case rows. All names, messages and malformed payloads are synthetic.

Values are sampled from short lists to produce duplicate keys and timestamp ties. The tables satisfy
only the guarantees of real input: ID columns are non-null, and rows sharing an ID are identical.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

from tests.support import at

NAN, INFINITY = float("nan"), float("inf")
TEXTS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "zoë",
    "名前が長いお客さま",
    '"\\\n\t\x00',
    "🛶",
    "x" * 40,
]
QUANTITIES = [None, 0, -1, 1, 2, 2**31, 2**63 - 1, -(2**63)]

# Offsets in seconds at and near inactivity gap, window, hour, day and DST boundaries.
STARTS = [0, 0, 0, 3590, 86390, 2 * 86400, 6 * 86400 + 36000, 9 * 86400]
STEPS = [0, 0, 0.000001, 5, 10, 10.000001, 20, 30, 60, 300, 600, 600.000001]
STEPS += [1800, 1800.000001, 3600]

EDGE_CASE_JSON = [
    *[
        "",
        " ",
        "null",
        "7",
        "true",
        '"text"',
        "[]",
        "{}",
        "[1]",
        "[[]]",
        "[{}]",
        "[{}, {}]",
    ],
    *[
        "plain line",
        '{"a":1',
        "{'a':1}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        "\ufeff{}",
    ],
    *['{"a":1} x', '{"a":1}] x', '{"a":1},0]', '{"a":1}}', '1,"b":2', '{"a":1}{"a":1}'],
    *['{"a":1,"a":2}', '{"a":{"b":1,"\\u0062":2}}', '{"a":"line\nfeed"}'],
    *['"{\\"user\\": \\"ann\\"}"', '"[1]"', ' [ {"user": "ann", "n": 1.50} ] '],
    '{"":{"a/b":[null,{"~":[[],{}]},1e2,-0.5,false]},"A":1,"a":"{\\"x\\":1}"}',
    '{"partition_id":1,"a.b":true,"a b":[1],"a`b":{"c":2}}',
    "[" * 40 + "1" + "]" * 40,
]
MALFORMED_BYTES = [
    None,
    b"\xffA",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
    b"\xf0\x9f\x9b",
    b'\xff{"a":1}',
]
MALFORMED_BYTES += [b'{"user":"zo\xeb","message":"\xe1\x80"}']
KEYS = [
    None,
    b"",
    b"0",
    b"1",
    b"ab",
    b"abc",
    b"abcd",
    b"\xff\xfe\x80\x81\xf0",
    *[b"hot"] * 3,
]
PARTITIONS = {
    ("purchases", 1): 0,
    ("purchases", 4): 2**33,
    ("orders", 0): 1000,
    ("orders", 2): 0,
    ("chat-room", 0): 5,
    ("my_test_topic", 0): 0,
    ("test-topic", 0): 90,
    ("test-topic", -1): -20,
    ("depot.notes", 0): 0,
    ("Depot.Notes", 0): 0,
    ("depotXnotes", 0): 0,
    ("", 0): 7,
    ("ü/../=%" + "long" * 80, 0): 0,
}
PARTITION_SIZES = [160, 30, 60, 30, 60, 30, 20, 20]
GROUPS = ["line-printer", "a", "A", "", "b/c"]
IDS = ["1", "1", "1", "01", "2", "3", "10", " 1", "", "é"]


def generate_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    records = _records(rng)
    return {
        "topic_records": records,
        "send_attempts": _with_duplicates(rng, _generate_sends(rng, records)),
        "poll_results": _generate_polls(rng, records),
        "offset_commits": _generate_commits(rng),
        "subscriptions": _generate_subscriptions(rng),
        "console_inputs": _generate_console_inputs(rng),
        "order_drafts": _generate_drafts(rng),
        "post_drafts": _generate_posts(rng),
        "order_requests": _with_duplicates(rng, _generate_requests(rng)),
        "catalog_pages": _generate_pages(rng),
        "scrape_bodies": _with_duplicates(rng, _generate_scrapes(rng)),
        "metric_samples": _with_duplicates(rng, _samples(rng)),
        "events": _with_duplicates(rng, _generate_events(rng)),
        "part": _generate_parts(rng),
    }


def _time(rng: Random) -> datetime:
    return at(rng.choice(STARTS) + rng.choice(STEPS))


def _ids(rng: Random, count: int) -> list[int]:
    """Return unique, unordered IDs with negative values, gaps and one very large value."""
    return [*rng.sample(range(-count, 3 * count), count - 1), 2**62]


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 2)


def _random_object(rng: Random, **choices: list) -> dict:
    """Generate a JSON object whose fields are occasionally missing or of the wrong type."""
    return {
        name: rng.choice(
            values if rng.random() < 0.85 else [None, 2.0, "2", 7, True, [], {}]
        )
        for name, values in choices.items()
        if rng.random() < 0.95
    }


def _dump_json(rng: Random, value: object) -> str:
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_shop_order(rng: Random) -> dict:
    return _random_object(
        rng, productId=IDS, userId=IDS[:7], quantity=[1] * 12 + QUANTITIES + [2**63]
    )


def _random_value(rng: Random, topic: str) -> bytes | None:
    if rng.random() < 0.25:
        return rng.choice([*MALFORMED_BYTES, None, b"", b"v" * 9000, b"w" * 17000])
    timestamps = [
        "2025-03-09T02:30:00",
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T24:00:00",
    ]
    payloads_by_topic = {
        "orders": [
            _random_shop_order(rng),
            _random_object(
                rng, order_id=TEXTS, user=TEXTS, item=TEXTS, quantity=QUANTITIES
            ),
        ],
        "chat-room": [_random_object(rng, message=TEXTS, user=TEXTS[:5])],
        "my_test_topic": [
            _random_object(rng, author=TEXTS, content=TEXTS, created_at=timestamps)
        ],
    }
    return _dump_json(rng, rng.choice(payloads_by_topic.get(topic, TEXTS))).encode()


def _records(rng: Random) -> list[tuple]:
    rows = []
    for index, ((topic, partition), offset) in enumerate(PARTITIONS.items()):
        size = PARTITION_SIZES[index] if index < len(PARTITION_SIZES) else 4
        values = [_random_value(rng, topic) for _ in range(size)]
        if partition == 0 and topic in ("orders", "chat-room", "my_test_topic"):
            values += [text.encode() for text in EDGE_CASE_JSON] + MALFORMED_BYTES
        for value in values:
            sent_at = rng.choice([None, at(-2e9), *(_time(rng) for _ in range(8))])
            producer_fields = rng.choice([None, 1, 1, 1, 2, -3]), rng.choice(
                [None, 0, 0, *range(12)]
            )
            rows.append(
                (
                    topic,
                    partition,
                    offset,
                    rng.choice(KEYS),
                    value,
                    sent_at,
                    _time(rng),
                    *producer_fields,
                )
            )
            offset += rng.choice([1] * 12 + [2, 5, 1500])
    rng.shuffle(rows)
    return rows


def _generate_sends(rng: Random, records: list[tuple]) -> list[tuple]:
    return [
        (
            producer_id,
            sequence,
            rng.choice(records)[0],
            _time(rng),
            rng.choice([None, -1, 0, 10, 2**40]),
            rng.choice([None, "", "0", "all"]),
            rng.choice([None, None, "", "TIMED_OUT"]),
        )
        for producer_id in (1, 2, -3, 4)
        for sequence in range(14)
    ]


def _generate_polls(rng: Random, records: list[tuple]) -> list[tuple]:
    rows = []
    for run_id, count in {1: 150, 2: 30, -3: 20}.items():
        for poll_id in _ids(rng, count):
            topic, partition, offset = rng.choice(records[:90])[:3]
            position = [topic, partition, offset + rng.choice([0, 0, 0, 1])]
            position = [None if rng.random() < 0.08 else field for field in position]
            error = rng.choice([None] * 25 + ["", "PARTITION_EOF", "partition_eof"])
            rows.append(
                (run_id, poll_id, rng.choice(GROUPS[:2]), _time(rng), *position, error)
            )
    return [*rows, (4, 0, "idle", at(0), None, None, None, None)]


def _generate_commits(rng: Random) -> list[tuple]:
    rows = []
    for commit_id in _ids(rng, 120):
        topic_partition, start_offset = rng.choice(
            [*list(PARTITIONS.items())[:9], (("unused", 0), 0)]
        )
        offset = start_offset + rng.choice([-5, 0, 1, 4, 4, 20, 1600, 10**6])
        rows.append(
            (commit_id, rng.choice(GROUPS[:4]), *topic_partition, offset, _time(rng))
        )
    return rows


def _generate_subscriptions(rng: Random) -> list[tuple]:
    topics = ["test-topic", "purchases", "orders", "unused", "purchases"]
    subscriptions = [*zip(GROUPS, topics), *((name, "chat-room") for name in TEXTS[2:])]
    reset_policies = [None, "earliest", "latest", "none", "Earliest"]
    return [
        (
            *subscription,
            reset_policies[index % 5],
            _time(rng),
            rng.choice([None, _time(rng)]),
        )
        for index, subscription in enumerate(subscriptions)
    ]


def _generate_console_inputs(rng: Random) -> list[tuple]:
    input_texts = [
        *TEXTS,
        "\n",
        "\n\n",
        "a\n\n \nb\r\n",
        "a\u2028b\x85c\rd",
        "same\n" * 12,
    ]
    return [
        (
            input_id,
            rng.choice(["lines", "chat", "console"] * 3 + ["Lines"]),
            rng.choice([None, "test-topic", "", "a/b", "007", "Test-Topic"]),
            rng.choice(TEXTS),
            _time(rng),
            rng.choice(input_texts),
        )
        for input_id in _ids(rng, 90)
    ]


def _generate_drafts(rng: Random) -> list[tuple]:
    users = TEXTS + ["guest"] * 5
    return [
        (
            draft_id,
            rng.choice(users),
            rng.choice(TEXTS),
            rng.choice(QUANTITIES),
            _time(rng),
        )
        for draft_id in _ids(rng, 80)
    ]


def _generate_posts(rng: Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2025, 3, 9, 2, 30, 7, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    return [
        (
            post_id,
            rng.choice(TEXTS),
            rng.choice([*TEXTS, "long " * 9000]),
            rng.choice(timestamps),
        )
        for post_id in _ids(rng, 30)
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    bodies = [
        *(_dump_json(rng, _random_shop_order(rng)) for _ in range(300)),
        *EDGE_CASE_JSON,
        None,
    ]
    return [
        (request_id, _time(rng), body)
        for request_id, body in zip(_ids(rng, len(bodies)), bodies)
    ]


def _generate_pages(rng: Random) -> list[tuple]:
    def generate_entries() -> list:
        prices = [1.005, 1.005, 1.01, -2.675, 0.004999999999999, 20, 1e-7, 1e17]
        entries = [
            _random_object(rng, id=IDS[:-1], name=TEXTS, price=prices) for _ in range(4)
        ]
        return entries + rng.choice([[], [None], [7, [{"id": "1"}]]])

    bodies = [
        *(_dump_json(rng, generate_entries()) for _ in range(50)),
        *EDGE_CASE_JSON,
        None,
    ]
    return [
        (
            page_id,
            rng.choice(["products", "products", "users", "Users"]),
            _time(rng),
            body,
        )
        for page_id, body in zip(_ids(rng, len(bodies)), bodies)
    ]


def _random_target(rng: Random) -> tuple[str, str]:
    return rng.choice(
        [("broker", "n1"), ("broker", "n1"), ("relay", "n1"), ('a"\\\n', "")]
    )


def _generate_scrapes(rng: Random) -> list[tuple]:
    metrics = ["requests_total", "request_errors_total", "requests_total_x", "a:b"]
    metrics += ["request_latency_seconds_sum", "request_latency_seconds_count"]
    labels = [
        "",
        "{}",
        '{a="1",b="2"}',
        '{b="2",a="1",}',
        '{p="x,y=\\"} #\\\\n\\n"}',
        '{job="j"}',
    ]
    values = ["0", "5", "12.5", "1.", ".5", "-3e2", "+7", "NaN", "+Inf", "-Inf"]
    edge_case_lines = [
        "",
        " \t",
        "# HELP a b",
        " #a 1",
        "a",
        "a\t1",
        "1a 1",
        "a 1 2 3",
        "a nan",
        "a Inf",
        "a 1e",
    ]
    edge_case_lines += [
        "a{,} 1",
        'a{a="1", b="2"} 1',
        'a{a="1",b="",a="2"} 1',
        'a{a="1} 1',
        "a 1 " + "9" * 14,
    ]

    def generate_line() -> str:
        if rng.random() < 0.25:
            return rng.choice(edge_case_lines)
        suffix = rng.choice(["", "", "", "\r", " 1740960000000", "  5 \t"])
        sample = f"{rng.choice(metrics)}{rng.choice(labels)} {rng.choice(values)}"
        return rng.choice(["", "", "\t "]) + sample + suffix

    return [
        (
            scrape_id,
            *_random_target(rng),
            _time(rng),
            rng.choice([10, 20, 200, 0, -5, 2**31 - 1]),
            rng.choice([200, 200, 200, 500, 204, None]),
            rng.choice([None, "", *["\n".join(generate_line() for _ in range(9))] * 8]),
        )
        for scrape_id in _ids(rng, 160)
    ]


def _samples(rng: Random) -> list[tuple]:
    def generate_labels(metric: str) -> list | None:
        base_labels = rng.choice(
            [None, [], [None], ['a="1"', 'b="2"'], ['b="2"', None, 'a="1"']]
        )
        if metric != "request_latency_seconds_bucket":
            return base_labels
        bounds = ["0.5", "1", "1.0", "10", "2e0", "+Inf", "+Inf", "abc"]
        sampled_bounds = rng.sample(bounds, rng.choice([1, 1, 1, 2]))
        return [*(base_labels or []), *(f'le="{bound}"' for bound in sampled_bounds)]

    metrics = [
        "up",
        "request_errors_total",
        "disk_used_bytes",
        "queue_depth",
        "queue_depth",
    ]
    metrics += ["request_latency_seconds_bucket"] * 3
    values = [None, NAN, INFINITY, -INFINITY, 0, 0, 1, 1, 2, 2.5, 3, 4, 5, -1, 90]
    return [
        (
            *_random_target(rng),
            metric,
            generate_labels(metric),
            _time(rng),
            rng.choice(values),
        )
        for metric in metrics * 90
    ]


def _generate_events(rng: Random) -> list[tuple]:
    values = [None, NAN, INFINITY, 1.005, -2.675, 0.1 + 0.2, 1e-9, 1e15]
    return [
        (
            rng.randrange(-20, 20),
            rng.choice([None, -1, 0, 7, 7, 2**40]),
            rng.choice(["purchase"] * 4 + ["Purchase", None]) if index else "purchase",
            rng.choice(values),
        )
        for index in range(60)
    ]


def _generate_parts(rng: Random) -> list[tuple]:
    prices = [None, NAN, -INFINITY, 19.99, 1e21, 0.0]
    return [
        (part_id, rng.choice(TEXTS), rng.choice(prices)) for part_id in _ids(rng, 120)
    ]
