"""Tests for column expressions, checked against Python's built-in codecs and parsers.

The malformed bytes and invalid JSON are synthetic test data.
"""

import json
import uuid
import zlib
from datetime import date, datetime
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnotnull, lit

from recordflow.functions import clock, render, sample_lines
from recordflow.functions import documents as doc
from recordflow.functions.columns import floor_div
from recordflow.functions.identifiers import order_id
from recordflow.functions.routing import murmur2, partition_for
from recordflow.functions.text import safe_folder_name, split_lines, to_text
from tests.odd_tables import MALFORMED_BYTES, EDGE_CASE_JSON
from tests.support import NOT_JSON, at, make_dataframe, strict_loads


def evaluate(spark, sql_type, inputs, expression):
    """Evaluate ``expression`` for each input value, supplied as column ``x``."""
    df = make_dataframe(spark, f"x {sql_type}", [(value,) for value in inputs])
    return df.select(expression).toArrow().column(0).to_pylist()


def read_json(spark, payloads, reader):
    df = doc.with_parsed_json(
        make_dataframe(spark, "x binary", [(payload,) for payload in payloads]), "x"
    )
    return df.select(reader("document")).toArrow().column(0).to_pylist()


def test_invalid_utf8_is_replaced_as_unicode_recommends(spark):
    rng = Random(0)
    boundary_bytes = bytes.fromhex(
        "00 41 7f 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    values = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, "binary", values, to_text("x")) == expected


def test_invalid_utf8_can_return_null_or_raise(spark):
    values = [b"\xffA", b"", None]
    assert evaluate(spark, "binary", values, to_text("x", "null")) == [None, "", None]
    with pytest.raises(PySparkException, match="INVALID_UTF8"):
        make_dataframe(spark, "x binary", [(b"\xffA",)]).select(
            to_text("x", "fail")
        ).collect()
    with pytest.raises(ValueError, match="on_invalid"):
        to_text("x", "ignore")


def test_lines_are_split_on_line_feeds_only(spark):
    texts = ["a\n\n \nb\r\n", "\n", "a\n\n", "", None]
    with_empty = [["a", "", " ", "b\r"], [""], ["a", ""], None, None]
    assert evaluate(spark, "string", texts, split_lines("x")) == with_empty
    without_empty = [["a", " ", "b\r"], [], ["a"], [], None]
    assert (
        evaluate(spark, "string", texts, split_lines("x", keep_empty=False))
        == without_empty
    )


def test_folder_names_are_unique_ignoring_case(spark):
    names = evaluate(
        spark, "string", ["a", "A", "", "a/b", "a_b", "é" * 400], safe_folder_name("x")
    )
    assert len({name.lower() for name in names}) == 6
    assert all(name.isascii() and "/" not in name and len(name) < 100 for name in names)


def test_key_hashes_match_known_values(spark):
    keys = [b"0", b"1", b"2", b"21", b"foobar", b"abc"]
    signed_hashes = [
        971027396,
        -1993445489,
        648968168,
        -973932308,
        -790332482,
        479470107,
    ]
    assert evaluate(spark, "binary", keys, murmur2("x")) == [
        value & 0x7FFFFFFF for value in signed_hashes
    ]
    partitions = evaluate(
        spark, "binary", [*keys, None], partition_for("x", 7, lit(-1))
    )
    assert partitions == [*(zlib.crc32(key) % 7 for key in keys), 6]


def test_strict_json_validation_matches_python(spark):
    payloads = [text.encode() for text in EDGE_CASE_JSON] + MALFORMED_BYTES
    expected = [strict_loads(payload) is not NOT_JSON for payload in payloads]
    assert read_json(spark, payloads, isnotnull) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_strict_json_validation_matches_python_on_random_tokens(spark, rng):
    tokens = [
        *'{}[],:" \n',
        '"a"',
        '"a":',
        '"":',
        "1",
        "-",
        ".5",
        "e1",
        "0",
        "true",
        "null",
        "\\",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(2000)]
    expected = [strict_loads(text) is not NOT_JSON for text in texts]
    assert read_json(spark, [text.encode() for text in texts], isnotnull) == expected


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            doc.as_integer,
            {"2": 2, "2.0": None, "2e0": None, '"2"': None, str(2**63): None},
        ),
        (
            doc.as_string,
            {'"\\u00e9"': "é", '""': "", "2": None, "null": None, '["a"]': None},
        ),
        (doc.as_number, {"2": 2.0, "-1e-2": -0.01, '"2"': None, "true": None}),
        (doc.as_boolean, {"true": True, "false": False, "1": None, '"true"': None}),
        (
            doc.as_cents,
            {"1.005": 101, "-2.675": -268, "0.0049999": 0, "1e17": None, '"1"': None},
        ),
        (
            doc.kind_of,
            {"1": "number", "1.5": "number", "null": "null", "[]": "array", "x": None},
        ),
    ],
)
def test_json_values_are_never_coerced(spark, reader, expected):
    assert read_json(spark, [text.encode() for text in expected], reader) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "name", ["a", "A", "", "a.b", 'a"b', "a'b", "a?", "[0]", "a\\b", " a"]
)
def test_json_member_lookup_matches_the_exact_name(spark, name):
    payload = json.dumps({"a": 0, "A": 0, name: 1}).encode()
    assert read_json(
        spark, [payload], lambda value: doc.as_integer(doc.member(value, name))
    ) == [1]


def test_unpaired_surrogate_escapes_decode_to_replacement_characters(spark):
    texts = [r'"\ud800x\uDC00"', r'"\ud83d\ud83d\udef6"', r'"\\ud800"', r'"\ud8zz"']
    expected = ["\ufffdx\ufffd", "\ufffd\U0001f6f6", "\\ud800", None]
    assert (
        read_json(spark, [text.encode() for text in texts], doc.as_string) == expected
    )
    object_payloads = [rb'{"?":1,"\ud800":2}', rb'{"\ud801":1,"\ud800":2}']
    assert read_json(spark, object_payloads, doc.is_object) == [True, False]


def test_json_objects_preserve_field_order_and_nulls(spark):
    encoded = evaluate(spark, "string", [None, 'a"'], doc.json_object(z="x", a=lit(1)))
    assert encoded == ['{"z":null,"a":1}', '{"z":"a\\"","a":1}']


def test_order_ids_are_uuid4_and_deterministic_when_seeded(spark):
    seeded_ids = evaluate(spark, "bigint", range(200), order_id("x"))
    ids = seeded_ids + evaluate(spark, "bigint", range(200), order_id())
    assert len(set(ids)) == 400
    assert all(
        uuid.UUID(text).version == 4 and str(uuid.UUID(text)) == text for text in ids
    )
    assert seeded_ids == evaluate(spark, "bigint", range(200), order_id("x"))


def test_floor_div_is_exact_across_the_bigint_range(spark):
    numbers = [-(2**63), -101, -100, -1, 0, 99, 2**63 - 1]
    assert evaluate(spark, "bigint", numbers, floor_div("x", 100)) == [
        n // 100 for n in numbers
    ]


def test_timestamp_functions_ignore_the_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 7, 979575)
    formatted = evaluate(
        spark, "timestamp_ntz", [dst_gap_timestamp], clock.format_local_timestamp("x")
    )
    assert formatted == ["2025-03-09T02:30:07"]
    dates = evaluate(spark, "timestamp", [at(0), at(-1e-6)], clock.to_utc_date("x"))
    assert dates == [date(2025, 3, 3), date(2025, 3, 2)]
    shifted = evaluate(spark, "timestamp", [at(0)], clock.shift("x", 10 * clock.DAY))
    assert shifted == [at(10 * 86400)]


def test_parses_only_valid_local_timestamps(spark):
    texts = ["2024-02-29T23:59:59", "2025-02-29T00:00:00", "2025-01-01T00:00:60"]
    texts += ["2025-01-01T00:00:00Z", "2025-01-01T00:00:00\n", "0000-01-01T00:00:00"]
    parsed = evaluate(spark, "string", texts, clock.parse_local_timestamp("x"))
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), *[None] * 5]
    assert evaluate(
        spark, "int", [0], clock.parse_local_timestamp(clock.format_local_timestamp())
    ) != [None]


def test_record_blocks_omit_missing_fields(spark):
    record_df = make_dataframe(
        spark, "topic_records", [("t", 0, 5, b"", None, at(1.5))]
    )
    header = "Received message #3\n  Topic: t\n  Partition: 0\n  Offset: 5\n"
    assert (
        record_df.select(render.format_record_block(lit(3))).first()[0]
        == header + "  Key: "
    )
    timestamped_block = render.format_record_block(
        lit(3), show_time=True, empty_is_absent=True
    )
    assert (
        record_df.select(timestamped_block).first()[0]
        == header + "  Timestamp: 1740960001500"
    )


def test_labels_are_parsed_into_a_map_and_unescaped(spark):
    label_text = r'a="x,b=\"y\"",c="\\n\n\\\n",d=""'
    (labels,) = evaluate(spark, "string", [label_text], sample_lines.label_map("x"))
    assert dict(labels) == {"a": 'x,b="y"', "c": "\\n\n\\\n", "d": ""}


def test_parses_very_long_sample_lines(spark):
    labels = ",".join(
        [*(f'l{number}="v"' for number in range(20000)), 'z="' + "\\n" * 50000 + '"']
    )
    fields = evaluate(
        spark, "string", [f"m{{{labels}}} 1"], sample_lines.parse_sample_line("x")
    )
    assert fields == [["m", labels, "1", ""]]
    assert evaluate(
        spark, "string", [labels], sample_lines.has_distinct_labels("x")
    ) == [True]
    assert evaluate(spark, "string", [labels], sample_lines.label_map("x")["z"]) == [
        "\n" * 50000
    ]
