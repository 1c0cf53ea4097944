"""Tests that very long keys and wide or deeply nested values are fully processed in linear time."""

import json
import struct
from random import Random

from recordflow.functions.routing import MURMUR_MULTIPLIER, MURMUR_SEED, murmur2
from recordflow.operators.payloads import (
    FOOD_ORDER_FIELDS,
    decode_json,
    flatten_payloads,
)
from tests.support import make_dataframe, collect_sorted_rows


def plain_murmur2(key):
    def multiply(word):
        return word * MURMUR_MULTIPLIER % 2**32

    state = MURMUR_SEED ^ len(key)
    tail_start = len(key) // 4 * 4
    for (word,) in struct.iter_unpack("<I", key[:tail_start]):
        state = multiply(state) ^ multiply(multiply(word) ^ multiply(word) >> 24)
    if key[tail_start:]:
        state = multiply(state ^ int.from_bytes(key[tail_start:], "little"))
    state = multiply(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


def leaves(spark, json_text):
    record_df = make_dataframe(spark, "record_value binary", [(json_text.encode(),)])
    return collect_sorted_rows(
        flatten_payloads(record_df, []), "pointer", "number_value"
    )


def test_keys_of_any_length_are_hashed_without_truncation(spark):
    keys = [Random(length).randbytes(length) for length in [*range(10), 300_001]]
    hashed_df = make_dataframe(spark, "key binary", [(key,) for key in keys]).select(
        murmur2("key")
    )
    assert [value for (value,) in hashed_df.collect()] == list(map(plain_murmur2, keys))


def test_flattens_all_leaves_of_wide_payloads(spark):
    payload = {
        "list": [{"n": n} for n in range(20_000)],
        **{str(n): n for n in range(20_000)},
    }
    expected = [
        (pointer, n) for n in range(20_000) for pointer in (f"/{n}", f"/list/{n}/n")
    ]
    assert leaves(spark, json.dumps(payload)) == sorted(expected)


def test_flattens_every_level_of_deeply_nested_payloads(spark):
    for depth in (31, 32, 33, 900):
        expected = [("/1" * level + "/0", 7) for level in range(depth)] + [
            ("/1" * depth, 8)
        ]
        assert leaves(spark, "[7," * depth + "8" + "]" * depth) == sorted(expected)


def test_reports_payloads_that_exceed_parser_limits(spark):
    # The truncated and malformed payloads are synthetic test data.
    cases = [
        ('{"a":' * 999 + "1" + "}" * 999, "ok"),
        ('{"a":' * 1000 + "1" + "}" * 1000, "over_limit"),
        ('{"a":' + "1" * 1000 + "}", "ok"),
        ('{"a":' + "1" * 1001 + "}", "over_limit"),
        ('{"' + "a" * 50_000 + '":1}', "ok"),
        ('{"' + "a" * 50_001 + '":1}', "over_limit"),
        ('{"a":"' + "a" * 20_000_001 + '"}', "over_limit"),
        ('{"a":' * 2000, "bad_json"),
        ('{"a":"' + "[" * 2000 + "1" * 2000 + "]" * 2000 + '",}', "bad_json"),
        ("[" + "[]," * 2000 + "]", "bad_json"),
    ]
    rows = [(case_id, text.encode()) for case_id, (text, _) in enumerate(cases)]
    records_df = make_dataframe(spark, "id int, record_value binary", rows)
    statuses = collect_sorted_rows(
        decode_json(records_df, FOOD_ORDER_FIELDS).select("id", "status")
    )
    assert statuses == [(case_id, status) for case_id, (_, status) in enumerate(cases)]
    kinds = {"ok": "number", "over_limit": "over_limit"}
    actual = collect_sorted_rows(flatten_payloads(records_df, ["id"]), "id", "kind")
    assert actual == [
        (case_id, kinds[status]) for case_id, status in statuses if status in kinds
    ]
