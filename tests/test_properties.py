"""Property-based tests on generated JSON, chat lines and prices."""

import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from recordflow.functions import documents as doc
from recordflow.operators.messages import build_chat_messages
from recordflow.operators.payloads import CHAT_FIELDS, flatten_payloads, extract_fields
from recordflow.operators.serde import length_prefixed_serde
from tests.support import make_dataframe, sort_rows, collect_sorted_rows

# Each example runs a Spark job, so use a few examples with many rows each.
few_large_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

TEXT = st.none() | st.text()
NAME = st.text("a~/A.")
NUMBER = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
VALUE = st.recursive(
    TEXT | NUMBER | st.booleans() | st.integers(0, 45).map(lambda power: 10**power),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(NAME, children, max_size=3),
    max_leaves=8,
)


def fixed_size_lists(strategy):
    return st.lists(strategy, min_size=40, max_size=40)


def json_leaves(value, pointer=""):
    if value and isinstance(value, (dict, list)):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            token = str(key).replace("~", "~0").replace("/", "~1")
            yield from json_leaves(child, f"{pointer}/{token}")
    elif isinstance(value, bool):
        yield pointer, "boolean", json.dumps(value), None
    elif isinstance(value, (int, float)):
        yield pointer, "number", None, float(value)
    elif isinstance(value, str):
        yield pointer, "string", value, None
    else:
        json_types = {"null": "null", "{}": "object", "[]": "array"}
        yield pointer, json_types[json.dumps(value)], None, None


@few_large_examples
@given(fixed_size_lists(VALUE))
def test_flatten_payloads_returns_every_leaf_with_its_path(spark, values):
    payloads = enumerate(json.dumps(value).encode() for value in values)
    flattened = flatten_payloads(
        make_dataframe(spark, "id bigint, record_value binary", payloads), ["id"]
    )
    expected = [
        (row_id, *leaf)
        for row_id, value in enumerate(values)
        for leaf in json_leaves(value)
    ]
    assert collect_sorted_rows(flattened) == sort_rows(expected)


@few_large_examples
@given(fixed_size_lists(st.tuples(TEXT, TEXT)))
def test_chat_message_encoding_round_trips(spark, lines):
    lines_df = make_dataframe(
        spark, "user_name string, line string, started_at timestamp", lines
    )
    decoded = extract_fields(
        build_chat_messages(lines_df).select("record_value"), CHAT_FIELDS
    )
    assert collect_sorted_rows(decoded, "user_name", "message") == sort_rows(lines)


@few_large_examples
@given(
    fixed_size_lists(
        st.tuples(st.none() | st.integers(-(2**63), 2**63 - 1), TEXT, TEXT)
    )
)
def test_length_prefixed_serde_round_trips(spark, rows):
    schema = "number bigint, first string, second string"
    serde = length_prefixed_serde(schema)
    serialized = serde.serialize(
        make_dataframe(spark, schema, rows), ["number", "first", "second"]
    )
    assert collect_sorted_rows(
        serde.deserialize(serialized).drop("record_value")
    ) == sort_rows(rows)


@few_large_examples
@given(
    fixed_size_lists(
        st.decimals(-(10**15), 10**15, places=3) | st.decimals(-9, 9, places=20)
    )
)
def test_as_cents_uses_decimal_half_up_rounding(spark, prices):
    prices_df = make_dataframe(
        spark, "id bigint, text string", enumerate(f"{price:f}" for price in prices)
    )
    cents = doc.with_parsed_json(prices_df, "text").select(
        "id", doc.as_cents("document")
    )
    expected = (
        int(price.quantize(Decimal("0.01"), ROUND_HALF_UP) * 100) for price in prices
    )
    assert collect_sorted_rows(cents) == list(enumerate(expected))
