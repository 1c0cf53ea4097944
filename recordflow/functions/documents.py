"""Strict JSON parsing: parse a payload once into a variant, then read fields without coercion.

Strict means exactly one RFC 8259 value in valid UTF-8, with no duplicate keys in any object.
Spark's parser also has its own limits; :func:`exceeds_parser_limits` distinguishes payloads that
exceed them from malformed JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    greatest,
    length,
    lit,
    map_contains_key,
    named_struct,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from recordflow.functions.columns import ColumnOrName, with_columns_no_pushdown
from recordflow.functions.text import to_text

# JSON options that preserve microsecond precision and are independent of the session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Matches the next unpaired surrogate escape and captures everything before it.
_UNPAIRED_SURROGATE = (
    r"\G((?:[^\\]|\\[^u]|\\u(?![dD][89a-fA-F])|\\u[dD][89abAB]..\\u[dD][c-fC-F])*+)"
    r"\\u\p{XDigit}{4}"
)

# Spark parser limits: nesting depth, and character length of a number, a key and the whole payload.
# MAX_TEXT is the limit for a single string; any payload below it fits in a variant.
MAX_DEPTH = 999
MAX_NUMBER = 1_000
MAX_NAME = 50_000
MAX_TEXT = 20_000_000

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'


def to_json(value: Column) -> Column:
    """Serialize a struct or array to JSON, preserving field order and nulls."""
    return F.to_json(value, {"ignoreNullFields": "false", **JSON_TIMESTAMP_OPTIONS})


def json_object(**fields: ColumnOrName) -> Column:
    """Build a JSON object from the given fields, preserving their order."""
    pairs = (part for name, value in fields.items() for part in (lit(name), value))
    return to_json(named_struct(*pairs))


def with_parsed_json(
    df: DataFrame, payload: ColumnOrName, output_col: str = "document"
) -> DataFrame:
    """Parse a string or binary ``payload`` into a variant column, null unless it is strict JSON.

    Spark ignores trailing content after the first JSON value. To detect it, the payload is wrapped
    as the first field of an object, followed by a sentinel field keyed by the payload's hash. With
    trailing content, the wrapper is either malformed or does not contain exactly those two fields.
    """
    text = _replace_unpaired_surrogates(col("_json"))
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit('{"":'), text, lit(',"'), sentinel, lit('":0}'))
    decoded_df = df.withColumn("_json", to_text(payload, on_invalid="null"))
    parsed_df = with_columns_no_pushdown(
        decoded_df, _sealed=members(try_parse_json(wrapped))
    ).drop("_json")
    is_valid = (size("_sealed") == 2) & map_contains_key("_sealed", sentinel)
    return with_columns_no_pushdown(
        parsed_df, **{output_col: when(is_valid, col("_sealed")[""])}
    ).drop("_sealed")


def exceeds_parser_limits(payload: ColumnOrName) -> Column:
    """Check whether an unparseable payload may be valid JSON that exceeds Spark's parser limits.

    Brackets must be balanced, which excludes large payloads that are simply truncated.
    """

    def update_depth(acc: Column, bracket: Column) -> Column:
        delta = (
            when(bracket.isin("[", "{"), 1)
            .when(bracket.isin("]", "}"), -1)
            .otherwise(0)
        )
        return array(acc[0] + delta, greatest(acc[1], acc[0] + delta))

    text = to_text(payload, on_invalid="null")
    without_strings = regexp_replace(text, _JSON_STRING_PATTERN, " ")
    strings = regexp_extract_all(text, lit(_JSON_STRING_PATTERN + r"(?:\s*:)?"), 0)
    too_long = (
        without_strings.rlike(rf"(?<![\d.eE+-])[\d.eE+-]{{{MAX_NUMBER + 1}}}")
        | exists(
            strings, lambda token: token.endswith(":") & (length(token) > MAX_NAME + 3)
        )
        | (length(text) > MAX_TEXT)
    )
    over_limit = aggregate(
        split(regexp_replace(without_strings, r"[^\[\]{}]+", ""), ""),
        array(lit(0), lit(0)),
        update_depth,
        lambda acc: (acc[0] == 0) & ((acc[1] > MAX_DEPTH) | too_long),
    )
    return coalesce(when(octet_length(payload) > MAX_NUMBER, over_limit), lit(False))


def _replace_unpaired_surrogates(text: Column) -> Column:
    """Replace unpaired surrogates with U+FFFD. Spark would otherwise decode them as "?" or fail."""
    sanitized = regexp_replace(text, _UNPAIRED_SURROGATE, r"$1\\ufffd")
    return when(text.contains(r"\ud") | text.contains(r"\uD"), sanitized).otherwise(
        text
    )


def member(document: ColumnOrName, key: str) -> Column:
    """Look up a field by exact key. Return null if missing or if the document is not an object."""
    if '"' in key or "?" in key or not key:
        return try_element_at(members(document), lit(key))
    return try_variant_get(document, f'$["{key}"]', "variant")


def members(document: ColumnOrName) -> Column:
    """Return a JSON object's fields as a map of variants, or null for other types."""
    return try_variant_get(document, "$", "map<string, variant>")


def array_elements(document: ColumnOrName) -> Column:
    """Return a JSON array's elements as variants, or null for other types."""
    return try_variant_get(document, "$", "array<variant>")


def is_object(document: ColumnOrName) -> Column:
    """Check for a JSON object. Only objects cast to a struct; the dummy schema copies no data."""
    return try_variant_get(document, "$", "struct<_: variant>").isNotNull()


def json_type(value: ColumnOrName) -> Column:
    """Return the type name: ``string``, ``integer`` (a 64-bit integer literal), ``number`` (other
    numbers), ``boolean``, ``null``, ``object`` or ``array``. Missing values return SQL null.
    """
    type_names = expr(
        "map('STR', 'string', 'BIG', 'integer', 'DEC', 'number', 'DOU', 'number', "
        "'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')"
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def kind_of(value: ColumnOrName) -> Column:
    """Like :func:`json_type`, but report integers as ``number``, as the JSON standard does."""
    return replace(json_type(value), lit("integer"), lit("number"))


def as_string(value: ColumnOrName) -> Column:
    """Return the unescaped value of a JSON string, or null for other types."""
    return when(schema_of_variant(value) == "STRING", variant_get(value, "$", "string"))


def as_integer(value: ColumnOrName) -> Column:
    """Return a 64-bit integer literal, or null for anything else, such as ``2.0`` or ``"2"``."""
    return when(schema_of_variant(value) == "BIGINT", variant_get(value, "$", "bigint"))


def as_boolean(value: ColumnOrName) -> Column:
    """Return the value of a JSON boolean, or null for other types."""
    return when(
        schema_of_variant(value) == "BOOLEAN", variant_get(value, "$", "boolean")
    )


def as_number(value: ColumnOrName, sql_type: str = "double") -> Column:
    """Cast a JSON number to ``sql_type``. Return null for other types or on overflow."""
    is_number = json_type(value).isin("integer", "number")
    return when(is_number, try_variant_get(value, "$", sql_type))


def as_cents(value: ColumnOrName) -> Column:
    """Convert a JSON number to cents with decimal HALF_UP rounding, or null on bigint overflow."""
    return (as_number(value, "decimal(21, 2)") * 100).try_cast("bigint")
