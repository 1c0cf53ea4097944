"""Decode JSON payloads with or without a schema, and repair recoverable dead letters."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    decode,
    explode_outer,
    flatten,
    inline,
    least,
    lit,
    map_entries,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    shiftright,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from recordflow.functions import documents as doc
from recordflow.functions.clock import parse_local_timestamp
from recordflow.functions.columns import with_columns_no_pushdown
from recordflow.functions.text import to_text
from recordflow.operators.joins import lookup_join
from recordflow.sources.workspace import stage

_CONVERTERS = {
    "string": doc.as_string,
    "bigint": doc.as_integer,
    "double": doc.as_number,
    "boolean": doc.as_boolean,
}


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON ``member`` of the expected ``sql_type`` to an output ``column``."""

    column: str
    member: str
    sql_type: str = "string"

    def __post_init__(self) -> None:
        if self.sql_type not in _CONVERTERS:
            raise ValueError(
                f"sql_type must be one of {sorted(_CONVERTERS)}, not {self.sql_type!r}"
            )


FOOD_ORDER_FIELDS = (
    Field("order_id", "order_id"),
    Field("user_name", "user"),
    Field("item_name", "item"),
    Field("quantity", "quantity", "bigint"),
)
POST_FIELDS = (
    Field("author", "author"),
    Field("post_text", "content"),
    Field("created_at", "created_at"),
)
CHAT_FIELDS = (Field("user_name", "user"), Field("message", "message"))


def extract_fields(
    df: DataFrame, fields: Sequence[Field], source_column: str = "record_value"
) -> DataFrame:
    """Add a column for each field: null if its member is missing, mistyped or unparseable."""
    return _with_fields(doc.with_parsed_json(df, source_column), fields).drop(
        "document"
    )


def decode_json(
    records: DataFrame, fields: Sequence[Field], check_types: bool = True
) -> DataFrame:
    """Decode each JSON payload into one column per field, plus a ``status`` column.

    The status is the first match among ``no_value``, ``bad_utf8``, ``over_limit`` (too deep or
    too long for Spark's parser), ``bad_json``, ``not_object``, ``bad_field`` and ``ok``. Fields are
    null unless it is ``ok``. Missing members become null and extra members are ignored. If
    ``check_types`` is false, a type mismatch also becomes null instead of causing ``bad_field``.
    """
    decoded = _with_fields(doc.with_parsed_json(records, "record_value"), fields)
    type_mismatches = [
        col(field.column).isNull()
        & (doc.json_type(doc.member("document", field.member)) != "null")
        for field in fields
        if check_types
    ]
    parse_error = when(
        doc.exceeds_parser_limits("record_value"), "over_limit"
    ).otherwise("bad_json")
    status = (
        when(col("record_value").isNull(), "no_value")
        .when(to_text("record_value", "null").isNull(), "bad_utf8")
        .when(col("document").isNull(), parse_error)
        .when(~doc.is_object("document"), "not_object")
        .when(
            reduce(lambda left, right: left | right, type_mismatches, lit(False)),
            "bad_field",
        )
        .otherwise("ok")
    )
    validated_columns = {
        field.column: when(col("status") == "ok", col(field.column)) for field in fields
    }
    return (
        with_columns_no_pushdown(decoded, status=status)
        .withColumns(validated_columns)
        .drop("document")
    )


def _with_fields(parsed: DataFrame, fields: Sequence[Field]) -> DataFrame:
    extracted = parsed.withColumns(
        {f.column: doc.member("document", f.member) for f in fields}
    )
    return with_columns_no_pushdown(
        extracted, **{f.column: _CONVERTERS[f.sql_type](f.column) for f in fields}
    )


def decode_posts(records: DataFrame) -> DataFrame:
    """Decode posts, accepting any JSON object and setting invalid fields to null."""
    decoded = decode_json(records, POST_FIELDS, check_types=False)
    return decoded.withColumn("created_at", parse_local_timestamp("created_at"))


def flatten_payloads(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Flatten strict JSON payloads to one row per scalar, empty object or empty array, at any depth.

    Returns ``keep_columns``, the leaf's RFC 6901 ``pointer``, its ``kind``, and its
    ``text_value`` or ``number_value``. A payload that is too deep or too long for Spark's parser
    produces one row of kind ``over_limit`` instead of being silently dropped.
    """
    parsed = doc.with_parsed_json(records, "record_value")
    unparsed = when(col("document").isNull(), col("record_value")).alias("unparsed")
    # Fast path: most payloads are flat objects, which Spark can explode using codegen alone.
    # The full document is carried through the explode only when it has no members.
    with_members = parsed.withColumn("members", doc.members("document"))
    fallback_document = (
        when(size("members") > 0, None).otherwise(col("document")).alias("whole")
    )
    top_level_nodes = (
        with_members.select(*keep_columns, unparsed, fallback_document, "members")
        .select(*keep_columns, "unparsed", "whole", explode_outer("members"))
        .withColumn("pointer", coalesce(_json_pointer_segment(col("key")), lit("")))
        .withColumn("node", coalesce("value", "whole"))
    )
    current_node = struct("pointer", "node")
    is_nested = doc.json_type("node").isin("object", "array")
    should_emit = col("node").isNotNull() | doc.exceeds_parser_limits("unparsed")
    leaf_array = when(is_nested, _collect_leaves(current_node)).when(
        should_emit, array(current_node)
    )
    leaves = top_level_nodes.select(*keep_columns, inline(leaf_array))
    kind = col("kind")
    text, number = (
        try_variant_get("node", "$", sql_type) for sql_type in ("string", "double")
    )
    return leaves.withColumn(
        "kind", coalesce(doc.kind_of("node"), lit("over_limit"))
    ).select(
        *keep_columns,
        "pointer",
        kind,
        when(kind.isin("string", "boolean"), text).alias("text_value"),
        when(kind == "number", number).alias("number_value"),
    )


def _json_pointer_segment(name: Column) -> Column:
    escaped = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return concat(lit("/"), escaped)


def _collect_leaves(root: Column) -> Column:
    """Traverse a ``(pointer, node)`` breadth-first within its row and return an array of leaves."""

    def expand_node(parent: Column) -> Column:
        def build_child(name: Column, node: Column) -> Column:
            pointer = concat(parent["pointer"], _json_pointer_segment(name))
            return struct(pointer.alias("pointer"), node.alias("node"))

        members = doc.members(parent["node"])
        elements = doc.array_elements(parent["node"])
        children = coalesce(
            transform(
                map_entries(members),
                lambda entry: build_child(entry["key"], entry["value"]),
            ),
            transform(
                elements, lambda node, index: build_child(index.cast("string"), node)
            ),
            array(),
        )
        return struct(parent.alias("parent"), children.alias("children"))

    def build_state(leaves: Column, level: Column) -> Column:
        return struct(
            leaves.alias("leaves"), transform(level, expand_node).alias("level")
        )

    def descend(state: Column) -> Column:
        level = state["level"]
        new_leaves = F.filter(level, lambda node: size(node["children"]) == 0)["parent"]
        return build_state(
            concat(state["leaves"], new_leaves), flatten(level["children"])
        )

    def iterate(
        step: Callable[[Column], Column], initial_state: Column, max_iterations: Column
    ) -> Column:
        return aggregate(
            sequence(lit(1), least(max_iterations, lit(32))),
            initial_state,
            lambda state, _: when(size(state["level"]) > 0, step(state)).otherwise(
                state
            ),
        )

    # Depth is bounded by the number of opening brackets and by the parser's 1,000-level limit. Even
    # a no-op iteration copies all leaves, so use two nested loops of 32 instead of one of 1,024.
    bracket_count = regexp_count(to_json(root["node"]), lit(r"[\[{]"))
    root_state = build_state(F.slice(array(root), 1, 0), array(root))
    outer_iterations = shiftright(bracket_count, 5) + 1
    return iterate(
        lambda state: iterate(descend, state, bracket_count + 1),
        root_state,
        outer_iterations,
    )["leaves"]


def measure_schema_drift(records: DataFrame) -> DataFrame:
    """Report frequency and first/last seen times per topic, top-level member and JSON type."""
    candidates = records.filter(col("record_value").cast("string").contains("{"))
    objects = doc.with_parsed_json(candidates, "record_value").filter(
        doc.is_object("document")
    )
    # Count each object once: at its first member or, if it is empty, at its null-member row.
    members = objects.select(
        "topic",
        "appended_at",
        posexplode_outer(doc.members("document")).alias("index", "member_name", "node"),
    )
    member_stats = stage(
        members.groupBy("topic", "member_name", doc.kind_of("node").alias("kind")).agg(
            count("*").alias("records"),
            count_if(coalesce("index", lit(0)) == 0).alias("objects"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    topic_totals = member_stats.groupBy("topic").agg(
        F.sum("objects").alias("topic_objects")
    )
    return lookup_join(
        member_stats.filter(col("member_name").isNotNull()), topic_totals, ["topic"]
    ).select(
        "topic",
        "member_name",
        "kind",
        "records",
        (col("records") / col("topic_objects")).alias("record_share"),
        "first_seen",
        "last_seen",
    )


def repair_dead_letters(records: DataFrame) -> DataFrame:
    """Return records whose payload is not a JSON object, with the ``repair`` that recovers each.

    ``latin1`` decodes invalid UTF-8 as ISO 8859-1, ``unquote`` extracts the content of a JSON
    string, and ``unwrap`` extracts the only element of an array. The repaired object is returned as
    ``value_text`` with its ``member_count``; both are null if the repair is ``none``.
    """
    dead_letters = doc.with_parsed_json(records, "record_value").filter(
        ~doc.is_object("document")
    )
    text = to_text("record_value", "null")
    kind = doc.kind_of("document")

    def build_candidate(repair: str, value_text: Column) -> Column:
        return struct(lit(repair).alias("repair"), value_text.alias("value_text"))

    candidate = (
        when(
            text.isNull(),
            build_candidate("latin1", decode("record_value", "ISO-8859-1")),
        )
        .when(kind == "string", build_candidate("unquote", doc.as_string("document")))
        .when(
            kind == "array",
            build_candidate("unwrap", regexp_extract(text, r"(?s)\[(.*)\]", 1)),
        )
    )
    reparsed = doc.with_parsed_json(
        dead_letters.withColumn("tried", candidate), "tried.value_text", "repaired"
    )
    is_repaired = doc.is_object("repaired")
    return reparsed.select(
        *records.columns,
        when(is_repaired, col("tried.repair")).otherwise("none").alias("repair"),
        when(is_repaired, size(doc.members("repaired")).cast("bigint")).alias(
            "member_count"
        ),
        when(is_repaired, col("tried.value_text")).alias("value_text"),
    )
