"""Stream a JSON topic into a typed table with schema inference and evolution."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    desc,
    explode,
    is_variant_null,
    map_filter,
    map_keys,
    regexp_replace,
    schema_of_variant,
    transform_keys,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions import documents as doc
from recordflow.functions.columns import with_columns_no_pushdown
from recordflow.operators.records import filter_by_topics
from recordflow.sources.batches import BatchTable
from recordflow.sources.decoded import DecodedTable
from recordflow.streaming.job import StreamJob

# SQL storage type for each inferred field type. Nested values are stored as JSON text.
_SQL_TYPES = {
    "string": "string",
    "integer": "bigint",
    "bigint": "bigint",
    "decimal": "decimal(38, 0)",
    "number": "double",
    "boolean": "boolean",
    "object": "string",
    "array": "string",
}
_WIDENING_TYPES = ("bigint", "number")
_FIXED_COLUMNS = ("partition_id", "record_offset")

MAX_COLUMNS = 5_000


class _StoredColumn(NamedTuple):
    """A physical column for one combination of JSON field and inferred type."""

    number: int
    member: str
    type: str

    @property
    def column(self) -> str:
        return f"slot_{self.number}"

    @property
    def typed_name(self) -> str:
        return f"{self.type} {self.member}"


class TooManyColumnsError(RuntimeError):
    """Raised when a topic's field and type combinations exceed the table's column limit."""


class EvolvingTable(StreamJob):
    """Ingests a topic's JSON objects into a table with one column per top-level field.

    A new field adds a column. An integer column widens to double when a fractional value arrives,
    unless that would lose precision. Any other type change adds a separate column, such as
    ``quantity_string``, so no value is coerced or rounded. Existing files are never rewritten, and
    records that are not JSON objects are quarantined.

    A batch that needs more than ``max_columns`` physical columns, for example due to dynamic keys,
    raises :class:`TooManyColumnsError` and writes nothing. Restart with a higher limit to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: str,
        max_columns: int = MAX_COLUMNS,
    ) -> None:
        super().__init__(spark, folder)
        self.topic, self.max_columns = topic, max_columns
        self._slots = BatchTable(
            spark, f"{folder}/slots", "number int, member string, type string"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        payloads = filter_by_topics(records, self.topic).select(
            "partition_id", "record_offset", "record_value"
        )
        return payloads.writeStream.foreachBatch(self._land)

    def result(self) -> DataFrame:
        stored_columns = self._known_slots()
        # Small integers merge into the field's double or bigint column, whichever was added first.
        widened_types = {
            col.member: col.type
            for col in reversed(stored_columns)
            if col.type in _WIDENING_TYPES
        }
        column_groups: dict[tuple[str, str], list[str]] = {}
        for col in stored_columns:
            field_type = (
                widened_types.get(col.member, "number")
                if col.type == "integer"
                else col.type
            )
            column_groups.setdefault((col.member, field_type), []).append(col.column)
        used_names = set(_FIXED_COLUMNS)
        output_columns = [
            coalesce(*source_columns).alias(
                _reserve_column_name(member, field_type, used_names)
            )
            for (member, field_type), source_columns in column_groups.items()
        ]
        return (
            self._table(stored_columns)
            .decoded()
            .select(*_FIXED_COLUMNS, *output_columns)
        )

    def quarantined(self) -> DataFrame:
        """Return records that are not strict JSON objects or exceed a limit, with their raw bytes."""
        return self._table([]).quarantined()

    def _land(self, records: DataFrame, batch_id: int) -> None:
        parsed_df = doc.with_parsed_json(records, "record_value")
        non_null_fields = map_filter(
            doc.members("document"), lambda _, value: ~is_variant_null(value)
        )
        typed_df = with_columns_no_pushdown(
            parsed_df, typed=transform_keys(non_null_fields, _typed_name)
        )
        stored_columns = self._extend_slots(typed_df, batch_id)
        values = {
            col.column: variant_get(
                F.col("typed")[col.typed_name], "$", _SQL_TYPES[col.type]
            )
            for col in stored_columns
        }
        status = (
            when(F.col("typed").isNotNull(), "ok")
            .when(
                F.col("document").isNull() & doc.exceeds_parser_limits("record_value"),
                "over_limit",
            )
            .otherwise("not_object")
        )
        self._table(stored_columns).append(
            typed_df.withColumns({**values, "status": status}), batch_id
        )

    def _extend_slots(self, typed_df: DataFrame, batch_id: int) -> list[_StoredColumn]:
        """Register columns for new field and type combinations, most frequent first."""
        stored_columns = self._known_slots()
        key_counts = (
            typed_df.select(explode(map_keys("typed")).alias("key"))
            .groupBy("key")
            .count()
        )
        ranked_keys = key_counts.orderBy(
            desc("count"), regexp_replace("key", r"^\w+ ", ""), "key"
        )
        known_names = {col.typed_name for col in stored_columns}
        for name, _ in ranked_keys.take(self.max_columns + 1):
            if name not in known_names:
                field_type, _, member = name.partition(" ")
                stored_columns.append(
                    _StoredColumn(len(stored_columns), member, field_type)
                )
        if len(stored_columns) > self.max_columns:
            raise TooManyColumnsError(
                f"{self.topic} needs over {self.max_columns} columns"
            )
        if new_columns := [col._asdict() for col in stored_columns[len(known_names) :]]:
            new_columns_df = self.spark.createDataFrame(
                pa.Table.from_pylist(new_columns), self._slots.schema
            )
            self._slots.append(new_columns_df.coalesce(1), batch_id)
        return stored_columns

    def _known_slots(self) -> list[_StoredColumn]:
        return sorted(_StoredColumn(*row) for row in self._slots.read().collect())

    def _table(self, stored_columns: Sequence[_StoredColumn]) -> DecodedTable:
        schema = ", ".join(
            f"{col.column} {_SQL_TYPES[col.type]}" for col in stored_columns
        )
        return DecodedTable(self.spark, f"{self.folder}/records", schema)


def _typed_name(member: Column, value: Column) -> Column:
    """Prefix a field name with its inferred type. Integers beyond double precision get own types."""
    spark_type = schema_of_variant(value)
    exceeds_double_precision = (
        F.abs(try_variant_get(value, "$", _SQL_TYPES["decimal"])) > 2**53
    )
    field_type = (
        when((spark_type == "BIGINT") & exceeds_double_precision, "bigint")
        .when(spark_type.like("DECIMAL(%,0)") & exceeds_double_precision, "decimal")
        .otherwise(doc.json_type(value))
    )
    return concat_ws(" ", field_type, member)


def _reserve_column_name(member: str, field_type: str, used_names: set[str]) -> str:
    """Return a sanitized, case-insensitively unique column name and add it to ``used_names``."""
    name = re.sub(r"\W", "_", member) or "_"
    if name.lower() in used_names:
        name = f"{name}_{field_type}"
    while name.lower() in used_names:
        name += "_"
    used_names.add(name.lower())
    return name
