"""Apply custom serializers and deserializers to record values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    octet_length,
    right,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, LongType, StringType, StructType

from recordflow.functions.columns import ColumnOrName
from recordflow.functions.text import to_bytes


@dataclass(frozen=True)
class Serde:
    """A serializer from a struct column to a binary column, and its matching deserializer."""

    serializer: Callable[[Column], Column]
    deserializer: Callable[[Column], Column]

    @classmethod
    def from_python(
        cls, dumps: Callable[[dict], bytes], loads: Callable[[bytes], dict], schema: str
    ) -> Serde:
        """Wrap Python functions that convert between bytes and a dict matching the DDL ``schema``.

        The functions run on Arrow batches in Python workers and are never called with null.
        """
        return cls(
            _elementwise_udf(dumps, BinaryType()),
            _elementwise_udf(loads, StructType.fromDDL(schema)),
        )

    def serialize(self, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Serialize the ``fields`` columns into ``record_value`` and drop them."""
        return df.withColumn("record_value", self.serializer(struct(*fields))).drop(
            *fields
        )

    def deserialize(self, records: DataFrame) -> DataFrame:
        """Deserialize ``record_value`` and add its fields as columns."""
        decoded = records.withColumn("_fields", self.deserializer(col("record_value")))
        return decoded.select(*records.columns, "_fields.*")


def _elementwise_udf(
    func: Callable[[Any], Any], return_type: DataType
) -> Callable[[Column], Column]:
    arrow_type = to_arrow_type(return_type)

    def apply(values: pa.Array) -> pa.Array:
        converted = [
            None if value is None else func(value) for value in values.to_pylist()
        ]
        return pa.array(converted, arrow_type)

    return arrow_udf(apply, return_type)


def try_convert_value(
    value: ColumnOrName,
    loads: Callable[[bytes], Any],
    dumps: Callable[[Any], bytes | None],
) -> Column:
    """Return a struct with ``dumps(loads(value))`` in ``value``, or the exception in ``error``.

    Nulls pass through without calling either function, and a failure does not affect other rows.
    """

    def try_convert(payload: bytes | None) -> tuple[bytes | None, str | None]:
        try:
            serialized = None if payload is None else dumps(loads(payload))
            return None if serialized is None else bytes(memoryview(serialized)), None
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            return None, message.encode(errors="backslashreplace").decode()

    def convert_batch(values: pa.Array) -> pa.Array:
        result_type = pa.struct([("value", pa.binary()), ("error", pa.string())])
        return pa.array(map(try_convert, values.to_pylist()), result_type)

    return arrow_udf(convert_batch, "value binary, error string")(value)


def read_frame(frame: bytes) -> tuple[int, list[int]]:
    """Parse a probe frame: a 4-byte big-endian number followed by one byte per reading."""
    if len(frame) < 4:
        raise ValueError(f"a frame has at least 4 bytes, not {len(frame)}")
    return int.from_bytes(frame[:4], "big"), list(frame[4:])


def write_frame_text(frame: tuple[int, list[int]]) -> bytes:
    """Serialize a frame as decimal text, such as ``256:7,255``."""
    number, readings = frame
    return f"{number}:{','.join(map(str, readings))}".encode()


def length_prefixed_serde(schema: str) -> Serde:
    """Build a compact binary serde for string and bigint fields that runs entirely in the JVM.

    A string is encoded as a 4-byte big-endian byte length (-1 for null), then its UTF-8 bytes. A
    bigint is encoded as 0x00 for null, or 0x01 followed by 8 big-endian bytes in two's complement.
    """
    fields = StructType.fromDDL(schema).fields
    codecs = {
        StringType(): (_write_string, _read_string),
        LongType(): (_write_long, _read_long),
    }
    if unsupported := [field.name for field in fields if field.dataType not in codecs]:
        raise ValueError(
            f"only string and bigint fields are supported, not {unsupported}"
        )

    def serializer(row: Column) -> Column:
        return concat(*(codecs[field.dataType][0](row[field.name]) for field in fields))

    def deserializer(payload: Column) -> Column:
        position, values = lit(1), []
        for field in fields:
            value, width = codecs[field.dataType][1](payload, position)
            values.append(value.alias(field.name))
            position += width
        return struct(*values)

    return Serde(serializer, deserializer)


def _to_big_endian(number: Column, width: int) -> Column:
    hex_digits = lpad(F.hex(number.cast("bigint")), 16, "0")
    return unhex(right(hex_digits, lit(2 * width)))


def _from_big_endian(payload: Column, position: Column, width: int) -> Column:
    # A negative target base makes conv interpret the value as a signed 64-bit integer.
    return conv(F.hex(substring(payload, position, width)), 16, -10).cast("bigint")


def _write_string(text: Column) -> Column:
    length = _to_big_endian(coalesce(octet_length(text), lit(-1)), 4)
    return concat(length, to_bytes(coalesce(text, lit(""))))


def _read_string(payload: Column, position: Column) -> tuple[Column, Column]:
    # The null marker decodes to 2 ** 32 - 1, which overflows int, so try_cast returns null.
    length = _from_big_endian(payload, position, 4).try_cast("int")
    text = substring(payload, position + 4, length).cast("string")
    return text, coalesce(length, lit(0)) + 4


def _write_long(number: Column) -> Column:
    return coalesce(concat(lit(b"\x01"), _to_big_endian(number, 8)), lit(b"\x00"))


def _read_long(payload: Column, position: Column) -> tuple[Column, Column]:
    is_present = substring(payload, position, 1) == lit(b"\x01")
    number = when(is_present, _from_big_endian(payload, position + 1, 8))
    return number, when(is_present, 9).otherwise(1)
