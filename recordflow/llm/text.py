"""Text processing utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower, lpad, regexp_count

from recordflow.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(as_column(text), lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("string").cast("binary"), lit(b""))


def to_udf_input(text: ColumnOrName) -> Column:
    """Convert a text column to bytes for Python UDFs, since stored text may not be valid UTF-8.

    Tasks need several times the batch size in working memory, so this also limits Arrow batches to
    8 MiB on the active session unless a limit is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(8 << 20))
    return to_utf8_bytes(text)


def decoded(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a :func:`to_udf_input` column, replacing invalid bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def hex64(number: ColumnOrName) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(number), 16, "0"))
