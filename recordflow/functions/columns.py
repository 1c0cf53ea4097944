"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, explode, expr, lit, struct

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(col) < float("inf")


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Compute exact integer division by a positive divisor, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "int"
    )


def in_set(col_name: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for thousands of integers without a JVM call per value."""
    literals = ", ".join(f"{value}L" for value in sorted(set(values)))
    return expr(f"`{col_name}` IN ({literals})") if literals else lit(False)


def with_columns_no_pushdown(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. Producing the values with a generator prevents this.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    exploded_df = df.withColumn("_computed", explode(array(values)))
    return exploded_df.drop(*columns).select("*", "_computed.*").drop("_computed")
