"""Select rows from groups of any size, using map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from recordflow.functions.columns import ColumnOrName, floor_div
from recordflow.operators.split_window import SplitWindow, group_sum, sum_before


def keep_first(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key in the given order, plus aggregates over all the key's rows."""
    return _keep_one(df, key, order_by, min_by, aggregates)


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key in the given order, plus aggregates over all the key's rows."""
    return _keep_one(df, key, order_by, max_by, aggregates)


def _keep_one(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    selector: Callable[[Column, Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in key and name not in aggregates
    ]
    selected_row = selector(struct(*value_columns), struct(*order_by)).alias("_kept")
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return (
        df.groupBy(*key)
        .agg(selected_row, *agg_exprs)
        .select(*key, "_kept.*", *aggregates)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a one-based row number in ``place``.

    Spark applies the limit before the shuffle as well as after it, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def values_at_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    **ranks: Callable[[Column], Column],
) -> DataFrame:
    """Compute exact order statistics: each group's ``size`` and non-null values at given ranks.

    Each rank function maps the group's size to a one-based position in ascending order.
    """
    non_null = df.filter(col(column).isNotNull())
    value_counts = non_null.groupBy(*group_by, column).agg(F.count("*").alias("_equal"))
    ranked = SplitWindow(non_null, group_by, [column]).with_columns(
        value_counts, {"_lower": sum_before("_equal"), "size": group_sum("_equal")}
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(col("_lower") < rank, col(column)))

    agg_exprs = (
        value_at(rank_fn(col("size"))).alias(name) for name, rank_fn in ranks.items()
    )
    return ranked.groupBy(*group_by).agg(F.max("size").alias("size"), *agg_exprs)


def percentile_rank(percentile: int) -> Callable[[Column], Column]:
    """Return the rank function ``ceil(size * percentile / 100)`` for :func:`values_at_ranks`."""
    return lambda size: floor_div(size * percentile + 99, 100)


def medians(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``size`` and exact ``median`` (mean of the middle two for even sizes)."""
    middle = values_at_ranks(
        df,
        group_by,
        column,
        low=percentile_rank(50),
        high=lambda size: floor_div(size, 2) + 1,
    )
    return middle.select(
        *group_by, "size", (col("low") / 2 + col("high") / 2).alias("median")
    )
