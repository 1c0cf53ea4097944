"""Helpers for computing results on narrow tables and joining them back to the full documents.

Ids may be null or duplicated, so rows are keyed by their id and a hash of all their columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, xxhash64

from recordflow.operators.split_window import RunningAggregate, SplitWindow

ROW_KEY = ("id_key", "row_hash")

_NULL_ID_SENTINEL = (1 << 63) - 1


def row_key(docs: DataFrame) -> list[Column]:
    """Build the non-null ``ROW_KEY`` columns, which sort by ``doc_id`` with null ids last."""
    columns = [col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    id_key = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [id_key.alias("id_key"), xxhash64(*hash_inputs).alias("row_hash")]


def deduplicate_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return each distinct row as its ``ROW_KEY`` and a ``document`` struct of all its columns.

    ``keys_df`` holds the ``ROW_KEY`` of every row. Text is shuffled only if it has duplicate keys.
    """
    keyed_df = docs.select(*row_key(docs), struct("*").alias("document"))
    duplicate_keys_df = keys_df.groupBy(*ROW_KEY).count().filter(col("count") > 1)
    return (
        keyed_df
        if duplicate_keys_df.isEmpty()
        else keyed_df.dropDuplicates(list(ROW_KEY))
    )


def source_key(source: Column) -> Column:
    """Build a non-null source key that sorts by code point, with the null source last."""
    return coalesce(concat(lit("+"), source), lit("~")).alias("source_key")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates by ``partition_by`` (global if empty), using all shuffle partitions."""
    keyed_df = df.withColumn("_all", lit(0))
    window = SplitWindow(
        keyed_df,
        partition_by or ["_all"],
        order_by,
        min_spans=get_shuffle_partitions(df),
    )
    return window.with_columns(keyed_df, aggregates).drop("_all")
