"""Skew-resistant joins using broadcasting or hot key salting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from recordflow import settings
from recordflow.functions.columns import in_set
from recordflow.sources.workspace import stage

# Maximum number of keys to salt, most frequent first. Any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key at the hot key threshold (ROWS_PER_SPAN).
SAMPLES_PER_HOT_KEY = 100

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size_bytes: int | None = None,
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a ``lookup`` table with few rows per join key.

    Estimating the lookup's size evaluates it, so stage it if it is expensive to compute, or pass
    ``size_bytes`` from :func:`estimate_size_bytes` to skip the estimate. A small lookup is
    broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted. Filter
    ``rows`` before the join: Spark cannot push predicates below the salt column.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep its own unmatched rows, as {how!r} asks"
        )
    size_bytes = estimate_size_bytes(lookup) if size_bytes is None else size_bytes
    if size_bytes <= settings.BROADCAST_BYTES.get(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)
    if rows.isStreaming:
        # A stream cannot be sampled for hot keys up front; adaptive execution handles the skew.
        return rows.join(lookup, list(on), how)
    salted, replicate_lookup = _salt(rows, on)
    return salted.join(replicate_lookup(lookup), [*on, "_salt"], how).drop("_salt")


@contextmanager
def prepare_lookup(
    rows: DataFrame, example: DataFrame, on: Sequence[str], times: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner :func:`lookup_join` for about ``times`` lookups sized like ``example``.

    Every broadcast is collected on the driver, so the lookups are broadcast only if their combined
    size is small. Otherwise ``rows`` is salted, repartitioned and sorted once, and each lookup is
    co-partitioned with it. The rows are unpersisted on exit, so stage results inside the block.
    """
    spark = rows.sparkSession
    if estimate_size_bytes(example) * times <= settings.BROADCAST_BYTES.get(spark):
        yield lambda lookup: rows.join(broadcast(lookup), list(on))
        return
    salted, replicate_lookup = _salt(rows, on)
    join_keys = [*on, "_salt"]
    min_partitions = math.ceil(
        max(rows.count(), example.count()) / settings.ROWS_PER_SPAN.get(spark)
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    # Without staging, an all-zero salt is constant-folded and every join reshuffles the rows.
    partitioned = (
        stage(salted)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join_lookup(lookup: DataFrame) -> DataFrame:
        # Force a sort-merge join; Spark would otherwise auto-broadcast each small lookup.
        shuffled = (
            replicate_lookup(lookup)
            .repartition(num_partitions, *join_keys)
            .hint("merge")
        )
        return partitioned.join(shuffled, join_keys).drop("_salt")

    try:
        # Materialize the cache so the planner can use its partitioning and sort order.
        partitioned.count()
        yield join_lookup
    finally:
        partitioned.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as the build side of a hash join."""
    field_sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(field_sizes, lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(base_size + octet_length(value), base_size)
    if isinstance(data_type, (MapType, VariantType)):
        return _estimate_value_bytes(to_json(value), StringType())
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            base_size,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return coalesce(total, base_size)
    return base_size


def _salt(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return ``rows`` with a ``_salt`` column, and a function to replicate lookup rows per salt."""
    num_salts = settings.HOT_KEY_SALTS.get(rows.sparkSession)
    # Derive the salt from the row's values and Spark partition ID. This spreads out duplicate
    # rows while staying deterministic across task retries.
    atomic_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    ]
    # Hash join keys as strings because the two sides may use different integer widths.
    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    hashed = rows.withColumn("_key", key_hash)
    is_hot = in_set("_key", _find_hot_keys(hashed, "_key"))
    row_hash = xxhash64(*atomic_columns, spark_partition_id())
    row_salt = when(is_hot, pmod(row_hash, lit(num_salts))).otherwise(0).cast("int")
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = hashed.withColumn("_salt", row_salt).drop("_key")

    def replicate_lookup(lookup: DataFrame) -> DataFrame:
        return (
            lookup.withColumn("_key", key_hash)
            .withColumn("_salt", exploded_salts)
            .drop("_key")
        )

    return salted, replicate_lookup


def _find_hot_keys(rows: DataFrame, column: str) -> list[int]:
    """Sample ``column`` to find keys whose estimated row count exceeds the per-task target."""
    threshold = settings.ROWS_PER_SPAN.get(rows.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    counts = rows.select(column).sample(fraction, seed=0).groupBy(column).count()
    hot_keys = counts.filter(col("count") > threshold * fraction).orderBy(desc("count"))
    return [key for key, _ in hot_keys.take(MAX_HOT_KEYS)]
