"""Convert offset tables to literal predicates that, unlike joins, push down to the Parquet scan.

Each filter keeps a superset of the required records, so the subsequent join is still exact. The
number of terms is bounded regardless of the number of partitions and consumer groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from recordflow.schemas import TOPIC_PARTITION_KEY

MAX_RANGES = 256

_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1


def in_offset_ranges(
    ranges: DataFrame, first: Column | None = None, last: Column | None = None
) -> Column:
    """Build a predicate matching offsets ``first`` through ``last`` in each row's topic partition.

    A null or omitted bound leaves that side unbounded. Without a ``partition_id`` column, ranges
    apply to whole topics. If there are more than ``MAX_RANGES``, they are merged per partition,
    then per topic, then globally, until they fit.
    """
    keys = [name for name in TOPIC_PARTITION_KEY if name in ranges.columns]
    low = coalesce(lit(first), lit(_LEAST))
    high = coalesce(lit(last), lit(_GREATEST))
    bounds = ranges.select(*keys, low.alias("low"), high.alias("high"))
    while len(range_rows := bounds.take(MAX_RANGES + 1)) > MAX_RANGES:
        bounds = bounds.groupBy(keys).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        keys = keys[:-1]
    return _build_ranges_predicate(range_rows)


def is_already_consumed(positions: DataFrame) -> Column:
    """Match records before ``next_offset``, using only the ``MAX_RANGES`` highest positions."""
    valid_positions = positions.filter(col("next_offset") > _LEAST)
    ranges = valid_positions.select(
        *TOPIC_PARTITION_KEY, (col("next_offset") - 1).alias("high")
    )
    return _build_ranges_predicate(
        ranges.orderBy(desc("high"), *TOPIC_PARTITION_KEY).take(MAX_RANGES)
    )


def _build_ranges_predicate(ranges: list[Row]) -> Column:
    # A single SQL string avoids a JVM call per term and parses into a balanced expression tree.
    return expr(
        " OR ".join(sorted({_range_to_sql(row.asDict()) for row in ranges})) or "false"
    )


def _range_to_sql(offset_range: dict) -> str:
    terms = []
    if "partition_id" in offset_range:
        terms.append(f"partition_id = {offset_range['partition_id']}L")
    if "topic" in offset_range:
        terms.append(
            f"topic = CAST(X'{offset_range['topic'].encode().hex()}' AS STRING)"
        )
    if offset_range.get("low", _LEAST) > _LEAST:
        terms.append(f"record_offset >= {offset_range['low']}L")
    if offset_range["high"] < _GREATEST:
        terms.append(f"record_offset <= {offset_range['high']}L")
    return " AND ".join(terms) or "true"
