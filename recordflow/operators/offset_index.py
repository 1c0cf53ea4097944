"""Count stored records from a given offset onward or within an offset range.

Offsets have gaps, so subtracting them does not give a record count, and joining every queried
offset to every record in its partition would be quadratic. Instead, the log is aggregated map-side
to one row per segment between the queried offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    least,
    lit,
    stack,
)

from recordflow.functions.columns import ColumnOrName, as_column
from recordflow.operators.joins import lookup_join
from recordflow.operators.split_window import SplitWindow, min_before, sum_before
from recordflow.schemas import RECORD_ID_COLUMNS, TOPIC_PARTITION_KEY
from recordflow.sources.workspace import stage

# Offsets per block. Each record is compared only with the boundaries in its own block.
OFFSET_BLOCK_SIZE = 1024


def with_segment_start(
    records: DataFrame, boundaries: DataFrame, offset_column: str
) -> DataFrame:
    """Add ``stretch``, the start offset of the segment containing each record.

    Segments are split at block starts and at each ``offset_column`` value in ``boundaries``. A
    record is at or above a boundary in its partition if and only if its segment start is.
    """

    def block_start(column: str) -> Column:
        return col(column).bitwiseAND(-OFFSET_BLOCK_SIZE).alias("_block")

    blocks = boundaries.groupBy(*TOPIC_PARTITION_KEY, block_start(offset_column)).agg(
        collect_set(offset_column).alias("_marks")
    )
    records_with_block = records.select("*", block_start("record_offset"))
    last_boundary = array_max(
        F.filter("_marks", lambda offset: offset <= col("record_offset"))
    )
    joined = lookup_join(
        records_with_block, blocks, [*TOPIC_PARTITION_KEY, "_block"], "left"
    )
    return joined.select(
        *records.columns, coalesce(last_boundary, "_block").alias("stretch")
    )


def records_from(
    records: DataFrame, boundaries: DataFrame, offset_column: str
) -> DataFrame:
    """Summarize the records at or above each distinct partition offset in ``boundaries``.

    Returns the record count as ``records_from`` and the earliest append time as
    ``oldest_from``.
    """
    segmented = with_segment_start(
        records.select(*RECORD_ID_COLUMNS, "appended_at"), boundaries, offset_column
    ).select(*TOPIC_PARTITION_KEY, col("stretch").alias(offset_column), "appended_at")
    queried_offsets = boundaries.select(
        *TOPIC_PARTITION_KEY, offset_column, lit(True).alias("asked")
    )
    segments = stage(
        segmented.unionByName(queried_offsets, allowMissingColumns=True)
        .groupBy(*TOPIC_PARTITION_KEY, offset_column)
        .agg(
            count("appended_at").alias("records"),
            F.min("appended_at").alias("oldest"),
            F.max("asked").alias("asked"),
        )
    )
    running_aggregates = {
        "records_above": sum_before("records"),
        "oldest_above": min_before("oldest"),
    }
    return (
        SplitWindow(segments, TOPIC_PARTITION_KEY, [offset_column])
        .with_columns(segments, running_aggregates, descending=True)
        .filter("asked")
        .select(
            *TOPIC_PARTITION_KEY,
            offset_column,
            (col("records") + col("records_above")).alias("records_from"),
            least("oldest", "oldest_above").alias("oldest_from"),
        )
    )


def with_range_record_count(
    ranges: DataFrame,
    records: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    output_column: str,
) -> DataFrame:
    """Add the count of records with ``start <= offset < end`` in each range's partition.

    ``ranges`` must not contain duplicate rows.
    """
    signed_bounds = stack(lit(2), as_column(start), lit(1), as_column(end), lit(-1))
    boundaries = stage(ranges.select("*", signed_bounds.alias("_edge", "_sign")))
    counts = stage(records_from(records, boundaries, "_edge").drop("oldest_from"))
    return (
        lookup_join(boundaries, counts, [*TOPIC_PARTITION_KEY, "_edge"])
        .groupBy(*ranges.columns)
        .agg(F.sum(col("_sign") * col("records_from")).alias(output_column))
    )
