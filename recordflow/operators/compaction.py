"""Compact a log to the latest record for each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from recordflow.operators.reduce import keep_last
from recordflow.schemas import TOPIC_PARTITION_KEY


def compact_log(records: DataFrame, tombstone_cutoff: Column) -> DataFrame:
    """Keep the highest-offset record for each key in each partition, plus all unkeyed records.

    A latest record with a null value is a tombstone. It is retained so that lagging consumers see
    the delete, unless it was appended before ``tombstone_cutoff``. Unkeyed records are not shuffled,
    and each task reduces to one record per key before the shuffle, even for hot keys.
    """
    is_unkeyed = col("record_key").isNull()
    latest = keep_last(
        records.filter(~is_unkeyed),
        [*TOPIC_PARTITION_KEY, "record_key"],
        ["record_offset"],
    )
    retained = latest.filter(
        col("record_value").isNotNull() | (col("appended_at") >= tombstone_cutoff)
    )
    return records.filter(is_unkeyed).unionByName(retained)
