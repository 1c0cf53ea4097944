"""Deliver chat messages to the clients that were subscribed when the messages arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
)

from recordflow.functions.columns import floor_div
from recordflow.functions.documents import with_parsed_json
from recordflow.functions.render import format_chat_line
from recordflow.functions.text import to_text
from recordflow.operators.joins import lookup_join
from recordflow.operators.time_range import TimeRange

# Number of bins the records' time range is split into for the range join. Each subscription is
# replicated to every bin that it overlaps.
CELLS = 64


def with_chat_line(records: DataFrame) -> DataFrame:
    """Add the ``line`` that a chat client prints; null if the value is not a JSON object."""
    parsed = with_parsed_json(
        records.withColumn("_text", to_text("record_value")), "_text"
    )
    return parsed.select(*records.columns, format_chat_line("document").alias("line"))


def fan_out(
    records: DataFrame, subscriptions: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Join each subscription to the records appended to its topic while it was active.

    A subscription is active from ``joined_at`` (inclusive) to ``left_at`` (exclusive).
    ``time_range`` must cover the records' ``appended_at``. Each record is compared only with the
    subscriptions that overlap its time bin.
    """
    bin_width = (time_range.last - time_range.first) // CELLS + 1

    def bin_index(epoch_micros: Column) -> Column:
        return floor_div(epoch_micros - time_range.first, bin_width)

    first_micros = greatest(unix_micros("joined_at"), lit(time_range.first))
    last_micros = least(unix_micros("left_at") - 1, lit(time_range.last))
    subscription_bins = subscriptions.filter(first_micros <= last_micros).select(
        "group_id",
        "topic",
        first_micros.alias("_first"),
        last_micros.alias("_last"),
        explode(sequence(bin_index(first_micros), bin_index(last_micros))).alias(
            "_cell"
        ),
    )
    appended_micros = unix_micros("appended_at")
    return (
        lookup_join(
            records.withColumn("_cell", bin_index(appended_micros)),
            subscription_bins,
            ["topic", "_cell"],
        )
        .filter(appended_micros.between(col("_first"), col("_last")))
        .select("group_id", *records.columns)
    )
