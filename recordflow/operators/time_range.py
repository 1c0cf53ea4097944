"""Time ranges for pruning stored history and splitting data into incremental loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from recordflow.functions.clock import EPOCH, to_epoch_micros, duration_micros
from recordflow.functions.columns import ColumnOrName


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range from ``first`` to ``last`` in epoch microseconds. Defaults to all time."""

    first: int = to_epoch_micros(datetime.min.replace(tzinfo=timezone.utc))
    last: int = to_epoch_micros(datetime.max.replace(tzinfo=timezone.utc))

    @classmethod
    def of(cls, df: DataFrame, time_column: ColumnOrName) -> TimeRange | None:
        """Return the range of ``time_column``, or None if it has no non-null values."""
        first, last = df.agg(
            unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
        ).first()
        return None if first is None else cls(first, last)

    def widened(self, margin: timedelta) -> TimeRange:
        """Return the range extended by ``margin`` at both ends."""
        return TimeRange(
            self.first - duration_micros(margin), self.last + duration_micros(margin)
        )

    def onward(self) -> TimeRange:
        """Return a range with the same start and no upper bound."""
        return TimeRange(self.first)

    def iso_days(self) -> list[str]:
        """Return the UTC start and end dates as ISO 8601 strings."""
        bounds = (
            min(max(bound, TimeRange.first), TimeRange.last)
            for bound in (self.first, self.last)
        )
        return [
            (EPOCH + timedelta(microseconds=bound)).date().isoformat()
            for bound in bounds
        ]

    def covers(self, time_column: str) -> Column:
        """Return a timestamp range predicate that Spark can push down to a Parquet scan."""
        bounds = (timestamp_micros(lit(bound)) for bound in (self.first, self.last))
        return col(time_column).between(*bounds)


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive batches by a non-null timestamp or integer column.

    Each of the ``num_batches`` batches covers an equal share of the column's range and may be empty.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    numeric_value = unix_micros(column) if is_timestamp else col(column)
    low, high = (
        bound or 0
        for bound in df.agg(F.min(numeric_value), F.max(numeric_value)).first()
    )
    boundaries = [
        lit(low + (high - low) * index // num_batches)
        for index in range(1, num_batches)
    ]
    above_boundary = [
        col(column) > (timestamp_micros(bound) if is_timestamp else bound)
        for bound in boundaries
    ]
    predicate_pairs = pairwise([lit(True), *above_boundary, lit(False)])
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in predicate_pairs
    ]
