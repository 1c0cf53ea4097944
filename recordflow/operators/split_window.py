"""Running aggregates over ordered groups, with skewed groups split across tasks.

``Window.partitionBy(by).orderBy(order)`` sorts each group in a single task, and one topic
partition, producer or series can hold a third of a table. :class:`SplitWindow` computes the same
results in three steps:

1. Sample the input to choose range boundaries that divide the rows into *spans* of roughly equal
   size, for any distribution of keys, ids and times. Only groups containing a boundary are split.
2. Aggregate each span of a split group to one row, then run a window over these partial aggregates
   to compute the value each span inherits from the preceding spans.
3. Run a regular window within each span and combine its result with the inherited values.

The rows are shuffled once. The boundaries are literals in the query plan, so span assignment is
deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from recordflow import settings
from recordflow.functions.columns import ColumnOrName, as_column, in_set
from recordflow.functions.documents import JSON_TIMESTAMP_OPTIONS

SPAN_COLUMN = "_span"

# There are at most 2 ** MAX_DEPTH spans. This limits the sample size, the number of boundaries in
# the plan and the table of inherited values, which has at most two rows per boundary.
MAX_DEPTH = 15
SAMPLES_PER_SPAN = 32
MIN_ROWS_PER_SPAN = 256


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be merged from partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    frame_end: int = -1


def _null_safe_add(inside: Column, inherited: Column) -> Column:
    return coalesce(inside, lit(0)) + coalesce(inherited, lit(0))


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, returning 0 for the first row."""
    return RunningAggregate(as_column(value), F.sum, _null_safe_add)


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the group's preceding rows, optionally only those matching ``condition``."""
    return sum_before(lit(1) if condition is None else condition.cast("int"))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum value over the group's preceding rows."""
    return RunningAggregate(as_column(value), F.max, greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum value over the group's preceding rows."""
    return RunningAggregate(as_column(value), F.min, least)


def last_before(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value in the group's preceding rows."""
    return RunningAggregate(
        as_column(value), lambda v: last(v, True), coalesce, depends_on_order=True
    )


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the entire group."""

    def combine(inside: Column, group_total: Column) -> Column:
        return coalesce(group_total, inside)

    return RunningAggregate(
        as_column(value), F.sum, combine, frame_end=Window.unboundedFollowing
    )


class SplitWindow:
    """A window partitioned by ``by`` and sorted by ``order`` that splits large groups into spans.

    The constructor counts ``df`` and samples its ``by`` and ``order`` columns, so ``df`` should be
    cheap to rescan. The window can then be applied to any DataFrame with those columns: the sample
    only affects task balance, never results. Rows that tie on ``order`` stay in one span, so reduce
    large ties first; ``has_heavy_ties`` indicates whether any tie is larger than a span. Use
    ``min_spans`` to distribute a small table over that many tasks as well.
    """

    def __init__(
        self, df: DataFrame, by: Sequence[str], order: Sequence[str], min_spans: int = 1
    ) -> None:
        self.by, self.order = list(by), list(order)
        self.row_count = df.count()
        self.has_heavy_ties = False
        self._is_divided = lit(False)
        self._search_steps: list[Column] = []
        spark = df.sparkSession
        num_spans = math.ceil(self.row_count / settings.ROWS_PER_SPAN.get(spark))
        num_spans = max(num_spans, min(min_spans, self.row_count // MIN_ROWS_PER_SPAN))
        if num_spans > 1:
            num_spans = max(num_spans, spark.sparkContext.defaultParallelism)
            self._choose_cuts(df, 2 ** min(MAX_DEPTH, (num_spans - 1).bit_length()))

    @property
    def is_split(self) -> bool:
        """Whether the input is split into spans; False if it is small enough for one task."""
        return bool(self._search_steps)

    def with_columns(
        self,
        df: DataFrame,
        columns: Mapping[str, RunningAggregate],
        descending: bool = False,
        reduce_ties: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> DataFrame:
        """Add running aggregate columns, in reverse sort order if ``descending`` is set.

        ``reduce_ties`` receives the shuffled rows and their partition keys, so it needs no extra
        shuffle. It is intended for :func:`last_before`: among rows with equal sort keys it must
        keep the maximum value (the minimum with ``descending``), because later spans inherit it.
        """
        direction = desc if descending else asc

        def apply_window(
            agg: RunningAggregate, value: Column, by: list[str], order: list[str]
        ) -> Column:
            window = Window.partitionBy(*by).orderBy(*map(direction, order))
            frame = window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
            return agg.aggregate(value).over(frame)

        def aggregate_span(agg: RunningAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.aggregate(agg.value)
            order = [*self.order, agg.value] if reduce_ties else self.order
            sort_key = when(agg.value.isNotNull(), struct(*order))
            return (min_by if descending else max_by)(agg.value, sort_key)

        inherited = {f"_inherited_{name}": agg for name, agg in columns.items()}
        if self.is_split:
            keys = [*self.by, SPAN_COLUMN]
            inherited_df = (
                self.divided_rows(df)
                .groupBy(*keys)
                .agg(
                    *(
                        aggregate_span(agg).alias(name)
                        for name, agg in inherited.items()
                    )
                )
                .withColumns(
                    {
                        name: apply_window(agg, col(name), self.by, [SPAN_COLUMN])
                        for name, agg in inherited.items()
                    }
                )
            )
            df = self.one_task_per_span(self.with_spans(df))
            df = self._attach(
                reduce_ties(df, keys) if reduce_ties else df, inherited_df
            )
        else:
            keys = self.by
            df = reduce_ties(df.repartition(*keys), keys) if reduce_ties else df
            df = df.withColumns({name: lit(None) for name in inherited})
        output_columns = {
            name: agg.combine(
                apply_window(agg, agg.value, keys, self.order), col(inherited_name)
            )
            for (name, agg), inherited_name in zip(
                columns.items(), inherited, strict=True
            )
        }
        return df.withColumns(output_columns).drop(SPAN_COLUMN, *inherited)

    def with_spans(self, df: DataFrame) -> DataFrame:
        """Add ``SPAN_COLUMN``, a span id that is non-decreasing in each group's sort order."""
        return self._search(self._with_group(df))

    def divided_rows(self, df: DataFrame) -> DataFrame:
        """Like :meth:`with_spans`, but keep only the groups that contain a span boundary."""
        return self._search(self._with_group(df).filter(self._is_divided))

    def one_task_per_span(self, df: DataFrame) -> DataFrame:
        """Repartition with ``SPAN_COLUMN`` as the partition id, as hashing would skew the tasks."""
        return df.repartitionById(2 ** len(self._search_steps), SPAN_COLUMN)

    def _attach(self, df: DataFrame, span_aggregates: DataFrame) -> DataFrame:
        key_aliases = {name: f"_twin_{name}" for name in (SPAN_COLUMN, *self.by)}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        broadcast_df = broadcast(span_aggregates.withColumnsRenamed(key_aliases))
        return df.join(broadcast_df, join_condition, "left").drop(*key_aliases.values())

    def _with_group(self, df: DataFrame) -> DataFrame:
        # Order groups by their hash, which is compact and cheap to compare. Hash collisions are
        # harmless: the colliding groups just share their span boundaries.
        return df.withColumn("_group", xxhash64(*self.by))

    def _choose_cuts(self, df: DataFrame, num_spans: int) -> None:
        fraction = min(1.0, num_spans * SAMPLES_PER_SPAN / self.row_count)
        sample = self._with_group(
            df.select(*self.by, *self.order).sample(fraction, seed=0)
        )
        sort_key = struct("_group", *self.order)
        sorted_keys = col("keys")
        quantiles = transform(
            sequence(lit(1), lit(num_spans - 1)),
            lambda index: get(
                sorted_keys, (index / num_spans * size(sorted_keys)).cast("int")
            ),
        )
        boundaries = (
            sample.agg(sort_array(collect_list(sort_key)).alias("keys"))
            .filter(size(sorted_keys) > 0)
            .select(explode(quantiles).alias("cut"))
            .select("cut._group", to_json("cut", JSON_TIMESTAMP_OPTIONS))
            .collect()
        )
        self.has_heavy_ties = len(set(boundaries)) < len(boundaries)
        self._is_divided = in_set(
            "_group", (group_hash for group_hash, _ in boundaries)
        )
        # Build a binary search over the boundaries, with one expression per tree level.
        level_type = ArrayType(sample.select("_group", *self.order).schema)
        stride = len(boundaries) + 1
        while stride > 1:
            level_json = ",".join(
                boundary for _, boundary in boundaries[stride // 2 - 1 :: stride]
            )
            level = from_json(
                lit(f"[{level_json}]"), level_type, JSON_TIMESTAMP_OPTIONS
            )
            branch_bit = when(get(level, SPAN_COLUMN) <= col("_place"), 1).otherwise(0)
            self._search_steps.append(shiftleft(SPAN_COLUMN, 1).bitwiseOR(branch_bit))
            stride //= 2

    def _search(self, hashed_df: DataFrame) -> DataFrame:
        df = hashed_df.withColumns(
            {SPAN_COLUMN: lit(0), "_place": struct("_group", *self.order)}
        )
        for step in self._search_steps:
            df = df.withColumn(SPAN_COLUMN, step)
        return df.drop("_group", "_place")


def with_running_aggregates(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``by`` and sorted by ``order``."""
    return SplitWindow(df, by, order).with_columns(df, columns)
