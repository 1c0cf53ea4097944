"""Split each consumer group's backlog into consecutive fetches of bounded size.

Each fetch boundary depends on the previous one, so the problem looks sequential. But a fetch holds
few records, so the first fetch that starts in a span of the log has only a few possible start
positions. Each span computes its end state for every candidate start in parallel, and chaining
those small lookup tables gives the actual start state of every span.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from recordflow.operators.handlers import (
    RecordBatches,
    SplittableHandler,
    handle_in_order,
)
from recordflow.operators.offset_filters import in_offset_ranges
from recordflow.schemas import (
    RECORD_ID_COLUMNS,
    GROUP_PARTITION_KEY,
    TOPIC_PARTITION_KEY,
)
from recordflow.sources.workspace import stage


class _OpenFetch(NamedTuple):
    """The most recent fetch, which may still accept more records."""

    number: int
    records: int
    size: int


class _SpanSummary(NamedTuple):
    """How a span of records updates the open fetch of any consumer group.

    ``head`` holds the cumulative bytes before each of the span's leading records. ``endings`` holds,
    for each record that could start the span's first new fetch, the number of fetches started and
    the record count and byte size of the last one. ``joined`` holds the same values for each group
    whose backlog starts in the span.
    """

    records: int
    head: np.ndarray
    endings: np.ndarray
    joined: dict[str, _OpenFetch]


class _FetchPlanner(SplittableHandler):
    """Plans a partition's fetches for all consumer groups in one pass.

    A row with a ``group_id`` is a marker for that group's position, not a record.
    """

    schema = (
        "group_id string, topic string, partition_id bigint, round_no bigint, "
        "first_offset bigint, last_offset bigint, records bigint, value_bytes bigint"
    )

    def __init__(self, max_records: int, max_bytes: int) -> None:
        self.max_records = max_records
        self.max_bytes = max_bytes
        self.initial: dict[str, _OpenFetch] = {}

    def handle(
        self, state: dict[str, _OpenFetch], batches: RecordBatches
    ) -> RecordBatches:
        for batch in batches:
            records, cum_bytes, group_starts = _split_records_and_positions(batch)
            offsets = records["record_offset"].to_numpy()
            fetch_ends = self._read_ends(cum_bytes)
            group_bounds = {
                group: [0, self._room(fetch, cum_bytes)]
                for group, fetch in state.items()
            }
            for group, start in group_starts.items():
                state[group], group_bounds[group] = _OpenFetch(
                    0, self.max_records, 0
                ), [start, start]
            for group, bounds in group_bounds.items():
                while bounds[-1] < len(records):
                    bounds.append(fetch_ends[bounds[-1]])
                # The first segment extends the open fetch and is empty if no more records fit.
                nonempty, fetch = np.flatnonzero(np.diff(bounds)), state[group]
                if not len(nonempty):
                    continue
                starts, ends = np.take(bounds, nonempty), np.take(bounds, nonempty + 1)
                segments = {
                    "group_id": pa.repeat(group, len(nonempty)),
                    **{
                        name: records[name].take(starts) for name in TOPIC_PARTITION_KEY
                    },
                    "round_no": fetch.number + nonempty,
                    "first_offset": offsets[starts],
                    "last_offset": offsets[ends - 1],
                    "records": ends - starts,
                    "value_bytes": cum_bytes[ends] - cum_bytes[starts],
                }
                yield pa.record_batch(segments)
                if nonempty[-1]:
                    fetch = _OpenFetch(fetch.number + nonempty[-1], 0, 0)
                state[group] = _extend_fetch(
                    fetch, segments["records"][-1], segments["value_bytes"][-1]
                )

    def summarize(self, batches: RecordBatches) -> _SpanSummary:
        records, cum_bytes, group_starts = _split_records_and_positions(
            pa.Table.from_batches(batches)
        )
        count = len(records)
        fetch_ends = self._read_ends(cum_bytes)
        starts_in_span = {
            group: start for group, start in group_starts.items() if start < count
        }
        # Advance all candidate starts together until each reaches the span's last fetch.
        starts = np.array(
            [*starts_in_span.values(), *range(min(count, self.max_records + 1))],
            np.int64,
        )
        fetch_counts = np.ones_like(starts)
        while (has_next := fetch_ends[starts] < count).any():
            starts = np.where(has_next, fetch_ends[starts], starts)
            fetch_counts += has_next
        end_states = np.column_stack(
            [fetch_counts, count - starts, cum_bytes[count] - cum_bytes[starts]]
        )
        new_groups = dict.fromkeys(group_starts, _OpenFetch(0, self.max_records, 0))
        new_groups.update(
            zip(starts_in_span, map(_OpenFetch._make, end_states.tolist()))
        )
        return _SpanSummary(
            count,
            cum_bytes[: self.max_records + 1],
            end_states[len(starts_in_span) :],
            new_groups,
        )

    def advance(
        self, state: dict[str, _OpenFetch], summary: _SpanSummary
    ) -> dict[str, _OpenFetch]:
        return {
            group: self._after(fetch, summary) for group, fetch in state.items()
        } | summary.joined

    def _after(self, fetch: _OpenFetch, summary: _SpanSummary) -> _OpenFetch:
        capacity = self._room(fetch, summary.head)
        if capacity == summary.records:
            return _extend_fetch(fetch, capacity, summary.head[capacity])
        fetch_count, record_count, size_bytes = summary.endings[capacity].tolist()
        return _OpenFetch(fetch.number + fetch_count, record_count, size_bytes)

    def _room(self, fetch: _OpenFetch, cum_bytes: np.ndarray) -> int:
        """Return the number of leading records that still fit in the open fetch."""
        fit_by_bytes = (
            np.searchsorted(cum_bytes, self.max_bytes - fetch.size, side="right") - 1
        )
        return int(max(0, min(fit_by_bytes, self.max_records - fetch.records)))

    def _read_ends(self, cum_bytes: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of a fetch starting at each record."""
        starts = np.arange(len(cum_bytes) - 1)
        ends_by_bytes = (
            np.searchsorted(cum_bytes, cum_bytes[:-1] + self.max_bytes, side="right")
            - 1
        )
        return np.clip(ends_by_bytes, starts + 1, starts + self.max_records)


def _extend_fetch(fetch: _OpenFetch, record_count: int, size_bytes: int) -> _OpenFetch:
    return _OpenFetch(
        int(fetch.number),
        int(fetch.records + record_count),
        int(fetch.size + size_bytes),
    )


def _split_records_and_positions(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[pa.RecordBatch, np.ndarray, dict[str, int]]:
    """Return the records, their cumulative bytes from 0 to the total, and each new group's start index."""
    is_position = pc.is_valid(batch["group_id"])
    marker_indices = np.flatnonzero(is_position)
    start_indices = (marker_indices - np.arange(len(marker_indices))).tolist()
    records = batch.filter(pc.invert(is_position))
    cum_bytes = np.cumsum(np.append(0, records["size"]), dtype=np.int64)
    return (
        records,
        cum_bytes,
        dict(zip(batch["group_id"].drop_null().to_pylist(), start_indices)),
    )


def plan_fetches(
    records: DataFrame, positions: DataFrame, max_records: int, max_bytes: int
) -> DataFrame:
    """Plan each group's fetches from its positions to the log end, numbered by ``round_no`` from 1.

    Each fetch takes as many records as fit both limits, in offset order, and always at least one.
    A record's size is shuffled only once, regardless of how many groups have yet to consume it.
    """
    if max_records < 1:
        raise ValueError("a read must be allowed at least one record")
    size = coalesce(octet_length("record_value"), lit(0)).alias("size")
    record_sizes = records.filter(
        in_offset_ranges(positions, col("next_offset"))
    ).select(*RECORD_ID_COLUMNS, size)
    markers = positions.select(
        *GROUP_PARTITION_KEY, col("next_offset").alias("record_offset")
    )
    # A position marker has a null size, so it sorts before the record at the same offset.
    combined = record_sizes.unionByName(markers, allowMissingColumns=True)
    order = ["record_offset", "size"]
    segments = handle_in_order(
        stage(combined), _FetchPlanner(max_records, max_bytes), order=order
    )
    return segments.groupBy(*GROUP_PARTITION_KEY, "round_no").agg(
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("next_offset"),
        F.sum("records").alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
    )
