"""Apply user-defined handlers to every record, in order within each partition."""

from __future__ import annotations

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from itertools import chain, groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import recordflow
from recordflow.functions.columns import ColumnOrName
from recordflow.operators.split_window import SPAN_COLUMN, SplitWindow
from recordflow.schemas import RECORD_ID_COLUMNS, TOPIC_PARTITION_KEY

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(recordflow)

RecordBatches = Iterator[pa.RecordBatch]


class Handler(ABC):
    """Base class for processing a partition's records in order.

    Records arrive as Arrow batches, so a partition need not fit in memory. Spark may retry a
    failed task, so side effects should be idempotent.
    """

    schema: str
    """The DDL schema of the rows that :meth:`handle` yields."""

    columns: Sequence[str] = ("*",)
    """The required input columns, including the grouping and ordering columns."""

    initial: Any = None
    """The state before a partition's first record."""

    @abstractmethod
    def handle(self, state: Any, batches: RecordBatches) -> RecordBatches:
        """Yield the output for consecutive records of one partition, starting from ``state``."""


class SplittableHandler(Handler):
    """A handler whose state can be advanced over a span of records using only the span's summary.

    This lets multiple tasks process a large partition in parallel. A plain :class:`Handler` cannot
    be split: each record may depend on all earlier ones, so a single task must process them all.
    """

    @abstractmethod
    def summarize(self, batches: RecordBatches) -> Any:
        """Return a compact summary of consecutive records, independent of any earlier records."""

    @abstractmethod
    def advance(self, state: Any, summary: Any) -> Any:
        """Return the state that would result from handling the summarized records from ``state``."""


def handle_in_order(
    df: DataFrame,
    handler: Handler,
    by: Sequence[str] = TOPIC_PARTITION_KEY,
    order: Sequence[str] = ("record_offset",),
) -> DataFrame:
    """Pass each row to ``handler`` once, grouped on ``by`` and sorted by ``order``."""

    def handle_span(batches: RecordBatches) -> RecordBatches:
        first_batch, state = next(batches), deepcopy(handler.initial)
        if pickled_state := first_batch["_state"][0].as_py():
            first_batch, state = first_batch.slice(1), cloudpickle.loads(pickled_state)
        data_batches = (
            batch.drop_columns([SPAN_COLUMN, "_state"])
            for batch in chain([first_batch], batches)
        )
        return handler.handle(state, filter(len, data_batches))

    df = df.select(*handler.columns)
    window = (
        SplitWindow(df, by, order) if isinstance(handler, SplittableHandler) else None
    )
    if window and window.is_split:
        # Each span's start state is passed as one extra row that sorts before its records.
        start_states = _compute_start_states(df, window, handler)
        with_states = window.with_spans(df).unionByName(
            start_states, allowMissingColumns=True
        )
        partitioned = window.one_task_per_span(with_states)
    else:
        default_columns = {SPAN_COLUMN: lit(0), "_state": lit(None).cast("binary")}
        partitioned = df.repartition(*by).withColumns(default_columns)
    sort_order = [col("_state").isNull(), *order]
    return _map_groups(
        partitioned, [*by, SPAN_COLUMN], sort_order, handle_span, handler.schema
    )


def _compute_start_states(
    df: DataFrame, window: SplitWindow, handler: SplittableHandler
) -> DataFrame:
    """Compute the pickled start ``_state`` for each span of a split group."""
    keys = [SPAN_COLUMN, *window.by]
    key_ddl = (
        df.select(lit(0).alias(SPAN_COLUMN), *window.by).schema.toNullable().toDDL()
    )

    def summarize_span(batches: RecordBatches) -> RecordBatches:
        first_batch = next(batches)
        data_batches = (
            batch.drop_columns([SPAN_COLUMN]) for batch in chain([first_batch], batches)
        )
        summary = pa.array([cloudpickle.dumps(handler.summarize(data_batches))])
        yield first_batch.select(keys).slice(0, 1).append_column("_summary", summary)

    def propagate_state(batches: RecordBatches) -> RecordBatches:
        state = cloudpickle.dumps(handler.initial)
        for batch in batches:
            start_states = []
            for summary in batch["_summary"].to_pylist():
                start_states.append(state)
                next_state = handler.advance(
                    cloudpickle.loads(state), cloudpickle.loads(summary)
                )
                state = cloudpickle.dumps(next_state)
            yield batch.select(keys).append_column("_state", pa.array(start_states))

    split_rows = window.one_task_per_span(window.divided_rows(df))
    summaries = _map_groups(
        split_rows, keys, window.order, summarize_span, f"{key_ddl}, _summary binary"
    )
    by_group = summaries.repartition(*window.by)
    return _map_groups(
        by_group, window.by, [SPAN_COLUMN], propagate_state, f"{key_ddl}, _state binary"
    )


def _map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    func: Callable[[RecordBatches], RecordBatches],
    schema: str,
) -> DataFrame:
    """Like ``applyInArrow``, but with each group sorted and streamed instead of loaded into memory.

    All rows of a group must already be in the same Spark partition.
    """

    def split_by_key(batches: RecordBatches) -> RecordBatches:
        for batch in filter(len, batches):
            key_codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            boundaries = np.flatnonzero(np.diff(key_codes).any(axis=0)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield batch.slice(start, end - start)

    def process_partition(batches: RecordBatches) -> RecordBatches:
        for _, group in groupby(
            split_by_key(batches), lambda batch: [batch[key][0] for key in keys]
        ):
            yield from func(group)

    return df.sortWithinPartitions(*keys, *order).mapInArrow(process_partition, schema)


class StatefulRecordHandler(Handler):
    """A handler that wraps a function ``(state, record) -> (state, output)``.

    The record is a dict. The output is a dict matching the DDL ``schema``, or None to emit no row.
    """

    def __init__(
        self,
        step: Callable[[Any, dict], tuple[Any, dict | None]],
        schema: str,
        initial: Any = None,
    ) -> None:
        self.schema = schema
        self.initial = initial
        self._step = step
        self._arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def handle(self, state: Any, batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            outputs = []
            for record in batch.to_pylist():
                state, output = self._step(state, record)
                if output is not None:
                    outputs.append(output)
            yield pa.RecordBatch.from_pylist(outputs, self._arrow_schema)


class StatelessRecordHandler(StatefulRecordHandler, SplittableHandler):
    """A handler that wraps a function ``record -> output``, so a partition can be split across tasks."""

    def __init__(self, transform: Callable[[dict], dict | None], schema: str) -> None:
        super().__init__(lambda state, record: (state, transform(record)), schema)

    def summarize(self, batches: RecordBatches) -> None:
        """Do nothing, as there is no state to propagate."""

    def advance(self, state: None, summary: None) -> None:
        """Do nothing, as there is no state to advance."""


class RunningChecksum(SplittableHandler):
    """Computes a partition's running record count and the CRC-32 of its values concatenated in order.

    Two replicas of a partition match up to the last record at which their checksums match.
    """

    schema = (
        "topic string, partition_id bigint, record_offset bigint, seen_no bigint, "
        "running_crc bigint"
    )
    columns = (*RECORD_ID_COLUMNS, "record_value")
    initial = (0, 0)

    def handle(self, state: tuple[int, int], batches: RecordBatches) -> RecordBatches:
        count, crc = state
        for batch in batches:
            values = batch["record_value"].fill_null(b"").to_numpy(zero_copy_only=False)
            checksums = [crc := zlib.crc32(value, crc) for value in values]
            yield (
                batch.select(RECORD_ID_COLUMNS)
                .append_column(
                    "seen_no", pa.array(np.arange(count, count + len(batch)))
                )
                .append_column("running_crc", pa.array(checksums, pa.int64()))
            )
            count += len(batch)

    def summarize(self, batches: RecordBatches) -> tuple[int, int, int]:
        count = length = crc = 0
        for batch in batches:
            concatenated = b"".join(
                batch["record_value"].drop_null().to_numpy(zero_copy_only=False)
            )
            count += len(batch)
            length += len(concatenated)
            crc = zlib.crc32(concatenated, crc)
        return count, _crc_shift(length), crc

    def advance(
        self, state: tuple[int, int], summary: tuple[int, int, int]
    ) -> tuple[int, int]:
        (count, crc), (span_count, shift, span_crc) = state, summary
        return count + span_count, _crc_multiply(crc, shift) ^ span_crc


# A CRC-32 is a polynomial over GF(2), stored with x ** 0 in the top bit, and
# crc(A + B) = crc(A) * x ** (8 * len(B)) + crc(B), modulo this generator polynomial.
_CRC_POLYNOMIAL = 0xEDB88320
_CRC_ONE = 1 << 31


def _crc_multiply(left: int, right: int) -> int:
    product = 0
    for power in range(32):
        if left & (_CRC_ONE >> power):
            product ^= right
        right = (right >> 1) ^ (_CRC_POLYNOMIAL if right & 1 else 0)
    return product


def _crc_shift(length: int) -> int:
    """Compute the polynomial ``x ** (8 * length)`` by repeated squaring."""
    shift, square = _CRC_ONE, _CRC_ONE >> 8
    while length:
        if length & 1:
            shift = _crc_multiply(shift, square)
        square = _crc_multiply(square, square)
        length = length >> 1
    return shift
