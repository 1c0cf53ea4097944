"""Pack documents into training sequences that each contain the sources in target proportions.

Texts are tokenized once, within their input partitions. Each source's tokens form a queue, and a
single deficit round-robin schedule over all queues determines the contents of every sequence. A
*lane* is a contiguous range of sequences packed by one task, starting from the deficits left by
earlier lanes. Tokens are shuffled once, and lanes are equally sized regardless of source skew.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    desc,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.round_robin import DeficitRoundRobin
from recordflow.llm.rows import with_running_aggregates, source_key
from recordflow.llm.text import decoded, to_udf_input
from recordflow.llm.tokens import encoder_for, vocabulary_size
from recordflow.operators.joins import lookup_join
from recordflow.operators.split_window import sum_before
from recordflow.sources.workspace import stage


def _int64_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


_SOURCE = ("source", pa.string())
_IDS = ("ids", pa.binary())
_TOKENIZED_SCHEMA = pa.schema(
    [*_int64_fields("doc_id", "split", "in_split", "doc_tokens"), _SOURCE, _IDS]
)
_PART_SCHEMA = pa.schema(
    [
        *_int64_fields(
            "lane", "queue", "doc_position", "doc_id", "doc_tokens", "start"
        ),
        _SOURCE,
        _IDS,
    ]
)
_SEGMENT_TYPE = pa.struct(
    [
        *_int64_fields(
            "doc_position", "doc_id", "doc_tokens", "start", "length", "offset"
        ),
        _SOURCE,
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [*_int64_fields("sequence_id", "tokens"), _IDS, ("pieces", pa.list_(_SEGMENT_TYPE))]
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    eos_id: int = 1,
    pad_id: int = 0,
    max_queues: int = 256,
    lane_windows: int = 512,
) -> DataFrame:
    """Pack every token of ``docs`` exactly once into sequences of ``window`` tokens.

    Each sequence contains the sources in proportion to ``weights``, which default to their token
    counts. An exhausted source's share is redistributed to the others, and unweighted sources come
    last. If there are more than ``max_queues`` sources, the smallest share an overflow queue.

    Each output row has a consecutive ``sequence_id``, a ``tokens`` count, ``ids`` encoded as
    little-endian uint32, and document segments in ``pieces``. A segment begins at ``offset`` in the
    sequence and holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, from index ``start``.
    Its ``source`` and ``doc_position`` in that source's queue distinguish duplicate rows. Only the
    last sequence can be short; it is padded with ``pad_id`` unless its length is a power of two.

    ``eos_id`` is appended to every document and is the only token of a null or empty text. A null
    source is treated as a regular source, null ids are preserved, other columns are ignored, and
    empty input produces no sequences. Documents keep their read order within each source.
    """
    if any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("weights must not be negative")
    tokenizer_config = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(max(vocabulary_size(tokenizer_config) - 1, eos_id))
    tokenized_df = stage(_tokenize(docs, tokenizer_config, eos_id, id_type))
    split_totals_df = stage(
        tokenized_df.groupBy("source_key", "split").agg(
            F.sum("doc_tokens").alias("tokens")
        )
    )

    source_totals_df = split_totals_df.groupBy("source_key").agg(
        F.sum("tokens").alias("tokens")
    )
    weighted_df = source_totals_df.withColumn("weight", _source_weight(weights))
    top_sources = weighted_df.orderBy(
        desc("weight"), desc("tokens"), "source_key"
    ).take(max_queues)
    top_source_keys = lit([row.source_key for row in top_sources]).cast("array<string>")
    # array_position returns 0 for unlisted sources, which is the index of the overflow queue.
    queue = array_position(top_source_keys, col("source_key"))
    overflow_totals = (
        weighted_df.where(queue == 0).agg(F.sum("tokens"), F.sum("weight")).first()
    )
    schedule = DeficitRoundRobin(
        [overflow_totals[0] or 0, *(row.tokens for row in top_sources)],
        [overflow_totals[1] or 0, *(row.weight for row in top_sources)],
        window,
    )

    join_keys = ["split", "source_key"]
    offsets_df = with_running_aggregates(
        split_totals_df.withColumn("queue", queue),
        ["queue"],
        join_keys,
        earlier=sum_before("tokens"),
    )
    position = (col("earlier") + col("in_split")).alias("doc_position")
    queued_df = lookup_join(tokenized_df, stage(offsets_df), join_keys).select(
        "queue", position, "doc_id", "doc_tokens", "source", "ids"
    )
    packer = _LanePacker(schedule, lane_windows, id_type, pad_id)
    parts_df = queued_df.mapInArrow(packer.cut, from_arrow_schema(_PART_SCHEMA))
    return parts_df.groupBy("lane").applyInArrow(
        lambda t: packer.fill(t), from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def _source_weight(weights: Mapping[str | None, float] | None) -> Column:
    if weights is None:
        return col("tokens")
    pairs = [
        (source_key(lit(name).cast("string")), float(x)) for name, x in weights.items()
    ]
    weight_map = create_map(*(lit(value) for pair in pairs for value in pair))
    return coalesce(weight_map.cast("map<string, double>")[col("source_key")], lit(0.0))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _tokenize(
    docs: DataFrame, tokenizer_config: str, eos_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize each row and record its offset within its source and input partition (``split``)."""
    broadcast_config = docs.sparkSession.sparkContext.broadcast(tokenizer_config)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        source_offsets = Counter()
        for batch in batches:
            encoder = encoder_for(broadcast_config.value)
            rows = []
            metadata = zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist())
            for (doc_id, source), encoded in zip(
                metadata, encoder.encode(list(decoded(batch["text"])))
            ):
                ids = np.append(encoded, eos_id).astype(id_type)
                rows.append(
                    (
                        doc_id,
                        partition_id,
                        source_offsets[source],
                        len(ids),
                        source,
                        ids.tobytes(),
                    )
                )
                source_offsets[source] += len(ids)
            yield _to_record_batch(rows, _TOKENIZED_SCHEMA)
        # Release batch memory so the worker does not retain it through later stages.
        pa.default_memory_pool().release_unused()

    source = make_valid_utf8(col("source").cast("string")).alias("source")
    texts_df = docs.select("doc_id", source, to_udf_input("text").alias("text"))
    tokenized_df = texts_df.mapInArrow(
        tokenize_partition, from_arrow_schema(_TOKENIZED_SCHEMA)
    )
    return tokenized_df.select("*", source_key(col("source")))


@dataclass(frozen=True)
class _LanePacker:
    schedule: DeficitRoundRobin
    windows: int
    id_type: np.dtype
    pad_id: int

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split queued documents into parts at lane boundaries."""
        itemsize = self.id_type.itemsize
        lane_cache: dict[int, tuple[int, range]] = defaultdict(lambda: (0, range(0)))
        for batch in batches:
            parts = []
            for queue, position, doc_id, doc_tokens, source, ids in zip(
                *batch.to_pydict().values()
            ):
                start = 0
                while start < doc_tokens:
                    if position + start not in lane_cache[queue][1]:
                        lane_cache[queue] = self._lane_at(queue, position + start)
                    lane, positions = lane_cache[queue]
                    end = positions.stop - position
                    part_ids = ids[start * itemsize : end * itemsize]
                    parts.append(
                        (
                            lane,
                            queue,
                            position,
                            doc_id,
                            doc_tokens,
                            start,
                            source,
                            part_ids,
                        )
                    )
                    start = end
            yield _to_record_batch(parts, _PART_SCHEMA)

    def fill(self, parts: pa.Table) -> pa.Table:
        """Pack one lane's document parts into sequences."""
        first_window = parts["lane"][0].as_py() * self.windows
        window = self.schedule.window
        parts = parts.sort_by([("queue", "ascending"), ("doc_position", "ascending")])
        queued_ids = np.frombuffer(b"".join(parts["ids"].to_pylist()), self.id_type)
        sizes = pc.binary_length(parts["ids"]).to_numpy() // self.id_type.itemsize
        allocations = np.array(
            list(islice(self.schedule.windows(first_window), self.windows))
        )
        part_indices, part_offsets, lengths = _compute_segments(sizes, allocations)
        packed_offsets = _starts(lengths)

        packed_ids = np.full(len(allocations) * window, self.pad_id, "<u4")
        index_shifts = np.repeat(
            _starts(sizes)[part_indices] + part_offsets - packed_offsets, lengths
        )
        packed_ids[: len(queued_ids)] = queued_ids[
            index_shifts + np.arange(len(queued_ids))
        ]
        token_counts = allocations.sum(axis=1).tolist()
        ids = [
            (sequence[:count] if count.bit_count() == 1 else sequence).tobytes()
            for sequence, count in zip(packed_ids.reshape(-1, window), token_counts)
        ]

        metadata = parts.drop_columns("ids").take(part_indices)
        segment_cols = {
            "start": metadata["start"].to_numpy() + part_offsets,
            "length": lengths,
        }
        segment_cols["offset"] = packed_offsets % window
        fields = [
            segment_cols[n] if n in segment_cols else metadata[n].combine_chunks()
            for n in _SEGMENT_TYPE.names
        ]
        bounds = np.searchsorted(
            packed_offsets, np.arange(len(allocations) + 1) * window
        )
        segments = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(fields, _SEGMENT_TYPE.names)
        )
        return pa.table(
            [first_window + np.arange(len(allocations)), token_counts, ids, segments],
            schema=_SEQUENCE_SCHEMA,
        )

    def _lane_at(self, queue: int, position: int) -> tuple[int, range]:
        """Return the lane containing a queue position, and the lane's range within that queue."""
        lane = self.schedule.window_of(queue, position) // self.windows
        start, stop = (
            self.schedule.sent_before(n * self.windows)[queue] for n in (lane, lane + 1)
        )
        return lane, range(start, stop)


def _compute_segments(
    sizes: np.ndarray, allocations: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's part index, offset within that part and length, in packed order.

    Parts of the given ``sizes`` are concatenated in queue order. ``allocations`` holds the token
    count per window and queue. A new segment starts at every part or allocation boundary.
    """
    part_starts = _starts(sizes)
    allocation_starts = _starts(allocations.T.ravel())
    boundaries = np.union1d(sizes.cumsum(), allocation_starts)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    part_indices = np.searchsorted(part_starts, starts, side="right") - 1
    allocation_indices = np.searchsorted(allocation_starts, starts, side="right") - 1
    order = np.argsort(allocation_indices % len(allocations), kind="stable")
    return (
        part_indices[order],
        (starts - part_starts[part_indices])[order],
        lengths[order],
    )


def _starts(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes
