"""Mix sources to target weights, preserving those weights throughout the output order.

Each source's documents are shuffled once per epoch needed to reach its target, concatenated and
split into fixed-size blocks. Output slots are assigned to sources by mapping a van der Corput
sequence onto their cumulative weights. The n-th slot of a source receives its n-th block. Any
contiguous range of the output is then within a few blocks of the target weights, whereas a random
order would deviate by the square root of the range's length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from recordflow.functions.columns import floor_div
from recordflow.llm.rows import (
    ROW_KEY,
    deduplicate_documents,
    row_key,
    with_running_aggregates,
    get_shuffle_partitions,
    source_key,
)
from recordflow.llm.text import word_count
from recordflow.operators.joins import lookup_join
from recordflow.operators.split_window import count_before, group_sum, sum_before
from recordflow.sources.workspace import stage

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# The point-to-source range join runs as an equi-join on cells, with about this many per source.
_CELLS_PER_SOURCE = 256


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return coalesce(*cases, lit(default))

    return get_weight


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``pattern`` in source order."""
    return lambda _, rank: get(lit(list(pattern)), (rank % len(pattern)).cast("int"))


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture. All sizes are word counts.

    ``targets`` holds the ``source_size`` and ``target`` of each ``source``. Each row of ``pieces``
    assigns a ``slot`` to ``length`` words, at offset ``start``, of a document (``doc_id``, ``size``)
    in an ``epoch``. Slots define the output order; they are less than ``slots`` and may be empty.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame
    slots: int

    def usage(self) -> DataFrame:
        """Return per-row ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        usage_df = self.pieces.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined_df = lookup_join(self.sizes.drop("source"), self.targets, ["source_key"])
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )
        return (
            joined_df.join(usage_df, "row", "left").fillna(0, "taken").select(*columns)
        )

    def documents(self, min_task_words: int = 1_000_000) -> DataFrame:
        """Return the full sampled input rows in slot order, once per epoch they appear in.

        The document that crosses a source's target is included if at least half of it is sampled.
        """
        midpoint = floor_div(col("size") - 1, 2) - col("start")
        sampled_df = self.pieces.filter(midpoint.between(0, col("length") - 1)).select(
            *ROW_KEY, "slot"
        )
        joined_df = lookup_join(
            deduplicate_documents(self.docs, self.sizes), stage(sampled_df), ROW_KEY
        )
        total_words = self.targets.agg(F.sum("words")).first()[0] or 1
        num_partitions = min(
            math.ceil(total_words / min_task_words), get_shuffle_partitions(self.docs)
        )
        return (
            joined_df.repartitionById(
                num_partitions, (col("slot") / self.slots * num_partitions).cast("int")
            )
            .sortWithinPartitions("slot", *ROW_KEY)
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the words in ``docs``, allocated to sources by weight.

    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed to
    the other sources by weight. Each source contributes its target, rounded to whole words.

    A null source is treated as a separate source. Null and blank texts have no words and are never
    sampled. Duplicate rows and rows with null ids are treated as regular documents, and empty input
    produces an empty mixture. Ordering is based on full-row hashes and ``seed``, so it is
    deterministic regardless of input partitioning.
    """
    source = col("source").cast("string")
    derived_cols = source_key(source), word_count("text").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    sizes_df = stage(
        docs.select(
            row_id, *row_key(docs), "doc_id", source.alias("source"), *derived_cols
        )
    )
    targets_df = _targets(sizes_df, weight_fn, budget, max_epochs)
    blocks_df = _blocks(sizes_df, targets_df, block_words, seed)
    schedule_df, num_slots = _schedule_blocks(targets_df, block_words)
    segments_df = schedule_df.join(blocks_df, ["source_key", "block"]).drop(
        "source_key"
    )
    return Mixture(docs, sizes_df, targets_df, segments_df, num_slots)


def van_der_corput(index: Column, num_bits: int) -> Column:
    """Bit-reverse ``index`` to get its base-2 van der Corput point, scaled by ``2 ** num_bits``."""
    return conv(reverse(lpad(F.bin(index), max(num_bits, 1), "0")), 2, 10).cast(
        "bigint"
    )


def _targets(
    sizes_df: DataFrame, weight_fn: WeightFunction, budget: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by water-filling: weight times a common level, capped per source."""
    sources_df = stage(
        sizes_df.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    weighted_df = (
        with_running_aggregates(
            sources_df,
            [],
            ["source_key"],
            rank=count_before(),
            corpus=group_sum("source_size"),
        )
        .withColumn("weight", weight_fn(col("source"), col("rank")).cast("double"))
        .withColumn("full_at", when(weight > 0, cap / weight))
    )
    cumulative_df = with_running_aggregates(
        weighted_df.filter(weight > 0),
        [],
        ["full_at", "source_key"],
        full_words=sum_before(cap),
        full_weight=sum_before(weight),
        all_weight=group_sum(weight),
    )
    # Treating too few or too many sources as capped underestimates the level, so take the maximum.
    remaining_words = col("corpus") * float(budget) - col("full_words")
    candidate_level = try_divide(
        remaining_words, col("all_weight") - col("full_weight")
    )
    level = cumulative_df.agg(F.max(candidate_level)).first()[0] or 0.0
    target = when(weight > 0, least(cap, weight * level)).otherwise(0.0)
    target_words = least(F.round(target), floor(cap)).cast("bigint")
    columns = (
        "source_key",
        "source",
        "source_size",
        target.alias("target"),
        target_words.alias("words"),
    )
    return stage(weighted_df.select(*columns))


def _blocks(
    sizes_df: DataFrame, targets_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments that make up each numbered ``block`` of each source."""
    active_targets_df = targets_df.filter(col("words") > 0).select(
        "source_key", "source_size", "words"
    )
    epochs = sequence(lit(0), floor_div(col("words") - 1, col("source_size")))
    doc_epochs_df = (
        lookup_join(sizes_df.filter(col("size") > 0), active_targets_df, ["source_key"])
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(*ROW_KEY, "epoch", lit(seed)))
    )
    offsets_df = with_running_aggregates(
        doc_epochs_df,
        ["source_key"],
        ["epoch", "draw", "row"],
        begin=sum_before("size"),
    )
    begin = col("begin")
    end = least(col("begin") + col("size"), col("words"))
    overlapping_blocks = sequence(
        floor_div(begin, block_words), floor_div(end - 1, block_words)
    )
    segment_begin = greatest(begin, col("block") * block_words)
    segment_end = least(end, (col("block") + 1) * block_words)
    return (
        offsets_df.filter(begin < end)
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(
            {"start": segment_begin - begin, "length": segment_end - segment_begin}
        )
        .drop("source_size", "words", "draw", "begin")
    )


def _schedule_blocks(targets_df: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Return the ``slot`` assigned to each ``block`` of each source, and the total slot count.

    The first ``2 ** num_bits`` points are a permutation of ``range(2 ** num_bits)``. A source whose
    cumulative weight interval is as long as its block count therefore gets exactly that many
    slots. Points beyond the last interval leave their slots empty.
    """
    block_count = floor_div(col("words") + block_words - 1, block_words).alias("blocks")
    block_counts_df = targets_df.filter(col("words") > 0).select(
        "source_key", block_count
    )
    num_sources, total_blocks = block_counts_df.agg(count("*"), F.sum("blocks")).first()
    num_bits = (total_blocks - 1).bit_length() if num_sources else 0
    cell_size = (
        math.ceil(total_blocks / num_sources / _CELLS_PER_SOURCE) if num_sources else 1
    )
    low = col("low")
    high = col("low") + col("blocks") - 1
    cells = explode(sequence(floor_div(low, cell_size), floor_div(high, cell_size)))
    intervals_df = with_running_aggregates(
        block_counts_df, [], ["source_key"], low=sum_before("blocks")
    )
    points_df = (
        targets_df.sparkSession.range(1 << num_bits)
        .select(
            col("id").alias("slot"), van_der_corput(col("id"), num_bits).alias("point")
        )
        .withColumn("cell", floor_div("point", cell_size))
    )
    candidates_df = lookup_join(
        points_df, intervals_df.withColumn("cell", cells), ["cell"]
    )
    slots_df = stage(
        candidates_df.filter(col("point").between(low, high)).select(
            "source_key", "slot"
        )
    )
    return (
        with_running_aggregates(
            slots_df, ["source_key"], ["slot"], block=count_before()
        ),
        1 << num_bits,
    )
