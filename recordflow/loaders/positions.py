"""Consumer offset storage and a batch consumer that resumes from the stored offsets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from recordflow.functions.render import format_record_block
from recordflow.operators.positions import (
    advance,
    resolve_starting_offsets,
    filter_unconsumed,
)
from recordflow.operators.records import filter_by_topics, with_receive_ordinal
from recordflow.operators.reduce import keep_last
from recordflow.schemas import GROUP_PARTITION_KEY, POSITION_SCHEMA
from recordflow.sources.batches import BatchTable, MergeTable

logger = logging.getLogger(__name__)


class PositionTable:
    """Stores the current position per consumer group and partition, and the reason it was set."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(
            spark,
            path,
            f"{POSITION_SCHEMA}, saved_offset bigint, basis string, revision bigint, commit_id bigint",
            lambda df: keep_last(
                df, GROUP_PARTITION_KEY, ["revision"], commit_id=F.max("commit_id")
            ),
        )

    def read(self) -> DataFrame:
        """Return the current positions."""
        return self._table.merged().select(*GROUP_PARTITION_KEY, "next_offset").dropna()

    def save(self, positions: DataFrame) -> None:
        """Upsert ``positions`` as given."""
        saved_columns = {"saved_offset": col("next_offset"), "basis": lit("saved")}
        self._upsert(positions.withColumns(saved_columns))

    def apply_commits(self, commits: DataFrame) -> None:
        """Save the positions from a broker's commit log, skipping commits already applied.

        This prevents a stale commit from rewinding a position that has since advanced.
        """
        latest_commits = keep_last(commits, GROUP_PARTITION_KEY, ["commit_id"])
        applied = self._table.merged().select(
            *GROUP_PARTITION_KEY, col("commit_id").alias("applied")
        )
        joined = latest_commits.join(applied, list(GROUP_PARTITION_KEY), "left")
        self.save(joined.filter("applied IS NULL OR commit_id > applied"))

    def advance(
        self, processed: DataFrame, resets: DataFrame | None = None
    ) -> DataFrame:
        """Advance positions past the ``processed`` records and apply explicit ``resets``.

        Returns all positions, each with its most recent ``saved_offset`` and the reason for its
        current value in ``basis``. Rerunning with the same input returns the same rows.
        """
        previous = self._table.merged().select(
            *GROUP_PARTITION_KEY, "saved_offset", col("basis").alias("earlier")
        )
        updated = advance(self.read(), processed, resets).drop("saved_offset")
        keep_previous_basis = (col("basis") == "kept") & col("earlier").isin(
            "processed", "explicit"
        )
        basis = when(keep_previous_basis, col("earlier")).otherwise(col("basis"))
        joined = updated.join(previous, list(GROUP_PARTITION_KEY), "left")
        return self._upsert(joined.withColumn("basis", basis))

    def resolve(self, subscriptions: DataFrame, records: DataFrame) -> DataFrame:
        """Resolve, save and return the starting offsets for each subscribed group.

        Saving them prevents a restart from resolving ``latest`` again and skipping records that
        arrived in the meantime.
        """
        starting_offsets = resolve_starting_offsets(subscriptions, self.read(), records)
        return self._upsert(starting_offsets).drop("saved_offset")

    def _upsert(self, positions: DataFrame) -> DataFrame:
        revision = self._table.next_batch_id()
        self._table.upsert(positions.withColumn("revision", lit(revision)), revision)
        written = self._table.read([revision]).filter(col("revision") == revision)
        return written.select(
            *GROUP_PARTITION_KEY, "saved_offset", "next_offset", "basis"
        )


class BlockPrinter:
    """Consumes a topic for one consumer group, writing each record once as a numbered block."""

    def __init__(
        self, spark: SparkSession, folder: str, topic: str, group: str
    ) -> None:
        self.topic, self.group = topic, group
        self.positions = PositionTable(spark, f"{folder}/positions")
        self.blocks = BatchTable(
            spark,
            f"{folder}/blocks",
            "partition_id bigint, record_offset bigint, ordinal bigint, block string",
        )

    def consume(self, records: DataFrame) -> int:
        """Write the pending records, then save the new positions. Return the number consumed."""
        if batch_ids := self.blocks.batch_ids():
            # The previous run may have stopped after writing output but before saving positions.
            self._move_past(self.blocks.read(batch_ids[-1:]))
        group_positions = self.positions.read().filter(col("group_id") == self.group)
        pending = with_receive_ordinal(
            filter_unconsumed(filter_by_topics(records, self.topic), group_positions)
        )
        batch_id = self.blocks.append(
            pending.withColumn("block", format_record_block("ordinal"))
        )
        written = self.blocks.read([batch_id])
        self._move_past(written)
        record_count = written.count()
        logger.info(
            "group %s received %d records of topic %s",
            self.group,
            record_count,
            self.topic,
        )
        return record_count

    def _move_past(self, written: DataFrame) -> None:
        consumer_columns = {"group_id": lit(self.group), "topic": lit(self.topic)}
        self.positions.advance(written.withColumns(consumer_columns))
