"""Topic storage backed by a Parquet table, partitioned by topic and partition id."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from recordflow.functions.columns import ColumnOrName
from recordflow.functions.routing import partition_for
from recordflow.functions.text import safe_folder_name
from recordflow.operators.joins import lookup_join
from recordflow.operators.records import repartition_for_write, filter_by_topics
from recordflow.operators.split_window import SplitWindow, count_before
from recordflow.schemas import RECORD_ID_COLUMNS, TOPIC_PARTITION_KEY, RECORD_SCHEMA
from recordflow.sources import folders
from recordflow.sources.batches import BatchTable
from recordflow.sources.workspace import scratch_scope, stage

logger = logging.getLogger(__name__)


class DeliveryError(RuntimeError):
    """The number of records stored differs from the number sent."""


class TopicStore:
    """Stores topics under ``path``, creating each one on first write.

    ``partitions`` and ``key_hash`` control how new messages are partitioned. ``headers`` is a DDL
    string of extra columns to store with every record, such as the id of its source row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partitions: int = 1,
        key_hash: str = "crc32",
        headers: str = "",
        compression: str = "snappy",
    ) -> None:
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        self.path = path
        self.partitions = partitions
        self.key_hash = key_hash
        self._records = BatchTable(
            spark,
            f"{path}/records",
            ", ".join(filter(None, [RECORD_SCHEMA, headers, "topic_folder string"])),
            partition_by=["topic_folder", "partition_id"],
            compression=compression,
        )
        self._ends = BatchTable(
            spark,
            f"{path}/ends",
            "topic string, partition_id bigint, end_offset bigint",
        )

    @property
    def is_new(self) -> bool:
        """Whether nothing has been written yet."""
        return not self._records.batch_ids()

    def create(self) -> None:
        """Persist the partitioning scheme. :meth:`publish` calls this when it assigns partitions.

        Raises:
            ValueError: the store already uses a different scheme, so keys would change partition.
        """
        scheme = f"{self.key_hash}-modulo-{self.partitions}"
        existing = folders.list_folder(self._records.spark, f"{self.path}/routing")
        if not existing:
            folders.make(self._records.spark, f"{self.path}/routing/{scheme}")
        elif existing != [scheme]:
            raise ValueError(
                f"{self.path} routes keys by {existing[0]}, not by {scheme}"
            )

    @scratch_scope()
    def publish(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        *,
        spread: ColumnOrName | None = None,
        identity: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> int:
        """Append messages atomically and return the number written.

        Without a ``partition_id`` column, messages are partitioned by key, or by the integer
        ``spread`` if the key is null. Each partition gets contiguous offsets in ``order_by``
        order. Messages whose ``identity`` columns match a stored record are skipped, and replaying
        a ``batch_id`` is a no-op.

        Raises:
            DeliveryError: the number of records read back differs from the number sent.
        """
        if batch_id is not None and self._records.is_replay(batch_id):
            return 0
        if identity and not self.is_new:
            messages = stage(self.missing(messages, identity))
        if "partition_id" not in messages.columns:
            self.create()
            spread = xxhash64(*order_by) if spread is None else spread
            partition = partition_for(
                "record_key", self.partitions, spread, self.key_hash
            )
            messages = messages.withColumn("partition_id", partition)
        window = SplitWindow(messages, TOPIC_PARTITION_KEY, order_by)
        num_sent = window.row_count
        if not num_sent:
            logger.info("there is nothing new to produce to %s", self.path)
            return 0
        records = window.with_columns(messages, {"record_offset": count_before()})
        if not self.is_new:
            records = lookup_join(
                records, self.ends(), TOPIC_PARTITION_KEY, "left"
            ).withColumn(
                "record_offset", col("record_offset") + coalesce("end_offset", lit(0))
            )
        num_stored = self._records.read([self._write(records, batch_id)]).count()
        if num_stored != num_sent:
            raise DeliveryError(
                f"{num_sent} records were sent to {self.path}, but {num_stored} are stored"
            )
        logger.info("%d records were produced to %s", num_sent, self.path)
        return num_sent

    def archive(self, records: DataFrame) -> None:
        """Store records at their original partitions and offsets, skipping any already stored."""
        self._write(
            repartition_for_write(
                self.missing(records, RECORD_ID_COLUMNS), *TOPIC_PARTITION_KEY
            )
        )

    def missing(
        self,
        df: DataFrame,
        identity: Sequence[str],
        stored_filter: Column | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``identity`` columns match no stored record.

        ``stored_filter`` limits which stored records are searched.
        """
        return self._records.missing(df, identity, stored_filter)

    def replay(
        self,
        topics: Sequence[str] | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the stored records, optionally pruned to the given topics and partitions."""
        records = self._records.read()
        if topics is not None:
            topic_folders = [safe_folder_name(lit(topic)) for topic in topics]
            records = filter_by_topics(
                records.filter(col("topic_folder").isin(topic_folders)), *topics
            )
        if partitions is not None:
            records = records.filter(col("partition_id").isin(list(partitions)))
        return records.drop("topic_folder")

    def ends(self) -> DataFrame:
        """Return each partition's ``end_offset``, the offset its next record will be assigned.

        The result is persisted under the latest batch id, so the next call reads only the records
        added since.
        """
        new_batch_ids = range(self._ends.next_batch_id(), self._records.next_batch_id())
        if new_batch_ids:
            new_offsets = self._records.read(new_batch_ids).select(
                *TOPIC_PARTITION_KEY, (col("record_offset") + 1).alias("end_offset")
            )
            grouped = (
                self._ends.read().unionByName(new_offsets).groupBy(*TOPIC_PARTITION_KEY)
            )
            self._ends.replace(
                grouped.agg(F.max("end_offset").alias("end_offset")), new_batch_ids[-1]
            )
        return self._ends.read()

    def _write(self, records: DataFrame, batch_id: int | None = None) -> int:
        output_df = records.withColumn("topic_folder", safe_folder_name("topic"))
        return self._records.append(
            output_df.sortWithinPartitions(
                "topic_folder", "partition_id", "record_offset"
            ),
            batch_id,
        )
