"""Output tables with exactly-once writes, keyed by batch ID.

Each batch is a regular Spark write to a new folder, and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten or renamed, so a crash never corrupts existing data
and object stores work as well as file systems. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StringType, StructField, StructType

from recordflow.sources import folders
from recordflow.sources.stored import empty_dataframe

COMPRESSIONS = ("none", "gzip", "snappy", "lz4", "zstd")

# How long a long-running writer retains a replaced batch, so that in-flight reads can finish.
READER_GRACE_PERIOD = timedelta(hours=6)

_BATCH_FOLDER_PATTERN = re.compile(
    r"batch=(\d+)(?:-replaces-(\d+)-until-(\d+))?-[0-9a-f]{32}"
)


@dataclass(frozen=True)
class _Batch:
    number: int
    replaces: range
    folder: str


class BatchTable:
    """A table at ``path`` that is written in atomic batches with increasing IDs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        compression: str = "snappy",
    ) -> None:
        if compression not in COMPRESSIONS:
            raise ValueError(
                f"compression must be one of {COMPRESSIONS}, not {compression!r}"
            )
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._compression = compression
        self._complete: set[str] = set()
        self._own_current: dict[int, folders.ManagedFolder] = {}
        self._own_replaced: dict[folders.ManagedFolder, float] = {}

    def batch_ids(self) -> list[int]:
        """Return the IDs of the table's current batches in ascending order."""
        return [batch.number for batch in self._current()]

    def next_batch_id(self) -> int:
        """Return the latest batch ID plus one, or 0 if there are no batches."""
        return max(self.batch_ids(), default=-1) + 1

    def is_replay(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the latest batch, the only one that a stream can replay.

        Raises:
            ValueError: ``batch_id`` is older, meaning the stream lost its checkpoint and restarted.
        """
        latest_id = self.next_batch_id() - 1
        if batch_id < latest_id:
            raise ValueError(
                f"{self.path} is at batch {latest_id} and cannot take batch {batch_id}"
            )
        return batch_id == latest_id

    def append(
        self, df: DataFrame, batch_id: int | None = None, replaces: range = range(0)
    ) -> int:
        """Append ``df`` as one batch and return the batch ID.

        Columns are matched by name: extra ones are dropped and missing ones are null. Replaying a
        ``batch_id`` is a no-op. Earlier batches with IDs in ``replaces`` are atomically replaced
        when this batch commits.
        """
        if batch_id is None:
            batch_id = self.next_batch_id()
        elif self.is_replay(batch_id):
            return batch_id
        suffix = f"-replaces-{replaces.start}-until-{replaces.stop}" if replaces else ""
        folder = folders.ManagedFolder(
            self.spark, self.path, f"batch={batch_id:06d}{suffix}"
        )
        (
            df.to(self.schema)
            .write.partitionBy(list(self._partition_by))
            .option("compression", self._compression)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(folder.path, mode="append")
        )
        for replaced_id in [
            owned_id for owned_id in self._own_current if owned_id in replaces
        ]:
            self._own_replaced[self._own_current.pop(replaced_id)] = time.monotonic()
        self._own_current[batch_id] = folder
        self.vacuum(READER_GRACE_PERIOD)
        return batch_id

    def replace(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        return self.append(df, batch_id, replaces=range(batch_id))

    def read(self, batch_ids: Container[int] | None = None) -> DataFrame:
        """Read all current batches, or only those in ``batch_ids``."""
        return self.read_numbered(batch_ids).drop("batch_id")

    def read_numbered(self, batch_ids: Container[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but include a ``batch_id`` column."""
        paths = [
            self._at(batch.folder)
            for batch in self._current()
            if batch_ids is None or batch.number in batch_ids
        ]
        read_schema = StructType([*self.schema, StructField("batch", StringType())])
        if paths:
            df = self.spark.read.load(paths, "parquet", read_schema, basePath=self.path)
        else:
            df = empty_dataframe(self.spark, read_schema)
        batch_id_col = substring_index("batch", "-", 1).cast("bigint")
        return df.select(*self.schema.names, batch_id_col.alias("batch_id"))

    def missing(
        self, df: DataFrame, key_columns: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` that have no match in the table on ``key_columns``.

        ``predicate`` filters the stored rows before the anti join to reduce the data searched.
        """
        existing = self.read() if predicate is None else self.read().filter(predicate)
        return df.join(
            existing.select(*key_columns).distinct(), list(key_columns), "left_anti"
        )

    def vacuum(self, retention: timedelta = timedelta(0)) -> None:
        """Delete the batches that this instance wrote and then replaced at least ``retention`` ago.

        This invalidates DataFrames that were read before the replacement.
        """
        for folder, replaced_at in list(self._own_replaced.items()):
            if time.monotonic() - replaced_at >= retention.total_seconds():
                folder.remove()
                del self._own_replaced[folder]

    def replaced_folders(self) -> list[str]:
        """List replaced batch folders. Those from earlier runs must be deleted by their owner."""
        replaced = set(self._committed()) - set(self._current())
        return sorted(self._at(batch.folder) for batch in replaced)

    def _committed(self) -> list[_Batch]:
        # Deduplicate by batch ID: a stopped run may still commit a batch the next run also wrote.
        batches = {}
        folder_names = sorted(folders.list_folder(self.spark, self.path))
        for match in filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, folder_names)):
            folder = match.group()
            if folder in self._complete or folders.exists(
                self.spark, self._at(folder, "_SUCCESS")
            ):
                batch_id, replaces_start, replaces_stop = map(
                    int, match.groups(default="0")
                )
                batches[batch_id] = _Batch(
                    batch_id, range(replaces_start, replaces_stop), folder
                )
        self._complete = {batch.folder for batch in batches.values()}
        return [batches[batch_id] for batch_id in sorted(batches)]

    def _at(self, *parts: str) -> str:
        return "/".join([self.path, *parts])

    def _current(self) -> list[_Batch]:
        current: list[_Batch] = []
        for batch in self._committed():
            if batch.replaces:
                current = [
                    earlier
                    for earlier in current
                    if earlier.number not in batch.replaces
                ]
            current.append(batch)
        return current


class MergeTable(BatchTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    ``merge`` reduces rows in the table's schema to one per key. It must give the same result
    however the rows are grouped, as sums and last-write-wins do, so an upsert only has to write its
    own rows. Every 8th batch also compacts the previous 7, every 64th the previous 63, and so on.
    This keeps the folder count low while rewriting each row only a logarithmic number of times.
    """

    FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge

    def append(
        self, df: DataFrame, batch_id: int | None = None, replaces: range = range(0)
    ) -> int:
        return super().append(self._merge(df.to(self.schema)), batch_id, replaces)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Upsert ``df`` into the table as one batch and return the batch ID."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.FAN_IN) == 0:
            compaction_span *= self.FAN_IN
        ids_to_compact = range(batch_id + 1 - compaction_span, batch_id)
        if ids_to_compact:
            df = df.to(self.schema).unionByName(self.read(ids_to_compact))
        return self.append(df, batch_id, replaces=ids_to_compact)

    def merged(self) -> DataFrame:
        """Return the table's contents, merged to one row per key."""
        batch_ids = self.batch_ids()
        df = self.read(batch_ids)
        return self._merge(df).select(*self.schema.names) if len(batch_ids) > 1 else df
