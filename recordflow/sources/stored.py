"""Reports and day-partitioned tables that any Parquet reader can read directly.

As in Spark's overwrite mode, new files are written to a staging folder and then renamed into place.
Unlike that mode, files from earlier runs are never deleted; see :class:`folders.SwapFolder`.
Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from recordflow.functions.clock import to_utc_date
from recordflow.operators.time_range import TimeRange
from recordflow.sources import folders
from recordflow.sources.workspace import scratch_scope, stage

_INCOMING_FOLDER = "_incoming"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_DAY_PATTERN = re.compile(r"\d{4}-\d\d-\d\d")


class Report:
    """A table that is fully overwritten on each write. A ``_SUCCESS`` file marks it as complete."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._folder = folders.SwapFolder(spark, path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the report with ``df``. The old data stays in place until ``df`` is written."""
        staging = folders.ManagedFolder(self.spark, self.path, _INCOMING_FOLDER)
        writer = df.to(self.schema).write.partitionBy(self._partition_by)
        writer.save(
            staging.path, self._format, mode="append", **_SUCCESS_MARKER_OPTIONS
        )
        prefixes = (
            _SUCCESS_MARKER,
            "part-",
            *(f"{column}=" for column in self._partition_by),
        )
        for name in sorted(
            folders.list_folder(self.spark, self.path), key=_SUCCESS_MARKER.__ne__
        ):
            if name.startswith(prefixes):
                self._folder.retire(name)
        for name in sorted(
            folders.list_folder(self.spark, staging.path), key=_SUCCESS_MARKER.__eq__
        ):
            self._folder.put(staging, name)
        staging.remove()

    def read(self) -> DataFrame:
        """Read the report, or return an empty DataFrame if it does not exist."""
        if not folders.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(self.path, self._format, self.schema).select(
            self.schema.names
        )


def write_report(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the report at ``path`` with ``df`` and read it back."""
    report = Report(df.sparkSession, path, df.schema.toNullable(), partition_by)
    report.replace(df)
    return report.read()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.range(0).select().to(schema).limit(0)


class DayPartitionedTable:
    """A table partitioned by the UTC ``day`` of ``time_column``, with one partition for nulls.

    Each day is subpartitioned by ``batch``. Reads and writes list and open only the partitions
    they need, so their cost does not grow with the table's history.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.time = time_column
        self.schema = StructType.fromDDL(schema)
        self._filed_schema = StructType.fromDDL(f"{schema}, day string, batch bigint")
        self._folder = folders.SwapFolder(spark, path)

    def days(self, period: TimeRange | None = None) -> list[str]:
        """Return the sorted day partitions, optionally only those overlapping ``period``.

        The partition for null timestamps is named ``open`` and is never pruned.
        """
        self._finish_replacing()
        names = sorted(folders.list_folder(self.spark, self.path))
        days = [name.removeprefix("day=") for name in names if name.startswith("day=")]
        if period is None:
            return days
        first, last = period.iso_days()
        return [
            day
            for day in days
            if first <= day <= last or not _DAY_PATTERN.fullmatch(day)
        ]

    def read(self, period: TimeRange | None = None) -> DataFrame:
        """Read all rows, or only those whose timestamp is within ``period`` or null."""
        df = self.read_days(self.days(period))
        return (
            df.filter(period.covers(self.time) | col(self.time).isNull())
            if period
            else df
        )

    def read_days(
        self, days: Iterable[str], without_batch: int | None = None
    ) -> DataFrame:
        """Read the given day partitions, optionally excluding one batch."""
        paths = [
            f"{self.path}/day={day}" for day in sorted(set(days) & set(self.days()))
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.load(
            paths, "parquet", self._filed_schema, basePath=self.path
        )
        return df.filter(~col("batch").eqNullSafe(without_batch)).select(
            self.schema.names
        )

    def missing(
        self, df: DataFrame, key_columns: Sequence[str], batch_id: int | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key_columns`` match no row stored by another batch.

        Only the day partitions that occur in ``df`` are checked.
        """
        if not self.days():
            return df
        existing_df = self.read_days(self._days_of(df), without_batch=batch_id)
        return df.join(
            existing_df.select(*key_columns).distinct(), list(key_columns), "left_anti"
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``. A replayed ``batch_id`` adds only the days it has not yet committed."""
        batch_id = time.time_ns() if batch_id is None else batch_id
        staging = folders.ManagedFolder(
            self.spark, f"{self.path}/{_INCOMING_FOLDER}", "append"
        )
        self._write(df, batch_id, staging)
        for day_folder in self._day_folders(staging.path):
            batch_folder = f"{day_folder}/batch={batch_id}"
            if not folders.exists(self.spark, f"{self.path}/{day_folder}"):
                self._folder.put(staging, day_folder)
            elif not folders.exists(self.spark, f"{self.path}/{batch_folder}"):
                self._folder.put(staging, batch_folder)
        staging.remove()

    def replace_days(self, days: Iterable[str], df: DataFrame) -> None:
        """Overwrite the given day partitions with ``df``, which may be derived from this table."""
        staging = folders.ManagedFolder(
            self.spark, f"{self.path}/{_INCOMING_FOLDER}", "replace"
        )
        for day in days:
            folders.make(self.spark, f"{staging.path}/day={day}")
        self._write(df, 0, staging)
        for day in self._day_folders(staging.path):
            self._folder.retire(day)
            self._folder.put(staging, day)
            if not folders.list_folder(self.spark, f"{self.path}/{day}"):
                self._folder.retire(day)
        staging.remove()

    def drop_days(self, days: Iterable[str]) -> None:
        """Drop the given day partitions without reading them."""
        for day in days:
            self._folder.retire(f"day={day}")

    @scratch_scope()
    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, rewriting only changed partitions.

        The table must not contain duplicate rows.
        """
        columns = self.schema.names

        def sum_counts(left: DataFrame, right: DataFrame) -> DataFrame:
            return (
                left.union(right).groupBy(columns).agg(F.sum("_count").alias("_count"))
            )

        def with_count(df: DataFrame, count: int) -> DataFrame:
            return df.select(*columns, lit(count).alias("_count"))

        changes = stage(
            sum_counts(with_count(old_df, -1), with_count(new_df, 1)).filter(
                col("_count") != 0
            )
        )
        if days := self._days_of(changes):
            merged_df = sum_counts(with_count(self.read_days(days), 1), changes)
            self.replace_days(days, merged_df.filter(col("_count") > 0))

    def _day(self) -> Column:
        return coalesce(to_utc_date(self.time).cast("string"), lit("open"))

    def _days_of(self, df: DataFrame) -> list[str]:
        return df.agg(collect_set(self._day())).first()[0]

    def _day_folders(self, parent: str) -> list[str]:
        return [
            name
            for name in folders.list_folder(self.spark, parent)
            if name.startswith("day=")
        ]

    def _write(
        self, df: DataFrame, batch_id: int, staging: folders.ManagedFolder
    ) -> None:
        output_df = df.to(self.schema).withColumns(
            {"day": self._day(), "batch": lit(batch_id)}
        )
        writer = output_df.write.partitionBy("day", "batch")
        writer.save(staging.path, "parquet", mode="append", **_SUCCESS_MARKER_OPTIONS)

    def _finish_replacing(self) -> None:
        """Commit day partitions that an interrupted run fully staged but never moved into place."""
        for name in folders.list_folder(self.spark, f"{self.path}/{_INCOMING_FOLDER}"):
            staging_path = f"{self.path}/{_INCOMING_FOLDER}/{name}"
            if name.startswith("replace") and folders.exists(
                self.spark, f"{staging_path}/{_SUCCESS_MARKER}"
            ):
                for day in self._day_folders(staging_path):
                    self._folder.retire(day)
                    folders.move(
                        self.spark, f"{staging_path}/{day}", f"{self.path}/{day}"
                    )
