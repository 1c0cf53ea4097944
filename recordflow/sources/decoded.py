"""Tables that store decoded records and quarantine those that fail to decode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from recordflow.sources.batches import BatchTable
from recordflow.sources.stored import Report


class _DecodedOutput:
    """Base class for storing records with a ``status`` and decoded ``columns`` (a DDL string).

    Records whose status is not ``ok`` go to a quarantine partition with their raw bytes. A single
    write fills both partitions, so records are decoded once and the two stay consistent.
    """

    _storage: type[BatchTable | Report]

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        base_ddl = "partition_id bigint, record_offset bigint, status string"
        schema = ", ".join(
            filter(None, [base_ddl, columns, "record_value binary, outcome string"])
        )
        self._table = self._storage(spark, path, schema, partition_by=["outcome"])

    def read(self) -> DataFrame:
        """Return all records with their status."""
        return self._table.read().drop("record_value", "outcome")

    def decoded(self) -> DataFrame:
        """Return the successfully decoded records."""
        return self._having("decoded").drop("status", "record_value")

    def quarantined(self) -> DataFrame:
        """Return the quarantined records with their status and raw bytes."""
        columns = ["partition_id", "record_offset", "status", "record_value"]
        return self._having("quarantined").select(*columns)

    def _having(self, outcome: str) -> DataFrame:
        return self._table.read().filter(col("outcome") == outcome).drop("outcome")

    @staticmethod
    def _sorted_out(records: DataFrame) -> DataFrame:
        failed = col("status") != "ok"
        outcome = when(failed, "quarantined").otherwise("decoded")
        quarantined_value = when(failed, col("record_value"))
        return records.withColumns(
            {"outcome": outcome, "record_value": quarantined_value}
        )


class DecodedTable(_DecodedOutput):
    """Decoded and quarantined records, appended in batches."""

    _storage = BatchTable

    def append(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of records, skipping it if ``batch_id`` was already written."""
        self._table.append(self._sorted_out(records), batch_id)


class DecodedReport(_DecodedOutput):
    """Decoded and quarantined records, fully overwritten on each write."""

    _storage = Report

    def replace(self, records: DataFrame) -> None:
        """Overwrite the report with ``records``."""
        self._table.replace(self._sorted_out(records))
