"""Load metric samples from scrapes, merge them and enforce retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from recordflow.functions.clock import HOUR, shift
from recordflow.functions.sample_lines import label_map
from recordflow.operators.scrapes import parse_scrapes, scraped_samples
from recordflow.operators.series import (
    SAMPLE_COLUMNS,
    filter_finite_samples,
    merge_samples,
    with_label_text,
)
from recordflow.sources.batches import BatchTable, MergeTable
from recordflow.sources.stored import DayPartitionedTable

SAMPLE_SCHEMA = (
    "job_name string, instance_name string, metric_name string, label_text string, "
    "sample_ts timestamp, sample_value double"
)
RETENTION = 200 * HOUR


class SampleCollector:
    """Stores the samples from all loaded scrapes, with malformed lines in a separate partition.

    A ledger holds one row per loaded scrape. Each load reads only the day partitions that cover
    its input scrapes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = BatchTable(
            spark,
            f"{path}/lines",
            f"scrape_id bigint, line_no bigint, {SAMPLE_SCHEMA}, labels map<string, string>, "
            "scraped_at timestamp, line string, outcome string",
            partition_by=["outcome"],
        )
        ledger_schema = "scrape_id bigint, scraped_at timestamp"
        self._ledger = DayPartitionedTable(
            spark, f"{path}/ledger", ledger_schema, "scraped_at"
        )

    def load(self, scrapes: DataFrame) -> None:
        """Parse and store the scrapes that have not been loaded yet."""
        key_columns = ["scrape_id"]
        # Each load first records the previous batch in the ledger, so the ledger is never ahead
        # of the lines table and is up to date before deduplication.
        for batch_id in self._lines.batch_ids()[-1:]:
            self._ledger.append(
                self._lines.read([batch_id]).to(self._ledger.schema).distinct(),
                batch_id,
            )
        lines = parse_scrapes(
            self._ledger.missing(scrapes.dropDuplicates(key_columns), key_columns)
        )
        is_well_formed = col("well_formed")
        output_columns = {
            "labels": label_map("label_text"),
            "line": when(~is_well_formed, col("line")),
            "outcome": when(is_well_formed, "sample").otherwise("quarantined"),
        }
        self._lines.append(lines.withColumns(output_columns))

    def samples(self) -> DataFrame:
        """Return one row per sample line. ``labels`` maps label names to unescaped values."""
        samples = self._lines.read().filter(col("outcome") == "sample")
        return samples.drop("scraped_at", "line", "outcome")

    def quarantined(self) -> DataFrame:
        """Return one row per malformed line."""
        lines = self._lines.read().filter(col("outcome") == "quarantined")
        return lines.select("scrape_id", "line_no", "job_name", "instance_name", "line")


class MergedSamples:
    """Merges an existing store and any job's scrapes into one finite sample per series and time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergeTable(
            spark, path, f"{SAMPLE_SCHEMA}, origin string", merge_samples
        )

    def load(self, scrapes: DataFrame, stored: DataFrame | None = None) -> None:
        """Upsert the samples from ``scrapes`` and, optionally, from another store."""
        samples = scraped_samples(scrapes).select(
            *SAMPLE_COLUMNS, lit("scraped").alias("origin")
        )
        if stored is not None:
            imported = with_label_text(stored).select(
                *SAMPLE_COLUMNS, lit("stored").alias("origin")
            )
            samples = samples.unionByName(imported)
        self._table.upsert(filter_finite_samples(samples))

    def expire(
        self, retention: timedelta = RETENTION, as_of: datetime | None = None
    ) -> int:
        """Apply :func:`expire_samples` to this store."""
        return expire_samples(self._table, retention, as_of)

    def read(self) -> DataFrame:
        """Return the samples with their ``origin``: ``stored``, ``scraped`` or ``both``."""
        return self._table.merged()


def expire_samples(
    store: BatchTable, retention: timedelta = RETENTION, as_of: datetime | None = None
) -> int:
    """Delete samples older than ``retention`` from ``store`` and return the number deleted.

    Age is measured from ``as_of``, which defaults to the latest sample timestamp. Batches after the
    last one with an expired sample are not rewritten. Call ``store.vacuum()`` to reclaim storage.
    """
    samples = store.read_numbered()
    if as_of is None:
        latest_micros = samples.agg(unix_micros(F.max("sample_ts"))).first()[0]
        reference_ts = timestamp_micros(lit(latest_micros).cast("bigint"))
    else:
        reference_ts = lit(as_of)
    is_expired = col("sample_ts") < shift(reference_ts, -retention)
    expired_count, last_batch_id = (
        samples.filter(is_expired).agg(count("*"), F.max("batch_id")).first()
    )
    if expired_count:
        affected_batch_ids = range(last_batch_id + 1)
        store.append(
            store.read(affected_batch_ids).filter(~is_expired),
            replaces=affected_batch_ids,
        )
    return expired_count
