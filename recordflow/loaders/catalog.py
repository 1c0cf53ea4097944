"""Tables loaded from the response pages of the product and user services.

Loads are idempotent, and the result does not depend on how pages are ordered or batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordflow.operators import catalog
from recordflow.operators.reduce import keep_last
from recordflow.operators.time_range import TimeRange
from recordflow.sources.batches import BatchTable, MergeTable
from recordflow.sources.stored import DayPartitionedTable
from recordflow.sources.workspace import scratch_scope, stage

_ENTRY_ORDER_SCHEMA = "fetched_at timestamp, page_id bigint, position int"


class EntryTable:
    """Stores the latest entry per ID for one service and quarantines unreadable pages."""

    def __init__(self, spark: SparkSession, folder: str, service: str) -> None:
        self.service = service
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            "page_id bigint, fetched_at timestamp, body_text string",
        )
        self._entries = MergeTable(
            spark,
            f"{folder}/entries",
            f"id string, name string, price_cents bigint, first_seen timestamp, {_ENTRY_ORDER_SCHEMA}",
            lambda df: keep_last(
                df, ["id"], catalog.ENTRY_ORDER, first_seen=F.min("first_seen")
            ),
        )

    @scratch_scope()
    def load(self, pages: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the entries in ``pages``. An older page never overwrites a newer entry."""
        parsed = stage(catalog.parse_pages(pages, self.service))
        unreadable = self.quarantine.missing(
            catalog.select_unreadable_pages(parsed), ["page_id"]
        )
        self.quarantine.append(unreadable, batch_id)
        entries = catalog.select_entries(parsed).withColumn(
            "first_seen", col("fetched_at")
        )
        self._entries.upsert(entries, batch_id)

    def read(self) -> DataFrame:
        """Return the latest name, price and ``fetched_at`` per ``id``, plus ``first_seen``."""
        return self._entries.merged().drop("page_id", "position")


class PriceHistory:
    """Stores product price validity periods (SCD Type 2), partitioned by end date.

    Quotes are also stored, because a late-arriving page can split an existing period. Each load
    reads the quotes and periods from its earliest new quote onward and rewrites the partitions
    with changed periods, typically the open periods and those it closes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        quote_schema = f"product_id string, price_cents bigint, {_ENTRY_ORDER_SCHEMA}"
        period_schema = "product_id string, valid_from timestamp, valid_to timestamp, price_cents bigint"
        self._quotes = DayPartitionedTable(
            spark, f"{folder}/quotes", quote_schema, "fetched_at"
        )
        self._periods = DayPartitionedTable(
            spark, f"{folder}/periods", period_schema, "valid_to"
        )

    @scratch_scope()
    def load(self, pages: DataFrame, batch_id: int | None = None) -> None:
        """Merge the quotes in ``pages`` into the history. An interrupted load must be rerun."""
        incoming_quotes = stage(catalog.extract_price_quotes(pages))
        new_quotes = stage(self._quotes.missing(incoming_quotes, ["page_id"], batch_id))
        time_range = TimeRange.of(new_quotes, "fetched_at")
        if time_range is None:
            return
        affected_range = time_range.onward()
        product_ids = new_quotes.select("product_id").distinct()
        stale_periods = self._periods.read(affected_range).join(
            product_ids, "product_id", "semi"
        )
        # A period already active at the start of the range summarizes all earlier quotes.
        baseline_quotes = stale_periods.filter(
            ~affected_range.covers("valid_from")
        ).select("product_id", "price_cents", col("valid_from").alias("fetched_at"))
        stored_quotes = self._quotes.read(affected_range).join(
            product_ids, "product_id", "semi"
        )
        quotes = new_quotes.unionByName(stored_quotes).unionByName(
            baseline_quotes, allowMissingColumns=True
        )
        self._periods.exchange(
            stale_periods,
            catalog.build_price_periods(stage(catalog.deduplicate_quotes(quotes))),
        )
        self._quotes.append(new_quotes, batch_id)

    def read(self) -> DataFrame:
        """Return one row per product and period; ``valid_to`` is null for the current price."""
        return self._periods.read()
