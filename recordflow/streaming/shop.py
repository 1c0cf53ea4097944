"""Streaming jobs for the shop: users, enriched orders, per-user totals and confirmations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions.documents import json_object
from recordflow.loaders.catalog import EntryTable, PriceHistory
from recordflow.operators.joins import estimate_size_bytes
from recordflow.operators.messages import ORDERS_TOPIC, to_messages
from recordflow.operators.payloads import extract_fields
from recordflow.operators.records import filter_by_topics
from recordflow.operators.reduce import keep_last
from recordflow.operators.shop_orders import (
    REQUEST_SORT_COLUMNS,
    SHOP_ORDER_FIELDS,
    decode_orders,
    enrich_orders,
    parse_valid_orders,
)
from recordflow.sources.batches import BatchTable, MergeTable
from recordflow.sources.stored import DayPartitionedTable
from recordflow.sources.topics import TopicStore
from recordflow.sources.workspace import scratch_scope, stage
from recordflow.streaming.debounce import Debouncer
from recordflow.streaming.job import StreamJob

CONFIRMATIONS_TOPIC = "order-confirmations"

_ORDER_SCHEMA = "product_id string, user_id string, quantity bigint"
_REQUEST_SCHEMA = f"request_id bigint, received_at timestamp, {_ORDER_SCHEMA}"


class CatalogUpdater(StreamJob):
    """Updates one service's catalog table as new pages arrive."""

    def __init__(self, spark: SparkSession, folder: str, service: str) -> None:
        super().__init__(spark, folder)
        self.table = EntryTable(spark, folder, service)

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        service_pages = pages.filter(col("service_name") == self.table.service)
        return service_pages.writeStream.foreachBatch(self.table.load)

    def result(self) -> DataFrame:
        return self.table.read()


class PriceHistoryUpdater(StreamJob):
    """Updates the product price history as new pages arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = PriceHistory(spark, folder)

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        return pages.writeStream.foreachBatch(self.history.load)

    def result(self) -> DataFrame:
        return self.history.read()


class OrderEnricher(StreamJob):
    """Enriches shop orders from the orders topic with product name, user name, price and amount.

    ``products`` and ``users`` are lookup tables with one row per ID.
    """

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame, users: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.products, self.users = products, users
        self._sizes = estimate_size_bytes(products), estimate_size_bytes(users)
        self._orders = BatchTable(
            spark,
            f"{folder}/orders",
            f"partition_id bigint, record_offset bigint, {_ORDER_SCHEMA}, product_name string, "
            "user_name string, price_cents bigint, amount_cents bigint",
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        order_records = filter_by_topics(records, ORDERS_TOPIC).select(
            "partition_id", "record_offset", "record_value"
        )
        return decode_orders(order_records, "record_value").writeStream.foreachBatch(
            self._enrich
        )

    def result(self) -> DataFrame:
        return self._orders.read()

    def _enrich(self, orders: DataFrame, batch_id: int) -> None:
        enriched = enrich_orders(orders, self.products, self.users, *self._sizes)
        self._orders.append(enriched, batch_id)


class _OrderDedupStore:
    """Stores processed orders to deduplicate requests, no matter how late a duplicate arrives.

    A duplicate has the same timestamp as the original, so each batch only reads the day
    partitions that its requests fall in.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._orders = DayPartitionedTable(
            spark, f"{folder}/ledger", _REQUEST_SCHEMA, "received_at"
        )

    def enter(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the valid orders not already recorded by another batch."""
        dedup_keys = ["request_id"]
        new_requests = self._orders.missing(
            requests.dropDuplicates(dedup_keys), dedup_keys, batch_id
        )
        orders = stage(parse_valid_orders(new_requests))
        self._orders.append(orders, batch_id)
        return orders


class UserTotals(StreamJob):
    """Maintains each user's order count, units and latest product from deduplicated requests."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._ledger = _OrderDedupStore(spark, folder)
        self._totals = MergeTable(
            spark,
            f"{folder}/totals",
            "user_id string, order_count bigint, units bigint, first_order_at timestamp, "
            "last_order_at timestamp, last_product_id string, request_id bigint",
            self._add_up,
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        return requests.writeStream.foreachBatch(self._count)

    def result(self) -> DataFrame:
        return self._totals.merged().drop("request_id")

    @scratch_scope()
    def _count(self, requests: DataFrame, batch_id: int) -> None:
        increments = self._ledger.enter(requests, batch_id).withColumns(
            {
                "order_count": lit(1),
                "units": col("quantity"),
                "first_order_at": col("received_at"),
                "last_order_at": col("received_at"),
                "last_product_id": col("product_id"),
            }
        )
        self._totals.upsert(increments, batch_id)

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return keep_last(
            totals,
            ["user_id"],
            ["last_order_at", "request_id"],
            order_count=F.sum("order_count"),
            units=F.sum("units"),
            first_order_at=F.min("first_order_at"),
        )


class OrderNotifier(Debouncer):
    """Publishes one confirmation per order to an outbox topic keyed by user.

    An order is suppressed as a double submission if the same user ordered the same quantity of the
    same product at most ``debounce_interval`` earlier. New requests may arrive out of order by up
    to ``lateness``; duplicates may arrive at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        debounce_interval: timedelta = timedelta(seconds=10),
        partitions: int = 3,
        lateness: timedelta = timedelta(0),
    ) -> None:
        keys = [field.column for field in SHOP_ORDER_FIELDS]
        super().__init__(
            spark,
            folder,
            _REQUEST_SCHEMA,
            keys,
            REQUEST_SORT_COLUMNS,
            debounce_interval,
            lateness,
        )
        self._ledger = _OrderDedupStore(spark, folder)
        self.outbox = TopicStore(
            spark,
            f"{folder}/outbox",
            partitions=partitions,
            headers="request_id bigint",
        )

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        return requests.writeStream.foreachBatch(self._screen)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        payload_fields = {field.member: field.column for field in SHOP_ORDER_FIELDS}
        payload = json_object(requestId="request_id", **payload_fields)
        messages = to_messages(
            stage(df),
            CONFIRMATIONS_TOPIC,
            payload,
            key="user_id",
            sent_at="received_at",
        )
        self.outbox.publish(messages, REQUEST_SORT_COLUMNS, batch_id=batch_id)

    def result(self) -> DataFrame:
        published = extract_fields(self.outbox.replay(), SHOP_ORDER_FIELDS)
        columns = "request_id", "user_id", "product_id", "quantity", "received_at"
        confirmed = published.withColumnRenamed("record_ts", "received_at").select(
            *columns
        )
        return confirmed.unionByName(self.pending())

    @scratch_scope()
    def _screen(self, requests: DataFrame, batch_id: int) -> None:
        self.feed(self._ledger.enter(requests, batch_id), batch_id)
