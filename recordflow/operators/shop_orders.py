"""Validate, decode and price shop orders, and rank the best-selling products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    try_multiply,
)

from recordflow.functions import documents as doc
from recordflow.functions.clock import to_utc_date
from recordflow.operators.joins import lookup_join
from recordflow.operators.payloads import Field, extract_fields
from recordflow.operators.reduce import top_n_per_group
from recordflow.operators.split_window import last_before, with_running_aggregates
from recordflow.sources.workspace import stage

SHOP_ORDER_FIELDS = (
    Field("product_id", "productId"),
    Field("user_id", "userId"),
    Field("quantity", "quantity", "bigint"),
)
REQUEST_SORT_COLUMNS = ("received_at", "request_id")
MAX_QUANTITY = 2**31 - 1


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``accepted``: whether the request body is a single, strictly valid JSON object or array."""
    parsed = doc.with_parsed_json(requests, "body_text")
    accepted = doc.is_object("document") | doc.array_elements("document").isNotNull()
    return parsed.withColumn("accepted", accepted).drop("document")


def decode_orders(df: DataFrame, source_column: str) -> DataFrame:
    """Extract order fields from ``source_column``, dropping rows missing a product or user ID."""
    decoded = extract_fields(df, SHOP_ORDER_FIELDS, source_column).drop(source_column)
    return decoded.dropna(subset=["product_id", "user_id"])


def parse_valid_orders(requests: DataFrame) -> DataFrame:
    """Parse orders with a valid positive quantity, without deduplicating. Supports streaming."""
    return decode_orders(requests, "body_text").filter(
        col("quantity").between(1, MAX_QUANTITY)
    )


def distinct_orders(requests: DataFrame) -> DataFrame:
    """Return valid orders, deduplicating by ``request_id`` first so duplicates are never parsed."""
    return parse_valid_orders(requests.dropDuplicates(["request_id"]))


def enrich_orders(
    orders: DataFrame,
    products: DataFrame,
    users: DataFrame,
    product_bytes: int | None = None,
    user_bytes: int | None = None,
) -> DataFrame:
    """Add names, price and amount from the latest catalog entries. Unmatched IDs produce nulls.

    The size of each lookup table is measured unless provided.
    """
    product_lookup = products.select(
        col("id").alias("product_id"), col("name").alias("product_name"), "price_cents"
    )
    user_lookup = users.select(
        col("id").alias("user_id"), col("name").alias("user_name")
    )
    priced = lookup_join(orders, product_lookup, ["product_id"], "left", product_bytes)
    return lookup_join(priced, user_lookup, ["user_id"], "left", user_bytes).select(
        *orders.columns,
        "product_name",
        "user_name",
        "price_cents",
        try_multiply("quantity", "price_cents").alias("amount_cents"),
    )


def join_prices_as_of(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``price_cents`` from the latest quote fetched at or before each order, if there is one.

    ``quotes`` has one row per product and timestamp. Quotes are unioned with orders and sorted by
    time within each product, with quotes first on ties, then forward-filled onto the orders.
    """
    price_updates = quotes.select(
        "product_id",
        col("fetched_at").alias("received_at"),
        struct("price_cents").alias("quote"),
    )
    timeline = stage(orders.unionByName(price_updates, allowMissingColumns=True))
    priced = with_running_aggregates(
        timeline, ["product_id"], REQUEST_SORT_COLUMNS, current=last_before("quote")
    )
    return priced.filter(col("quote").isNull()).select(
        *orders.columns, "current.price_cents"
    )


def daily_revenue(priced_orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue (null on bigint overflow) per UTC day and product."""
    amount = col("quantity").cast("decimal(10, 0)") * coalesce("price_cents", lit(0))
    return priced_orders.groupBy(
        to_utc_date("received_at").alias("order_day"), "product_id"
    ).agg(
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        count_if(col("price_cents").isNull()).alias("unpriced_orders"),
        F.sum(amount).try_cast("bigint").alias("revenue_cents"),
    )


def best_sellers(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by units sold per UTC day, with distinct buyer counts."""
    sales = orders.groupBy(
        to_utc_date("received_at").alias("order_day"), "product_id"
    ).agg(F.sum("quantity").alias("units"), count_distinct("user_id").alias("buyers"))
    ranked = top_n_per_group(sales, ["order_day"], [desc("units"), "product_id"], count)
    return ranked.select("order_day", "place", "product_id", "units", "buyers")
