"""Jobs that ingest, enrich and analyze shop orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from recordflow.functions.clock import HOUR, shift
from recordflow.loaders.catalog import EntryTable
from recordflow.loaders.orders import OrderIngestor
from recordflow.operators import catalog, shop_orders
from recordflow.operators.messages import ORDERS_TOPIC
from recordflow.operators.product_flow import compute_pagerank
from recordflow.operators.recommendations import recommend_products
from recordflow.operators.time_range import split_by_range
from recordflow.plans.running import run_with_restarts, job_folder
from recordflow.sources.stored import write_report
from recordflow.sources.tables import read_table
from recordflow.sources.workspace import stage
from recordflow.streaming.shop import (
    CatalogUpdater,
    OrderEnricher,
    OrderNotifier,
    PriceHistoryUpdater,
    UserTotals,
)


def shop_orders_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid JSON request bodies to the orders topic and reject the rest."""
    ingestor = OrderIngestor(spark, job_folder(spark, "order-intake"))
    ingestor.load(read_table(spark, data_dir, "order_requests"))
    return ingestor.answers()


def shop_products_load(
    spark: SparkSession, data_dir: str, *, loads: int = 2
) -> DataFrame:
    """Upsert the product service's pages into a table of current products, in batches."""
    product_table = EntryTable(
        spark, job_folder(spark, "products"), catalog.PRODUCTS_SERVICE
    )
    for pages in split_by_range(
        read_table(spark, data_dir, "catalog_pages"), "page_id", loads
    ):
        product_table.load(pages)
    products = product_table.read().select("id", "name", "price_cents", "fetched_at")
    return products.withColumnsRenamed({"id": "product_id", "name": "product_name"})


def shop_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current users as the user service's pages arrive."""
    updater = CatalogUpdater(spark, job_folder(spark, "users"), catalog.USERS_SERVICE)
    users = run_with_restarts(updater, data_dir, "catalog_pages")
    renames = {"id": "user_id", "name": "user_name", "fetched_at": "last_seen"}
    return users.drop("price_cents").withColumnsRenamed(renames)


def shop_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a product table as size-limited pages in the product service's JSON array format."""
    renames = {"p_partkey": "id", "p_name": "name", "p_retailprice": "price"}
    products = read_table(spark, data_dir, "part").withColumnsRenamed(renames)
    return write_report(
        catalog.export_pages(products), job_folder(spark, "catalog-pages")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge product pages into a price history table with validity intervals."""
    updater = PriceHistoryUpdater(spark, job_folder(spark, "price-history"))
    return run_with_restarts(updater, data_dir, "catalog_pages")


def shop_orders_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the order stream with product name, user name, price and amount."""
    pages = read_table(spark, data_dir, "catalog_pages")
    products = stage(catalog.get_latest_entries(pages, catalog.PRODUCTS_SERVICE))
    users = stage(catalog.get_latest_entries(pages, catalog.USERS_SERVICE))
    enricher = OrderEnricher(
        spark, job_folder(spark, "enriched-orders"), products, users
    )
    return run_with_restarts(enricher, data_dir, "topic_records", topic=ORDERS_TOPIC)


def shop_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily units and revenue per product, using prices as of each order's arrival."""
    quotes = catalog.deduplicate_quotes(
        catalog.extract_price_quotes(read_table(spark, data_dir, "catalog_pages"))
    )
    priced_orders = shop_orders.join_prices_as_of(_orders(spark, data_dir), quotes)
    revenue = shop_orders.daily_revenue(priced_orders).hint("rebalance", "order_day")
    return write_report(
        revenue, job_folder(spark, "daily-revenue"), partition_by=["order_day"]
    )


def shop_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's ten best-selling products."""
    return shop_orders.best_sellers(_orders(spark, data_dir))


def shop_user_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running order and unit totals per user from deduplicated requests."""
    job = UserTotals(spark, job_folder(spark, "user-totals"))
    return run_with_restarts(job, data_dir, "order_requests")


def shop_notifications_stream(
    spark: SparkSession, data_dir: str, *, lateness: timedelta = timedelta(0)
) -> DataFrame:
    """Write one confirmation per order to an outbox topic, suppressing duplicate submissions."""
    notifier = OrderNotifier(
        spark, job_folder(spark, "confirmations"), lateness=lateness
    )
    return run_with_restarts(notifier, data_dir, "order_requests")


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the transitions between each user's consecutive orders."""
    return compute_pagerank(_orders(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, *, held_out: timedelta = 48 * HOUR
) -> DataFrame:
    """Recommend five new products per user, holding out the latest orders for evaluation."""
    requests = read_table(spark, data_dir, "order_requests")
    cutoff = requests.agg(shift(F.max("received_at"), -held_out)).scalar()
    train_df = requests.filter(col("received_at") <= cutoff)
    return recommend_products(shop_orders.distinct_orders(train_df))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_orders.distinct_orders(read_table(spark, data_dir, "order_requests"))
