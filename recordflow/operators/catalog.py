"""Convert the shop's product and user lists between the services' JSON pages and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from recordflow.functions import documents as doc
from recordflow.functions.columns import with_columns_no_pushdown, floor_div, is_finite
from recordflow.operators.reduce import keep_last
from recordflow.operators.split_window import SplitWindow, last_before

PRODUCTS_SERVICE = "products"
USERS_SERVICE = "users"

# Sort order for deduplication: the last entry for each id is kept.
ENTRY_ORDER = ("fetched_at", "page_id", "position")


def parse_pages(pages: DataFrame, service: str) -> DataFrame:
    """Parse a service's pages into one row per entry, plus one row per unreadable page.

    An entry is an array element that is an object with a string ``id``. Its ``name`` and
    ``price_cents`` are null unless they have the expected type. A page that is not a strict JSON
    array has a null ``id`` and keeps its ``body_text``.
    """
    # Parsing a page costs far more than shuffling it, so even a few small files are worth rebalancing.
    service_pages = pages.filter(col("service_name") == service).hint("rebalance")
    parsed = doc.with_parsed_json(service_pages, "body_text").withColumn(
        "listed", doc.array_elements("document")
    )
    is_unreadable = col("listed").isNull()
    elements = parsed.withColumns(
        {
            "unreadable": is_unreadable,
            "body_text": when(is_unreadable, col("body_text")),
        }
    ).select("*", posexplode_outer("listed").alias("position", "entry"))
    entries = with_columns_no_pushdown(
        elements,
        id=doc.as_string(doc.member("entry", "id")),
        price=doc.member("entry", "price"),
    )
    return entries.filter(col("unreadable") | col("id").isNotNull()).select(
        *ENTRY_ORDER,
        "id",
        doc.as_string(doc.member("entry", "name")).alias("name"),
        (doc.kind_of("price") == "number").alias("has_price"),
        doc.as_cents("price").alias("price_cents"),
        "body_text",
    )


def select_entries(parsed: DataFrame) -> DataFrame:
    """Select the entries from the output of :func:`parse_pages`."""
    return parsed.filter(col("id").isNotNull()).drop("body_text")


def select_unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Select the unreadable pages from the output of :func:`parse_pages`."""
    return parsed.filter(col("id").isNull()).select(
        "page_id", "fetched_at", "body_text"
    )


def get_latest_entries(pages: DataFrame, service: str) -> DataFrame:
    """Return the latest entry for each id.

    Fields are not merged across entries, and an id missing from later pages is not deleted.
    """
    return keep_last(select_entries(parse_pages(pages, service)), ["id"], ENTRY_ORDER)


def extract_price_quotes(pages: DataFrame) -> DataFrame:
    """Return the product entries that have a numeric price."""
    priced_entries = select_entries(parse_pages(pages, PRODUCTS_SERVICE)).filter(
        "has_price"
    )
    return priced_entries.select(
        col("id").alias("product_id"), *ENTRY_ORDER, "price_cents"
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the last quote for each product and fetch time."""
    return keep_last(quotes, ["product_id", "fetched_at"], ENTRY_ORDER)


def build_price_periods(quotes: DataFrame) -> DataFrame:
    """Build price validity periods (SCD Type 2) from the output of :func:`deduplicate_quotes`.

    ``valid_to`` is null for the current price. Reverting to an earlier price starts a new period.
    """
    window = SplitWindow(quotes, ["product_id"], ["fetched_at"])
    price = struct("price_cents")
    with_previous = window.with_columns(quotes, {"previous": last_before(price)})
    changes = with_previous.filter(~price.eqNullSafe(col("previous")))
    periods = window.with_columns(
        changes, {"valid_to": last_before("fetched_at")}, descending=True
    )
    valid_from = col("fetched_at").alias("valid_from")
    return periods.select("product_id", valid_from, "valid_to", "price_cents")


def export_pages(products: DataFrame, page_size: int = 100) -> DataFrame:
    """Serialize products (a unique integer ``id``, ``name``, ``price``) as the service's JSON arrays.

    A page covers ``page_size`` consecutive ids, which bounds its size and keeps it stable when
    products on other pages are added or removed.
    """
    entry = struct(
        col("id").cast("string").alias("id"),
        "name",
        when(is_finite("price"), col("price")).alias("price"),
    )
    sorted_entries = sort_array(collect_list(struct("id", entry.alias("entry"))))[
        "entry"
    ]
    return products.groupBy(floor_div("id", page_size).alias("page_no")).agg(
        count("*").alias("entries"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        doc.to_json(sorted_entries).alias("body_text"),
    )
