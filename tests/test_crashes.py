"""Tests that streaming jobs produce the same result despite late data, crashes and restarts."""

from collections.abc import Callable
from dataclasses import dataclass

import pytest

from recordflow.operators.catalog import get_latest_entries
from recordflow.operators.payloads import FOOD_ORDER_FIELDS
from recordflow.operators.records import hex_fields
from recordflow.sources.tables import read_table
from recordflow.streaming import chat, counters, delivery, metrics, readers, shop
from tests.crashes import (
    drain_through_crashes,
    expected_result,
    split_rows,
    inject_crashes,
)
from tests.support import Inbox, assert_tables_equal, side_by_side, read_table_rows


@dataclass
class Scenario:
    """A streaming job, its source table and its required input ordering, if any."""

    table: str
    make: Callable
    order: tuple = ()
    shape: Callable = lambda df: df


def enricher(spark, folder, data):
    pages_df = read_table(spark, data, "catalog_pages")
    return shop.OrderEnricher(
        spark,
        folder,
        get_latest_entries(pages_df, "products"),
        get_latest_entries(pages_df, "users"),
    )


def plain(job_class, *args):
    return lambda spark, folder, data: job_class(spark, folder, *args)


SCENARIOS = {
    "purchases_consume": Scenario(
        "topic_records", plain(readers.LinePrinter, "purchases", "a/b c")
    ),
    "food_orders_track": Scenario(
        "topic_records", plain(readers.JsonTopicDecoder, "orders", FOOD_ORDER_FIELDS)
    ),
    "topics_subscribe": Scenario(
        "topic_records",
        plain(readers.TopicSubscriber, ["purchases", "depot.notes"]),
        shape=lambda df: df.select("*", *hex_fields()),
    ),
    "latest_by_key_stream": Scenario(
        "topic_records",
        plain(readers.LatestByKey, "purchases"),
        shape=lambda df: df.select("*", *hex_fields()),
    ),
    "chat_fan_out": Scenario(
        "topic_records",
        lambda spark, folder, data: chat.ChatFanOut(
            spark, folder, read_table(spark, data, "subscriptions")
        ),
    ),
    "chat_sessions_stream": Scenario("topic_records", plain(chat.ChatSessionizer)),
    "throughput_windows_stream": Scenario(
        "topic_records", plain(counters.ThroughputCounter)
    ),
    "consumed_totals": Scenario("poll_results", plain(counters.PollCounter)),
    "dedupe_retries_stream": Scenario(
        "topic_records", plain(delivery.RetryFilter), ("appended_at",)
    ),
    "product_price_history": Scenario("catalog_pages", plain(shop.PriceHistoryUpdater)),
    "metrics_resample": Scenario("metric_samples", plain(metrics.Resampler)),
    "target_outages_stream": Scenario("scrape_bodies", plain(metrics.OutageTracker)),
    "shop_orders_enrich": Scenario("topic_records", enricher),
    "shop_user_totals_stream": Scenario("order_requests", plain(shop.UserTotals)),
    "shop_notifications_stream": Scenario(
        "order_requests", plain(shop.OrderNotifier), ("received_at",)
    ),
    "shop_users_load": Scenario(
        "catalog_pages",
        plain(shop.CatalogUpdater, "users"),
        shape=lambda df: df.toDF(
            "user_id", "user_name", "price", "first_seen", "last_seen"
        ),
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, odd_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("crashes")

    def run_scenario(name):
        scenario = SCENARIOS[name]
        session = spark.newSession()
        folder = str(root / name / "job")
        inbox = Inbox(session, root / name / "inbox", scenario.table)
        for batch in split_rows(
            read_table_rows(odd_data, scenario.table), scenario.order
        ):
            inbox.land(batch)
        result_df = drain_through_crashes(
            lambda: scenario.make(session, folder, odd_data), inbox
        )
        return scenario.shape(result_df).toArrow()

    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_crashes(monkeypatch)
        with side_by_side(request, run_scenario) as futures:
            yield futures


@pytest.mark.parametrize("name", SCENARIOS)
def test_result_is_unaffected_by_late_data_and_crashes(
    request, results, odd_data, name
):
    expected = expected_result(name, odd_data)
    assert_tables_equal(
        results[request.node.name].result().select(expected.column_names), expected
    )
