"""Batch loads produce the same tables when they are repeated, overlap or arrive out of order.

The malformed lines and dead letters are synthetic test data.
"""

import json
from datetime import timedelta

from pyspark.sql.functions import col, explode, lit

from recordflow.loaders.catalog import EntryTable, PriceHistory
from recordflow.loaders.metrics import MergedSamples, SampleCollector, expire_samples
from recordflow.loaders.orders import DeadLetterRedrive, OrderIngestor
from recordflow.loaders.positions import BlockPrinter, PositionTable
from recordflow.plans.index import load_reference_sql
from recordflow.plans.metrics import jobs as metrics
from recordflow.plans.payloads.jobs import dead_letter_redrive
from recordflow.plans.shop import jobs as shop
from recordflow.schemas import POSITION_SCHEMA, TABLE_SCHEMAS
from recordflow.sources.batches import BatchTable
from recordflow.sources.tables import read_table, read_topic
from tests.support import (
    assert_tables_equal,
    at,
    collect_dicts,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    strict_loads,
)


def overlapping_loads(df, timestamp_col):
    """Return overlapping, out-of-order batches: the later rows, all rows, then the early rows."""
    return [
        df.filter(col(timestamp_col) > at(3600)),
        df,
        df.filter(col(timestamp_col) < at(600)),
    ]


def make_log(spark, offsets):
    return make_dataframe(
        spark, "topic_records", [("t", 0, n, None, b"v", None, at(n)) for n in offsets]
    )


def test_order_ingestor_responds_to_each_request_once(spark, odd_data, tmp_path):
    ingestor = OrderIngestor(spark, str(tmp_path))
    requests = read_table(spark, odd_data, "order_requests")
    published_counts = [
        ingestor.load(batch) for batch in overlapping_loads(requests, "received_at")
    ]
    assert published_counts[-1] == 0
    expected = run_sql(load_reference_sql(shop.shop_orders_intake), odd_data)
    assert_tables_equal(
        ingestor.answers().drop("record_offset"), expected.drop_columns("record_offset")
    )
    assert collect_sorted_rows(
        ingestor.answers(), "record_offset"
    ) == collect_sorted_rows(expected, "record_offset")
    assert set(collect_sorted_rows(ingestor.refused.read())) < set(
        collect_sorted_rows(requests)
    )


def repaired(value):
    """Return the expected repair strategy and recovered object, using Python's JSON parser."""
    parsed = strict_loads(value)
    if value is not None and value.decode(errors="ignore").encode() != value:
        attempt = "latin1", strict_loads(value.decode("latin-1"))
    elif isinstance(parsed, str):
        attempt = "unquote", strict_loads(parsed)
    else:
        attempt = "unwrap", (
            parsed[0] if isinstance(parsed, list) and len(parsed) == 1 else None
        )
    return attempt if isinstance(attempt[1], dict) else ("none", None)


def test_dead_letter_redrive_applies_matching_repair(spark, odd_data):
    expected = {
        (record["partition_id"], record["record_offset"]): repaired(
            record["record_value"]
        )
        for record in collect_dicts(read_topic(spark, odd_data, "orders"))
        if not isinstance(strict_loads(record["record_value"]), dict)
    }
    assert {repair for repair, _ in expected.values()} == {
        "latin1",
        "unquote",
        "unwrap",
        "none",
    }
    rows = collect_sorted_rows(dead_letter_redrive(spark, odd_data))
    assert len(rows) == len(expected)
    for partition, offset, repair, member_count, text in rows:
        assert (repair, text and json.loads(text)) == expected[partition, offset]
        assert member_count == (text and len(json.loads(text)))


def test_dead_letter_redrive_is_idempotent(spark, odd_data, tmp_path):
    redrive = DeadLetterRedrive(spark, str(tmp_path))
    orders = read_topic(spark, odd_data, "orders")
    assert redrive.load(orders) == redrive.topics.replay(["orders-retry"]).count() > 0
    initial_outcomes = collect_sorted_rows(redrive.outcomes())
    assert redrive.load(orders) == 0
    assert collect_sorted_rows(redrive.outcomes()) == initial_outcomes


def test_products_are_independent_of_load_order(spark, odd_data, tmp_path):
    table = EntryTable(spark, str(tmp_path), "products")
    pages = read_table(spark, odd_data, "catalog_pages")
    for batch in overlapping_loads(pages, "fetched_at"):
        table.load(batch)
    expected = run_sql(load_reference_sql(shop.shop_products_load), odd_data)
    assert collect_sorted_rows(table.read().drop("first_seen")) == collect_sorted_rows(
        expected
    )
    product_pages = collect_sorted_rows(
        pages.filter("service_name = 'products'"), "page_id", "fetched_at", "body_text"
    )
    malformed_pages = [
        page for page in product_pages if not isinstance(strict_loads(page[2]), list)
    ]
    assert collect_sorted_rows(table.quarantine.read()) == malformed_pages


def test_late_arriving_pages_correct_price_history(spark, odd_data, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    pages = read_table(spark, odd_data, "catalog_pages")
    for batch in (
        pages.filter("page_id % 2 = 0"),
        pages.filter("page_id % 2 <> 0"),
        pages.limit(1),
    ):
        history.load(batch)
    assert_tables_equal(
        history.read(),
        run_sql(load_reference_sql(shop.product_price_history), odd_data),
    )


def test_sample_collector_deduplicates_scrapes(spark, odd_data, tmp_path):
    collector = SampleCollector(spark, str(tmp_path))
    for batch in overlapping_loads(
        read_table(spark, odd_data, "scrape_bodies"), "scraped_at"
    ):
        collector.load(batch)
    expected = run_sql(load_reference_sql(metrics.metrics_collect), odd_data)
    assert_tables_equal(collector.samples().drop("labels"), expected)


def test_malformed_lines_are_quarantined_and_labels_unescaped(spark, tmp_path):
    collector = SampleCollector(spark, str(tmp_path))
    body = '# HELP x\n\nup\nreq_total{path="a,\\"b\\""} 7'
    collector.load(
        make_dataframe(spark, "scrape_bodies", [(1, "j", "i", at(0), 10, 200, body)])
    )
    assert collect_sorted_rows(collector.quarantined(), "line_no", "line") == [
        (2, "up")
    ]
    assert collector.samples().select("labels.path").first()[0] == 'a,"b"'


def test_merging_scrapes_is_idempotent(spark, odd_data, tmp_path):
    store = MergedSamples(spark, str(tmp_path))
    scrapes = read_table(spark, odd_data, "scrape_bodies")
    store.load(scrapes.limit(40), read_table(spark, odd_data, "metric_samples"))
    store.load(scrapes)
    store.load(scrapes)
    assert_tables_equal(
        store.read(), run_sql(load_reference_sql(metrics.metrics_merge), odd_data)
    )


def test_merged_samples_stay_deduplicated_after_expiry(spark, tmp_path):
    store = MergedSamples(spark, str(tmp_path))
    for value in (2, 1):
        scrapes = [
            (second, "j", "i", at(second), 10, 200, f"m {value}") for second in (0, 9)
        ]
        store.load(make_dataframe(spark, "scrape_bodies", scrapes))
    store.expire(timedelta(seconds=5))
    assert collect_sorted_rows(store.read(), "sample_ts", "sample_value") == [
        (at(9), 2)
    ]


def test_expiry_rewrites_only_affected_batches(spark, tmp_path):
    store = BatchTable(spark, str(tmp_path), TABLE_SCHEMAS["metric_samples"])
    for seconds in ([0, 1], [2, 3, 3], [4, 5]):
        store.append(
            make_dataframe(
                spark, "metric_samples", [("j", "i", "m", [], at(s)) for s in seconds]
            )
        )
    assert expire_samples(store, timedelta(seconds=2)) == 3
    assert expire_samples(store, timedelta(seconds=2)) == 0
    assert store.batch_ids() == [2, 3]
    store.vacuum()
    assert len(list(tmp_path.iterdir())) == 2
    assert collect_sorted_rows(store.read(), "sample_ts") == [
        (at(3),),
        (at(3),),
        (at(4),),
        (at(5),),
    ]
    assert expire_samples(store, timedelta(seconds=2), as_of=at(7)) == 3
    assert collect_sorted_rows(store.read(), "sample_ts") == [(at(5),)]


def test_latest_offset_is_resolved_only_once(spark, tmp_path):
    table = PositionTable(spark, str(tmp_path))
    subscriptions = make_dataframe(
        spark, "subscriptions", [("a", "t", "latest"), ("b", "t", "none")]
    )
    first = table.resolve(subscriptions, make_log(spark, range(5)))
    assert collect_sorted_rows(first) == [
        ("a", "t", 0, 5, "latest"),
        ("b", "t", 0, None, "error"),
    ]
    second = table.resolve(subscriptions, make_log(spark, range(9)))
    assert collect_sorted_rows(second) == [
        ("a", "t", 0, 5, "saved"),
        ("b", "t", 0, None, "error"),
    ]


def test_advancing_positions_is_idempotent(spark, tmp_path):
    table = PositionTable(spark, str(tmp_path))
    table.save(
        make_dataframe(spark, POSITION_SCHEMA, [(group, "t", 0, 3) for group in "abc"])
    )
    processed = make_log(spark, range(6)).withColumn(
        "group_id", explode(lit(["a", "b"]))
    )
    for _ in range(2):
        table.advance(
            processed, resets=make_dataframe(spark, POSITION_SCHEMA, [("b", "t", 0, 1)])
        )
        assert collect_sorted_rows(table.read(), "group_id", "next_offset") == [
            ("a", 6),
            ("b", 1),
            ("c", 3),
        ]


def test_block_printer_consumes_only_new_records(spark, tmp_path):
    printer = BlockPrinter(spark, str(tmp_path), "t", "g")
    printer.positions.save(
        make_dataframe(
            spark, POSITION_SCHEMA, [("g", "t", 0, 3), ("other", "t", 0, 99)]
        )
    )
    assert [
        printer.consume(make_log(spark, range(end_offset))) for end_offset in (5, 5, 6)
    ] == [2, 0, 1]
    assert collect_sorted_rows(printer.blocks.read(), "record_offset", "ordinal") == [
        (3, 0),
        (4, 1),
        (5, 0),
    ]


def test_block_printer_emits_no_duplicates_after_missed_commit(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(PositionTable, "advance", lambda *_: None)
        assert (
            BlockPrinter(spark, str(tmp_path), "t", "g").consume(
                make_log(spark, range(3))
            )
            == 3
        )
    assert (
        BlockPrinter(spark, str(tmp_path), "t", "g").consume(make_log(spark, range(4)))
        == 1
    )
