"""Tests that validate sketches against exact counts and models against held-out data."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from recordflow import settings
from recordflow.operators import product_flow, sketches
from recordflow.operators.forecasts import forecast_throughput
from recordflow.operators.product_flow import compute_pagerank
from recordflow.operators.recommendations import recommend_products
from recordflow.operators.shop_orders import distinct_orders
from recordflow.plans.delivery.jobs import delivery_receipts, send_loss_model
from recordflow.plans.shop.jobs import product_flow_rank, product_recommendations
from recordflow.plans.topics import jobs as topics
from recordflow.sources.tables import read_table
from tests.support import (
    at,
    collect_dicts,
    make_dataframe,
    group_rows,
    collect_sorted_rows,
    capture_staged_plans,
    read_table_rows,
)

ORDER_SCHEMA = (
    "request_id bigint, received_at timestamp, user_id string, product_id string"
)


@pytest.fixture(params=["odd_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def keyed_records(data_dir):
    return [
        row
        for row in read_table_rows(data_dir, "topic_records")
        if row["record_key"] is not None
    ]


def collect_orders(spark, data_dir):
    orders = collect_dicts(
        distinct_orders(read_table(spark, data_dir, "order_requests"))
    )
    return sorted(orders, key=lambda order: (order["received_at"], order["request_id"]))


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    keys = {}
    for record in keyed_records(data_dir):
        for period in ("all", record["appended_at"].date().isoformat()):
            keys.setdefault((record["topic"], period), []).append(record["record_key"])
    rows = collect_sorted_rows(topics.distinct_keys_approx(spark, data_dir))
    assert len(rows) == len(keys)
    for topic, period, record_count, estimate in rows:
        assert record_count == len(keys[topic, period])
        assert estimate == pytest.approx(len(set(keys[topic, period])), rel=0.05)


def check_heavy_keys(result_df, records, tolerance):
    top_keys = group_rows(
        sorted(collect_dicts(result_df), key=lambda row: row["place"]), "topic"
    )
    assert top_keys.keys() == group_rows(records, "topic").keys()
    for topic, group in group_rows(records, "topic").items():
        counts, rows = (
            Counter(record["record_key"].hex().upper() for record in group),
            top_keys[topic],
        )
        assert [row["place"] for row in rows] == list(
            range(1, min(10, len(counts)) + 1)
        )
        assert all(
            first["estimate"] >= second["estimate"] for first, second in pairwise(rows)
        )
        exact_counts = [counts.pop(row["key_hex"]) for row in rows]
        assert [row["estimate"] for row in rows] == pytest.approx(
            exact_counts, abs=tolerance * len(group)
        )
        assert max(counts.values(), default=0) <= min(
            exact_counts
        ) + 2 * tolerance * len(group)
        assert {row["keyed_records"] for row in rows} == {len(group)}


def test_heavy_key_estimates_are_within_tolerance(spark, data_dir):
    check_heavy_keys(
        topics.heavy_keys_approx(spark, data_dir), keyed_records(data_dir), 0.001
    )


def test_heavy_keys_return_a_full_top_k_when_the_sketch_evicts_most_keys(spark):
    keys = [b"hot"] * 3000 + [b"%d" % number for number in range(6000)]
    records = [{"topic": "t", "record_key": key} for key in keys]
    for size in (9000, 8950, 8900, 3192):
        df = make_dataframe(spark, "topic_records", records[:size]).coalesce(1)
        check_heavy_keys(
            sketches.estimate_heavy_keys(df, tracked=100), records[:size], 0.035
        )


def test_size_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    non_null_records = [
        row
        for row in read_table_rows(data_dir, "topic_records")
        if row["record_value"] is not None
    ]
    by_topic = group_rows(non_null_records, "topic")
    rows = collect_sorted_rows(topics.value_size_quantiles_approx(spark, data_dir))
    assert len(rows) == 3 * len(by_topic)
    for topic, percentile, count, estimate in rows:
        sizes = sorted(len(record["record_value"]) for record in by_topic[topic,])
        ranks = [rank for rank, size in enumerate(sizes, 1) if size == estimate]
        assert count == len(sizes)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 1000 + 1
        )


def test_forecast_outperforms_hourly_mean_baseline(spark, large_data):
    records = pd.read_parquet(f"{large_data}/topic_records.parquet")
    counts = pd.crosstab(records.appended_at.dt.floor("h"), records.topic).asfreq(
        "h", fill_value=0
    )
    training, held_out = counts[:-48], counts[-48:]
    baseline = (
        training.groupby(training.index.hour).mean().loc[held_out.index.hour].to_numpy()
    )
    result = topics.throughput_forecast(spark, large_data).toArrow().to_pandas()
    pivoted = result.pivot(index="hour_start", columns="topic")
    assert list(pivoted.index) == list(held_out.index)
    assert (pivoted["actual"].to_numpy() == held_out.to_numpy()).all()
    squared_error = ((pivoted["forecast"] - pivoted["actual"]) ** 2).to_numpy().sum()
    assert squared_error < ((baseline - held_out.to_numpy()) ** 2).sum()


def test_forecast_requires_one_training_day_and_does_not_leak_held_out_data(spark):
    def run_forecast(topic_hours):
        records = [
            {"topic": topic, "appended_at": at(hour * 3600)}
            for topic, hour in topic_hours
        ]
        forecast_df = forecast_throughput(
            make_dataframe(spark, "topic_records", records)
        )
        return collect_sorted_rows(forecast_df, "topic", "hour_start", "forecast")

    assert run_forecast([("a", 0), ("a", 70)]) == []
    baseline = run_forecast([("a", 0), ("a", 5), ("new", 71)])
    assert len(baseline) == 96 and all(0 <= value < math.inf for *_, value in baseline)
    assert baseline == run_forecast(
        [("a", 0), ("a", 5), ("new", 71), *[("a", 24)] * 50]
    )


def test_loss_model_outperforms_per_acks_loss_rate_baseline(spark, large_data):
    sends = pd.read_parquet(f"{large_data}/send_attempts.parquet").drop_duplicates()
    scored = send_loss_model(spark, large_data).toArrow().to_pandas()
    scored = scored.merge(sends.fillna({"acks": "unset"}), validate="one_to_one")
    assert len(scored) == len(sends)
    assert (
        scored.held_out == (scored.sent_at > sends.sent_at.max() - pd.Timedelta("48h"))
    ).all()
    losses = scored[~scored.held_out].groupby("acks").lost
    held_out = scored[scored.held_out]
    baseline = held_out.acks.map((losses.sum() + 1) / (losses.count() + 2))

    def log_loss(probability):
        return -np.log(np.where(held_out.lost, probability, 1 - probability)).mean()

    assert log_loss(held_out.p_lost) < log_loss(baseline)


def test_loss_model_assigns_a_probability_to_every_edge_case_send(
    spark, odd_data, as_if_large
):
    rows = collect_sorted_rows(send_loss_model(spark, odd_data))
    receipts = collect_sorted_rows(
        delivery_receipts(spark, odd_data), "producer_id", "producer_seq", "copies"
    )
    assert [row[:3] for row in rows] == [
        (*send_key, copies == 0) for *send_key, copies in receipts
    ]
    assert all(0 < row[4] < 1 for row in rows)


def reference_pagerank(orders):
    products = sorted({order["product_id"] for order in orders})
    weights = np.zeros((len(products), len(products)))
    for user_orders in group_rows(orders, "user_id").values():
        for source, target in pairwise(
            products.index(order["product_id"]) for order in user_orders
        ):
            weights[source, target] += source != target
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(products)
    return dict(zip(products, np.linalg.matrix_power(transition_matrix, 500)[0]))


def test_pagerank_matches_reference_implementation(spark, odd_data, as_if_large):
    scores = dict(collect_sorted_rows(product_flow_rank(spark, odd_data)))
    assert scores == pytest.approx(
        reference_pagerank(collect_orders(spark, odd_data)), rel=0.001
    )


def test_pagerank_handles_closed_cycles_and_dangling_or_isolated_nodes(spark):
    paths = {"trapped": "cabab", "ends": "ccd", "alone": "e"}
    purchases = [(user, product) for user, path in paths.items() for product in path]
    orders_df = make_dataframe(
        spark,
        ORDER_SCHEMA,
        [(n, at(0), *purchase) for n, purchase in enumerate(purchases)],
    )
    scores = dict(collect_sorted_rows(compute_pagerank(orders_df)))
    assert scores == pytest.approx(
        reference_pagerank(collect_dicts(orders_df)), rel=0.001
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_avoids_per_iteration_broadcasts_when_scores_fit_one_broadcast(
    spark, configure, monkeypatch
):
    configure(settings.BROADCAST_BYTES.name, 1000)
    plans = capture_staged_plans(monkeypatch, product_flow)
    orders_df = make_dataframe(
        spark,
        ORDER_SCHEMA,
        [(n, at(0), "u", product) for n, product in enumerate("abcacbd")],
    )
    scores = dict(collect_sorted_rows(compute_pagerank(orders_df)))
    assert scores == pytest.approx(
        reference_pagerank(collect_dicts(orders_df)), rel=0.001
    )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def purchased_products(orders):
    by_user = group_rows(orders, "user_id")
    return {
        user: {order["product_id"] for order in group}
        for (user,), group in by_user.items()
    }


def validate_recommendations(result_df, training):
    purchased = purchased_products(training)
    products = {order["product_id"] for order in training}
    recommendations = {user: [] for user in purchased}
    for user, rank, product in collect_sorted_rows(result_df):
        recommendations[user].append(product)
        assert rank == len(recommendations[user])
    for user, items in recommendations.items():
        assert (
            len(set(items))
            == len(items)
            == min(5, len(products) - len(purchased[user]))
        )
        assert set(items) <= products and not set(items) & purchased[user]
    return recommendations


def test_recommendations_fill_top_k_from_available_unpurchased_products(
    spark, as_if_large
):
    rng = Random(4)
    baskets = {f"u{size}": rng.sample(range(14), size) for size in range(1, 15)}
    rows = [
        (0, at(0), user, str(product))
        for user, items in baskets.items()
        for product in items
    ]
    orders_df = make_dataframe(spark, ORDER_SCHEMA, rows)
    validate_recommendations(recommend_products(orders_df), collect_dicts(orders_df))


def test_recommendations_outperform_popularity_baseline_on_held_out_orders(
    spark, large_data
):
    requests = read_table_rows(large_data, "order_requests")
    cutoff = max(request["received_at"] for request in requests) - pd.Timedelta("48h")
    orders = collect_orders(spark, large_data)
    training = [order for order in orders if order["received_at"] <= cutoff]
    purchased = purchased_products(training)
    held_out = purchased_products(orders[len(training) :])
    best_sellers = [
        product
        for product, _ in Counter(o["product_id"] for o in training).most_common()
    ]
    baseline = {
        u: [p for p in best_sellers[: len(items) + 5] if p not in items][:5]
        for u, items in purchased.items()
    }

    def count_hits(recommendations):
        return sum(
            bool(held_out.get(user, set()) & set(items))
            for user, items in recommendations.items()
        )

    personalized = validate_recommendations(
        product_recommendations(spark, large_data), training
    )
    assert count_hits(personalized) > 2 * count_hits(baseline)
