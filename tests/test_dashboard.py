"""Tests for the dashboard's shuffle volume and its handling of edge-case scrapes and samples."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr, timestamp_seconds

from recordflow import settings
from recordflow.operators.scrapes import parse_scrapes
from recordflow.operators.series import counter_deltas, dashboard_metrics
from tests.support import at, make_dataframe, sort_rows, collect_sorted_rows


def make_scrapes(spark, rows):
    """Build synthetic scrapes for one target from ``(id, seconds, status, body)`` tuples."""
    scrape_rows = [
        (n, "j", "i", at(seconds), 10, status, body)
        for n, seconds, status, body in rows
    ]
    return make_dataframe(spark, "scrape_bodies", scrape_rows)


@pytest.fixture
def shuffled(configure):
    """Return a function that executes a DataFrame and sums a metric over its Exchange nodes."""
    configure("spark.sql.adaptive.enabled", "false")

    def sum_metric(node, metric):
        value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return value + sum(
            sum_metric(children.apply(n), metric) for n in range(children.size())
        )

    def measure_shuffle(df, metric):
        df.collect()
        return sum_metric(df._jdf.queryExecution().executedPlan(), metric)

    return measure_shuffle


def test_unselected_metrics_are_filtered_before_the_shuffle(spark, shuffled):
    body = f'other{{note="{"x" * 10_000}"}} 1\nwanted 2'
    scrapes_df = make_scrapes(spark, [(n, n, 200, body) for n in range(10)])
    assert 0 < shuffled(parse_scrapes(scrapes_df, ["wanted"]), "dataSize") < len(body)


def test_metric_filter_preserves_line_text_and_numbers(spark):
    # The malformed lines are synthetic test data.
    selected = [
        " \ta 1\r",
        'b:c{x="\r\x85\u2028"} 2',
        "a broken",
        "\x0ca 3",
        "a 4\rz 5",
    ]
    excluded = ["# a 1", "", "ab 1", "z 1\ra 2\u2028a 3\x85a 4", " "]
    body = "\n".join(line for pair in zip(excluded, selected) for line in pair)
    rows = [(1, 0, 200, body), (1, 0, 200, body), (2, 0, 200, None), (3, 0, 200, "")]
    lines_df = parse_scrapes(
        make_scrapes(spark, [*rows, (4, 0, None, body)]), ["a", "b:c"]
    )
    assert collect_sorted_rows(lines_df, "line_no", "line", "sample_value") == list(
        zip(range(1, 10, 2), selected, [1.0, 2.0, None, None, None])
    )


def test_health_metrics_include_scrapes_without_counters(spark):
    rows = [
        (1, 0, 200, "requests_total 1"),
        (2, 10, 200, "queue_depth 9"),
        (3, 20, 200, None),
        (4, 30, None, "requests_total 99"),
        *2 * [(5, 40, 200, "requests_total 4\nrequests_total 6")],
    ]
    metrics_df = dashboard_metrics(make_scrapes(spark, rows))
    assert collect_sorted_rows(metrics_df) == [
        ("j", "i", at(0), 5, 0.8, 5.0, 0.0, 0.0, None)
    ]
    assert dashboard_metrics(make_scrapes(spark, [])).isEmpty()


def make_increasing_samples(spark, seconds_sql):
    """Build one series of 20,000 increasing samples, with epoch seconds from ``seconds_sql``."""
    return spark.range(20_000).select(
        (col("id") / 20_000).cast("int").alias("name"),
        timestamp_seconds(expr(seconds_sql)).alias("sample_ts"),
        col("id").cast("double").alias("sample_value"),
    )


@pytest.mark.parametrize("rows_per_span", [1000, 100_000])
def test_counter_samples_are_shuffled_once(spark, configure, shuffled, rows_per_span):
    configure(settings.ROWS_PER_SPAN.name, rows_per_span)
    deltas_df = counter_deltas(make_increasing_samples(spark, "id"), ["name"])
    assert 20_000 <= shuffled(deltas_df, "shuffleRecordsWritten") < 21_000


def test_skewed_timestamp_is_aggregated_before_the_shuffle(spark, configure, shuffled):
    configure(settings.ROWS_PER_SPAN.name, 1000)
    deltas_df = counter_deltas(
        make_increasing_samples(spark, "least(id, 100)"), ["name"]
    )
    assert shuffled(deltas_df, "shuffleRecordsWritten") < 1000
    assert collect_sorted_rows(deltas_df, "step") == [*99 * [(1.0,)], (19_900.0,)]


@pytest.mark.parametrize("rows_per_span", [4, 100, 1000])
def test_counter_deltas_use_the_max_value_per_timestamp(
    spark, configure, rows_per_span
):
    configure(settings.ROWS_PER_SPAN.name, rows_per_span)
    rng = Random(2)
    names = ["hot", "", None]
    timestamps = [None, *map(at, range(60))]
    rows = [
        (
            *rng.choices(names, [8, 1, 1]),
            rng.choice(timestamps),
            rng.choice([None, *range(9)]),
        )
        for _ in range(400)
    ]
    expected = []
    for name in names:
        prev = None
        for ts in timestamps:
            values = [value for *key, value in rows if key == [name, ts]]
            curr = max(
                (float(value) for value in values if value is not None), default=None
            )
            if prev is not None and curr is not None:
                expected.append(
                    (name, ts, curr if curr < prev else curr - prev, curr < prev)
                )
            elif prev is not None and values:
                expected.append((name, ts, None, None))
            prev = prev if curr is None else curr
    samples_df = make_dataframe(
        spark, "name string, sample_ts timestamp, sample_value double", rows
    )
    assert collect_sorted_rows(counter_deltas(samples_df, ["name"])) == sort_rows(
        expected
    )
