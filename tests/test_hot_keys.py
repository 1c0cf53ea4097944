"""Tests that skew-handling operators spread hot keys across tasks without changing results."""

import statistics
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
)

from recordflow import settings
from recordflow.operators import split_window as running
from recordflow.operators.joins import lookup_join, estimate_size_bytes, prepare_lookup
from recordflow.operators.reduce import medians
from recordflow.operators.split_window import SplitWindow
from recordflow.operators.time_range import split_by_range
from recordflow.operators.topic_stats import find_offset_gaps
from tests.support import at, make_dataframe, collect_sorted_rows


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def readings(spark):
    rng = Random(1)
    groups = ["hot"] * 20 + [None, None, "", *"abcdefg"]
    rows = [
        (
            rng.choice(groups),
            at(rng.randrange(9) / 1e6),
            tiebreaker,
            rng.choice([None, -2, 0, 5, 9]),
        )
        for tiebreaker in rng.sample(range(-(10**15), 10**15), 400)
    ]
    return make_dataframe(
        spark, "name string, time timestamp, tie bigint, value bigint", rows
    )


@pytest.mark.parametrize("rows_per_span", [3, 1000])
@pytest.mark.parametrize("descending", [False, True])
def test_split_window_matches_native_window(
    readings, configure, rows_per_span, descending
):
    configure(settings.ROWS_PER_SPAN.name, rows_per_span)
    window = SplitWindow(readings, ["name"], ["time", "tie"])
    assert window.is_split == (rows_per_span == 3)
    group_window = Window.partitionBy("name")
    ordered_window = group_window.orderBy(
        *map(desc if descending else asc, ["time", "tie"])
    )
    preceding = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "count": (running.count_before(), count("*").over(preceding)),
        "sum": (
            running.sum_before("value"),
            coalesce(F.sum("value").over(preceding), lit(0)),
        ),
        "max": (running.max_before("value"), F.max("value").over(preceding)),
        "min": (running.min_before("value"), F.min("value").over(preceding)),
        "last": (running.last_before("value"), last("value", True).over(preceding)),
        "total": (running.group_sum("value"), F.sum("value").over(group_window)),
    }
    # The input may differ from the DataFrame that the span boundaries were sampled from.
    for df in (readings, readings.filter("tie % 5 = 0")):
        actual_df = window.with_columns(
            df, {n: case[0] for n, case in cases.items()}, descending
        )
        expected_df = df.withColumns({name: case[1] for name, case in cases.items()})
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_spans_are_balanced_under_key_and_timestamp_skew(spark, configure):
    configure(settings.ROWS_PER_SPAN.name, 1000)
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, id, -1) AS name", "if(id % 2 = 0, id * id, 0) AS time", "id"
    )
    numbered_df = running.with_running_aggregates(
        df, ["name"], ["time", "id"], n=running.count_before()
    )
    stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("n").alias("size"), F.max("n")
    )
    assert max(partition.size for partition in stats_df.collect()) < 2500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, readings, as_if_large, how):
    lookup_df = make_dataframe(
        spark, "value int, label string", [(0, "a"), (0, "b"), (5, None), (None, "c")]
    )
    joined_df = lookup_join(readings, lookup_df, ["value"], how)
    assert "_salt" in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        readings.join(lookup_df, "value", how)
    )


def test_lookup_is_broadcast_only_if_estimated_size_fits_threshold(
    spark, readings, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = make_dataframe(
        spark, "name string, notes array<string>", [("hot", ["x" * 5000, None])]
    )
    assert 5000 < estimate_size_bytes(lookup_df) < 5200
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(readings, lookup_df, ["name"])
    )
    configure(settings.BROADCAST_BYTES.name, 5000)
    assert "Broadcast" not in physical_plan(lookup_join(readings, lookup_df, ["name"]))


@pytest.mark.parametrize("rows_per_span", [50, 1000])
def test_repeated_lookups_are_broadcast_only_if_total_size_fits_threshold(
    spark, readings, configure, rows_per_span
):
    lookup_df = make_dataframe(
        spark, "value bigint, label string", [(0, "a"), (0, "b"), (5, None), (None, "")]
    )
    configure(settings.BROADCAST_BYTES.name, 3 * estimate_size_bytes(lookup_df))
    configure(settings.ROWS_PER_SPAN.name, rows_per_span)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with prepare_lookup(readings, lookup_df, ["value"], times=3) as join:
        assert "BroadcastHashJoin" in physical_plan(join(lookup_df))
    with prepare_lookup(readings, lookup_df, ["value"], times=4) as join:
        joined_df = join(lookup_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            readings.join(lookup_df, "value")
        )
        assert "Broadcast" not in physical_plan(joined_df)
        # Spark inserts no extra shuffle, so the existing partitioning is preserved.
        assert "ENSURE_REQUIREMENTS" not in physical_plan(joined_df)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_salting_distributes_a_hot_key_across_partitions(spark, configure):
    configure(settings.BROADCAST_BYTES.name, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure(settings.ROWS_PER_SPAN.name, 100_000)
    df = spark.range(400_000).selectExpr("if(id % 2 = 0, 1, id) AS key", "id")
    joined_df = lookup_join(df, spark.range(400_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 1.3 * statistics.mean(partition_sizes)


def test_salting_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(settings.BROADCAST_BYTES.name, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    configure(settings.ROWS_PER_SPAN.name, 1000)
    df = spark.range(0, 32_000, numPartitions=32).select(lit(1).alias("key"))
    joined_df = lookup_join(df, spark.range(10).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) <= 10_000


def test_medians_are_exact_across_spans(readings, as_if_large):
    groups = {}
    for name, value in collect_sorted_rows(
        readings.dropna(subset="value"), "name", "value"
    ):
        groups.setdefault(name, []).append(value)
    actual = {
        name: stats
        for name, *stats in collect_sorted_rows(medians(readings, ["name"], "value"))
    }
    assert actual == {
        name: [len(values), statistics.median(values)]
        for name, values in groups.items()
    }


def test_finds_offset_gaps_at_full_bitmap_word_boundaries(spark, as_if_large):
    offsets = [-65, *range(-64, 192), *range(256, 320), 321, 383, 385, 2**63 - 1]
    records_df = make_dataframe(
        spark, "topic_records", [("t", 0, offset) for offset in offsets]
    )
    gaps = collect_sorted_rows(
        find_offset_gaps(records_df), "first_missing", "last_missing"
    )
    assert gaps == [(192, 255), (320, 320), (322, 382), (384, 384), (386, 2**63 - 2)]


@pytest.mark.parametrize("column", ["time", "tie"])
def test_range_batches_contain_every_row_once_and_in_order(readings, column):
    batches = [
        collect_sorted_rows(df, column) for df in split_by_range(readings, column, 3)
    ]
    assert all(batches)
    assert sum(batches, []) == collect_sorted_rows(readings, column)
