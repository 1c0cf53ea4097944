"""Tests that MaxScore matches brute-force search while traversing fewer postings."""

import math

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from recordflow.llm.jobs import nearest_vectors
from recordflow.llm.maxscore import ShardIndex, quantize, find_top_k_matches
from recordflow.plans.index import load_reference_sql
from tests.llm.corpus import table
from tests.support import assert_tables_equal, sort_rows, collect_sorted_rows

SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=40)


def reference_top_k(query, rows, k, skip_id=None):
    scored = [
        (n, sum(int(a) * int(b) for a, b in zip(query, vector)))
        for n, vector in rows
        if n != skip_id
    ]
    return sorted(scored, key=lambda match: (-match[1], match[0]))[:k]


@settings(max_examples=300, deadline=None)
@given(arrays(np.int64, SHAPES, elements=st.integers(-4, 4)), st.integers(1, 6))
def test_shard_index_returns_top_k_with_ties_and_negative_scores(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    index = ShardIndex(ids, vectors)
    for query, skip_id in ((vectors[0], ids[0]), (-vectors[-1], None)):
        assert index.search(query, k, skip_id) == reference_top_k(
            query, zip(ids, vectors), k, skip_id
        )


def test_non_essential_postings_are_not_traversed():
    rng = np.random.default_rng(0)
    inverse_freq = np.geomspace(1, 300, 40)
    vectors = ((rng.random((3000, 40)) < 1 / inverse_freq) * inverse_freq).astype(
        np.int64
    )
    index = ShardIndex(np.arange(3000), vectors)
    query = inverse_freq.astype(np.int64)
    assert index.search(query, 5) == reference_top_k(query, enumerate(vectors), 5)
    assert index.traversed < 10


def test_nearest_vectors_match_reference_sql(spark, large_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(load_reference_sql(nearest_vectors)).to_arrow_table()
    assert_tables_equal(nearest_vectors(spark, large_data), expected)


def test_handles_edge_case_vectors_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(n, (rng.integers(-600, 600, 6) / 512).tolist()) for n in range(60)]
    valid_rows += [(n, valid_rows[0][1]) for n in range(100, 130)]
    valid_rows += [
        valid_rows[10],
        (-10, [0.0] * 6),
        (200, []),
        (210, [1.0]),
        (220, [-0.001] * 9),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    rows = [
        *valid_rows,
        (None, [9.0]),
        *((300 + 10 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    df = table(spark, "embeddings", rows).withColumn("vector", quantize("embedding"))
    queries = df.filter("vec_id % 10 = 0")
    matches = find_top_k_matches(
        queries, df, 5, skip_own_id=True, shard_rows=3, block_queries=4
    )
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in valid_rows]
    assert collect_sorted_rows(matches) == sort_rows(
        (n, rank, *match)
        for n, query in quantized
        if n % 10 == 0
        for rank, match in enumerate(reference_top_k(query, quantized, 5, n), start=1)
    )


def test_handles_fewer_than_k_rows(spark):
    embeddings = table(spark, "embeddings", [(0, [1.0]), (1, [-0.5])])
    df = embeddings.withColumn("vector", quantize("embedding"))
    assert collect_sorted_rows(find_top_k_matches(df, df, 5, skip_own_id=True)) == [
        (0, 1, 1, -32768),
        (1, 1, 0, -32768),
    ]
    assert find_top_k_matches(df, df.limit(0), 5).collect() == []
    assert find_top_k_matches(df.limit(0), df, 5).collect() == []
