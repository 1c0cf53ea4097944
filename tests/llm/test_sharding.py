"""Tests for sharding: load balancing, co-location of duplicate texts and contiguous row numbers."""

import zlib

import numpy as np

from recordflow.llm.jobs import balanced_shards
from recordflow.llm.sharding import (
    assign_shards,
    assign_bins_by_dot_product,
    write_shards,
)
from tests.llm.corpus import document, edge_case_documents, table
from tests.support import (
    collect_dicts,
    group_rows,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
)


def shard_totals(rows):
    """Return byte, token and row totals per shard, asserting that slots are contiguous from 0."""
    shards = group_rows(rows, "shard").values()
    assert all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards
    )
    return np.array(
        [
            np.sum([(r["size"], r["tokens"], 1) for r in shard], axis=0)
            for shard in shards
        ]
    )


def test_assigns_item_to_bin_with_best_matching_residual_capacity():
    residual = np.array([[0.9, 0.2], [0.3, 0.7]])
    loads = np.array([[0.1, 0.5], [0.5, 0.1], [0.05, 0.2]])
    assert assign_bins_by_dot_product(loads, residual).tolist() == [1, 0, 1]
    assert np.allclose(residual, [[0.4, 0.1], [0.15, 0]])


def test_sample_shards_are_balanced(spark, corpus_data):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(corpus_data, "documents")
    }
    rows = collect_dicts(balanced_shards(spark, corpus_data))
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        expected
    )
    assert len({(texts[r["doc_id"]], r["shard"]) for r in rows}) == len(
        set(texts.values())
    )
    loads = shard_totals(rows)
    assert len(loads) == 16
    assert (loads.max(axis=0) / loads.min(axis=0) < [1.04, 1.04, 1.1]).all()


def test_parallel_assignment_balances_conflicting_loads_with_hot_key(
    spark, as_if_large
):
    texts = [
        f"{n}" + ("x" * (n % 400), " y" * (n % 90), "")[n % 3] for n in range(2400)
    ]
    docs = [document(n, text) for n, text in enumerate(texts + ["hot " * 60] * 1200)]
    loads = shard_totals(
        collect_dicts(
            assign_shards(table(spark, "documents", docs), 5, lane_groups=300)
        )
    )
    *other_shards, hot_shard = loads[loads[:, 2].argsort()]
    assert hot_shard[2] == 1200
    assert (np.max(other_shards, axis=0) / np.min(other_shards, axis=0) < 1.03).all()


def test_write_shards_preserves_edge_case_documents(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored.select("document.*")) == collect_sorted_rows(
        odd_docs
    )
    assignments = {
        (row["document"]["text"] or "", row["shard"]) for row in collect_dicts(stored)
    }
    assert len(assignments) == len({doc["text"] or "" for doc in edge_case_documents()})


def test_fewer_groups_than_shards(spark, no_docs):
    docs = table(
        spark, "documents", [document(2, None), document(None, ""), document(1, "é é")]
    )
    assert collect_sorted_rows(
        assign_shards(docs, 16), "doc_id", "size", "shard", "slot"
    ) == sort_rows([(1, 6, 0, 0), (None, 1, 1, 0), (2, 1, 1, 1)])
    assert assign_shards(no_docs, 16).collect() == []
