"""Tests that source mixing meets its targets, interleaves by weight and is deterministic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from recordflow.llm.jobs import source_mix, build_training_mix
from recordflow.llm.mixing import mix_sources, named_weights, van_der_corput
from tests.llm.corpus import (
    document,
    edge_case_documents,
    generate_text,
    table,
    split_words,
)
from tests.support import (
    collect_dicts,
    group_rows,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def odd_mix(odd_docs):
    return build_training_mix(odd_docs)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: weight * scale for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del uncapped_weights[name]


def check_usage(usage, docs):
    expected = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"]))) for doc in docs
    ]
    assert sort_rows((r["doc_id"], r["source"], r["size"]) for r in usage) == sort_rows(
        expected
    )
    by_source = {
        source: rows for (source,), rows in group_rows(usage, "source").items()
    }
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        assert abs(sum(row["taken"] for row in by_source[source]) - target) <= 0.5
        for row in by_source[source]:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            full_epochs = target // max(sizes[source], 1)
            assert full_epochs * row["size"] <= row["taken"] <= 2 * row["size"]


def test_sample_sources_meet_targets(spark, corpus_data):
    check_usage(
        collect_dicts(source_mix(spark, corpus_data)),
        read_table_rows(corpus_data, "documents"),
    )


def test_edge_case_sources_meet_targets(odd_mix):
    check_usage(collect_dicts(odd_mix.usage()), edge_case_documents())


def test_mix_is_independent_of_partitioning_and_large_scale_config(
    odd_mix, odd_docs, as_if_large
):
    assert collect_sorted_rows(
        build_training_mix(odd_docs.repartition(5)).usage()
    ) == collect_sorted_rows(odd_mix.usage())


def test_emits_full_documents_once_per_sampled_epoch(odd_mix, odd_docs):
    mixed = odd_mix.documents(min_task_words=20_000)
    assert mixed.dtypes == odd_docs.dtypes
    expected = Counter()
    for row in collect_dicts(odd_mix.usage().filter(col("size") > 0)):
        expected[row["doc_id"], row["size"]] += int(row["taken"] / row["size"] + 0.5)
    assert (
        Counter(
            (r["doc_id"], len(split_words(r["text"]))) for r in collect_dicts(mixed)
        )
        == expected
    )


def test_every_prefix_of_mix_matches_source_weights(spark):
    docs = [
        document(n, generate_text(n, 100), source="abcd"[n % 4]) for n in range(200)
    ]
    weights = named_weights({"a": 6, "b": 3, "c": 1})
    mix = mix_sources(
        table(spark, "documents", docs), weights, budget=0.35, block_words=7
    )
    slots = group_rows(collect_dicts(mix.pieces.orderBy("slot")), "slot").values()
    assert {sum(piece["length"] for piece in pieces) for pieces in slots} == {7}
    for source, share in {"a": 0.6, "b": 0.3, "c": 0.1, "d": 0}.items():
        cumulative_counts = np.cumsum(
            [pieces[0]["source"] == source for pieces in slots]
        )
        assert np.abs(cumulative_counts - share * np.arange(1, 1001)).max() < 3
    source_pieces = [pieces[0] for pieces in slots if pieces[0]["source"] == "a"]
    assert [piece["block"] for piece in source_pieces] == list(range(600))
    assert [piece["doc_id"] for piece in source_pieces] != sorted(
        piece["doc_id"] for piece in source_pieces
    )


def test_van_der_corput_matches_known_sequence(spark):
    points = spark.range(8).select(van_der_corput(col("id"), 3)).collect()
    assert [point for point, in points] == [0, 4, 2, 6, 1, 5, 3, 7]


def test_corpus_without_words_produces_empty_mix(spark):
    empty_mix = build_training_mix(
        table(spark, "documents", [document(1, None), document(2, " ")])
    )
    assert collect_sorted_rows(empty_mix.usage(), "doc_id", "target", "taken") == [
        (1, 0.0, 0),
        (2, 0.0, 0),
    ]
    assert empty_mix.documents().collect() == []
