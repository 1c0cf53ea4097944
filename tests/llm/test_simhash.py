"""Test SimHash fingerprints, BK-tree search and connected components against brute force."""

import random
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from recordflow.llm.components import EDGE_SCHEMA, connected_components
from recordflow.llm.hamming import BKTree, distance, find_hamming_edges
from recordflow.llm.jobs import simhash_groups
from recordflow.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from recordflow.llm.text import hex64
from recordflow.settings import ROWS_PER_SPAN
from tests.llm.corpus import edge_case_documents, reachable_nodes, split_words
from tests.support import (
    collect_dicts,
    make_dataframe,
    group_rows,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
)


def reference_fingerprint(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    shingles = (
        [words[n : n + 3] for n in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), seed=42):064b}"
        for s in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def hamming_components(values, radius):
    pairs = (pair for pair in combinations(values, 2) if distance(*pair) <= radius)
    return reachable_nodes(values, pairs)


def reference_groups(docs):
    fingerprints = [(doc["doc_id"], reference_fingerprint(doc["text"])) for doc in docs]
    groups = hamming_components({value for _, value in fingerprints}, 3)

    def min_doc_id(value):
        return min(
            {n for n, other in fingerprints if other in groups[value]} - {None},
            default=None,
        )

    return sort_rows(
        (doc_id, f"{value:016x}", min_doc_id(value)) for doc_id, value in fingerprints
    )


def test_sample_documents_match_brute_force(spark, corpus_data):
    expected = reference_groups(read_table_rows(corpus_data, "documents"))
    assert collect_sorted_rows(simhash_groups(spark, corpus_data)) == expected


def test_edge_case_documents_match_brute_force(odd_docs):
    actual = collect_sorted_rows(
        find_near_duplicate_groups(odd_docs).withColumn(
            "fingerprint", hex64("fingerprint")
        )
    )
    assert actual == reference_groups(edge_case_documents())
    components = {doc_id: component for doc_id, _, component in actual}
    assert [components[n] for n in (12, 2**62, 202, 203)] == [-7, 200, 201, 201]


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    texts_df = make_dataframe(spark, "text string", [(" É\tTWO ",)])
    actual, expected = texts_df.select(simhash("text"), xxhash64(lit("É two"))).first()
    assert actual == expected


def test_drop_near_duplicates_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected_ids = [
        None,
        -7,
        *range(6),
        *range(5, 12),
        *range(13, 80),
        200,
        201,
        204,
        205,
        206,
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.integers(-300, 300), unique=True),
    st.integers(-300, 300),
    st.integers(0, 4),
)
def test_bk_tree_returns_exactly_the_values_within_radius(values, query, radius):
    tree = BKTree()
    for value in values:
        tree.add(value)
    expected = [value for value in values if distance(value, query) <= radius]
    assert sorted(tree.within(query, radius)) == sorted(expected)
    for value, children in zip(tree.values, tree.children):
        assert all(
            distance(value, tree.values[node]) == edge
            for edge, node in children.items()
        )


@pytest.mark.parametrize(
    "tree_size, broadcast_trees", [(40, 5), (2048, 0), (2048, 10_000)]
)
def test_hamming_edges_preserve_connectivity_in_dense_cluster(
    spark, tree_size, broadcast_trees
):
    rng = random.Random(1)

    def flip_bits(centre, num_bits):
        return (centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))) - (
            1 << 63
        )

    dense_centre, *other_centres = (rng.getrandbits(64) for _ in range(60))
    values = {flip_bits(dense_centre, rng.randint(1, 5)) for _ in range(300)}
    values |= {
        flip_bits(centre, num_bits)
        for centre in other_centres
        for num_bits in (0, 3, 4)
    }
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    edges = collect_sorted_rows(
        find_hamming_edges(fingerprints_df, 3, tree_size, broadcast_trees)
    )
    assert reachable_nodes(values, edges) == hamming_components(values, 3)
    assert len(edges) < 4 * len(values)


def test_connected_components_when_edges_exceed_single_task_limit(
    spark, as_if_large, configure
):
    configure(ROWS_PER_SPAN.name, 60)
    chain = [(n, n + 1) for n in range(150)]
    star = [(-1, -n) for n in range(2, 150)]
    edges = [*chain, *star, (500, 501), (501, 500), (600, 600)]
    components = group_rows(
        collect_dicts(connected_components(make_dataframe(spark, EDGE_SCHEMA, edges))),
        "component",
    )
    members = sorted(
        sorted(row["node"] for row in rows) for rows in components.values()
    )
    assert members == [list(range(-149, 0)), list(range(151)), [500, 501]]
