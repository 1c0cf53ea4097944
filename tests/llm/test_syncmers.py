"""Test closed syncmer selection, context independence and duplicate passage detection."""

from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm.syncmers import (
    closed_syncmers,
    fingerprint,
    jaccard_similarity,
    rolling_hashes,
    find_duplicate_passages,
)
from tests.llm.corpus import document, edge_case_documents, generate_text, table
from tests.support import collect_dicts, make_dataframe, sort_rows, collect_sorted_rows

SIZES = st.sampled_from([(24, 8), (7, 3), (5, 4), (9, 1)])
LETTERS = "ab é😀"


@settings(deadline=None)
@given(st.text(LETTERS, min_size=39, max_size=150), SIZES)
def test_syncmers_are_k_mers_with_min_s_mer_at_either_end(text, sizes):
    k, s = sizes
    s_mer_hashes = [
        rolling_hashes(text[n : n + s], s)[0] for n in range(len(text) - s + 1)
    ]
    windows = [s_mer_hashes[n : n + k - s + 1] for n in range(len(text) - k + 1)]
    positions, hashes = closed_syncmers(text, k, s)
    assert list(positions) == [
        n for n, w in enumerate(windows) if min(w) in (w[0], w[-1])
    ]
    hashed_k_mers = {(text[n : n + k], value) for n, value in zip(positions, hashes)}
    assert (
        len(hashed_k_mers)
        == len({k_mer for k_mer, _ in hashed_k_mers})
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.text(LETTERS), st.text(LETTERS, min_size=39), st.text(LETTERS), SIZES)
def test_syncmers_are_context_independent(prefix, passage, suffix, sizes):
    expected = set(zip(*closed_syncmers(passage, *sizes)))
    positions, hashes = closed_syncmers(prefix + passage + suffix, *sizes)
    passage_offsets = range(len(passage) - sizes[0] + 1)
    assert {
        (n, h) for n, h in zip(positions - len(prefix), hashes) if n in passage_offsets
    } == expected


def test_fingerprint_matches_closed_syncmers_on_edge_cases(odd_docs, no_docs):
    actual_df = odd_docs.select("doc_id", fingerprint("text").alias("f")).select(
        "doc_id", "f.*"
    )
    expected = (
        (
            doc["doc_id"],
            *(array.tolist() for array in closed_syncmers(doc["text"] or "", 24, 8)),
        )
        for doc in edge_case_documents()
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)
    assert no_docs.select(fingerprint("text")).collect() == []


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 900)
    unrelated = generate_text(2, 900, "de")
    half_shared = text[: len(text) // 2] + unrelated[: len(text) // 2]
    pairs = [
        (text, text),
        (None, ""),
        ("a", "a"),
        ("a", "b"),
        (text, unrelated),
        (text, half_shared),
    ]
    pairs_df = make_dataframe(spark, "one string, other string", pairs)
    scores = pairs_df.select(
        jaccard_similarity(fingerprint("one"), fingerprint("other"))
    ).collect()
    assert [score for score, in scores[:5]] == [1, 1, 1, 0, 0]
    assert 0.28 < scores[5][0] < 0.38


def test_duplicate_passage_is_attributed_to_first_document(spark, no_docs):
    passage = generate_text(1000, 60, "fr")
    texts = {
        n: generate_text(n, 30 + n) + passage * (n % 3 == 1) + generate_text(n + 99, 9)
        for n in range(30)
    }
    docs = [document(n, text) for n, text in texts.items()]
    docs += [docs[4], document(None, passage), document(50, None), document(51, "")]
    duplicates = collect_dicts(find_duplicate_passages(table(spark, "documents", docs)))
    assert sorted((row["doc_id"], row["origin_id"]) for row in duplicates) == [
        (n, 1) for n in range(4, 30, 3)
    ]
    for row in duplicates:
        matched_text = texts[row["doc_id"]][row["start"] :][: row["length"]]
        assert matched_text == texts[1][row["origin_start"] :][: row["length"]]
        assert row["length"] > len(passage) - 2 * (24 - 8)
    assert find_duplicate_passages(no_docs).collect() == []
