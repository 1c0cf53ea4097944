"""Tests that sequence packing preserves all tokens and follows the target mixture per window."""

import os
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordflow.llm.jobs import packed_pieces
from recordflow.llm.packing import pack_sequences
from recordflow.llm.round_robin import DeficitRoundRobin
from recordflow.llm.tokens import TextEncoder
from tests.llm.corpus import document, edge_case_documents, generate_text, table
from tests.support import collect_dicts, group_rows, sort_rows, read_table_rows

QUEUES = st.lists(
    st.tuples(st.integers(0, 300), st.sampled_from([0, 0.01, 1, 2, 5.5])),
    min_size=1,
    max_size=6,
).filter(lambda queues: any(size for size, _ in queues))
FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85\xa0\u2003'a1", "  ", "\n\n", "'s", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_sequences(packed):
    return sorted(collect_dicts(packed), key=lambda sequence: sequence["sequence_id"])


def mixture_counts(sequence):
    counts = Counter()
    for piece in sequence["pieces"]:
        counts[piece["source"]] += piece["length"]
    return counts


def assert_matches_tokenizer(encoder, tokenizer, texts):
    actual = [ids.tolist() for ids in encoder.encode(texts)]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(FRAGMENTS | st.text()).map("".join)))
def test_encoder_matches_tokenizer(tokenizer, encoder, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_token_ids_are_independent_of_other_texts_in_batch(tokenizer, encoder):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n\xa0's", repeat=size)
    ]
    assert_matches_tokenizer(encoder, tokenizer, texts)
    for pair in product(texts[:31], repeat=2):
        assert_matches_tokenizer(encoder, tokenizer, pair)


def test_encoder_handles_all_unicode_whitespace(tokenizer, encoder):
    spaces = [char for char in map(chr, range(0x3001)) if char.isspace()]
    assert_matches_tokenizer(
        encoder, tokenizer, [f"a{char} {char} {char}b {char}" for char in spaces]
    )


def test_encoder_handles_very_long_texts_and_words(tokenizer, encoder):
    texts = (
        generate_text(1, 20_000).replace("a ", "a \n\n  "),
        "ab" * 50_000,
        " " * 40_000 + "x",
    )
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_unknown_special_token_is_encoded_as_plain_text(tokenizer, encoder):
    assert_matches_tokenizer(
        encoder, tokenizer, ["<|unused|>", "a <|unused|> b<|unused|>"]
    )


def test_encoder_supports_other_tokenizer_types(tokenizer_file):
    word_bpe = Tokenizer.from_file(
        os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    )
    assert_matches_tokenizer(
        TextEncoder(word_bpe.to_str()), word_bpe, ["Two  Words", ""]
    )


@settings(deadline=None)
@given(QUEUES, st.integers(1, 64), st.data())
def test_schedule_supports_random_access_to_windows(queues, window_size, data):
    queue_sizes, weights = zip(*queues)
    schedule = DeficitRoundRobin(queue_sizes, weights, window_size)
    windows = list(schedule.windows())
    assert all(sum(counts) == window_size for counts in windows[:-1])
    assert tuple(np.sum(windows, axis=0)) == queue_sizes
    window_index = data.draw(st.integers(0, len(windows) - 1))
    assert list(schedule.windows(window_index)) == windows[window_index:]
    for queue, offset in enumerate(schedule.sent_before(window_index)):
        assert offset == sum(counts[queue] for counts in windows[:window_index])
        positions = range(offset, offset + windows[window_index][queue])
        assert all(
            schedule.window_of(queue, position) == window_index
            for position in positions
        )


def test_fractional_deficits_carry_over_between_windows():
    windows = list(DeficitRoundRobin([700, 290, 10], [70, 29, 1], 10).windows())
    expected_totals = np.outer(np.arange(1, 101), [7, 2.9, 0.1])
    assert np.abs(np.cumsum(windows, axis=0) - expected_totals).max() < 2


def test_sample_pieces_cover_every_document_and_every_sequence(
    spark, sample_data, tokenizer
):
    pieces = collect_dicts(packed_pieces(spark, sample_data))
    by_document = group_rows(sorted(pieces, key=lambda piece: piece["start"]), "doc_id")
    for doc in read_table_rows(sample_data, "documents"):
        ids = np.array([*encode_token_ids(tokenizer, doc["text"]), 1], "<u4")
        start = 0
        for piece in by_document[doc["doc_id"],]:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            start += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] : start].tobytes()
            )
        assert start == len(ids)
    spans = sorted((p["sequence_id"] * 2048 + p["offset"], p["length"]) for p in pieces)
    assert [offset for offset, _ in spans] == [
        0,
        *np.cumsum([length for _, length in spans])[:-1],
    ]
    assert all(piece["offset"] + piece["length"] <= 2048 for piece in pieces)


@pytest.mark.parametrize("max_queues", [256, 2])
def test_edge_case_documents_round_trip(
    odd_docs, tokenizer_file, tokenizer, max_queues
):
    packed = pack_sequences(
        odd_docs, tokenizer_file, lane_windows=7, max_queues=max_queues
    )
    sequences = collect_sequences(packed)
    ids_by_doc = {}
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence["tokens"] for sequence in sequences[:-1]} == {2048}
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            doc_token_ids = ids_by_doc.setdefault(
                (piece["doc_id"], piece["source"], piece["doc_position"]), []
            )
            assert piece["start"] == len(doc_token_ids)
            doc_token_ids += ids[piece["offset"] :][: piece["length"]]
    assert sort_rows(
        (*doc_key[:2], ids) for doc_key, ids in ids_by_doc.items()
    ) == sort_rows(
        (doc["doc_id"], doc["source"], [*encode_token_ids(tokenizer, doc["text"]), 1])
        for doc in edge_case_documents()
    )


def test_parallel_packing_matches_sequential_round_robin(
    spark, tokenizer_file, as_if_large
):
    sources = ["a", "b", None, "unweighted"]
    rows = [document(n, generate_text(n, 40), source=sources[n % 4]) for n in range(60)]
    weights = {"a": 5, "b": 2, None: 1}
    docs = table(spark, "documents", rows)
    packed = pack_sequences(
        docs, tokenizer_file, window=100, weights=weights, lane_windows=3
    )
    counts = [
        [mixture_counts(sequence)[name] for name in sources]
        for sequence in collect_sequences(packed)
    ]
    queue_sizes = np.sum(counts, axis=0).tolist()
    assert counts == list(DeficitRoundRobin(queue_sizes, [5, 2, 1, 0], 100).windows())
    assert (
        np.abs(np.array(counts[: queue_sizes[0] // 63]) - [62.5, 25, 12.5, 0]).max()
        <= 1
    )


@pytest.mark.parametrize(
    "words, stored", [(2, [64, 257, 1, 9, 9, 9, 9, 9]), (1, [64, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, words, stored
):
    docs = table(spark, "documents", [document(1, " ".join("a" * words))])
    (sequence,) = collect_sequences(
        pack_sequences(docs, tokenizer_file, window=8, pad_id=9)
    )
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == stored


def test_empty_table_produces_no_sequences(no_docs, tokenizer_file):
    assert pack_sequences(no_docs, tokenizer_file).collect() == []
