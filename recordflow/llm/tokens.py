"""Encode texts as token IDs using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE. The rule that attaches the last character of a
# whitespace run to the next word is applied separately, because a lookahead would require a
# backtracking regex engine, which takes twice as long.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
# Exclude the four ASCII separators, which Python treats as whitespace but Unicode does not.
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


class TextEncoder:
    """Produces the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``definition`` is the JSON content of a tokenizer file. Plain byte-level BPE vocabularies use
    ``tiktoken``, which returns the same IDs ten times as fast because it does not track offsets.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _ByteLevelEncoder(config["model"]) if _is_plain_byte_level(config) else None
        )

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield each text's untruncated token IDs. Larger batches deduplicate more words."""
        plain_mask = [self._is_plain(text) for text in texts]
        fast_ids = (
            self._fast.encode(list(compress(texts, plain_mask)))
            if any(plain_mask)
            else None
        )
        for text, is_plain in zip(texts, plain_mask):
            if is_plain:
                yield next(fast_ids)
            else:
                encoding = self._tokenizer.encode(text, add_special_tokens=False)
                yield np.array(encoding.ids, np.uint32)

    def _is_plain(self, text: str) -> bool:
        return bool(self._fast) and not any(token in text for token in self._added)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _ByteLevelEncoder:
    """Encodes each distinct word in a batch once.

    A *word* spans from the start of a text, or a position marked by :func:`_word_start_mask`, to
    the next such boundary. Tokens never cross these boundaries, so a word's token IDs do not
    depend on its context.
    """

    def __init__(self, model: dict) -> None:
        ranks = _byte_ranks(model)
        self._token_bytes = np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)]
        )
        # With no special tokens defined, the special-token search stops at every byte. This
        # placeholder is never allowed, so it is encoded as ordinary text.
        placeholder = {"<|unused|>": len(ranks)}
        self._encoding = tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=placeholder,
        )

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        data, offsets = _get_data_and_offsets(
            pa.array([text.encode() for text in texts], pa.large_binary())
        )
        is_boundary = _word_start_mask(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary)
        word_indices = words.indices
        spans = pairwise(np.searchsorted(word_offsets, offsets).tolist())
        return (
            ids_by_word.take(word_indices[start:end]).values.to_numpy()
            for start, end in spans
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs by encoding the concatenated words in a few large chunks."""
        data, offsets = _get_data_and_offsets(words)
        # The first word of a text could merge with the preceding word, so it starts a new chunk.
        chunk_ends = offsets[~_word_start_mask(data, offsets)[offsets]]
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise([0, *chunk_ends])
        )
        parts = (part for chunk in chunks for part in _split_whitespace_runs(chunk))
        encoded = [
            self._encoding.encode_to_numpy(part, disallowed_special=())
            for part in parts
        ]
        ids = np.concatenate(encoded)
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer, cached per worker process and reused across tasks."""
    return TextEncoder(definition)


def vocabulary_size(definition: str) -> int:
    """Return the number of tokens in the tokenizer's vocabulary."""
    return Tokenizer.from_str(definition).get_vocab_size()


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a newly built (unsliced) ``large_binary`` array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace within the same value."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = ~_MAY_START_WHITESPACE[data[1:][space_indices]]
    mask[offsets - 1] = False
    return mask


def _split_whitespace_runs(text: str) -> Iterator[str]:
    """Split ``text`` before the last character of each non-trailing whitespace run."""
    start = 0
    for run in _WHITESPACE_RUN.finditer(text):
        if run.end() < len(text):
            yield text[start : run.end() - 1]
            start = run.end() - 1
    yield text[start:]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(map(model.get, unsupported_options))
    ):
        return False
    # The fast encoder uses token IDs as merge ranks, so the IDs must follow merge order.
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    ]
    return merged_ids == list(range(256, 256 + len(merged_ids)))


def _byte_ranks(model: dict) -> dict[bytes, int]:
    # Vocabularies map visible bytes to their Latin-1 characters and all others to U+0100 onward.
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(invisible_bytes, start=256))
    return {
        token.translate(to_latin1).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id < 256 + len(model["merges"])
    }
