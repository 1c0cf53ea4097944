"""Identify languages in two steps: first the family, then the language within it.

Each step uses voting among one-vs-one linear SVMs over hashed byte n-grams. A classifier that only
has to separate French from Spanish can devote all its weights to that distinction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from recordflow.functions.columns import ColumnOrName
from recordflow.llm.svm import SparseVector, fit_linear_svm
from recordflow.llm.text import decoded, to_udf_input
from recordflow.operators.reduce import top_n_per_group

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

MAX_LANGUAGES = 256
FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 4

# Word counts of the excerpts used for training alongside each full text, to handle very short input.
_EXCERPT_WORDS = (1, 2, 3, 6)
# A margin of 1, where the support vectors lie, maps to a confidence of 0.98.
_MARGIN_SCALE = 4.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTERS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

LanguageGroup = tuple[str, ...]
LanguageGroupPair = tuple[LanguageGroup, LanguageGroup]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family and pairwise SVM weights (positive class: the first group)."""

    families: Sequence[LanguageGroup]
    machines: Mapping[LanguageGroupPair, np.ndarray]

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang_pred`` and a ``score`` in [0, 1], based only on the full text.

        Returns ``und`` with a score of 0 if the text is null or has no letters, or if the model has
        no languages. Ties go to the language that sorts first.
        """
        bc_model = SparkSession.active().sparkContext.broadcast(
            (self.families, self.machines)
        )
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

        @arrow_udf("lang_pred string, score double")
        def predict_languages(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(LanguageModel(*bc_model.value).classify, decoded(texts)),
                result_type,
            )

        return predict_languages(to_udf_input(text))

    def classify(self, text: str) -> tuple[str, float]:
        """Return the predicted language and score for a single text."""
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = _extract_features(_split_words(text))
        family, family_score = self._tournament(self.families, vector)
        (language,), score = self._tournament(
            [(language,) for language in family], vector
        )
        return language, family_score * score

    def _tournament(
        self, groups: Sequence[LanguageGroup], vector: SparseVector
    ) -> tuple[LanguageGroup, float]:
        """Return the group with the most one-vs-one votes and its lowest pairwise confidence."""
        indices, values = vector
        votes = dict.fromkeys(groups, 0)
        min_margins = dict.fromkeys(groups, math.inf)
        for pair in combinations(groups, 2):
            margin = float(self.machines[pair][indices] @ values)
            for group, group_margin in zip(pair, (margin, -margin)):
                votes[group] += group_margin > 0
                min_margins[group] = min(min_margins[group], group_margin)
        best_group = max(groups, key=lambda group: (votes[group], min_margins[group]))
        return best_group, 0.5 + 0.5 * math.tanh(
            _MARGIN_SCALE * min_margins[best_group] / 2
        )


def train_language_model(
    docs: DataFrame,
    sample_size: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping unlabelled rows and texts without letters.

    At most ``sample_size`` distinct texts per language are sampled by hash, so duplicates count
    once and the result is independent of row order and partitioning. Each classifier is fitted in
    its own task. Empty input produces a model with no languages.
    """
    hashed = docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    labelled = hashed.filter((col("lang") != UNDETERMINED) & _has_letter())
    counts_df = labelled.groupBy("lang").agg(approx_count_distinct("draw"))
    text_counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    family_map = {
        language: (name,) for name, members in families.items() for language in members
    }
    by_family: dict[object, list[str]] = {}
    for language in sorted(text_counts):
        by_family.setdefault(family_map.get(language, language), []).append(language)
    model_families = [tuple(members) for members in by_family.values()]
    pairs = list(combinations(model_families, 2))
    pairs += [
        ((a,), (b,)) for family in model_families for a, b in combinations(family, 2)
    ]
    if not pairs:
        return LanguageModel(model_families, {})

    # Downsample first so that only a small number of texts are shuffled.
    presample_size = 100 + sample_size * 5 // 4
    moduli = {
        language: max(1, count // presample_size)
        for language, count in text_counts.items()
    }
    modulus = map_from_arrays(lit(list(moduli)), lit(list(moduli.values())))[
        col("lang")
    ]
    downsampled = labelled.filter(pmod("draw", modulus) == 0).distinct()
    sample = top_n_per_group(downsampled, ["lang"], ["draw"], sample_size)
    fitted = _fit_classifiers(sample, pairs, sample_size).toArrow()
    weights = (row.values.to_numpy() for row in fitted["weights"])
    pair_ids = fitted["contest"].to_pylist()
    return LanguageModel(
        model_families, {pairs[i]: w for i, w in zip(pair_ids, weights)}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all columns.

    ``languages`` restricts the accepted languages. Null texts and texts without letters are always
    dropped; a model with no languages keeps all other rows. Duplicates are kept or dropped together.
    """
    if not model.families:
        return docs.filter(_has_letter())
    accepted = languages or [
        language for family in model.families for language in family
    ]
    scored = docs.select(
        struct("*").alias("document"), model.predict("text").alias("found")
    )
    is_accepted = col("found.lang_pred").isin(*accepted) & (
        col("found.score") >= min_score
    )
    return scored.filter(is_accepted).select("document.*")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()


def _extract_features(words: Sequence[bytes]) -> SparseVector:
    """Return a unit vector of the square roots of the hashed n-grams' relative frequencies."""
    byte_values = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(
        np.uint32
    )
    ngrams = [byte_values]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | byte_values[length:])
    buckets = np.concatenate(ngrams) * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)
    counts = np.bincount(buckets)
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / len(buckets), dtype=np.float32)


def _generate_examples(text: str) -> Iterator[SparseVector]:
    words = _split_words(text)
    yield _extract_features(words)
    for index, length in enumerate(_EXCERPT_WORDS):
        start = len(words) * index // len(_EXCERPT_WORDS)
        yield _extract_features(words[start : start + length])


def _fit_classifiers(
    sample: DataFrame, pairs: Sequence[LanguageGroupPair], sample_size: int
) -> DataFrame:
    """Fit ``weights`` per pair (indexed by ``contest``) on up to ``sample_size`` texts per class."""
    assignments: dict[str, list[tuple[int, int, int]]] = {}
    for pair_id, pair in enumerate(pairs):
        for group, label in zip(pair, (1, -1)):
            for language in group:
                quota = max(1, sample_size // len(group))
                assignments.setdefault(language, []).append((pair_id, label, quota))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                *batch.drop_columns("text").to_pydict().values(), decoded(batch["text"])
            )
            for language, rank, text_hash, text in rows:
                indices, values = zip(*_generate_examples(text))
                vectors = {"draw": text_hash, "indices": indices, "values": values}
                records = [
                    {"contest": pair_id, "sign": label, **vectors}
                    for pair_id, label, quota in assignments[language]
                    if rank <= quota
                ]
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("sign", "ascending")])
        examples, labels = [], []
        for label, *vectors in zip(
            table["sign"].to_pylist(), table["indices"], table["values"]
        ):
            for indices, values in zip(*vectors):
                examples.append((indices.values.to_numpy(), values.values.to_numpy()))
                labels.append(label)
        weights = fit_linear_svm(examples, labels, 1 << FEATURE_BITS).astype(np.float32)
        return pa.table({"contest": table["contest"][:1], "weights": [weights]})

    vectors = sample.select(
        "lang", "place", "draw", to_udf_input("text").alias("text")
    ).mapInArrow(
        featurize,
        "contest bigint, sign bigint, draw bigint, "
        "indices array<array<bigint>>, values array<array<float>>",
    )
    return vectors.groupBy("contest").applyInArrow(
        fit, "contest bigint, weights array<float>"
    )
