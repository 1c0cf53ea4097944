"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from Parquet in the shared directory, so losing an
executor only requires recomputing the current stage. Every stage except the last preserves its
input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm.jobs import is_held_out, pack_and_list_segments, build_training_mix
from recordflow.llm.language import filter_by_language, train_language_model
from recordflow.llm.simhash import drop_near_duplicates
from recordflow.llm.tables import read_corpus
from recordflow.sources.workspace import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    Rows with a null ``lang`` are classified by their text like any other row.
    """
    return filter_by_language(docs, train_language_model(docs.filter(~is_held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (including null) to its target, using whole documents at most twice."""
    return build_training_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences that each reflect the source mix."""
    return pack_and_list_segments(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", deduplicate),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
