"""Corpus jobs: each applies one operator, with its production settings, to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, inline, length, lit, substring

from recordflow.llm.html_text import extract_main_text
from recordflow.llm.language import train_language_model
from recordflow.llm.maxscore import quantize, find_top_k_matches
from recordflow.llm.mixing import Mixture, mix_sources, cyclic_weights
from recordflow.llm.packing import pack_sequences
from recordflow.llm.sharding import assign_shards
from recordflow.llm.simhash import find_near_duplicate_groups
from recordflow.llm.syncmers import find_duplicate_passages
from recordflow.llm.tables import read_corpus
from recordflow.llm.text import hex64, to_utf8_bytes
from recordflow.llm.urls import (
    ALLOW,
    BLOCK,
    UrlFilterRule,
    classify_urls,
    select_seeds_by_hostname,
)
from recordflow.llm.warc import read_warc
from recordflow.llm.warc_derivatives import derive_records

URL_RULES = (
    UrlFilterRule(ALLOW, "org", "/"),
    UrlFilterRule(BLOCK, "example.org", "/es/"),
    UrlFilterRule(BLOCK, "example.org", "/en/1"),
    UrlFilterRule(ALLOW, "com", "/fr/"),
    UrlFilterRule(BLOCK, "com", "/de/"),
)
# Link graph seeds: domains whose hosts are trusted, and hostname keywords that block a host.
TRUSTED_DOMAINS = ("edu", "gov", "org")
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", hex64("fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages duplicated from an earlier document, with their positions in both."""
    return find_duplicate_passages(read_corpus(spark, data_dir, "documents"))


def archive_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive metadata and plain-text records from the WARC files in the ``crawl`` directory."""
    return derive_records(read_warc(spark, f"{data_dir}/crawl"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~is_held_out()))
    prediction = model.predict("text").alias("found")
    predictions_df = docs.select("doc_id", is_held_out().alias("held_out"), prediction)
    return predictions_df.select("doc_id", "held_out", "found.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and list the location of each segment."""
    return pack_and_list_segments(read_corpus(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and a slot, keeping shard sizes nearly equal."""
    docs = read_corpus(spark, data_dir, "documents")
    assigned = assign_shards(
        docs, shards, carry={"text_crc32": crc32(to_utf8_bytes("text"))}
    )
    # Size-based balancing makes no guarantee about a row's assignment after a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's link graph scores."""
    pages = read_corpus(spark, data_dir, "pages")
    return classify_urls(
        pages,
        select_seeds_by_hostname(pages, TRUSTED_DOMAINS, BLOCKED_WORDS),
        URL_RULES,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` other embeddings for each embedding whose id is divisible by ``every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    df = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return find_top_k_matches(
        df.filter(col("vec_id") % every == 0), df, k, skip_own_id=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the words used from each document."""
    return build_training_mix(read_corpus(spark, data_dir, "documents")).usage()


def is_held_out() -> Column:
    """Flag the rows held out from training: 20% of ids by hash, plus null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def build_training_mix(docs: DataFrame) -> Mixture:
    """Build a mix of 1.5x the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def pack_and_list_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each segment with the CRC-32 of its token ids."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    sequences = pack_sequences(docs, os.path.join(directory, "byte_bpe_50k.json"))
    byte_pos = (col("offset") * 4 + 1).cast("int")
    byte_len = (col("length") * 4).cast("int")
    checksum = crc32(substring("ids", byte_pos, byte_len)).alias("ids_crc32")
    location_cols = "sequence_id", "offset", "source", "doc_position"
    segments = sequences.select("sequence_id", "ids", inline("pieces"))
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *location_cols
    )
