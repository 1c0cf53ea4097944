"""Find and drop near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from recordflow.functions.columns import ColumnOrName
from recordflow.llm.components import connected_components
from recordflow.llm.hamming import find_hamming_edges
from recordflow.llm.rows import ROW_KEY, deduplicate_documents, row_key
from recordflow.llm.text import to_udf_input
from recordflow.operators.joins import lookup_join
from recordflow.sources.workspace import stage

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased, and duplicate shingles all count. Text
    shorter than ``shingle_words`` words is a single shingle. Null or blank text hashes to zero.
    """

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(to_udf_input(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` share an edge. ``component_id`` is the minimum
    id in the connected component, and is null only if all its ids are null. Duplicate rows each
    produce an output row. Null and blank texts are duplicates of one another. Columns other than
    ``doc_id`` and ``text`` do not affect the result, and empty input produces an empty result.
    """
    labeled_df = _with_group_representative(
        _stage_fingerprints(docs, shingle_words), radius
    )
    return labeled_df.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the lowest ``doc_id`` is kept. Null ids sort last, and ties are broken by row hash.
    """
    fingerprints_df = _stage_fingerprints(docs, shingle_words)
    labeled_df = _with_group_representative(fingerprints_df, radius)
    duplicates_df = (
        labeled_df.filter(col("first") != _place()).select(*ROW_KEY).distinct()
    )
    deduplicated_df = lookup_join(
        deduplicate_documents(docs, fingerprints_df),
        stage(duplicates_df),
        ROW_KEY,
        "left_anti",
    )
    return deduplicated_df.select("document.*")


def _place() -> Column:
    return struct(*ROW_KEY, "doc_id")


def _stage_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return stage(docs.select("doc_id", *row_key(docs), fingerprint))


def _with_group_representative(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    # Collapse exact duplicates to one row per fingerprint for the remaining steps.
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(_place()).alias("first"), count("*").alias("rows")
        )
    )
    edges_df = find_hamming_edges(distinct_df.select("fingerprint"), radius)
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    groups_df = stage(
        lookup_join(distinct_df, components_df, ["fingerprint"], "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives_df = groups_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    lookup_df = stage(
        lookup_join(groups_df.drop("first"), representatives_df, ["component"]).drop(
            "component"
        )
    )
    joined_df = lookup_join(fingerprints_df, lookup_df, ["fingerprint"], "left")
    return joined_df.withColumn("first", coalesce("first", _place()))
