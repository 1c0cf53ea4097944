"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recordflow.llm.tables import CORPUS_TABLES
from recordflow.llm.text import WORD_PATTERN
from tests.support import make_dataframe

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_hash id_key document found fingerprint first component size tokens group shard slot "
    "source_key draw place score epoch block start length words target ids split queue host path "
    "rule trust vector _all _span odd.name"
).split()

SYLLABLES = {
    "en": "th he ing ed ly wh ea sh ou and".split(),
    "de": "sch ung ei ich keit ver zu pf ä ü".split(),
    "fr": "eau oi é è ç que ment aux ez ê".split(),
    "es": "ción ñ ado ll rr ó í os ja ga".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words from syllables typical of the given language."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def document(
    doc_id: int | None, text: str | None, lang: str | None = "en", source="web"
) -> dict:
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def edge_case_documents() -> list[dict]:
    """Return regular rows in four languages and five sources, plus one of each edge case."""
    langs = list(SYLLABLES)
    sources = ["web", "web", "books", "Wiki", "über", None, ""]
    rows = [
        document(
            n,
            generate_text(n, 20 + n * 37 % 300, langs[n % 4]),
            langs[n % 4],
            sources[n % 7],
        )
        for n in range(80)
    ]
    long_text = generate_text(100, 30_000)
    return [
        *rows,
        rows[3],
        rows[3],
        document(5, generate_text(101, 50)),
        document(None, generate_text(102, 40)),
        document(None, rows[8]["text"]),
        document(-7, rows[12]["text"].upper(), None, None),
        document(2**62, long_text),
        document(200, long_text + " one more", source="books"),
        document(201, None),
        document(202, "", source="blank"),
        document(203, " \t\r\n\x0b\x0c "),
        document(204, "12345 !!! ²"),
        document(205, "one"),
        document(206, "Two words  É😀\x00"),
        document(None, None, None, None),
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Build a multi-partition corpus DataFrame with extra columns to expose name collisions."""
    extra_cols = (lit("extra").alias(column) for column in CONFLICTING_COLUMNS)
    return (
        make_dataframe(spark, CORPUS_TABLES[name], rows)
        .select("*", *extra_cols)
        .repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
