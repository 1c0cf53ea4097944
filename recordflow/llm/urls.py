"""Allow or block pages by URL, using explicit rules with a fallback to host reputation.

This module uses only DataFrame expressions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    exists,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    stack,
    struct,
    translate,
    when,
)

from recordflow.functions.columns import ColumnOrName
from recordflow.llm.link_graph import propagate_trust
from recordflow.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Maximum hostname length allowed by DNS.
_MAX_HOST_LENGTH = 253


@dataclass(frozen=True)
class UrlFilterRule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Both host and path are empty strings if the URL is null or has no ``://``.
    """
    return _lower(coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit("")))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Build link graph edges (``host``, ``target``) from each page's ``url`` and ``html``.

    A host has an edge to every host its pages link to. It also has edges to and from its parent
    domain, excluding top-level domains, because subdomains share their owner's reputation.
    """
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    anchors = pages.select(
        url_host("url").alias("host"), explode(linked_hosts).alias("target")
    )
    label_count = size(split("host", r"\."))
    child, parent = (
        call_function(
            "substring_index", col("host"), lit("."), levels_up - col("depth")
        )
        for levels_up in (0, 1)
    )
    domain_edges = (
        _distinct_hosts(pages)
        .filter((label_count > 2) & (length("host") <= _MAX_HOST_LENGTH))
        .withColumn("depth", explode(sequence(lit(3), label_count)))
        .select(stack(lit(2), child, parent, parent, child).alias("host", "target"))
    )
    link_edges = anchors.filter(col("host") != "").withColumn(
        "target", _lower(col("target"))
    )
    return link_edges.union(domain_edges)


def select_seeds_by_hostname(
    pages: DataFrame, trusted_domains: Sequence[str], blocked_words: Sequence[str]
) -> DataFrame:
    """Select seed hosts that match a blocked word or trusted domain. Blocking takes precedence."""
    words = lit(list(blocked_words)).cast("array<string>")
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), words)
    domains = lit(list(trusted_domains)).cast("array<string>")
    is_trusted = exists(domains, lambda domain: _matches_domain(col("host"), domain))
    return (
        _distinct_hosts(pages)
        .filter(is_blocked | is_trusted)
        .withColumn("trusted", ~is_blocked)
    )


def classify_urls(
    pages: DataFrame,
    seeds: DataFrame,
    rules: Sequence[UrlFilterRule] = (),
    *,
    min_distrust: float = 0.1,
    rounds: int = 20,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule sets the verdict, with ties resolved in favor of blocking. If no rule
    matches, ``rule`` is null and the page is blocked if its host's distrust is at least
    ``min_distrust`` and exceeds its trust. A blocked seed has a distrust of at least 0.15.

    Pages with a null or unparseable URL have no host and are allowed. Null HTML contributes no
    links. Duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    scores = propagate_trust(extract_host_links(pages), seeds, rounds=rounds)
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    scored = lookup_join(urls, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("rule.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    verdict_columns = col("rule.name").alias("rule"), verdict.alias("verdict")
    with_rule = scored.withColumn("rule", _longest_matching_rule(rules))
    return with_rule.select(
        "page_id", "host", "path", *verdict_columns, "trust", "distrust"
    )


def _longest_matching_rule(rules: Sequence[UrlFilterRule]) -> Column:
    rule_matches = (
        when(
            _matches_domain(col("host"), lit(rule.host))
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _distinct_hosts(pages: DataFrame) -> DataFrame:
    return (
        pages.select(url_host("url").alias("host")).filter(col("host") != "").distinct()
    )


def _matches_domain(host: Column, domain: Column) -> Column:
    return (host == domain) | host.endswith(concat(lit("."), domain))


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
