"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Content has a high text-to-tag ratio. Each line's ratio is smoothed with a Gaussian kernel, so that
a short line among long ones counts as dense, and the smoothed values are clustered into dense and
sparse. The element containing the most dense text is the content region. Its boundaries, rather
than the blurred edges of the smoothed curve, determine where the text starts and ends.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from recordflow.functions.columns import ColumnOrName
from recordflow.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_page_lines,
)
from recordflow.llm.text import decoded, to_udf_input

# Score multiplier, applied once for an article element and again for a region with a headline.
_MARKUP_BONUS = 8
# A headline belongs to a region that starts at most this many lines below it.
_MAX_HEADLINE_DISTANCE = 3
# An unmarked sibling or child extends a region if it has at least this fraction of its dense text.
_MIN_REGION_RATIO = 0.25
# Matches the full text of headings that introduce reader comments or related-article links.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|kommentare|commentaires|comentarios)"
    r"(?: ?\(\d+\))?:?|\d+ responses?|leave a (?:comment|reply)"
    r"|join the (?:conversation|discussion)|(?:related|more) (?:articles|posts|stories)",
    re.IGNORECASE,
)
# These can also be article section headings, so they only count above a thread of separate posts.
_THREAD_HEADING = re.compile(
    r"(?:responses|reactions|discussion)(?: ?\(\d+\))?:?", re.IGNORECASE
)


def extract_main_text(html: ColumnOrName, sigma: float = 1.0) -> Column:
    """Extract each page's article text, removing menus, sidebars, ads, comments and similar.

    Character references are decoded and whitespace is collapsed to single spaces. Nulls, empty
    pages and pages without content yield an empty string. Ties between regions go to the first.
    ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """

    @arrow_udf("string")
    def extract_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, sigma) for page in decoded(pages)], pa.string()
        )

    return extract_texts(to_udf_input(html))


def extract_page_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of a single page."""
    lines = list(_mark_appendices_as_boilerplate(parse_page_lines(html)))
    if not any(line.text for line in lines):
        return ""
    # Exclude link text, which would make menus look dense.
    ratios = np.log1p([line.plain_chars / max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(ratios, sigma)
    mostly_plain = np.array([line.plain_chars > line.link_chars for line in lines])
    dense = (smoothed >= cluster_threshold(smoothed)) & mostly_plain
    dense[ratios.argmax()] = True
    return " ".join(
        line.text
        for line in _select_content_lines(lines, np.flatnonzero(dense).tolist())
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Compute a Gaussian-weighted moving average with standard deviation ``sigma``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    crop = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[crop]
        / np.convolve(np.ones(len(values)), kernel)[crop]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with one centroid fixed at zero.

    Fixing that centroid avoids splitting a page that consists entirely of content.
    """
    threshold, previous = values.max() / 2, np.inf
    while threshold < previous:
        threshold, previous = values[values >= threshold].mean() / 2, threshold
    return float(threshold)


def _mark_appendices_as_boilerplate(lines: Sequence[Line]) -> Iterator[Line]:
    """Blank comment and related-link sections, up to the next heading of equal or higher level."""
    level, end = "", 0
    for index, line in enumerate(lines):
        tag = line.block.tag
        if tag in HEADING_TAGS and line.text and (index >= end or tag <= level):
            is_appendix = tag != "h1" and _is_appendix_heading(lines, index)
            level = tag
            end = line.block.parent.end_line if is_appendix else 0
        yield replace(line, text="", link_chars=0) if index < end else line


def _is_appendix_heading(lines: Sequence[Line], index: int) -> bool:
    """Return whether the heading at ``index`` introduces comments or related-article links."""
    text = lines[index].text
    parent = lines[index].block.parent
    if not _THREAD_HEADING.fullmatch(text):
        return bool(_APPENDIX_HEADING.fullmatch(text))
    if index != parent.first_line:
        return False
    posts = set()
    for i in range(index + 1, parent.end_line):
        post = lines[i].block.parent
        # Sections (which start with a heading) and list or table items are not posts.
        if lines[post.first_line].block.tag in HEADING_TAGS or post.tag in PROSE_TAGS:
            return False
        posts.add(post)
    return len(posts) > 1


def _select_content_lines(
    lines: Sequence[Line], dense_idx: Sequence[int]
) -> list[Line]:
    cache: dict[Element, Element] = {}
    containers = [_find_container(line.block, cache) for line in lines]
    headlines = [index for index, line in enumerate(lines) if line.is_headline]

    def score_region(region: Element) -> int:
        has_headline = _find_headline(region, lines, headlines) is not None
        is_main_article = region.tag == "article" and not follows_main_text(region)
        return char_counts[region] * _MARKUP_BONUS ** (is_main_article + has_headline)

    def follows_main_text(article: Element) -> bool:
        """Return whether an article has no heading and follows body text under the headline."""
        if not headlines or headlines[-1] >= article.first_line:
            return False
        gap = bisect_left(dense_idx, article.first_line) - bisect_left(
            dense_idx, headlines[-1]
        )
        body = (lines[index] for index in range(article.first_line, article.end_line))
        return gap > _MAX_HEADLINE_DISTANCE and not any(
            x.block.tag in HEADING_TAGS for x in body
        )

    def is_continuation(other: Element, region: Element) -> bool:
        """Return whether sibling elements belong to the same text, based on markup or content."""
        if other.parent is not region.parent or "article" in (other.tag, region.tag):
            return False
        same_markup = (other.tag, other.classes) == (region.tag, region.classes)
        if same_markup and (other.tag == "section" or other.classes):
            return True
        other_lines = lines[other.first_line : other.end_line]
        only_paragraphs = all(
            line.text and line.block.tag == "p" for line in other_lines
        )
        return (
            only_paragraphs
            and char_counts[other] >= _MIN_REGION_RATIO * char_counts[region]
        )

    char_counts: Counter[Element] = Counter()
    for index in dense_idx:
        char_counts[containers[index]] += len(lines[index].text)
    best = max(char_counts, key=score_region)
    regions = [
        elem for elem in char_counts if elem is best or is_continuation(elem, best)
    ]

    selected = {_find_headline(region, lines, headlines) for region in regions} - {None}
    prev_index = min(region.first_line for region in regions) - 1
    if (
        not selected
        and prev_index >= 0
        and _is_region_heading(lines[prev_index].block, best)
    ):
        selected.add(prev_index)
    dense_set = set(dense_idx)
    for region in regions:
        indices = range(region.first_line, region.end_line)
        # More deeply nested text, such as a comment thread, does not extend the region.
        large = (
            containers[i]
            for i in indices
            if char_counts[containers[i]] >= _MIN_REGION_RATIO * char_counts[region]
        )
        parts = {region, *(elem for elem in large if elem.parent is region)}
        core = [i for i in indices if i in dense_set and containers[i] in parts]
        for index in indices:
            # Keep short leading and trailing paragraphs: they are sparse, but in the same container.
            is_region_prose = containers[index] is region and _is_prose(
                lines[index], region
            )
            if is_region_prose or core[0] <= index <= core[-1]:
                selected.add(index)
    return [
        lines[index] for index in sorted(selected) if _is_content_line(lines[index])
    ]


def _find_headline(
    region: Element, lines: Sequence[Line], headlines: Sequence[int]
) -> int | None:
    """Return the line index of a region's first headline, falling back to one just above it."""
    pos = bisect_left(headlines, region.first_line)
    if pos < len(headlines) and headlines[pos] < region.end_line:
        return headlines[pos]
    if (
        not pos
        or region.first_line - (prev := headlines[pos - 1]) > _MAX_HEADLINE_DISTANCE
    ):
        return None
    # A link-only headline above a region that starts with its own heading is the site name.
    is_site_name = (
        not lines[prev].plain_chars
        and lines[region.first_line].block.tag in HEADING_TAGS
    )
    return None if is_site_name else prev


def _is_region_heading(block: Element, region: Element) -> bool:
    """Return whether a block is a heading at the start of a non-article region's parent."""
    eligible = (
        block.tag in HEADING_TAGS
        and block.parent is region.parent
        and region.tag != "article"
    )
    return eligible and block.first_line == block.parent.first_line


def _is_prose(line: Line, region: Element) -> bool:
    """Return whether a line at the edge of a region is body text, as opposed to e.g. links."""
    block = line.block
    if block.article or block.tag in HEADING_TAGS:
        return True
    return (
        block.tag in PROSE_TAGS or block is region
    ) and line.link_chars <= line.plain_chars


def _find_container(block: Element, cache: dict[Element, Element]) -> Element:
    """Return a block's enclosing article, or else its nearest multi-line, non-prose container."""
    visited, element = [], block.article or block
    while element not in cache and element.tag != "article" and element.parent:
        if element.tag not in PROSE_TAGS and element.end_line - element.first_line > 1:
            break
        visited.append(element)
        element = element.parent
    container = cache.get(element, element)
    cache.update(dict.fromkeys(visited, container))
    return container


def _is_content_line(line: Line) -> bool:
    """Return False for boilerplate and link lists."""
    is_text_block = line.block.tag == "p" or line.block.tag in HEADING_TAGS
    return bool(line.text) and (is_text_block or line.link_chars <= line.plain_chars)
