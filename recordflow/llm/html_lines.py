"""Split a web page into text lines using Python's event-based HTML parser.

A line is the text between two block boundaries, regardless of line breaks in the source. No DOM
tree is built: each line only references its chain of ancestor elements.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption "
    "table caption thead tbody tfoot tr".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center header footer nav aside menu dialog form fieldset "
    "address details summary td th br hr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b i u s em strong small big font sub sup".split())
_NON_TEXT_TAGS = frozenset(
    "head title script style template noscript iframe object svg canvas audio video "
    "button select textarea".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog form".split())
_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "head": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role that indicate boilerplate, a layout modifier or an article.
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar "
    "header masthead banner footer contentinfo copyright "
    "sidebar aside complementary widget related "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login "
    "share sharing social comment comments commentlist disqus reply replies respond".split()
)
# Boilerplate markers that some sites also use on an element wrapping the whole article.
_POSSIBLE_ARTICLE_WRAPPERS = frozenset("form sidebar widget comment comments".split())
_LAYOUT_WORDS = frozenset("has with without no tag category".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile("<[a-zA-Z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The line and column of a start tag in the source.
Position = tuple[int, int]


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first_line`` to ``end_line`` (exclusive).

    ``excluded`` is the reason its text is excluded from the content, if any.
    """

    tag: str
    classes: str = ""
    parent: Element | None = None
    article: Element | None = None
    excluded: str | None = None
    first_line: int = 0
    end_line: int = 0
    position: Position = (0, 0)


@dataclass(frozen=True)
class Line:
    """The text of one block (empty for boilerplate), with its link character and tag counts."""

    text: str
    link_chars: int
    tags: int
    block: Element

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars

    @property
    def is_headline(self) -> bool:
        return self.block.tag == "h1" and bool(self.text)


def parse_page_lines(html: str) -> list[Line]:
    """Parse a page into lines in document order, handling malformed markup on a best-effort basis.

    Elements that look like boilerplate but contain the headline and most of the text are article
    wrappers. A page with such wrappers is parsed again with their boilerplate markers ignored.
    """
    html = truncate_char_refs(html)
    initial = _LineParser().read(html)
    if not initial.around_headline or any(line.is_headline for line in initial.lines):
        return initial.lines
    retry = _LineParser(wrappers=initial.around_headline).read(html)
    old_chars, new_chars = (
        sum(line.plain_chars for line in p.lines) for p in (initial, retry)
    )
    return retry.lines if new_chars > 2 * old_chars else initial.lines


def truncate_char_refs(html: str) -> str:
    """Truncate overlong numeric character references, as Python rejects thousands of digits."""
    return _LONG_CHAR_REF.sub(r"&#\1", html)


def _split_name_words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


class _LineParser(HTMLParser):
    def __init__(self, wrappers: Collection[Position] = ()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.around_headline: set[Position] = set()
        self._wrappers = wrappers
        self._open = [Element("")]
        self._blocks = self._open.copy()
        self._depths: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = self._tags = 0
        self._has_words = False

    def read(self, html: str) -> _LineParser:
        self.feed(html)
        self.close()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag in _CLOSED_BY.get(self._blocks[-1].tag, ()):
                self._close(self._blocks[-1].tag)
        self._tags += 1
        if tag in _VOID_TAGS or tag in _FORMATTING_TAGS:
            return
        parent, attr_map = self._open[-1], dict(attrs)
        element = Element(
            tag, attr_map.get("class") or "", self._blocks[-1], parent.article
        )
        element.position, element.first_line = self.getpos(), len(self.lines)
        element.excluded = self._exclusion(tag, attr_map, parent)
        if element.excluded in _POSSIBLE_ARTICLE_WRAPPERS:
            if element.position in self._wrappers:
                element.excluded = None
            elif tag == "h1" and not self.around_headline:
                self.around_headline = {ancestor.position for ancestor in self._open}
        if tag == "article":
            element.article = element
        self._open.append(element)
        self._depths[tag] += 1
        if tag in BLOCK_TAGS or tag == "head":
            self._blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._depths[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        excluded = self._open[-1].excluded
        self._has_words |= excluded != "hidden" and not data.isspace()
        if not excluded:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![" as the start of a comment, whereas the base class may raise.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop an unterminated tag or comment, as browsers do. The base class would take quadratic
        # time to emit it as text.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._open:
            element.end_line = len(self.lines)

    def _end_line(self) -> None:
        if self._has_words:
            text = " ".join("".join(self._texts).split())
            link_chars = min(self._link_chars, len(text))
            self.lines.append(Line(text, link_chars, self._tags, self._blocks[-1]))
            self._tags = 0
        self._texts, self._link_chars, self._has_words = [], 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            element = self._open.pop()
            element.end_line = len(self.lines)
            self._depths[element.tag] -= 1
            if element is self._blocks[-1]:
                self._blocks.pop()
            if element.tag == tag:
                return

    def _exclusion(
        self, tag: str, attrs: dict[str, str | None], parent: Element
    ) -> str | None:
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style") or "")
        if tag in _NON_TEXT_TAGS or (is_hidden and tag != "body"):
            return "hidden"
        # An article's headline may be in its header, and some sites wrap whole pages in a form.
        is_headline = parent.excluded == "story header" and tag in HEADING_TAGS
        is_wrapped_article = parent.excluded == "form" and tag == "article"
        is_main = parent.excluded != "hidden" and "main" in (tag, attrs.get("role"))
        if parent.excluded and not (is_headline or is_wrapped_article or is_main):
            return parent.excluded
        if tag in _BOILERPLATE_TAGS:
            class_hint = (
                parent.tag != "body"
                and _split_name_words(parent.classes) & _ARTICLE_WORDS
            )
            in_article = parent.article or self._depths["main"] or class_hint
            return "story header" if tag == "header" and in_article else tag
        if tag == "article" and parent.article:
            return "comment"
        if not attrs or tag in ("html", "body", "main") or self._depths["pre"]:
            return None
        # A heading's id is generated from its text, so it does not indicate its role.
        attr_names = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        )
        for name in " ".join(attrs.get(attr) or "" for attr in attr_names).split():
            words = _split_name_words(name)
            if (matches := words & _BOILERPLATE_WORDS) and not words & _LAYOUT_WORDS:
                in_article = parent.article or words & _ARTICLE_WORDS
                return (
                    "story header"
                    if matches == {"header"} and in_article
                    else min(matches)
                )
        return None
