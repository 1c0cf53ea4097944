"""Tests that the full article is extracted without boilerplate, with or without semantic markup.

All pages in this module are synthetic.
"""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm.html_text import (
    cluster_threshold,
    extract_page_text,
    gaussian_smooth,
)
from recordflow.llm.jobs import page_texts
from tests.llm.corpus import generate_text, table
from tests.support import sort_rows, collect_sorted_rows, read_table_rows

ONE = generate_text(1, 80)
TWO = generate_text(2, 60)
OTHER = generate_text(3, 40, "de")
ARTICLE = f"Title Short. {ONE} Of. {TWO} End."
BODY = f"<p>Short.</p><p>{ONE}</p><p>Of.</p><p>{TWO}</p><p>End.</p>"
STORY = f"<h1>Title</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(8))
    + "</ul>"
)
LINKS = (
    "<p><a href=/>Home</a> | <a href=/about>About</a> | <a href=/terms>Terms</a></p>"
)
COMMENTS_HTML = f"<div><p>Name</p><p>{OTHER}</p></div>" * 9

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1>By me</header>"
        f"{BODY}<footer>{OTHER}</footer><article>{OTHER}</article></article>"
        f"<aside><article>{OTHER * 9}</article></aside></main><footer>{OTHER}</footer>"
    ),
    "named": (
        f"<body class='sidebar'><div id=cookieNotice>{OTHER}</div><div class='has-sidebar'>"
        f"<div class=post>{STORY}<div class='share-bar'>Share</div></div>"
        f"<div class='left_sidebar'>{OTHER * 9}</div><div id=comments>{COMMENTS_HTML}</div></div>"
    ),
    "unnamed": (
        f"<div>We use small files.</div><div>{MENU}</div><div><div>{STORY}</div>"
        f"<div><p>{OTHER}</p>{MENU}</div></div><div>{COMMENTS_HTML}</div><div>All rights</div>"
    ),
    "no headline": (
        f"<div>{MENU}</div><div><h2>Title</h2>{BODY}</div><div>{COMMENTS_HTML}</div><p>All rights</p>"
    ),
    "table": (
        f"<table><tr><td>{MENU}<td><b>Title</b><br>Short.<br>{ONE}<br><br>Of.<br>{TWO}<br>End."
        f"<tr><td>All rights</table>"
    ),
    "sections": (
        f"{MENU}<div><h1>Title</h1><section><p>Short.<p>{ONE}</section>"
        f"<section><h2 id=share>Of.</h2><p>{TWO}<p>End.</section></div><div>All rights</div>"
    ),
    "interrupted": (
        f"<form><nav>{MENU}</nav><article><h1>Title</h1><p>Short.<span class=ad>Buy</span><p>{ONE}"
        f"<p class='advert'>{OTHER}<p>Of.<form><label>Mail</label></form>{MENU}<p hidden>{OTHER}"
        f"<p>{TWO}<script>'<p>'</script><button>More</button><p>End.</article></form>"
    ),
    "split": (
        f"<div class=x1><h1>Title</h1><p>Short.<p>{ONE}</div><div class=x2>Buy it <a href=/>now</a>"
        f"</div><div class=x3><p>Of.<p>{TWO}<p>End.</div><div><h3>About</h3><p>{OTHER}</div>"
    ),
    "nested remarks": f"<div>{STORY}<div><h3>Remarks</h3>{COMMENTS_HTML}</div></div>",
    "misnamed": (
        "<div class=content-sidebar-wrap><main><div class=entry-header><h1>Title</h1>By me</div>"
        f"<div>{BODY}</div></main><div>{OTHER}</div></div>"
    ),
    "flat": f"<head><title>Site</title><body>{MENU}{STORY}{MENU}<div>All rights</div>",
    "linked site name": f"<div><h1><a href=/>Site</a></h1></div><div><h2>Title</h2>{BODY}</div>",
    "two headlines": (
        f"<div><h1>Site</h1>{MENU}</div><div><h1>Title</h1><div>{BODY}</div></div>"
        f"<div><p>Name<p>{OTHER * 9}</div>"
    ),
    "heading apart": f"{MENU}<div><h2>Title</h2><div>{BODY}</div></div><div>All rights</div>",
    "header in main": f"{MENU}<main><header><h1>Title</h1>By me</header>{BODY}</main>",
    "rows of links": f"<body>{LINKS}{STORY}{LINKS}",
    "headed remarks": f"<div>{STORY}</div><div><h3>9 comments</h3>{f'<p>{OTHER * 9}' * 9}</div>",
    "remarks in the article": (
        f"<article>{STORY}<h2>Comments (2)</h2><h3>Name</h3><p>{OTHER}<p>{OTHER}</article>"
    ),
    "pointers between sections": (
        f"<article><h1>Title</h1><p>Short.<p>{ONE}<h2>Related posts</h2><p>{OTHER}"
        f"<h2>Of.</h2><p>{TWO}<p>End.</article>"
    ),
    "in a form": f"<form><div>{MENU}</div><div>{STORY}</div><div>All rights</div></form>",
    "in an article": f"<article><nav>{MENU}</nav><article>{STORY}</article></article>",
    "in a widget": (
        f"<div class=widget><div class='post comments-open'>{STORY}<p class=ad>Buy</div></div>"
        f"<div class=widget><p>{OTHER * 9}</div><div>All rights</div>"
    ),
    "header in a post": (
        f"<body class=single-post><header><h1>Site</h1></header>{MENU}"
        f"<div class=post><header><h1>Title</h1>By me</header>{BODY}</div>"
    ),
    "thread in the article": f"<article>{STORY}<div><h2>Responses</h2>{COMMENTS_HTML}</div></article>",
    "remark as an article": f"<div>{STORY}</div><article><p>Name<p>{OTHER * 9}</article>",
    "headline in a sidebar": (
        f"<div class=sidebar><h1>About</h1><p>{OTHER}</div><div><h2>Title</h2>{BODY}</div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE
    assert extract_page_text(LAYOUTS[layout].replace("><p", ">\n  <p")) == ARTICLE


@pytest.mark.parametrize(
    "section",
    [
        f"<p>Yes.<p>{ONE}<p>No.<p>{TWO}",
        f"<div><p>Yes.<p>{ONE}<p>No.<p>{TWO}</div>",
        f"<div><h3>Yes.</h3><p>{ONE}</div><div><h3>No.</h3><p>{TWO}</div>",
        f"<table><tr><td>Yes.<td>{ONE}<tr><td>No.<td>{TWO}</table>",
    ],
)
def test_keeps_discussion_section_that_is_part_of_article(section):
    page = f"<article>{STORY}<section><h2>Discussion</h2>{section}</section><p>Bye.</article>"
    assert extract_page_text(page) == f"{ARTICLE} Discussion Yes. {ONE} No. {TWO} Bye."


def test_extracts_all_deeply_nested_discussion_sections():
    page = "<article>" + "<section><h2>Discussion</h2>" * 20_000
    assert extract_page_text(page) == " ".join(["Discussion"] * 20_000)


def test_strips_tags_and_decodes_entities_once():
    page = "<p> un<b>break</b>able &amp;lt; &#x1F600;&eacute;\n\t x&nbsp;y <a href=/>link</a>.<br>z"
    assert extract_page_text(page) == "unbreakable &lt; 😀é x y link. z"
    assert extract_page_text(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    smoothed = gaussian_smooth(
        np.array([0, 0, 0, 2, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0.0]), 1.0
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        7,
        8,
        9,
        10,
        11,
    ]
    assert np.allclose(gaussian_smooth(np.full(2, 5.0), 1.0), 5)


TAGS = ["p", "a", "div", "article", "nav", "li", "td", "head", "h1", "span", "br"]
MALFORMED_FRAGMENTS = [
    "<",
    ">",
    "<![x",
    "<!--",
    "&#",
    "&#xD800;",
    " ",
    "word",
    "<p class>",
    "<script>",
]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*MALFORMED_FRAGMENTS, *(f"<{end}{t}>" for t in TAGS for end in ("", "/"))]
        )
    )
)
def test_handles_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text.encode() == " ".join(text.split()).encode()


def test_sample_page_text_matches_article_element(spark, corpus_data):
    expected = []
    for page in read_table_rows(corpus_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, corpus_data)) == sort_rows(expected)


def test_handles_edge_case_pages(spark, tmp_path):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, MENU, ""),
        (None, "just 😀", "just 😀"),
        (None, "just 😀", "just 😀"),
        (4, f"<p>{ONE}</p>" * 3000, " ".join([ONE] * 3000)),
        (5, "<div>" * 20_000 + "deep", "deep"),
        (6, "cut off" + "<a " * 100_000, "cut off"),
    ]
    for name, rows in {"odd": cases, "none": []}.items():
        pages = table(
            spark, "pages", [(page_id, None, page) for page_id, page, _ in rows]
        )
        pages.write.parquet(str(tmp_path / name / "pages.parquet"))
        actual = collect_sorted_rows(page_texts(spark, str(tmp_path / name)))
        assert actual == sort_rows(
            (page_id, None, text, len(text)) for page_id, _, text in rows
        )
