"""Tests for HTML text extraction. All pages, reader comments and malformed markup are synthetic."""

import re
from html import unescape
from math import log

import pyarrow.parquet as pq
import pytest

from slopewise.llm import jobs
from slopewise.llm.html_outline import Outline
from slopewise.llm.style_tree import extract_main_text, build_site_style_tree
from tests.llm.made_up import (
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

PAGES_SCHEMA = "url string, html string"


def make_article(article_id: int) -> list[str]:
    return [
        generate_text(100 * article_id + line, 12) for line in range(2 + article_id % 3)
    ]


def make_non_semantic_page(blocks: list[str], page_number: int) -> str:
    """Build a page with no semantic markup and one sidebar line that is unique to the page."""
    return f"""<body>The Daily Example<div>Home News Sport</div>
        <div><div class="c7">{"".join(f"<p>{block}" for block in blocks)}</div>
        <div class="k2"><div>{generate_text(1, 60)}</div><div>Visitor {page_number}</div></div></div>
        <div>Buy product {"ABC"[page_number % 3]} today</div>"""


def extract_texts_by_url(frame, pages: dict[str, str], **options) -> dict[str, str]:
    extracted_df = extract_main_text(frame(PAGES_SCHEMA, pages.items()), **options)
    return dict(extracted_df.select("url", "text").collect())


def test_style_tree_removes_site_boilerplate_without_markup_hints(frame):
    articles = {
        f"http://a.test/{n}": make_article(n if n < 20 else 0) for n in range(30)
    }
    articles |= {"http://a.test/none": [], "http://a.test/short": ["Hi."]}
    pages = {
        url: make_non_semantic_page(blocks, n)
        for n, (url, blocks) in enumerate(articles.items())
    }
    pages["http://b.test/"] = "<div>Home News Sport</div>"
    articles["http://b.test/"] = ["Home News Sport"]
    expected = {url: "\n".join(blocks) for url, blocks in articles.items()}
    assert extract_texts_by_url(frame, pages, trust_markup=False) == expected


def test_style_tree_removes_rotating_ads_without_markup_hints(frame):
    pages = {
        f"http://a.test/{n}": f"<div>Offer {n % 40}</div><p>{generate_text(n, 9)}"
        for n in range(200)
    }
    assert set(extract_texts_by_url(frame, pages).values()) == {
        generate_text(n, 9) for n in range(200)
    }


@pytest.mark.parametrize("crawls", [4, 12])
def test_preserves_articles_crawled_multiple_times(frame, crawls):
    articles = {
        n: [f"Title {n // crawls}", *make_article(n // crawls)]
        for n in range(50 * crawls)
    }
    pages = {
        f"http://a.test/{n}": f"""<div class="t1">{title}</div><div class="c7"><p>{"<p>".join(body)}
            </div><div class="k2"><div>{generate_text(1, 60)}</div><div>Visitor {n}</div></div>
            <div>Offer {n % 40}</div>"""
        for n, (title, *body) in articles.items()
    }
    expected = {
        f"http://a.test/{n}": "\n".join(blocks) for n, blocks in articles.items()
    }
    assert extract_texts_by_url(frame, pages) == expected


def test_preserves_line_shared_across_articles(frame):
    articles = {
        f"http://a.test/{n}": [*make_article(n), "Thanks for reading."]
        for n in range(8)
    }
    articles |= {f"http://mirror.test/{n}": make_article(1) for n in range(4)}
    pages = {
        url: f'<div class="ad">{url}</div><article><p>{"<p>".join(blocks)}</article>'
        for url, blocks in articles.items()
    }
    pages["http://mirror.test/about"], articles["http://mirror.test/about"] = (
        "<div>Us",
        ["Us"],
    )
    assert extract_texts_by_url(frame, pages) == {
        url: "\n".join(blocks) for url, blocks in articles.items()
    }


def test_importance_uses_entropy_with_page_count_as_log_base(frame):
    styles = [1, 1, 1, 2, 2, 3]
    texts = [[7], [7], [7, 8], [7, 8], [9], []]
    rows = [
        (0, 0, False, style, 6 * len(page_texts), page_texts)
        for style, page_texts in zip(styles, texts)
    ]
    schema = "site long, node long, furniture boolean, style long, chars int, texts array<long>"
    [node] = build_site_style_tree(frame(schema, rows), min_pages=3).collect()
    assert (node.styles, node.mean_chars) == (3, 7)
    assert node.presentation == pytest.approx(
        -sum(n / 6 * log(n / 6, 6) for n in (3, 2, 1))
    )
    assert node.content == pytest.approx(1 - sum(log(n, 6) for n in (4, 2, 1)) / 3)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a <B>b</B>c\n d<br>e<p>&lt;f&gt;&nbsp;&#65;&amp;amp;",
            ["a bc d", "e", "<f> A&amp;"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><STYLE>y</style>a<!-- <p>z -->b',
            ["ab"],
        ),
        (
            '<p title="a > b">1 < 2</p><p hidden>x<p style="display: none">y<p>z',
            ["1 < 2", "z"],
        ),
        (
            "<p>a<button>Go</button><svg><text>x</text></svg><select><option>y</select>b",
            ["ab"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e</table>f",
            list("abcdef"),
        ),
        (
            "<header>x</header><article><header><h1>a</h1></header>b<aside>y</aside>",
            ["a", "b"],
        ),
        (
            '<div>x</div><main>a<div id="readerComments">y</div><form>z</form></main>',
            ["a"],
        ),
        (
            '<form><div class="has-sidebar"><h1>a</h1>b<div class=sidebar>x</div>',
            ["a", "b"],
        ),
        (
            "<div><a href=1>x</a> <a href=2>yyyy</a></div><p>see <a href=3>a</a> b",
            ["see a b"],
        ),
        ('<div class="site-header">x</div><h2 class="section-header">a</h2>', ["a"]),
        ("</div></p>a<p>b<a href='cut", ["a", "b"]),
    ],
)
def test_parses_markup_into_blocks(html, blocks):
    outline = Outline(html)
    assert [
        text for box, text in outline.blocks if not outline.boxes[box].furniture
    ] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", '<a b="', "<!--", "</b>", "<h1><div>", "1"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert Outline("a&#" + piece * 100_000).blocks[0][1].startswith("a")


def test_handles_edge_case_rows(frame):
    long_text = generate_text(0, 200_000)
    rows = [(None, "<p>no address"), ("nowhere", "<p>no host"), ("http://a.test", None)]
    rows += [("http://a.test", ""), *[("http://b.test", "<nav>x</nav>again")] * 4]
    rows += [("http://c.test", "<div>" * 3_000 + long_text)]
    pages_df = add_conflicting_columns(frame(PAGES_SCHEMA, rows), "text", "n_chars")
    extracted = check_and_drop_conflicting_columns(
        extract_main_text(pages_df), "text", "n_chars"
    )
    expected = ["no address", "no host", "", "", *["again"] * 4, long_text]
    assert sorted(row[-2:] for row in extracted) == sorted(
        (text, len(text)) for text in expected
    )


def test_empty_input_returns_no_rows(frame):
    assert extract_texts_by_url(frame, {}) == {}


def test_job_extracts_each_sample_article(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        blocks = (" ".join(unescape(fragment).split()) for fragment in fragments)
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    assert (
        dict(jobs.page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
