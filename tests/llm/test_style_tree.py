"""All pages in this module are synthetic test data."""

import re
from html import unescape

import pytest

from linktime.llm import queries
from linktime.llm.page_tree import PageTree
from linktime.llm.style_tree import extract_main_text, parse_pages, build_style_trees
from linktime.settings import MAX_BROADCAST_BYTES
from linktime.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.samples import make_text, with_clashing_columns


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )


def make_article_blocks(article_id):
    """Return an article's text blocks; the last block is identical in all articles."""
    paragraphs = [
        make_text(10 * article_id + i, 30) for i in range(1, 3 + article_id % 3)
    ]
    return [
        make_text(10 * article_id, 4),
        *paragraphs,
        "A line that every author likes.",
    ]


def make_unmarked_page(article_id):
    """Build a page where no tag, class or ID distinguishes the article from boilerplate."""
    title, *paragraphs = make_article_blocks(article_id)
    return f"""<div class="q1">{make_text(901, 20)}</div>
        <div class="q2"><div class="q3"><p>{make_text(902, 150)}</p><p>Visitor {article_id}</p></div>
          <div class="q4" id="item-{article_id}"><h2>{title}</h2><div class="q5">{make_text(903, 9)}</div>
            {"".join(f"<p>{text}" for text in paragraphs)}</div>
          <div class="q6"><a href="/{article_id}">{make_text(500 + article_id, 8)}</a></div></div>
        <div class="q7">{make_text(700 + article_id, 7)}</div>"""


@pytest.fixture(scope="module")
def site(spark):
    rows = [
        (n, f"https://News.example.com:80/{n}", make_unmarked_page(min(n, 7)))
        for n in range(30)
    ]
    return pages(spark, rows)


def test_query_extracts_article_from_each_page(spark, medium_dir):
    def extract_article_text(html):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    rows = queries.read_table(spark, medium_dir, "pages").collect()
    article_rows = [
        (row.page_id, row.url, extract_article_text(row.html)) for row in rows
    ]
    expected = [(*row, len(row[-1])) for row in article_rows]
    assert_same_rows(queries.page_main_texts(spark, medium_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_learns_template_without_semantic_markup(configure, site, broadcast_bytes):
    configure({MAX_BROADCAST_BYTES.key: broadcast_bytes})
    expected = [(n, "\n".join(make_article_blocks(min(n, 7)))) for n in range(30)]
    assert_same_rows(extract_main_text(site).drop("url"), expected)


def test_entropy_separates_template_from_content_and_duplicates_count_once(site):
    nodes = {row.label: row for row in build_style_trees(parse_pages(site)).collect()}
    sidebar = nodes["div.q3"]
    content = nodes["div.item-.q4"]
    assert (sidebar.site, sidebar.pages) == ("news.example.com", 8)
    assert sidebar.presentation == pytest.approx(0) and sidebar.importance < 0.1
    assert content.presentation > 0.4 and content.importance > content.content > 0.9


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b>\n c &amp;lt; &#x1F600;<p>d<br>e", ["ab c &lt; 😀", "d", "e"]),
        ('<script>x="</p>"</script><!-- <p>x --><P title="a>b">1 < 2</P>', ["1 < 2"]),
        ("</div></p><ul><li>a<li>b</ul>c<style>never closed", ["a", "b", "c"]),
        ("<nav>x</nav><p hidden>x<div class='cookieBar'>x</div><form>x</form>a", ["a"]),
        (
            "<header><h1>x</h1></header><article><header><h1>a</h1></header>bb",
            ["a", "bb"],
        ),
        (
            "<form class='has-sidebar'><h1>a</h1><p>b</p><span class=ad>x</span></form>",
            ["a", "b"],
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000, ["deep �"]),
    ],
    ids=[
        "text",
        "markup",
        "stray tags",
        "furniture",
        "headers",
        "wrappers",
        "absurd sizes",
    ],
)
def test_parses_non_boilerplate_blocks(html, blocks):
    page = PageTree(html)
    text_node_pairs = zip(page.texts, page.owners, strict=True)
    assert [
        text
        for text, node_index in text_node_pairs
        if not page.nodes[node_index].is_furniture
    ] == blocks


def test_edge_case_rows(spark):
    paragraphs = [make_text(n, 50) for n in range(3000)]
    article_with_comments = f"<article><h1>a</h1><p>{paragraphs[0]}</article><div class=z>{make_text(1, 200)}</div>"
    rows = [
        (1, None, None),
        (2, "no url", ""),
        (3, None, "<nav>menu</nav>"),
        (None, None, "plain"),
    ]
    rows += [(4, "//a.example.org", "<p>".join(paragraphs))] * 2 + [
        (5, "//b.example.org", article_with_comments)
    ]
    assert_same_rows(
        extract_main_text(with_clashing_columns(pages(spark, rows))).drop("url"),
        [(1, ""), (2, ""), (3, ""), (None, "plain"), (5, f"a\n{paragraphs[0]}")]
        + [(4, "\n".join(paragraphs))] * 2,
    )


def test_handles_pages_with_same_text_and_different_layouts(spark):
    layouts = ["<p>same", "<nav>menu</nav><div></div><section><p>same</section>"]
    rows = [(n, "//example.org", html) for n, html in enumerate(layouts)]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).drop("url"), [(0, "same"), (1, "same")]
    )


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
