"""The HTML pages are synthetic test data."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import html_extraction
from tests.llm.corpus import collect_by_id, generate_prose
from tests.support import make_df

SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = generate_prose(0, 120)
BOILERPLATE_HTML = f"""
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div id="leftSidebar">{LONG_TEXT}</div>
    {{}}<section class="comments"><article><p>{LONG_TEXT}</article></section><footer>Imprint</footer>"""


def extract_article_text(html):
    return html_extraction._extract_article(html_extraction.Page(html, {}), [])[0]


@pytest.mark.parametrize(
    ("article", "text"),
    [
        (
            "<article><h1>A  b</h1><p><b>c\n d<br><p>e<i>f</i> g</p></article>",
            "A b\nc d\nef g",
        ),
        (
            "<ARTICLE><P>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy</ARTICLE>",
            "<p> &amp; é😀 ©",
        ),
        (
            '<main><p title="a>b">1 < 2<script>x="</p>"</script><!-- <p>c --> ok</main>',
            "1 < 2 ok",
        ),
        (
            '<article>a<div class="ad">b</div>c<aside>d</aside><form>e</form></article>',
            "a\nc",
        ),
        ('<article><p hidden>a<p style="display: none">b<p>c</article>', "c"),
        (
            "<article><header><h1>Title</h1><p>By me</header><p>Body</article>",
            "Title\nBody",
        ),
        ("<div><ul><li>a<li>b<ul><li>c</ul></ul></div>", "a\nb\nc"),
        ("<div><h1>T</h1><table><tr><td>d<td>e</table></div>", "T\nd\ne"),
        (
            "<article><section>long enough</section><section>b</article>",
            "long enough\nb",
        ),
        (
            '<div class="text">first part</div><div class="text">rest</div>',
            "first part\nrest",
        ),
        ('<div class="post has-sidebar"><p>see <a href=x>this</a></div>', "see this"),
        ("<article><p>a<ul><li><a>b</a><li><a>c</a><li><a>d</a></ul></article>", "a"),
        ("<article><p><a>a</a></p><div class=x7><a>Buy now</a></div></article>", "a"),
        (
            f"<div><div><p>{LONG_TEXT}</div><div><div>{LONG_TEXT}</div><div>Me too</div></div></div>",
            LONG_TEXT,
        ),
        ("<article></article>", ""),
    ],
    ids=lambda value: value[:40],
)
def test_extracts_article_and_removes_boilerplate(article, text):
    assert extract_article_text(BOILERPLATE_HTML.format(article)) == text


def test_consensus_path_from_other_template_does_not_override_titled_article():
    page = html_extraction.Page(
        "<div>Notice</div><article><h1>Title</h1></article>", {}
    )
    assert html_extraction._extract_article(page, [page.elements[1].path])[0] == "Title"


def test_form_wrapping_whole_page_is_not_boilerplate():
    assert (
        extract_article_text("<form><div><h1>Title</h1><p>Body</div></form>")
        == "Title\nBody"
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b>", "</i>", "<li><a>", '<a x="', "<!", "&#" + "9" * 5000],
    ids=range(7),
)
def test_pathological_markup_does_not_overflow_stack_or_hang(piece):
    assert extract_article_text(
        "<article>kept " + piece * (200_000 // len(piece))
    ).startswith("kept")


@given(
    st.lists(
        st.sampled_from("< > / ! - = \" ' p div h1 script a &# x \0".split() + [" "])
    )
)
@settings(deadline=None)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    lines = extract_article_text("".join(fragments)).split("\n")
    assert lines == [" ".join(line.split()) for line in lines]


def test_host_consensus_selects_article_when_teasers_are_longer(spark):
    def make_page(class_suffix, article, teasers):
        return f'<div class="c{class_suffix}"><p>{article}</div><div class="more"><p>{teasers}</div>'

    short_article_html = make_page(99, "Brief.", LONG_TEXT)
    rows = [
        (n, f"http://a.example/{n}", make_page(n, generate_prose(n, 50), "More"))
        for n in range(6)
    ]
    rows += [
        (10, "https://A.example/x", short_article_html),
        (11, "http://b.example/", short_article_html),
        (12, None, short_article_html),
        (13, "http://a.example/empty", make_page(1, "", "More")),
        (14, "http://a.example/null", None),
        (None, "", "<p>" + generate_prose(1, 80_000)),
        rows[0],
    ]
    pages = make_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS path"
    )
    articles = html_extraction.extract_articles(pages)
    by_id = collect_by_id(articles, "page_id")
    assert articles.count() == len(rows)
    assert by_id[10][2:] == ("Brief.", "body>div.c", True)
    assert by_id[11][2:] == by_id[12][2:] == (LONG_TEXT, "body>div.more", False)
    assert (by_id[13].text, by_id[14].text, by_id[None].text) == (
        "",
        "",
        generate_prose(1, 80_000),
    )
    assert html_extraction.extract_articles(pages.limit(0)).isEmpty()


def make_templated_page(name, article, teasers="More"):
    return f'<div class="{name}"><p>{article}</div><div class="more"><p>{teasers}</div>'


def test_rare_template_keeps_consensus_path_on_large_host(spark):
    htmls = [
        make_templated_page("c", "Brief.", LONG_TEXT),
        *[make_templated_page("c", LONG_TEXT)] * 6,
        *["<main>Other"] * 7000,
    ]
    pages = make_df(
        spark, SCHEMA, [(n, "http://a.example/", html) for n, html in enumerate(htmls)]
    )
    by_id = collect_by_id(html_extraction.extract_articles(pages), "page_id")
    assert by_id[0][2:] == ("Brief.", "body>div.c", True)


def test_many_consensus_paths_are_filtered_per_page_without_loss(spark):
    class_names = [
        "x" + "".join(letters) for letters in product("bcdfghjklmn", repeat=3)
    ]
    htmls = [make_templated_page(name, "Brief.", LONG_TEXT) for name in class_names]
    htmls += [make_templated_page(name, "The long one.") for name in class_names] * 2
    rows = [(n, "http://a.example/", html) for n, html in enumerate(htmls)]
    rows += [(-1, "http://a.example/", None), (-2, "http://b.example/", htmls[0])]
    rows += [
        (-3, "http://c.example/", htmls[0]),
        *[(-4, "http://c.example/", htmls[1331])] * 2,
    ]
    pages = make_df(spark, SCHEMA, rows)
    articles = html_extraction.extract_articles(pages).collect()
    text_by_id = {row.page_id: row.text for row in articles}
    assert len(articles) == len(rows)
    assert {text_by_id[n] for n in range(len(class_names))} == {"Brief."}
    assert (text_by_id[-1], text_by_id[-2], text_by_id[-3]) == ("", LONG_TEXT, "Brief.")

    host_pages = make_df(
        spark, "host string, text string", [("a.example", htmls[0])] * 2
    )
    pages_with_paths = html_extraction._with_consensus_paths(
        host_pages, html_extraction.find_consensus_paths(pages)
    )
    assert [len(row.winners) for row in pages_with_paths.collect()] == [1, 1]
