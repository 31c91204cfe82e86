"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railspark.llm import queries, templates
from railspark.llm.html_tree import parse
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, load

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p > b {}</style></head>
    <body class="nav-open"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div class="cookieNotice">We use cookies</div><div class="page has-sidebar"><main>
    <article class="post tag-cookies"><header><h1>The  title</h1></header>
    <p>Fish &amp; <b>ch</b>ips &#8364;5<div class="ad-slot">Buy</div><p>Second
    block<script>document.write("<p>no</p>")</script><footer>Filed under food</footer></article>
    <section id="comments"><article><p>First!</p></article></section></main>
    <aside>More</aside></div><form><label>Name</label></form><footer>© Site</footer>"""


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (BOILERPLATE_HTML, "The title\nFish & chips €5\nSecond block"),
        ("plain &lt;p&gt; text, 1 < 2 &amp", "plain <p> text, 1 < 2 &"),
        (
            '<P TITLE="a > b">one<BR>two<!-- <p>no --><p hidden>no<p>three',
            "one\ntwo\nthree",
        ),
        (
            "<ul><li>a<li class=ad>b<li>c</ul><table><tr><td>d<td>e</table></div>",
            "a\nc\nd\ne",
        ),
        (
            "<form><nav>menu</nav><div><p>All in a form</p></div></form>",
            "All in a form",
        ),
        (
            '<div class="sidebar-left"><h1>Title</h1><p>Wrapped</p></div>',
            "Title\nWrapped",
        ),
        (
            '<p>See <a href="/a">the whole report</a><p>Prose',
            "See the whole report\nProse",
        ),
        ("<p>cut off<script>var a = '<p>", "cut off"),
        ('<p>cut off<a href="/x', "cut off"),
        ("<p>a<svg/>b<button>left open<p>c", "ableft open\nc"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>nothing but a menu</nav>", ""),
        ("<div><h1>Title</h1></div><div><p>The story</p></div>", "Title\nThe story"),
        (
            "<div><h1>Title</h1><p>The longer half</div><div><p>End",
            "Title\nThe longer half\nEnd",
        ),
        (
            "<p>a<span class=ad><span>Buy</span> it</span> b<b hidden>x<p>c<img hidden>d",
            "a b\ncd",
        ),
        (
            "<main><p>Story</p><article>Teaser</article></main><div>Legal",
            "Story\nTeaser",
        ),
        ("<h1>Title</h1><p>Story</p><article>Teaser</article>", "Title\nStory\nTeaser"),
        ("<p>Hi<article><h1>A long one</h1></article><article>Two", "A long one\nTwo"),
        ("<p>Story</p><div id=comments><article>First!</article></div>", "Story"),
        ("<div class=post><header><h1>Title</h1></header><p>Story", "Title\nStory"),
    ],
    ids=range(20),
)
def test_extracts_text_from_single_page(source, text):
    assert templates.extract_page_text(parse(source)) == text


@pytest.mark.parametrize(
    "frame",
    [
        '<article class="post comments-open">{}</article><p>Legal',
        '<article class="post sponsored">{}</article><p>Legal',
        '<div class="layout-sidebar"><article>{}</article></div>',
        '<header><h1>Site</h1></header><div class="sidebar"><article>{}</article></div>',
        '<main><div class="widget"><article>{}</article></div><p class="widget">Weather</main>',
        "<form><main>{}</main></form><form>Search</form>",
        '<div class="comments"><article>{}</article></div><footer>Legal</footer>',
    ],
    ids=range(7),
)
def test_preserves_article_content_with_boilerplate_like_attributes(frame):
    attrs = [
        'id="related-work"',
        'id="social-security"',
        'class="share-price"',
        'id="cookies"',
    ]
    article = "<h2>Title</h2>" + "".join(
        f"<div {attr}>{n}</div>" for n, attr in enumerate(attrs)
    )
    assert (
        templates.extract_page_text(parse(frame.format(article))) == "Title\n0\n1\n2\n3"
    )


def make_nonsemantic_pages():
    """Yield 40 pages per host without semantic markup. Boilerplate block k is on the first k."""
    for host, page in ((host, page) for host in ("a", "b") for page in range(40)):
        blocks = [f"<ul><li>{host} {k}</ul>" for k in (2, 3, 4, 23, 24, 40) if page < k]
        yield f"http://{host}/{page}", blocks, generate_text(page, 40)


def test_find_templates_matches_reference_subtree_counts(spark, like_a_cluster):
    rows, counts = [], Counter()
    for url, blocks, article in make_nonsemantic_pages():
        rows.append((len(rows), url, f"{''.join(blocks)}<p>{article}"))
        subtrees = [
            element for block in blocks for element in parse(block).elements[1:]
        ]
        counts.update((url.split("/")[2], e.tag, e.digest >> 3) for e in subtrees)
    min_counts = {"ul": 0.1 * 40, "li": 0.6 * 40}
    expected = {
        (host, digest)
        for (host, tag, digest), n in counts.items()
        if n >= min_counts[tag]
    }
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = templates.find_templates(pages).collect()
    assert {
        (host, key >> 2) for host, template in actual for key in template
    } == expected


def test_main_texts_query_uses_templates_for_nonsemantic_markup(spark, tmp_path):
    rows, expected = [], {}
    for url, blocks, article in make_nonsemantic_pages():
        rows.append((len(rows), url, f"{''.join(blocks[-3:])}<p>{article}"))
        expected[url] = article
        assert templates.extract_page_text(parse(rows[-1][2])) != article
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.main_texts(spark, str(tmp_path))
    assert dict(actual.select("url", "text").collect()) == expected


@pytest.mark.parametrize("unit", ["<div>", "<b>", "</p>", "<button>", "<!>", "<a b='"])
def test_pathological_markup_takes_linear_time(unit):
    assert templates.extract_page_text(parse("word" + unit * 50_000)) == "word"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;x", *"p li h1 nav article script !--".split()])
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_lines(parts):
    text = templates.extract_page_text(parse("".join(parts)))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_removes_repeated_subtrees_only_within_their_host(spark, like_a_cluster):
    block = "<div><p>About us</p><p>Opening hours</p></div>"
    notice = "Delivery is free this week"
    quote, expected, rows = "A saying that a third of the articles quote", [], []

    def add_page(url, source, text):
        rows.append((len(rows), url, source))
        expected.append({"page_id": len(expected), "url": url, "text": text})

    for n in range(30):
        lines = [generate_text(n, 30), *[quote] * (n % 3 == 0)]
        body = "".join(f"<p>{line}</p>" for line in lines)
        page = f'<div id="x{n}">{block}</div><div>{body}</div><div>{notice}</div>'
        add_page(
            f"https://{'SHOP' if n % 2 else 'me@shop'}.example:80/{n}",
            page,
            "\n".join(lines),
        )
        page = f"<article>{body}<p>Follow us for more</p></article>"
        add_page(f"http://blog.example/{n}", page, "\n".join(lines))
        add_page(
            f"http://mirror.example/{n}", f"<nav>{n}</nav><p>Much copied", "Much copied"
        )
    add_page(
        "http://other.example/",
        f"{block}<div>{notice}</div>",
        f"About us\nOpening hours\n{notice}",
    )
    for url in [None, "", "not a url"] * 2:
        add_page(url, f"<p>{notice}<p>{len(rows)}", f"{notice}\n{len(rows)}")
    add_page("http://blog.example/none", None, "")
    add_page(
        "http://blog.example/long", "<p>word " * 50_000, "\n".join(["word"] * 50_000)
    )
    rows, expected = [*rows, rows[0], (None, None, "")], [*expected, expected[0]]

    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = templates.extract_main_text(with_conflicting_columns(pages))
    assert_same_rows(actual, [*expected, {"page_id": None, "url": None, "text": ""}])
    assert templates.extract_main_text(pages.limit(0)).collect() == []


def test_main_texts_query_returns_article_text(spark, corpus):
    expected = []
    for page in load(corpus, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(queries.main_texts(spark, corpus), expected)
