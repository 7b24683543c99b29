"""Tests for entropy-based boilerplate detection and lenient HTML parsing, using synthetic pages."""

from __future__ import annotations

import pytest

from layerflow.llm.style_tree import build_style_trees, extract_main_text, main_text
from tests.compare import to_multiset, rows
from tests.llm import corpus

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
MENU_TEXT = "Start here, read about us or write to us"
DISCLAIMER_TEXT = (
    "Everything on this site is provided as it is, and you use it at your own risk."
)


def article(page_id: int) -> list[str]:
    paragraphs = [
        " ".join(corpus.generate_words(10 * page_id + i, 12))
        for i in range(1 + page_id % 3)
    ]
    return [f"Story {page_id}", *paragraphs, "The end."]


def build_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic markup identifying the article."""
    body = "".join(f"<p>{block}" for block in article(page_id))
    footer = f"<div>{DISCLAIMER_TEXT}</div><div>visit {page_id}</div>"
    return f"<div>{MENU_TEXT}</div><div>{body}<div>Tell your friends</div></div><div>{footer}</div>"


def test_learns_boilerplate_per_host(either):
    urls = [
        f"{'HTTPS://Site.test:8080' if n % 2 else 'http://site.test'}/{n}"
        for n in range(12)
    ]
    data = [(n, url, build_non_semantic_page(n)) for n, url in enumerate(urls)]
    other_host_pages = [
        (20, "http://other.test/", build_non_semantic_page(20)),
        (None, None, build_non_semantic_page(20)),
    ]
    empty_pages = [(30, urls[0], None), (31, "not a url", "")]
    pages_df = corpus.documents(
        either, data + data[:1] + other_host_pages + empty_pages, PAGES_SCHEMA
    )
    trees_df = build_style_trees(corpus.with_conflicting_columns(pages_df))

    full_text = "\n".join(
        [MENU_TEXT, *article(20), "Tell your friends", DISCLAIMER_TEXT, "visit 20"]
    )
    assert rows(
        extract_main_text(corpus.with_conflicting_columns(pages_df), trees_df)
    ) == to_multiset(
        *[(n, url, "\n".join(article(n))) for n, url, _ in data + data[:1]],
        *[(n, url, full_text) for n, url, _ in other_host_pages],
        *[(n, url, "") for n, url, _ in empty_pages],
    )
    menu_score, footer_score, content_score = sorted(
        row.importance for row in trees_df.filter("depth = 1").collect()
    )
    assert 0 == menu_score < footer_score < 0.1 < 0.7 < content_score


def test_removes_rotating_ads_as_boilerplate(spark):
    def build_page_with_ad(page_id: int) -> str:
        return f"<div>Buy our product number {page_id % 5}</div>{build_non_semantic_page(page_id)}"

    data = [(n, f"http://site.test/{n}", build_page_with_ad(n)) for n in range(40)]
    texts_df = extract_main_text(corpus.documents(spark, data, PAGES_SCHEMA))
    assert rows(texts_df, "text") == to_multiset(
        *[("\n".join(article(n)),) for n in range(40)]
    )


def test_removes_boilerplate_from_small_section_of_large_host(either):
    section_pages = [
        (n, f"http://site.test/{n}", build_non_semantic_page(n)) for n in range(12)
    ]
    other_pages = [
        (n, f"http://site.test/{n}", f"<section>Item {n}") for n in range(12, 1500)
    ]
    texts_df = extract_main_text(
        corpus.documents(either, section_pages + other_pages, PAGES_SCHEMA)
    )
    assert rows(texts_df, "page_id", "text") == to_multiset(
        *[(n, "\n".join(article(n))) for n, _, _ in section_pages],
        *[(n, f"Item {n}") for n, _, _ in other_pages],
    )


def test_importance_propagates_to_root_of_deeply_nested_page(spark):
    data = [(n, f"http://site.test/{n}", "<div>" * 31 + f"Story {n}") for n in range(3)]
    trees_df = build_style_trees(corpus.documents(spark, data, PAGES_SCHEMA))
    expected = {depth: 0.9 ** (32 - depth) for depth in range(33)}
    assert dict(trees_df.select("depth", "importance").collect()) == pytest.approx(
        expected
    )


def test_preserves_text_when_all_host_pages_are_identical(spark):
    data = [
        (n, f"http://site.test/{n}", "<div><p>The only story.</div>") for n in range(6)
    ]
    texts_df = extract_main_text(corpus.documents(spark, data, PAGES_SCHEMA))
    assert rows(texts_df, "text") == to_multiset(*[("The only story.",)] * 6)


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(corpus.documents(spark, [], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c -->x",
            "x",
        ),
        (
            "<p> a \n\t b&nbsp;&amp;amp; &#233;&#x41;&lt;i&gt; 1 < 2</p>",
            "a b &amp; éA<i> 1 < 2",
        ),
        ("<P>one <B>two</B>s<p><b>three<br><p>four</i></div>", "one twos\nthree\nfour"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            '<p title="a>b" id=c>x<button>y</button> z<span hidden>w</span></p><a href="',
            "x z",
        ),
        (
            "<header>h</header><nav>n</nav>x<aside>a</aside><form>f</form><footer>f</footer>",
            "x",
        ),
        (
            '<p class="cookieNotice">c</p><div class="top-ad">a</div><p class="lead">x',
            "x",
        ),
        (
            '<div>story</div><section id="comments"><article>reply</article></section>',
            "story",
        ),
        ("<div><a>Home</a> <a>Contact</a></div><p>see <a>this</a> too", "see this too"),
        (
            "<h1>Site</h1><article><header><h1>Title</h1></header>x</article>more",
            "Title\nx",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1>text<aside>a</aside></div>',
            "Title\ntext",
        ),
        (
            '<div class="post-header"><h1>T</h1></div><div>the long text</div>',
            "T\nthe long text",
        ),
        (
            "<div class=a><h1>T</h1>text</div><div class=a>b</div><div class=z>c</div>",
            "T\ntext\nb",
        ),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";", "deep \ufffd"),
        ("<p>" + "long " * 200_000, ("long " * 200_000).strip()),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_like_a_browser(html, expected):
    assert main_text(html, {}, 0.25) == expected
