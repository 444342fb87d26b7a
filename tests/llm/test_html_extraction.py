"""HTML extraction tests. All pages are synthetic, and some are intentionally malformed."""

import html
import random
import re

import pytest

from payerlake.llm import queries
from payerlake.llm.html_extraction import extract_main_text
from payerlake.llm.page_outline import Outline
from payerlake.llm.tables import read_table
from tests.llm.support import make_df, prose

ARTICLE_HTML = "<h1>Title</h1><p>The first paragraph of the story.</p><p>And the second one, a little longer.</p>"
ARTICLE_TEXT = (
    "Title\nThe first paragraph of the story.\nAnd the second one, a little longer."
)
BOILERPLATE_HTML = "<p>" + "words and more words " * 12 + "</p>"

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>Home</nav><main><article>{ARTICLE_HTML}<aside>{BOILERPLATE_HTML}</aside>"
        f"<form><p>Sign up</p></form></article><section id=comments><article>{BOILERPLATE_HTML}</article></section></main>"
        f"<footer>{BOILERPLATE_HTML}</footer>",
        ARTICLE_TEXT,
    ),
    "class names": (
        f"<div class='page has-sidebar'><div class=cookieNotice>{BOILERPLATE_HTML}</div><div class=sidebar>{BOILERPLATE_HTML}</div>"
        f"<div class=x>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><ul><li><a href=a>More</a><li><a href=b>Yet</a></ul></div>",
        ARTICLE_TEXT,
    ),
    "meaningless class names": (
        f"<div class=a1><div class=a2>{ARTICLE_HTML * 2}</div><div class=a3>"
        + f"<div class=a4><p>Someone</p>{BOILERPLATE_HTML}</div>" * 5,
        f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
    ),
    "sections": (
        "<div>" + f"<section class=part>{ARTICLE_HTML}</section>" * 3,
        "\n".join([ARTICLE_TEXT] * 3),
    ),
    "layout table": (
        f"<table><tr><td><a href=/>Home</a><td>{ARTICLE_HTML}<tr><td>(c) us</table>",
        ARTICLE_TEXT,
    ),
    "all in a form": (
        f"<form><div id=a>{ARTICLE_HTML}</div><input value='a>b'><button>Go</button></form>",
        ARTICLE_TEXT,
    ),
    "headline in a header": (
        "<article><header><h1>Title</h1>Share</header><p>Body</p></article>",
        "Title\nBody",
    ),
    "scripts and comments": (
        '<title>t</title><p>a<script>x="</p><p>y"</script>b<!-- <p>c</p> --><STYLE>p{}</STYLE>d<i hidden>e</i></p>',
        "abd",
    ),
    "references and spaces": (
        "<p> a &amp;amp; &lt;b&gt;\n\t&#233;&#xE9;&nbsp;1 < 2 </p>",
        "a &amp; <b> éé 1 < 2",
    ),
    "unclosed": (
        "<p><b>o<i>n</b>e<br>two<p>three <a href=x>four</a><ul><li>5<li>6</ul>",
        "one\ntwo\nthree four\n5\n6",
    ),
    "only furniture": (
        "<nav><a href=/>Home</a></nav><footer>All rights reserved</footer>",
        "",
    ),
    "plain text": ("just text", "just text"),
    "cut off": ("<p>kept</span></div><a href='x", "kept"),
    "absurd reference": ("<p>&#" + "9" * 5000 + ";</p>", "\ufffd"),
    "deep": ("<div>" * 20_000 + "bottom" + "</b>" * 20_000, "bottom"),
    "long": ("<article>" + "<p>line</p>" * 30_000, "\n".join(["line"] * 30_000)),
}


def extract_single_page(page):
    outline = Outline(page)
    return outline.text(outline.best())


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text_from_single_page(case):
    page, expected = PAGES[case]
    assert extract_single_page(page) == expected


def test_pages_from_same_host_correct_misidentified_main_content(
    spark, without_broadcasts
):
    rng = random.Random(12)

    def make_page(page_id, article_words, discussion_words):
        article, discussion = (
            [prose(rng, words) for _ in range(3)]
            for words in (article_words, discussion_words)
        )
        markup = f"<div class='k item-{page_id}'><p>{'<p>'.join(article)}</div><div class=q><p>{'<p>'.join(discussion)}"
        return f"https://Site.test/{page_id}", markup, "\n".join(article)

    comment_heavy = make_page(99, 5, 200)
    assert extract_single_page(comment_heavy[1]) != comment_heavy[2]
    other_template = (
        "https://site.test/about",
        f"<article>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    )
    edge_cases = [
        (None, ARTICLE_HTML, ARTICLE_TEXT),
        ("https://site.test/a", None, ""),
        ("nonsense", "", ""),
        (None, None, ""),
    ]
    rows = [
        *(make_page(page_id, 60, 3) for page_id in range(4)),
        *[comment_heavy] * 20,
        other_template,
        *edge_cases,
    ]
    pages = make_df(
        spark,
        [(*row, 7) for row in rows],
        "url string, html string, wanted string, text int",
    )
    actual = extract_main_text(pages).collect()
    assert len(actual) == len(rows) and all(
        row.text == row.wanted and row.n_chars == len(row.text) for row in actual
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_returns_article_text(spark, corpus_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_table(spark, corpus_dir, "pages").collect()
    actual = (
        queries.page_main_text(spark, corpus_dir).select("page_id", "text").collect()
    )
    assert dict(actual) == {page.page_id: extract_article(page.html) for page in pages}
