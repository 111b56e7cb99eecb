"""Main text from pages of several builds. All pages are made up for the tests, the broken ones too."""

from __future__ import annotations

import html
import re

import pytest

from cartwake.llm.extraction import extract_main_text, html_to_main_text
from cartwake.llm.queries import page_texts, read_corpus_table
from tests.support import assert_rows, to_sorted_tuples, make_df

FIRST_PARAGRAPH = (
    "The first paragraph, which is long enough, goes on for a while, as paragraphs do."
)
SECOND_PARAGRAPH = (
    "The second paragraph, no shorter, says rather more, and then it ends."
)
BOILERPLATE_TEXT = "Noise, noise, noise, noise, noise, noise, noise, and yet more noise, at some length."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/'>Another page, with a long title, to read</a></li>" * 9
    + "</ul>"
)
COMMENTS_HTML = f"<div class='userComments'>{f'<article><p>{BOILERPLATE_TEXT}</p></article>' * 9}</div>"

ARTICLE_PAGES = {
    "named furniture": f"<header><h1>Site</h1></header><nav>{BOILERPLATE_TEXT}</nav><main>{ARTICLE_HTML}</main><footer>{BOILERPLATE_TEXT}</footer>",
    "unnamed furniture": f"<div>{LINKS_HTML}</div><div><div>Buy now</div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "comments that outweigh the story": f"<article>{ARTICLE_HTML}</article>{COMMENTS_HTML}",
    "furniture within the story": f"<article><p>{FIRST_PARAGRAPH}<aside>{BOILERPLATE_TEXT}</aside><div id=ad-1>x</div><p>{SECOND_PARAGRAPH}{LINKS_HTML}",
    "siblings": f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div class='ad'>{BOILERPLATE_TEXT}</div><div><p>{SECOND_PARAGRAPH}</p></div><div>Top</div></div>",
    "wrapped siblings": f"<div><div><div><p>{FIRST_PARAGRAPH}</p></div></div><div><div><p>{SECOND_PARAGRAPH}</p></div></div></div>",
    "sections": f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><section><p>{SECOND_PARAGRAPH}</section></article><p>{BOILERPLATE_TEXT[:9]}",
    "a wrapper that is named like furniture": f"<form><div class='with-sidebar'><main>{ARTICLE_HTML}</main></div></form>",
    "a table layout": f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "an unnamed notice": f"<div><div><p>We use cookies on this site.</p></div><div>{ARTICLE_HTML}</div></div>",
    "no container": ARTICLE_HTML,
    "unseen text": f"<title>x</title><script>a='<p>{BOILERPLATE_TEXT}'</script><!-- <p>x --><p hidden>x</p>{ARTICLE_HTML}<style>p{{}}",
    "forms and notices": f"<div role=dialog>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}<button>Go</form></div>",
    "stray and missing end tags": f"</div></b><article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></article></article><footer>x",
}


@pytest.mark.parametrize("page", ARTICLE_PAGES.values(), ids=ARTICLE_PAGES)
def test_extracts_only_article_text(page):
    assert html_to_main_text(page) == f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_preserves_all_block_types_in_order():
    page = f"""<article><header><h1>A &amp; B</h1></header><p>Hi.</p>loose<h2>Sub</h2><ul><li>one<li>two</ul>
        <blockquote><p>{FIRST_PARAGRAPH}</p></blockquote><pre>x\n  y</pre><p>un<b>broken</b>,\t<a href=x>linked</a>&#x21;<br
        >&lt;p&gt; &amp;amp;<span class="share">Share</span></p><p><a href=x>Only a link</a></p></article>"""
    blocks = [
        "A & B",
        "Hi.",
        "loose",
        "Sub",
        "one",
        "two",
        FIRST_PARAGRAPH,
        "x y",
        "unbroken, linked! <p> &amp;",
        "Only a link",
    ]
    assert html_to_main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<p></p>",
        LINKS_HTML,
        f"<div class=ad>{BOILERPLATE_TEXT}</div><article>",
        "<a b=",
    ],
)
def test_page_without_content_returns_empty_string(page):
    assert html_to_main_text(page) == ""


@pytest.mark.parametrize(
    "damage",
    [
        "<div>",
        "<b>",
        "</p>",
        "<![x]>",
        "<!>",
        "<?x>",
        "<p>&#32;",
        "<i b='>' ",
        "<!--<p>-->",
    ],
)
def test_deeply_nested_and_malformed_html_parses_in_linear_time(damage):
    assert (
        html_to_main_text(damage * 20_000 + f"<p>{FIRST_PARAGRAPH}") == FIRST_PARAGRAPH
    )


def test_invalid_character_references_are_replaced():
    assert (
        html_to_main_text(
            f"<p title='&#{'1' * 5_000};'>a &#{'9' * 5_000}; &#xD800; &#0; b"
        )
        == "a � � � b"
    )


def test_handles_null_duplicate_and_very_long_pages(spark):
    rows = [
        (None, "own"),
        ("plain 😀", None),
        ("plain 😀", None),
        (ARTICLE_HTML * 10_000, "own"),
    ]
    pages = make_df(spark, "html string, n_chars string", rows)
    long_text = "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)
    expected = [("", 0), ("plain 😀", 7), ("plain 😀", 7), (long_text, len(long_text))]
    assert_rows(extract_main_text(pages).drop("html"), expected)


def test_extracts_articles_from_sample_pages(spark, medium_source):
    expected = []
    for page_id, url, page in to_sorted_tuples(
        read_corpus_table(spark, medium_source, "pages")
    ):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, medium_source), expected)
