"""Tests for main text extraction on synthetic HTML pages with hand-written expected output."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillbook.llm.main_text import composite_density, main_text
from tillbook.llm.page_tree import Element

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town was under a foot of brown water."
SECOND_PARAGRAPH = "Volunteers carried what they could to the school, where the caretaker had lit the old stove."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENT_HTML = (
    "<p>"
    + "I have lived here for forty years and I have opinions about it. " * 6
    + "</p>"
)
COMMENT_THREAD_HTML = "".join(
    f"<div><span>reader {i}</span>{COMMENT_HTML}</div>" for i in range(3)
)
HTML_FRAGMENTS = "<p> </p> <a> </a> <li> <td> <h1> <br> <nav> <main> <article> <div> </div> <![ <!-- < & x".split()

PAGES = {
    "density alone": (
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© Us</div>",
        ARTICLE_TEXT,
    ),
    "layout table": (
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><a href=x>Buy</a> now</table>",
        ARTICLE_TEXT,
    ),
    "two parts": (
        f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>",
        f"{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}",
    ),
    "short lead and ending around a long body": (
        f"{NAV_LINKS_HTML}<h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p></div><div>{ARTICLE_HTML * 10}</div><div>{ARTICLE_HTML}</div>",
        "\n\n".join(["Flood", FIRST_PARAGRAPH, *[ARTICLE_TEXT] * 11]),
    ),
    "short lead and ending around a very long body": (
        f"{NAV_LINKS_HTML * 5}<div><p>{FIRST_PARAGRAPH}</p></div><div>{ARTICLE_HTML * 100}</div><div><p>{SECOND_PARAGRAPH}</p></div><div>© Us</div>",
        "\n\n".join([FIRST_PARAGRAPH, *[ARTICLE_TEXT] * 100, SECOND_PARAGRAPH]),
    ),
    "title beside the body": (
        f"{NAV_LINKS_HTML}<div><h1>Flood</h1><div>{ARTICLE_HTML}</div></div>",
        f"Flood\n\n{ARTICLE_TEXT}",
    ),
    "long list, short paragraphs": (
        f"{NAV_LINKS_HTML}<div><p>Twice:</p><ol>{f'<li>{FIRST_PARAGRAPH}<li>{SECOND_PARAGRAPH}' * 2}</ol><p>End.</p></div>",
        f"Twice:\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}\n\nEnd.",
    ),
    "bare text": (
        f"{NAV_LINKS_HTML}<div>{FIRST_PARAGRAPH} <b>{SECOND_PARAGRAPH}</b></div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "no markup": (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    "furniture": (
        f"<header><h1>Site</h1></header><div class=cookieNotice>{COMMENT_HTML}</div><div id=content>{ARTICLE_HTML}"
        f"<div class='ad-slot'>{COMMENT_HTML}</div><form>{COMMENT_HTML}</form>{NAV_LINKS_HTML}</div><aside>{COMMENT_HTML}</aside>"
        f"<section id=comments><article>{COMMENT_HTML * 3}</article></section><footer>{COMMENT_HTML}</footer>",
        ARTICLE_TEXT,
    ),
    "short article, long signed comments": (
        f"<article><header><h1>Flood</h1></header><p>Wet.</p></article><div>{COMMENT_THREAD_HTML}</div>",
        "Flood\n\nWet.",
    ),
    "unmarked, unsigned paragraphs after a short article are its body": (
        f"<article><header><h1>Flood</h1></header><p>Wet.</p></article><div>{COMMENT_HTML * 4}</div>",
        "\n\n".join(
            [
                "Flood",
                "Wet.",
                *[COMMENT_HTML.removeprefix("<p>").removesuffix(" </p>")] * 4,
            ]
        ),
    ),
    "body after a teaser": (
        f"{NAV_LINKS_HTML}<article><h1>Flood</h1><p>Wet.</p></article><div>{ARTICLE_HTML * 3}</div>",
        "\n\n".join(["Flood", "Wet.", *[ARTICLE_TEXT] * 3]),
    ),
    "story beside a teaser card": (
        f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML * 3}</div><div><article><h1>Next</h1><p>Dry.</p></article></div>",
        "\n\n".join([*[ARTICLE_TEXT] * 3, "Next", "Dry."]),
    ),
    "story over several articles": (
        f"{NAV_LINKS_HTML}<article><h1>Flood</h1>{ARTICLE_HTML}</article><article>{ARTICLE_HTML * 3}</article><article>{ARTICLE_HTML}</article>",
        "\n\n".join(["Flood", *[ARTICLE_TEXT] * 5]),
    ),
    "story beyond the main element": (
        f"{NAV_LINKS_HTML}<main><p>Wet.</p></main><div>{ARTICLE_HTML * 3}</div>",
        "\n\n".join(["Wet.", *[ARTICLE_TEXT] * 3]),
    ),
    "unmarked thread": (
        f"<div id=site-header><h1>Site</h1></div><div><h1>Flood</h1>{ARTICLE_HTML}<div><h3>Replies</h3>{COMMENT_THREAD_HTML}</div></div>",
        f"Flood\n\n{ARTICLE_TEXT}",
    ),
    "sections are no thread": (
        f"<div>{ARTICLE_HTML}<div>{f'<section><h2>Part</h2>{ARTICLE_HTML}</section>' * 2}</div></div>",
        "\n\nPart\n\n".join([ARTICLE_TEXT] * 3),
    ),
    "page inside a form": (
        f"<form><nav>{NAV_LINKS_HTML}</nav><div><h1>Flood</h1>{ARTICLE_HTML}</div></form>",
        f"Flood\n\n{ARTICLE_TEXT}",
    ),
    "layout class": (
        f"<div class='has-sidebar'>{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "layout named in the middle": (
        f"<div class=page-with-sidebar>{ARTICLE_HTML}</div><aside>{COMMENT_HTML}</aside>",
        ARTICLE_TEXT,
    ),
    "state of an article": (
        f"<article class='post comments-open'><h2>Flood</h2>{ARTICLE_HTML}</article>",
        f"Flood\n\n{ARTICLE_TEXT}",
    ),
    "comments in code": (
        f"<article>{ARTICLE_HTML}<pre><code>pump() <span class=token-comment># twice</span></code></pre></article>",
        f"{ARTICLE_TEXT}\n\npump() # twice",
    ),
    "labelled furniture": (
        f"<article><section aria-label='How to share sandbags'>{ARTICLE_HTML}</section>"
        f"<div aria-label='Sponsored content'>{COMMENT_HTML}</div><div itemprop=comment>{COMMENT_HTML}</div></article>",
        ARTICLE_TEXT,
    ),
    "unseen": (
        f"<title>T</title><script>a='</p>'</script><!-- <p>no --><p hidden>no<p style='display: none'>no{ARTICLE_HTML}",
        ARTICLE_TEXT,
    ),
    "references and space": (
        "<p> a&amp;lt;b \n\t&#233;&#x41;&nbsp;<i>c</i>d<br>e <p><b>open<p>next<br> <br>last",
        "a&lt;b éA cd e\n\nopen\n\nnext\n\nlast",
    ),
    "blocks in order": (
        "<article><h2>Needs</h3><ul><li>Sand<li>Bags, <a href=x>here</a></ul>loose<blockquote>Said</article>",
        "Needs\n\nSand\n\nBags, here\n\nloose\n\nSaid",
    ),
    "all furniture": (f"<nav>{NAV_LINKS_HTML}</nav><footer>© Us</footer>", ""),
    "deep": ("<div>" * 20_000 + ARTICLE_HTML + "</span>" * 20_000, ARTICLE_TEXT),
    "long": (
        f"<article>{ARTICLE_HTML * 10_000}</article>",
        "\n\n".join([ARTICLE_TEXT] * 10_000),
    ),
    "absurd reference": (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(case):
    html, expected = PAGES[case]
    assert main_text(html) == expected


def test_density_formula():
    element = Element("div", chars=200, link_chars=20, tags=4, links=2)
    expected = (
        50 * math.log(10 * 2) / math.log(math.log(200 / 180 * 20 + 0.25 * 200 + math.e))
    )
    assert composite_density(element, 0.25) == pytest.approx(expected)
    assert (
        composite_density(Element("li", chars=9, link_chars=9, tags=1, links=1), 0.25)
        == 0
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = main_text(" ".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))
