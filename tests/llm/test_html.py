"""Main text of pages made up for these tests, with markup that hides or breaks it."""

from __future__ import annotations

import time
from collections import Counter

import pytest

from ratelens.llm import html_text

LONG = "Many words, and more of them, until this is a paragraph of some length. " * 3
TEXT = LONG.strip()


@pytest.mark.parametrize(
    "part",
    [
        '<p title="A hidden history">Part</p>',
        '<p data-hidden="false">Part</p>',
        '<h2 id="related-work">Part</h2>',
        '<h2 id="comments">Part</h2>',
        '<section id="social-history"><p>Part</p></section>',
        '<p class="x>Part</p>',
        "<p title='It's a part'>Part</p>",
        '<p title="a > b" class=x>Part</p>',
        '<p class="x"id="y">Part</p>',
        '<div class="main-content"><p>Part</p></div>',
    ],
)
def test_parts_of_an_article_stay(part):
    expected = f"{TEXT}\nPart\n{TEXT}"
    assert html_text.main_text(f'<article><p class="a">{LONG}</p>{part}<p class="a">{LONG}</p></article>') == expected


@pytest.mark.parametrize(
    "part",
    [
        '<section id="comments"><p>Nice, very nice</p></section>',
        '<div class="reader-comments"><p>Nice</p></div>',
        '<div class="ad-slot">Buy</div>',
        '<div id="related-posts"><a href=/x>More</a></div>',
        '<p hidden>Part</p>',
        "<p class='a' HIDDEN>Part</p>",
        '<form><p>Your address</p><input name=q></form>',
        "<style>p {}</style><!-- no -->",
    ],
)
def test_other_parts_inside_an_article_go(part):
    assert html_text.main_text(f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>") == f"{TEXT}\n{TEXT}"


def test_a_page_inside_one_form_keeps_its_text():
    page = f"<body><form><nav>Home</nav><div><p>{LONG}</p><p>{LONG}</p></div></form></body>"
    assert html_text.main_text(page) == f"{TEXT}\n{TEXT}"
    assert html_text.main_text("<form><p>Name</p><p>Password</p></form>") == ""


@pytest.mark.parametrize("piece", ['<p class="x>text', "<p ", "<script ", "<p a='\"x>", '<b title="', "<!", "&#1", "<p><b>"])
def test_long_broken_pages_take_little_time(piece):
    page = piece * (1_000_000 // len(piece))
    started = time.process_time()
    html_text.main_text(page)
    assert time.process_time() - started < 5


def test_every_page_gives_a_row(spark):
    pages = [f"<article><p>{LONG}</p></article>", None, "", "<nav>Home</nav>", f"<main><p>{LONG}</p></main>"]
    rows = [(i % 3, page, i) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, html string, text int")
    found = html_text.extract_main_text(table).collect()
    assert Counter((r["page_id"], r["text"], r["n_chars"]) for r in found) == Counter(
        [(0, TEXT, len(TEXT)), (1, TEXT, len(TEXT)), (1, "", 0), (2, "", 0), (0, "", 0)]
    )
    assert not html_text.extract_main_text(table.limit(0)).count()
