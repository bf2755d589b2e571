"""Main text of pages whose markup names page furniture in odd places."""

from __future__ import annotations

import time

import pytest

from vigil.llm.extraction import main_text
from vigil.llm.markup import tags
from vigil.llm.warc import title_and_links

TEXT = "The river rose by two metres in the night, and the old bridge had to be closed until the morning."
ARTICLE = f"<article><h1>High water</h1><p>{TEXT}</p></article>"
MENU = "<div class='menu'><a href='/'>Home</a> <a href='/news'>News</a></div>"


@pytest.mark.parametrize("page", [
    f"<div class='site has-sidebar'>{MENU}{ARTICLE}</div>",
    f"<div id=page class='no-comments'>{MENU}{ARTICLE}</div>",
    f"<form action='/'>{MENU}{ARTICLE}</form>",
    f"<div class='sidebar widget'>{MENU}<main><h1>High water</h1><p>{TEXT}</p></main></div>",
    f"<article><div class='entry-header'><h1>High water</h1></div><p>{TEXT}</p></article>",
    f"<article><div class='header'><h1>High water</h1></div><p>{TEXT}</p></article>",
    f"{ARTICLE}<div class='comments'>{'<article><p>I saw it too, and it was a sight.</p></article>' * 9}</div>",
])
def test_marks_around_the_content_do_not_count(page):
    assert main_text(page) == f"High water\n{TEXT}"


@pytest.mark.parametrize("name", ["notice", "advert", "sidebar", "comments", "user-comments", "cookie-message", "cookieMessage"])
@pytest.mark.parametrize("times", [1, 60])
def test_marked_furniture_goes_at_any_length(name, times):
    aside = f"<div class='{name}'><p>{' '.join([TEXT] * times)}</p></div>"
    assert main_text(f"{MENU}<article><p>{TEXT}</p>{aside}</article>") == TEXT
    assert main_text(f"{MENU}<h1>High water</h1><p>{TEXT}</p>{aside}") == f"High water\n{TEXT}"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>x</title><meta charset=utf-8>{MENU}{ARTICLE}", f"High water\n{TEXT}"),
    (f"<head><title>never closed<p>{TEXT}</p>", f"never closed\n{TEXT}"),
    (f"{MENU}<h1>Closed</h1><p>Back soon.</p><footer>Harbour office, pier 4</footer>", "Closed\nBack soon."),
    (f"{MENU}<h1>Closed</h1><p>Back soon.</p><div class=footer>Harbour office, pier 4</div>", "Closed\nBack soon."),
    (f"<h1>Notes</h1><p>{TEXT}</p><ol class='comment-list'><li><article><p>{TEXT}</p></article></ol>", f"Notes\n{TEXT}"),
    (f"<body style='display:none'><noscript>{ARTICLE}", f"High water\n{TEXT}"),
    (f"<p title=\"a>b\" class=x'>{TEXT}</p><p>It's over.</p>", f"{TEXT}\nIt's over."),
    (f"<p>{TEXT} &#{'9' * 5000}; &#{'0' * 5000}65;</p>", f"{TEXT} � A"),
])
def test_unusual_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    "<a " * 350_000,
    "<a '>' " * 150_000 + "\"",
    "<title>" * 150_000,
    "<div class=menu>" * 50_000 + "x",
    "<b>" * 50_000 + "<p>x" * 50_000 + "</i>" * 50_000,
    "".join(f"<div><p>{'word ' * (k % 9)}</p>" for k in range(50_000)),
    "&#" * 500_000,
])
def test_long_broken_pages_take_seconds(page):
    """These took minutes to hours when each tag looked through the rest of the page."""
    start = time.process_time()
    main_text(page)
    title_and_links(page, list(tags(page)))
    assert time.process_time() - start < 15


def test_form_around_a_page_without_article_changes_nothing():
    page = f"{MENU}<h1>High water</h1><p>{TEXT}</p>"
    assert TEXT in main_text(page) and main_text(f"<form>{page}</form>") == main_text(page)
