"""Main text of small pages made up for these tests."""

import time

import pytest

from basinrisk.llm.html_text import is_marked, main_text

LONG = "The creek rose after the storm, and the road below the burned ridge was closed for two days. " * 3
MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About us</a></li></ul>"


def lines(*texts):
    return "\n".join(" ".join(t.split()) for t in texts)


@pytest.mark.parametrize("names_count", [True, False])
@pytest.mark.parametrize("open_, close", [("<article>", "</article>"), ("<div id=x>", "</div>"), ("<main>", "</main>")])
def test_all_parts_of_an_article_stay(names_count, open_, close):
    page = (f"<html><head><title>T</title></head><body>{MENU}<div>We use cookies.</div>{open_}<h1>Flood</h1><p>{LONG}</p>"
            f"<table><tr><th>Day<th>Rain<tr><td>1<td>25 mm</table><ul><li>one<ul><li>inner</ul><li>two</ul><p>{LONG}</p>"
            f"<section class=s2><h2>See</h2><p>Short.</p></section>{close}<footer>(c)</footer></body></html>")
    want = ["Flood", LONG, "Day", "Rain", "1", "25 mm", "one", "inner", "two", LONG, "See", "Short."]
    assert main_text(page, names_count) == lines(*want)


def test_title_and_text_directly_in_the_body():
    page = f"<body>{MENU}<h1>Flood</h1><div><p>{LONG}</p><h2>Later</h2><p>{LONG}</p></div><div>Sign up now</div></body>"
    assert main_text(page, False) == lines("Flood", LONG, "Later", LONG)
    page = f"<body>{MENU}<h1>Flood</h1><p>{LONG}</p><h2>Rain</h2><table><tr><td>5</td></tr></table><div>Sign up now</div></body>"
    assert main_text(page, False) == lines("Flood", LONG, "Rain", "5")


def test_names_count_only_if_all_their_parts_say_so():
    assert is_marked("comment-list") and is_marked("x siteFooter") and is_marked("ad-300") and is_marked("cookie_notice")
    assert not is_marked("notice-board") and not is_marked("social-history") and not is_marked("header") and not is_marked("")
    page = f"<article><p>{LONG}</p><div class=notice-board><p>Open at 9.</p></div><div class=comments><p>{LONG}</p></div></article>"
    assert main_text(page) == lines(LONG, "Open at 9.")


def test_unclosed_tags_take_linear_time():
    started = time.monotonic()
    for tags in ("<div>", "<b>", "<div>x", "<nav><article>y", "<p><b>z", "<ul><li>"):
        main_text(tags * 100_000)
    assert time.monotonic() - started < 60


def test_an_article_in_an_unclosed_menu_is_found():
    assert main_text(f"<nav><a href=x>Home</a><article><p>{LONG}</p></article>") == lines(LONG)
