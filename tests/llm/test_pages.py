"""Main text of made-up pages that once lost some of it, and of very deep ones."""

from __future__ import annotations

import time

from panelkit.llm import pages

ARTICLE = "<p>A first sentence, long enough to count.</p><p>A second one, with more to say.</p>"
TEXT = "A first sentence, long enough to count.\nA second one, with more to say."


def test_names_that_only_look_like_furniture():
    kept = "<div class='market-share'><p>Its market share grew, to a third.</p></div>"
    dropped = "<div class='share-buttons'>Share this, now.</div><div class='related posts'>More, here.</div>"
    assert pages.main_text(f"<article>{ARTICLE}{kept}{dropped}</article>") == f"{TEXT}\nIts market share grew, to a third."


def test_formulas_stay_in_their_sentence():
    page = "<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>, as said before, holds.</p></article>"
    assert pages.main_text(page) == "So x=2, as said before, holds."


def test_a_form_around_the_page():
    assert pages.main_text(f"<body><form><div>{ARTICLE}</div><select><option>One</option></select></form></body>") == TEXT
    assert pages.main_text(f"<body><div>{ARTICLE}<form>Your name, please.</form></div></body>") == TEXT


def test_deep_pages_take_time_in_proportion():
    start = time.process_time()
    assert pages.main_text("<div>" * 20_000 + ARTICLE + "</span></b>" * 20_000) == TEXT
    assert pages.main_text("<div>word, " * 20_000).count("word") == 20_000
    assert time.process_time() - start < 10
