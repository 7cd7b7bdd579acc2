"""Articles with long lists, tables and odd names come out whole (pages made up for the tests)."""

from __future__ import annotations

import pytest

from dropledger.llm import page_text

FIRST = "".join(f"<p>Paragraph {i} of the first half of the story.</p>" for i in range(4))
LAST = "".join(f"<p>Paragraph {i} of the second half.</p>" for i in range(3))
MIDDLE = {
    "list": ("<ul>" + "".join(f"<li>Item {i}</li>" for i in range(40)) + "</ul>", [f"Item {i}" for i in range(40)]),
    "table": ("<table>" + "".join(f"<tr><td>Row {i}</td></tr>" for i in range(40)) + "</table>", [f"Row {i}" for i in range(40)]),
    "aside": ("<aside>" + "<p>Set apart from it.</p>" * 40 + "</aside>", []),
    "unknown class": ("<div class=pull-quote-x><section>" + "<figure><p>Kept</p></figure>" * 30 + "</section></div>", ["Kept"] * 30),
    "names": ("<p class=form-intro>How to apply.</p><div class=share-price>12.50</div><div class=share-buttons>Tell others</div>", ["How to apply.", "12.50"]),
}


def page(body):
    return f"<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><div class=ad>Cheap words</div>{body}<footer>All rights</footer></body></html>"


@pytest.fixture(scope="module")
def weights():
    return page_text.fit_weights([page(f"<article><h1>Title</h1>{FIRST}</article>")] * 50)


@pytest.mark.parametrize("around", ["article", "div"])
@pytest.mark.parametrize("kind", MIDDLE)
def test_article_is_kept_whole(weights, around, kind):
    markup, kept = MIDDLE[kind]
    plain = lambda html: [x for x in html.replace("<p>", "").split("</p>") if x]
    text = page_text.main_text(page(f"<{around}><h1>Title</h1>{FIRST}{markup}{LAST}</{around}>"), weights)
    assert text.split("\n") == ["Title", *plain(FIRST), *kept, *plain(LAST)]


def test_deeply_nested_elements_take_linear_time(weights):
    import time

    started = time.process_time()
    page_text.main_text(page("<div><b>x" * 20_000 + "</div>" * 20_000), weights)
    assert time.process_time() - started < 5
