"""Class names and open heads do not hide a page's main text."""

import pytest

from tillwise.llm.main_text import main_text, page_blocks


@pytest.mark.parametrize("html", [
    "<main class='content has-sidebar'><p>text</main>", "<article class='post comments-open'>text</article>",
    "<div class='no-sidebar'><p>text</div>", "<div class='sidebar'><article class='related'>text</article></div>",
    "<head><title>T</title><body><p>text", "<head><title>T</title><p>text", "<head><meta charset=utf-8>text",
    "<article>text<section class='comments'><article class='comment'>nice!</article></section></article>"])
def test_main_text_stays(html):
    assert page_blocks(html)[0] == ["text"]


@pytest.mark.parametrize("html", [
    "<article>text<div class='comment-list'>nice!</div></article>", "<article>text<div class='cookie-banner'>We use cookies</div></article>",
    "<article><div class='entry-header'>text</div><div class='share-buttons'>Share</div></article>",
    "<div class='site-header'>Host</div><div class='main-nav'>Home</div><div class='layout-sidebar-right'>text</div><div class='site-footer'>2020</div>",
    "<p>text</p><!-- <p>never shown</p>"])
def test_what_is_not_main_text_goes(html):
    assert page_blocks(html)[0] == ["text"]


def test_only_what_most_pages_of_a_host_repeat_is_left_out(spark):
    """A quotation on two pages, and a heading on a few, stay; a notice goes whole, inside articles too."""
    quote, notice = "to be or not to be that is the question", "all rights to these pages belong to the people who wrote them and no one else"
    pages, want = [], {}
    for i in range(12):
        own = " ".join(f"w{i}x{k}" for k in range(20))
        blocks = [*(["Summary"] if i < 4 else []), f"{quote} said Ann" if i == 0 else f"{quote} said Bob" if i == 1 else own]
        tag = "article" if i % 2 else "div"
        pages.append((i, f"http://host.example/{i}", f"<{tag}>" + "".join(f"<p>{b}</p>" for b in [*blocks, notice]) + f"</{tag}>"))
        want[i] = "\n".join(blocks)
    got = main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == want
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
