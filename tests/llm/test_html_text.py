"""Main text of short made-up pages, and boilerplate told by brute force where markup doesn't tell it."""

from __future__ import annotations

import random

import pytest

from dailypulse.llm import html_text
from dailypulse.llm.html_text import RUN_WORDS, equal_blocks, main_texts, read_page

KEPT = {
    "<p>a</p><ul class='comments'><li>x<ul><li>y</ul></ul><p>b": "a\n\nb",
    "<p>a<p class=advert>x<p>b": "a\n\nb",
    "<p>a</p><table class='related'><tr><td>x<td>y</table>b": "a\n\nb",
    "<p>a <button>x</button> b</p>": "a b",
    "<div class='social-issues'><p>a</p></div><div class='social'>x</div>": "a",
    "<div class='social-links'>x</div><div id='social_share'>x</div>a": "a",
    "<ul><li class='ad'>x<li>a</ul><dl><dt>b<dd class='promo'>x<dt>c</dl>": "a\n\nb\n\nc",
    "<table><tr><td class='sponsored'>x<td>a<tr><td>b</table>": "a\n\nb",
    "<header><h1>a</h1></header><form>x</form><aside>x</aside>b<hr>c": "a\n\nb\n\nc",
    "<div class='comments'><div>x</div>y</div></div></section><p>a": "a",
    "<figure><img alt='x'><figcaption>a &lt;b&gt;</figcaption></figure>": "a <b>",
    "<section role='navigation'>x</section><p data-class='menu'>a": "a",
}


@pytest.mark.parametrize("source", KEPT)
def test_blocks_inside_an_article(source):
    page = read_page(f"<nav>menu</nav><article>{source}</article><footer>end</footer>")
    assert page.has_article and "\n\n".join(page.article) == KEPT[source]


def test_deeply_nested_and_unclosed_elements():
    page = read_page("<div>" * 50_000 + "<p>a" + "</ul></p>" * 50_000)
    assert page.unclear == ["a"]


def test_pages_without_an_article_lose_what_other_pages_have(spark, monkeypatch):
    monkeypatch.setattr(html_text, "ARRAY_PAGES", 7)  # several arrays a host
    rng = random.Random(2)
    menu = rng.choices("abcdefgh", k=12)
    pages = []
    for i in range(40):
        blocks = [rng.choices("abcdefgh", k=rng.randint(1, 12)) for _ in range(rng.randint(0, 5))]
        pages.append((i, f"http://host{i % 2}.example/{i}", [menu, *blocks] if i % 3 else blocks))
    sources = [(i, url, "".join(f"<p>{' '.join(b)}</p>" for b in blocks)) for i, url, blocks in pages]
    sources += [(100, None, None), (101, "http://host0.example/none", "")]
    table = spark.createDataFrame(sources, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: (r.text, r.n_chars) for r in main_texts(table).collect()}

    def runs(blocks):
        words = [w for block in blocks for w in block]
        return [tuple(words[i : i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)]

    for i, url, blocks in pages:
        host = url.split("/")[2]
        others = {r for _, u, b in pages if host in u and b != blocks for r in runs(b)}
        covered = {k + n for k, run in enumerate(runs(blocks)) if run in others for n in range(RUN_WORDS)}
        kept, at = [], 0
        for block in blocks:
            own = [w for k, w in enumerate(block, at) if k not in covered]
            at += len(block)
            kept += [" ".join(own)] if own else []
        assert got[i] == ("\n\n".join(kept), len("\n\n".join(kept))), i
    assert got[100] == got[101] == ("", 0)


def test_equal_blocks_share_a_number():
    rng = random.Random(3)
    blocks = [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(400)]
    numbers = equal_blocks(blocks)
    assert len(set(zip(numbers, blocks, strict=True))) == len(set(numbers)) == len(set(blocks))


def test_articles_lose_only_blocks_that_nearly_all_articles_of_the_host_have(spark):
    notice = "Read all our news first and get the daily letter"  # made up for the test, like all pages here
    shared = "This passage is quoted by half of the articles here"
    step = "In short"

    def row(number, host, headline, *blocks):
        body = "".join(f"<p>{block}</p>" for block in blocks)
        return number, f"http://{host}.example/{number}", f"<article><h1>{headline}</h1>{body}</article>"

    rows, want = [], {}
    for i in range(20):
        own = [f"Only article {i} has this", step, *([shared] if i % 2 else [])]
        # One of the articles lacks the notice; few articles say little, and versions of one say nothing.
        rows.append(row(i, "many", f"Title {i}", *own, *([notice] if i else [])))
        rows.append(row(100 + i, f"few{i // 9}", f"Title {i}", *own, notice))
        rows.append(row(200 + i, "versions", "One title", notice, f"Version {i}"))
        want[i] = "\n\n".join([f"Title {i}", *own])
        want[100 + i] = "\n\n".join([f"Title {i}", *own, notice])
        want[200 + i] = f"One title\n\n{notice}\n\nVersion {i}"
    rows += rows[:2]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = main_texts(pages).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want
    assert all(r.n_chars == len(r.text) for r in got)
