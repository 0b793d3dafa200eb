"""Main text of pages: markup rules, and strings that a host's pages share. All pages are made up for the tests."""

import random
import time
from collections import Counter

import pytest

from plumbline.llm import html_text

SCHEMA = "page_id long, url string, html string, host string, suffixes int"


def words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def texts(spark, rows, **options):
    table = spark.createDataFrame([(*row, "other", 1) for row in rows], SCHEMA)
    found = html_text.main_text(table, **options).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    return {r["page_id"]: r["text"] for r in found}


@pytest.mark.parametrize(("html", "text"), [
    ("""<header>Top</header><article class="post"><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<script>x="</p>"</script>
        <div class="comments">no</div><aside>no</aside><form>no</form><ul><li>a<li>b</ul></article><footer>no</footer""",
     "A & B one two three a b"),
    ('<div class="layout has-sidebar"><article>a b</article></div>', "a b"),
    ('<div class="layout has-sidebar"><p>a b</p></div>', "a b"),
    ('<div class="sidebar"><main>a <div class="comments"><article>c</article></div>b</main></div>', "a b"),
    ('<body><form id="all"><div>x</div><article>a b</article></form></body>', "a b"),
    ('<body><form id="all"><p>a b</p><form>c</form></form></body>', "a b"),
    ('<nav><article>c</article></nav><p>a b</p>', "a b"),
    ('a<nav>c</nav>b', "a b"), ('foo<img class="ad" src="x">bar<wbr class=ad>s', "foobars"), ("a</b></p></div>b", "a b"),
    ("<p title='>'>a</p", "a"), ("<p title='>b", "b"), ("", ""), ("a < b", "a < b")])
def test_text_by_markup(html, text):
    assert html_text.candidate_text(html) == text


@pytest.mark.parametrize("part", ["<a", "<a \"'>x", "<div>", "<div>x</span>", "</div", "<!--", '<a href="', "<p class=ad>"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    html_text.candidate_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_pages_without_text(spark):
    assert texts(spark, [(1, None, None), (2, "http://h/2", ""), (3, "h", "<nav>x</nav>"), (4, None, "a")]) == {1: "", 2: "", 3: "", 4: "a"}
    assert texts(spark, []) == {}


@pytest.mark.parametrize("frame", ["<div>{}</div>", "<article>{}</article>"])
def test_strings_shared_by_pages_of_a_host_go(spark, frame):
    page = "<p>welcome to our little site about all sorts of things</p><p>{}</p><p>call us on any day of the week please</p>"
    html = {i: frame.format(page.format(" ".join(words(12, i)))) for i in range(40)}
    found = texts(spark, [*((i, f"http://H.example/{i}", h) for i, h in html.items()), (99, "http://other/", html[0])], window=3)
    assert all(found[i] == " ".join(words(12, i)) for i in html)
    assert found[99].startswith("welcome") and found[99].endswith("please")


def test_result_equals_a_plain_count_of_all_strings(spark):
    rnd, planted = random.Random(8), {0.85: words(20, "often"), 0.75: words(17, "mostly"), 0.25: words(30, "rarely")}
    pages = []
    for i in range(60):
        text = words(60, i)
        for chance, string in planted.items():
            if rnd.random() < chance:
                at = rnd.randrange(len(text))
                text[at:at] = string
        pages.append(text)
    strings = [{tuple(text[i:i + 6]) for i in range(len(text) - 5)} for text in pages]
    common = {s for s, n in Counter(s for own in strings for s in own).items() if n >= 30}
    expected = {}
    for i, text in enumerate(pages):
        covered = {at + k for at in range(len(text) - 5) if tuple(text[at:at + 6]) in common for k in range(6)}
        expected[i] = " ".join(w for at, w in enumerate(text) if at not in covered)
    assert any(len(expected[i].split()) < len(text) for i, text in enumerate(pages))
    assert texts(spark, [(i, "http://h/", f"<p>{' '.join(text)}") for i, text in enumerate(pages)]) == expected


def test_copied_pages_and_articles_keep_their_text(spark):
    text, long = " ".join(words(80, 1)), " ".join(words(200_000, 2))
    rows = [(i, "http://copies/", f"<article>{text}</article>") for i in range(40)]
    rows += [(100 + i, "http://near/", f"<p>{text} end {i}</p>") for i in range(40)]
    rows += [(200 + i, "http://some/", f"<p>{' '.join(words(80, i + 9))} {text if i < 10 else ''}</p>") for i in range(40)]
    rows += [(300, "http://some/", f"<p>{long}"), (300, "http://some/", f"<p>{long}")]
    found = texts(spark, rows)
    assert all(found[i] == text for i in range(40)) and all(found[100 + i] == f"{text} end {i}" for i in range(40))
    assert all(text in found[200 + i] for i in range(10)) and found[300] == long


def test_short_strings_on_half_of_the_pages_go(spark):
    pages = {i: words(30, 1000 + i) for i in range(40)}
    short = {h: words(6, f"short {h}") for h in range(8)}
    rows = [(100 * h + i, f"http://h{h}/", f"<p>{' '.join(text)}</p><p>{' '.join(short[h]) if i % 2 else ''}") for h in short for i, text in pages.items()]
    found = texts(spark, rows, window=7)
    assert all(found[100 * h + i] == " ".join(text) for h in short for i, text in pages.items())
