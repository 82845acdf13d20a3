"""Page texts and URL rules."""

import itertools
import time

from pyspark.sql import functions as F

from tickerlake.llm import url_rules
from tickerlake.llm.main_text import candidate, main_text, text_at
from tickerlake.llm.url_rules import judge_urls

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<div class="site-header"><a href=/>Home</a><p>Welcome to this site of many words</p></div>
<div class="cookie-notice">We use cookies and ask for your consent to that with a long text</div>
<div id="wrap-{n}"><div class="post-{n}"><header><h1>A title</h1></header><p>First with <b>bo</b>ld &amp;amp; text to read<p>Second<br>line</p>
<div class="ad">Buy</div><form>Name</form><ul><li>one<li>two</ul></div>
<div class="sidebar"><p>Side side side side side side side side</p></div>
<section id="comments"><article class="comment"><p>I disagree with all of this long text, as a reader with many words</p></article></section></div>
<footer>&copy; x</footer></body></html>"""


def test_main_text(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.replace("{n}", str(n))) for n in range(5)]
    rows += [(10, None, None), (11, "https://b.example", ""), (12, "b", "plain &lt;text"), (13, "https://a.example/x", "<article><p>a</article>")]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, text string")
    got = {row.page_id: row for row in main_text(pages).collect()}
    assert len(got) == len(rows)
    assert {got[n].text for n in range(5)} == {"A title First with bold &amp; text to read Second line one two"}
    assert (got[10].text, got[11].text, got[12].text, got[13].text) == ("", "", "plain <text", "a")
    assert got[13].n_chars == 1 and got[10].n_chars == 0


def text_of(page):
    path, blocks = candidate(page)
    return text_at(path, blocks)


def test_a_form_around_the_page_keeps_its_article():
    search = "<div class=top><form action=/find><label>Find</label></form></div>"
    for tag in ("article", "div"):
        body = f"<nav>Home</nav><{tag}><p>The first part of a text.</p><form>Your name</form><p>And its last part, at some length.</p></{tag}><footer>x</footer>"
        for page in (f'<form id="aspnetForm">{search}{body}</form>', search + body):
            assert text_of(f"<body>{page}</body>") == "The first part of a text. And its last part, at some length."


def test_short_titles_and_further_sections_stay_with_their_article(spark):
    text, more = "A text that is long enough to be found as the best container of all.", " ".join(["A second section."] * 40)
    body = f'<div class="entry-content"><p>{text}</p></div>'
    for opening, closing in (("<article>", "</article>"), ("<main>", "</main>"), ('<div id="content" role="main">', "</div>"), ('<div class="post">', "</div>")):
        assert text_of(f"<body><div>Menu</div>{opening}<h1>Short title</h1>{body}{closing}</body>") == f"Short title {text}"
    body, text = body.replace(text, " ".join([text] * 15)), " ".join([text] * 15)
    pages = [f"<body><div>{part}</div></body>" for part in (body, body, f"{body}<div>{more}</div>")]
    rows = spark.createDataFrame([(n, "https://a.example/", page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    assert [row.text for row in main_text(rows).orderBy("page_id").collect()] == [text, text, f"{text} {more}"]


def test_text_after_a_self_closed_icon_stays():
    page = '<article><p>Before <svg class="icon"/>between <math/>them <svg><text>drawn</text></svg>and after.</p><p>The end.</p></article>'
    assert text_of(page) == "Before between them and after. The end."


RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = "".join(itertools.takewhile(lambda c: c not in "/?#", rest))
    path = "".join(itertools.takewhile(lambda c: c not in "?#", rest[len(host):]))
    host = host.lower()
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES for name, _, start in [rule.partition("/")]
            if f".{host}".endswith(f".{name}") and path.startswith(f"/{start}")]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    urls = [None, "", "x.org/a", "https://A.Example.ORG/es/x?y", "http://example.org/en/12", "http://notexample.org/es/", "http://example.org", "a://b.com/fr/#x",
            "a://b.com/de/://x", "a://com/de/", "a://bcom/de/", "a://" + "x." * 3000 + "org/", "a://?b", "https://x.net/a\nb?c"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {row.page_id: tuple(row)[1:] for row in judge_urls(spark, pages, RULES).collect()} == {n: expected(url) for n, url in enumerate(urls)}


def test_equal_digests_do_not_mix_rules_up(spark, monkeypatch, tmp_path):
    import pandas as pd

    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: 7)
    url_rules.write_rules(RULES, str(tmp_path / "rules"))
    got = url_rules.RuleIndex(str(tmp_path / "rules")).judge(pd.Series(["b.com", "b.net"]), pd.Series(["/de/a", "/de/a"]))
    assert got.rule.tolist() == ["com/de/", None] and got.verdict.tolist() == ["block", None]


def test_long_broken_pages_take_seconds(spark):
    pages = ["<div>" * 200_000 + "deep", "a <b " * 200_000, "<p>text " * 100_000, "<div><span>" * 80_000 + "x</span></div>" * 1000]
    started = time.monotonic()
    texts = [row.text for row in main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit("http://a.example/"))).orderBy("page_id").collect()]
    assert time.monotonic() - started < 60
    assert texts[0] == "deep" and texts[2].count("text") == 100_000
