"""Page text, address rules and archives on made-up pages."""

import hashlib
import heapq
import random
import time

import pytest

from encore.llm import html_text, url_rules, web_archive

PARAGRAPH = "Rain fell on the harbour all night, and the boats that had come in late lay side by side."


def page(article, extra=""):
    return (f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='ad'>Buy now</div>{article}{extra}<footer>&copy; someone</footer></body></html>")


@pytest.mark.parametrize("html, text", [
    (page(f"<article><h1>Harbour</h1><p>{PARAGRAPH}<p>Short  &amp;\n sweet.<br>Yes</article>"),
     f"Harbour\n\n{PARAGRAPH}\n\nShort & sweet. Yes"),
    (page(f"<div id=main><p>{PARAGRAPH}</p><ul><li>one<li>two</ul></div>", "<div class='comments'><p>First!</p></div>"),
     f"{PARAGRAPH}\n\none\n\ntwo"),
    (page("<article><h1>A</h1><p><b>B</article>"), "A\n\nB"),
    (page("", "<form>Name <input></form><aside>See also</aside>"), ""),
    (PARAGRAPH, PARAGRAPH), ("", ""), (None, ""), ("<" * 50, "<" * 50), ("<div>" * 3000 + "deep", "deep"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (page(f"<div class='content no-sidebar'><p>{PARAGRAPH}</p></div>"), PARAGRAPH),
    (page(f"<div class='post has-comments'><p>{PARAGRAPH}</p></div>"), PARAGRAPH),
    (page(f"<article><p>{PARAGRAPH}</p><section id='related-work'><p>Others</p></section></article>"), f"{PARAGRAPH}\n\nOthers"),
    (page(f"<article><h2 id='social-effects'>Effects</h2><h2 class='social'>More</h2><p>{PARAGRAPH}</p></article>"),
     f"Effects\n\nMore\n\n{PARAGRAPH}"),
    (page(f"<div class='widget'><article><p>Short</p></article></div><div class='sidebar'>{PARAGRAPH[:20]}</div>"), "Short"),
    (page(f"<div id='widget'><p>{PARAGRAPH}</p></div>"), PARAGRAPH),
    (page(f"<article><p>{PARAGRAPH}</p><div class='big share'>Share</div><p role='note menu'>Go</p></article>"), PARAGRAPH),
])
def test_names_leave_out_only_what_they_name(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("name", ["cookie-banner", "comment-list", "site-footer", "comments", "post_comments"])
def test_what_stands_beside_an_article_stays_out(name):
    notice = f"<div class='{name}'><p>We thank everybody who wrote to us about the harbour, and reply to all.</p></div>"
    assert html_text.main_text(page(f"<article><p>{PARAGRAPH}</p></article>", notice)) == PARAGRAPH
    # However much of it there is.
    assert html_text.main_text(page(f"<div class='story'><p>{PARAGRAPH}</p></div>", notice * 20)) == PARAGRAPH


def test_a_sparse_container_beside_the_text_stays_out():
    tags = "<div class='tags'>" + "<span>sea</span> <span>rain</span> " * 5 + "</div>"
    assert html_text.main_text(page(f"<div class='story'>{f'<p>{PARAGRAPH}</p>' * 4}</div>", tags)) == "\n\n".join([PARAGRAPH] * 4)


@pytest.mark.parametrize("html", ["<b>" * 100_000, "<b>" * 50_000 + "</i>" * 50_000, "<p><b>" * 50_000, "<header>" * 100_000])
def test_unclosed_tags_take_linear_time(html):
    began = time.process_time()
    html_text.main_text(f"<p>{PARAGRAPH}</p>{html}")
    assert time.process_time() - began < 3


LINKS = "<ul><li><a href='/1'>Another page</a><li><a href='/2'>And another one</a></ul>"


@pytest.mark.parametrize("html, text", [
    (f"<body><h1>T</h1><div>{f'<p>{PARAGRAPH}' * 10}</div><div>{'<p>Short one.' * 5}</div></body>",
     ["T", *[PARAGRAPH] * 10, *["Short one."] * 5]),
    (page(f"<h1><a href='/t'>T</a></h1><div>{f'<p>{PARAGRAPH}' * 3}</div>By <a href='/me'>me</a>, today<h2>Next</h2><section>So</section>"),
     ["T", *[PARAGRAPH] * 3, "By me, today", "Next", "So"]),
    (page(f"<div>{LINKS}</div><div>{f'<p>{PARAGRAPH}' * 3}</div><h3>More</h3>", f"{LINKS}<a href='/3'>Back</a> | <a href='/4'>Up</a>"),
     [PARAGRAPH] * 3),
])
def test_an_article_in_several_containers_is_whole(html, text):
    assert html_text.main_text(html).split("\n\n") == text


def test_pages_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", page("<article><p>é🙂</article>"), "x"), (1, None, None, "x"), (None, "u", "", "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted((r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()) == [("", 0), ("", 0), ("é🙂", 2)]


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.com", "", "block")]
    urls = {"http://A.org/x/1?q=/x/y": ("a.org/x/", "block"), "https://s.t.a.org/x/yes": ("a.org/x/y", "allow"),
            "http://aa.org/x/1": ("org/", "allow"), "http://a.org": (None, "allow"), "http://b.com:80/": (None, "allow"),
            "ftp://w.b.com#a": ("b.com", "block"), "b.com/": (None, "allow"), "": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table).collect()
    assert [(r.rule, r.verdict) for r in sorted(got, key=lambda r: r.page_id)] == [*urls.values(), *urls.values()]
    assert {r.host for r in got} == {"a.org", "s.t.a.org", "aa.org", "b.com:80", "w.b.com", ""}
    assert url_rules.judge_urls(pages, table.where("false")).where("verdict = 'allow'").count() == len(got)
    assert url_rules.judge_urls(pages.where("false"), table).count() == 0


def test_many_rules_equal_a_plain_search(spark):
    rng = random.Random(3)
    name = lambda: ".".join(rng.choice("abc") for _ in range(rng.randint(1, 4)))
    start = lambda n: "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, n)))
    rules = {(name(), start(5)): rng.choice(["allow", "block"]) for _ in range(400)}
    urls = [f"http://{name()}{start(8)}?{i}" for i in range(600)]

    def plain(url):
        host, _, path = url.split("?")[0].removeprefix("http://").partition("/")
        fits = [(len(h + p), v == "block", v, h + p) for (h, p), v in rules.items()
                if ("." + host).endswith("." + h) and ("/" + path).startswith(p)]
        return max(fits)[:1:-1] if fits else (None, "allow")

    table = spark.createDataFrame([(*k, v) for k, v in rules.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    assert got == {i: plain(url) for i, url in enumerate(urls)}


def test_archives_take_any_page_id(spark):
    ids = [10 ** 12, -10 ** 12, None, 253_402_300_800]
    pages = spark.createDataFrame([(i, "http://a.example", "x") for i in ids], "page_id long, url string, html string")
    back = web_archive.read_archives(web_archive.merge_index(web_archive.write_archives(pages)))
    assert {r.page_id for r in back.collect()} == set(ids)


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(2)
    for n in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(n)]
        assert list(web_archive.LoserTree([iter(r) for r in runs], lambda x: x)) == list(heapq.merge(*runs))


def test_archives_round_trip(spark):
    long, other = "é" * 600, "z" * 1500
    rows = [(1, "http://b.example/1", long), (2, "http://a.example/2 \r\nX: 1", long), (3, None, other), (4, "http://b.example/1", "s"),
            (5, "http://b.example/0", "s"), (6, "x", None), (7, "http://b.example/1", long), (None, "http://c.example", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = web_archive.merge_index(web_archive.write_archives(pages))
    listed = [(r.url_key, r.captured, r.page_id or 0) for r in index.collect()]
    assert listed == sorted(listed) and len(listed) == len(rows)
    got = {r.page_id: r for r in web_archive.read_archives(index).collect()}
    for page_id, _, html in rows:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if page_id in (1, 2) else ("response", None))
        assert r.html == (None if page_id in (1, 2) else html or "")
    assert web_archive.read_archives(web_archive.merge_index(web_archive.write_archives(pages.where("false")))).count() == 0
