"""Operators on web pages, on made-up rows."""

import datetime as dt
import random
import time

from ragweave.llm.html_text import extract_main_text, main_text
from ragweave.llm.jobs import page_url_verdicts
from ragweave.llm.revisits import resolve_revisits
from ragweave.llm.url_filter import bloom_filter, build_cascade, filter_urls


def test_main_text_leaves_out_what_surrounds_the_article():
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Head &amp; shoulders</h1><p>First <b>bold</b>ly.<br>Next<p>Short.</p>
      <div class="comments"><p>Reader says hi.</p></div></article><form>Mail <input></form><footer>(c)</footer></body></html>"""
    assert main_text(html) == "Head & shoulders First boldly. Next Short."
    body = "".join(f"<p>A long sentence, with commas, number {i}, goes on and on here.</p>" for i in range(9))
    assert main_text(f"<body><div><ul><li>x</li><li>y</li></ul></div><div id=story>{body}</div></body>").startswith("A long sentence")
    assert main_text("<article><p class=advert>Buy now<p>Kept <i>text</article>") == "Kept text"
    assert main_text("no tags at all") == "no tags at all"


def test_main_text_is_chosen_by_its_ratios():
    story = "".join(f"<p>The river rose again on day {i}, and the town, once more, moved its boats.</p>" for i in range(5))
    teasers = "".join(f"<article><h3><a href=/{i}>Teaser {i}</a></h3><p>Read more here.</p></article>" for i in range(6))
    text = main_text(f"<body><div>{story}</div>{teasers}</body>")
    assert text.count("The river rose") == 5 and "Teaser" not in text and "Read more" not in text
    # made up for the test: an advert and a list of links whose names tell nothing
    text = main_text(f"""<article><header><h1>High water</h1></header><div class=k1><h2>By the bridge</h2></div>{story}
      <div class=xq7><a href=/buy>Cheap boats, only today!</a></div><div class=xq8>Best boats in town</div>
      <ul><li><a href=/1>Older floods</a><li><a href=/2>Weather</a></ul><ul><li>sandbags<li>pumps</ul>
      <table><tr><td>3 m</table><section id=end><p>It fell on Sunday.</p></section></article>""")
    assert text.startswith("High water By the bridge The river") and text.endswith("boats. sandbags pumps 3 m It fell on Sunday.")


def test_odd_pages_give_empty_texts(spark):
    pages = spark.createDataFrame([(1, None, None, "a"), (1, None, None, "a"), (2, "u", "", "b"), (None, "u", "<p", "c")],
                                  "page_id long, url string, html string, text string")
    assert [r["n_chars"] for r in extract_main_text(pages).orderBy("page_id").collect()][1:] == [0, 0, 0]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_filters_hold_their_keys(spark):
    keys = spark.range(30_000).selectExpr("concat('k', id) key")
    made = bloom_filter(keys, 3)
    assert made.bits >= 300_000 and keys.where(made.holds(keys["key"])).count() == 30_000
    others = spark.range(10_000).selectExpr("concat('x', id) key")
    assert others.where(made.holds(others["key"])).count() < 500


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) key")
    listed = universe.where("hash(key) % 10 = 0")
    cascade = build_cascade(listed, universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.contains(universe["key"])).exceptAll(listed).count() == 0
    assert universe.where(cascade.contains(universe["key"])).count() == listed.count()
    assert universe.where(build_cascade(listed.limit(0), universe).contains(universe["key"])).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://a.shop.test/en/1?x#y", "https://SHOP.test/en/", "http://myshop.test/en/1", "ftp://www.shop.test/de", "shop.test/en/",
            None, "http://", "http://casino-x.test/", "http://shop.test"]
    rules = [("allow", "test", "/de"), ("block", "shop.test", "/en/"), ("allow", "a.shop.test", "/en/")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, rules, ["casino"]).orderBy("page_id").collect()]
    assert got == [("a.shop.test", "/en/1", "a.shop.test/en/", "allow"), ("shop.test", "/en/", "shop.test/en/", "block"),
                   ("myshop.test", "/en/1", None, "allow"), ("www.shop.test", "/de", "test/de", "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("casino-x.test", "/", None, "block"), ("shop.test", "", None, "allow")]


def test_listed_hosts_are_blocked_with_their_subdomains(spark, tmp_path):
    # made-up hosts
    urls = ["http://www.spam-farm.example.org/a", "http://m.plain.test/", "http://plain.test/x", "http://notplain.test/", "http://test/", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = lambda *hosts: [r["verdict"] for r in page_url_verdicts(spark, str(tmp_path), *hosts).orderBy("page_id").collect()]
    assert verdicts() == ["block"] + ["allow"] * 5
    listed = spark.createDataFrame([("Plain.test",), ("plain.test",), ("",), (None,)], "host string")
    assert verdicts(listed) == ["block"] * 3 + ["allow"] * 3


def test_revisits_take_the_latest_earlier_response(spark):
    rng, rows = random.Random(2), []
    urls = ["http://www.Hot.test/", "https://hot.test:443/#top", "http://b.test/x?b=2&a=1", "http://b.test/x?a=1&utm_s=q&b=2", None]
    key = {urls[0]: 0, urls[1]: 0, urls[2]: 1, urls[3]: 1}
    for i in range(600):
        status = rng.choice([200, 304, 304, 500])
        rows.append((i, rng.choice(urls + urls[:2] * 3), dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(300)), status,
                     {"etag": rng.choice("pq"), "date": str(i), "content-length": "0"}, f"body {i}" if status == 200 else None, "clash"))
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                           "headers map<string,string>, body string, key string").repartition(7)
    got = {r["record_id"]: r for r in resolve_revisits(captures).collect()}
    assert len(got) == len(rows)
    for i, url, at, status, headers, body, _ in rows:
        if status != 304:
            assert got[i]["outcome"] == "response" and got[i]["body"] == body
            continue
        earlier = [r for r in rows if url and r[1] and key[r[1]] == key[url] and r[3] == 200 and r[2] < at]
        if not earlier:
            assert got[i]["outcome"] == "missing"
            continue
        source = max(earlier, key=lambda r: (r[2], r[0]))
        same = source[4]["etag"] == headers["etag"]
        assert (got[i]["outcome"], got[i]["source_id"]) == ("resolved" if same else "changed", source[0])
        assert got[i]["body"] == (source[5] if same else None)
        if same:
            assert got[i]["headers"]["date"] == str(i)


def test_names_do_not_remove_text_of_an_article():
    story = "".join(f"<p>The river rose again on day {i}, and the town, once more, moved its boats.</p>" for i in range(5))
    parts = {"Search": '<h2 id="search">Search</h2>', "Guilds ran the docks.": '<p class="social-history">Guilds ran the docks.</p>',
             "Pilots steer by the stars.": '<section id="navigation"><p>Pilots steer by the stars.</p></section>'}
    for words, part in parts.items():
        assert words in main_text(f"<article>{story}{part}{story}</article>")
    comment = "<p>I was there, and I saw it, with my own eyes; what a day, what a night!</p>" * 9
    for name in ("comments", "comment-list", "reader-comments x"):
        assert "eyes" not in main_text(f"<article>{story}<div class='{name}'><div>{comment}</div></div></article>")
    assert main_text("<article><p title=it's>One</p><p>isn't two</p></article>") == "One isn't two"


def test_long_odd_pages_take_seconds():
    started = time.monotonic()
    assert main_text("<div>x" * 100_000 + " end").endswith("x end")
    assert main_text("<b " * 100_000) == ""
    assert main_text("<b>x" * 100_000).count("x") == 100_000
    assert main_text("text <! " * 100_000).startswith("text")
    assert main_text("</i><p>a" * 100_000).count("a") == 100_000
    assert time.monotonic() - started < 60
