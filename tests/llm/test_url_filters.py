"""Verdicts on pages, on rows made up for the tests."""

from __future__ import annotations

import pytest

from tessera.llm import url_filters

PAGES = "page_id long, url string, html string, verdict string, host string"
RULES = [("allow", "org", "/"), ("block", "bad.org", "/x"), ("block", "com", "/de/"), ("allow", "shop.com", "/de/"),
         ("block", "same.net", "/"), ("allow", "same.net", "/")]


def judge(spark, rows, redirects=None):
    pages = spark.createDataFrame([(i, url, html, "?", "?") for i, (url, html) in enumerate(rows)], PAGES)
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    if redirects is not None:
        redirects = spark.createDataFrame(redirects, "url string, other string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages(pages, rules, redirects).collect()}


def test_the_longest_rule_decides(spark):
    urls = ["http://Www.BAD.org/xyz?q#f", "http://bad.org/y", "http://notbad.org/x", "https://a.com/de/", "https://a.SHOP.com/de/1",
            "https://a.com?/de/", "http://same.net/", "a.com/de/", None, "", "x://y://com/de/", "http://" + "." * 5000 + "com/de/"]
    found = judge(spark, [(url, None) for url in urls])
    assert [found[i][2:] for i in range(len(urls))] == [
        ("bad.org/x", "block"), ("org/", "allow"), ("org/", "allow"), ("com/de/", "block"), ("shop.com/de/", "allow"),
        (None, "allow"), ("same.net/", "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), ("com/de/", "block")]
    assert found[0][:2] == ("www.bad.org", "/xyz") and found[5][:2] == ("a.com", "") and found[8][:2] == ("", "")
    assert found[10][:2] == ("y:", "//com/de/")


def test_aliases_of_a_blocked_page_are_blocked(spark):
    canonical = '<head><LINK href="{}" rel="nofollow canonical"></head>'
    rows = [("http://a.net/1", canonical.format("https://B.net/2?x=1&amp;y=2#top")),
            ("https://b.net/2?x=1&y=2", '<meta http-equiv=refresh content="0; URL=../moved">'),
            ("http://b.net/moved", None),
            ("http://c.com/de/9", canonical.format("http://b.net/moved")),
            ("http://good.org/", canonical.format("http://a.net/1")),
            ("http://d.net/", "<!-- " + canonical.format("http://c.com/de/9") + " --><script>'" + canonical.format("http://c.com/de/9") + "'</script>"),
            ("http://e.net/", canonical.format("http://[")), ("http://f.net", None), ("http://f.net/", None)]
    found = judge(spark, rows, [("http://f.net/#a", "http://com/de/unseen"), (None, "http://com/de/"), ("x", "http://com/de/")])
    assert [found[i][3] for i in range(len(rows))] == ["block"] * 4 + ["allow"] * 3 + ["block"] * 2
    assert found[0][2] is None and found[4][2] == "org/"


def test_no_pages(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    nothing = spark.createDataFrame([], PAGES)
    assert url_filters.judge_pages(nothing, rules).count() == 0
    assert {r.verdict for r in url_filters.judge_pages(spark.createDataFrame([(1, "http://com/de/", "", "", "")], PAGES), rules.limit(0)).collect()} == {"allow"}
