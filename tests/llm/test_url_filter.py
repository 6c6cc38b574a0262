from __future__ import annotations

import re

from keyfold.llm.url_filter import RULES, judge_urls

SCHEMA = "page_id long, url string, host string, rule string"
URLS = [
    None, "", "no scheme/en/", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://a.example.com/en/", "http://example.com/en",
    "http://example.com", "http://example.com?/en/", "http://example.com:80/en/1", "http://net/es/", "http://x.net/es/a//b", "http://xnet/es/",
    "http://a.b.c.d.net/fr/#", "https://bad.example.org/a/", "https://www.bad.example.org/a?x=1", "https://bad.example.org/ab",
    "http://é.ORG/É", "a://b://c.com/", "http://x.org/\n/a", "http://" + "a." * 3000 + "com/" + "x" * 9000,
]


def canonical(host, path):
    return re.sub(r"^www\.|:(80|443)$", "", host) + re.sub("/+$", "", path)


def parts(url):
    after = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", after)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), re.match(r"[^?#]*", after[len(host):])[0]


def expected(rows, listed):
    blocked = {canonical(*parts(u)) for u in listed} - {""}
    for page_id, url in rows:
        host, path = parts(url)
        fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "block" if canonical(host, path) in blocked else "allow"))
        yield page_id, host, path, rule, verdict


def test_verdicts(spark):
    rows = list(enumerate(URLS)) + [(4, URLS[4]), (None, URLS[14])]
    listed = ["http://bad.example.org/a", "http://example.com/en/", None]
    pages = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    blocked = spark.createDataFrame([(u,) for u in listed], "url string")
    got = [tuple(r) for r in judge_urls(pages, blocked).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, listed), key=str)
    assert judge_urls(pages.limit(0), blocked).collect() == []
    assert {r.verdict for r in judge_urls(pages, blocked.limit(0), ()).collect()} == {"allow"}


def test_large_list(spark, sf_mid):
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet")
    rows = [(r.page_id, r.url) for r in pages.collect()]
    listed = [u for _, u in rows[::3]]
    got = [tuple(r) for r in judge_urls(pages, pages.filter(pages.url.isin(listed))).collect()]
    assert sorted(got) == sorted(expected(rows, listed))
