"""URL rules against a plain reading of them, and decisions that follow redirects."""

from __future__ import annotations

import re
from urllib.parse import urljoin

from taxiflow.llm import url_filter

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
URLS = [
    None, "", "no scheme", "http://", "HTTP://Sub.Example.NET/en/a?x=1#y", "https://example.net/de/", "http://net", "http://net/",
    "http://wexample.com/de/a", "http://a.example.com/de/a", "http://example.com/DE/a", "http://x.org/fr/ü", "x://y.org?fr/",
    "http://a.net/b://c.org/fr/", "http://example.com/de/\nline", "http://example.com:80/de/",
]


def _parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def _rule(host: str, path: str) -> tuple[str, str] | None:
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else None


def test_rules_equal_a_plain_reading(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id long, url string, address string")
    none = spark.createDataFrame([], "a string, b string")
    found = url_filter.judge_urls(pages, url_filter.rule_table(pages, RULES), none).collect()
    assert len(found) == len(URLS)
    for r in found:
        host, path = _parts(r.url)
        assert (r.host, r.path, r.address) == (host, path, "kept")
        assert (r.rule, r.verdict) == (_rule(host, path) or (None, "allow"))


def test_blocks_follow_aliases_unless_one_is_allowed(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://bad.net/a", '<LINK href="http://mirror.io/a" rel=canonical>'),
            (2, "http://mirror.io/a", None),
            (3, "http://www.mirror.io/a/?utm_source=x", ""),
            (4, "http://other.io/a", "<p>"),
            (5, "http://worse.net/b", '<meta http-equiv="refresh" content="0; url=http://shared.io/b">'),
            (6, "http://fine.org/fr/b", '<link rel="canonical" href="http://shared.io/b">'),
            (7, "http://shared.io/b", None),
        ],
        "page_id long, url string, html string",
    )
    found = url_filter.judge_urls(pages, url_filter.rule_table(pages, RULES), url_filter.alias_edges(pages))
    assert {r.page_id: r.verdict for r in found.collect()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow"
    }
    assert url_filter.judge_urls(pages.limit(0), url_filter.rule_table(pages, RULES), url_filter.alias_edges(pages.limit(0))).count() == 0


def test_relative_links_resolve_like_a_browser(spark):
    links = ["b.html", "./b.html", "../x", "../../../x/..", "?page=1", "#top", "/r/./s", "//Other.io/a", "/go?to=http://x.io/", "mailto:a@b.io", "https://z.io/q"]
    page = "http://site.io/d/e/f"
    pages = spark.createDataFrame([(page, f'<link rel="canonical" href="{k}">') for k in links], "url string, html string")
    found = {r.b for r in url_filter.alias_edges(pages).where("a = 'site.io/d/e/f'").collect()}
    plain = {urljoin(page, k).split("://", 1)[1].replace("Other", "other") for k in links if k[0] != "#" and "mailto" not in k}
    assert found == plain
    root = spark.createDataFrame([("http://site.io", '<link rel=canonical href="b.html">')], "url string, html string")
    assert [tuple(r) for r in url_filter.alias_edges(root).collect()] == [("site.io", "site.io/b.html")]


def test_blocks_follow_relative_links_and_usual_redirects_of_targets(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://example.com/de/a", '<link rel="canonical" href="../en/a">'),
            (2, "http://example.com/en/a", None),
            (3, "http://bad.net/a", '<link rel="canonical" href="http://www.site.io/a/?utm_source=x">'),
            (4, "http://site.io/a", None),
            (5, "http://m.site.io/a/", None),
            (6, "http://site.io/b", None),
        ],
        "page_id long, url string, html string",
    )
    found = url_filter.judge_urls(pages, url_filter.rule_table(pages, RULES), url_filter.alias_edges(pages))
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {1, 2, 3, 4, 5}


def test_blocks_follow_encoded_links_page_bases_and_usual_ports(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://bad.net/1", '<link rel="canonical" href="http://a.io/p?x=1&amp;y=2">'),
            (2, "http://a.io/p?x=1&y=2", None),
            (3, "http://bad.net/d/3", '<base href="http://b.io/deep/"><link rel="canonical" href="p.html">'),
            (4, "http://b.io/deep/p.html", None),
            (5, "http://bad.net/d/p.html", None),
            (6, "http://bad.net/6", '<link rel="canonical" href="http://c.io:80/q">'),
            (7, "https://c.io/q", None),
            (8, "http://c.io:8080/q", None),
            (9, "http://b.io/d/3", '<base href="/deep/"><link rel="canonical" href="?amp;">'),
        ],
        "page_id long, url string, html string",
    )
    found = url_filter.judge_urls(pages, url_filter.rule_table(pages, RULES), url_filter.alias_edges(pages))
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {1, 2, 3, 4, 5, 6, 7}
