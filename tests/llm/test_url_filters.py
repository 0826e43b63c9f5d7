import re

import pytest

from strata.llm.corpus_queries import URL_RULES, url_report
from strata.llm.url_filters import host_links, judge_urls, propagate

# Pages made up for the tests.
URLS = ["http://A.example.org/es/1", "http://a.example.org/en/12?x", "http://org/", "http://org", "http://borg/x", "https://X.com/fr/",
        "https://x.com/de/9#top", "https://x.com/DE/", "https://x.com?u=/de/", "//no.scheme/x", "ftp://ÄB.net/p?q=a://b/c", "", None,
        "http://example.org/en/2", "http://myexample.org/es/", "http://com/de/"]


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_equal_plain_python(spark):
    pages = spark.createDataFrame([(i, url, None, "h", 1) for i, url in enumerate(URLS)],
                                  "page_id long, url string, html string, host string, trust int")
    got = {row.page_id: row for row in url_report(pages).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ("allow", "block") if verdict is None else got[i].verdict == verdict


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_given_pages(spark, tables, request):
    pages = spark.read.parquet(f"{request.getfixturevalue(tables)}/pages.parquet")
    want = sorted(((r.page_id, *plain(r.url)[:3]) for r in pages.select("page_id", "url").collect()), key=repr)
    assert sorted((tuple(r)[:4] for r in url_report(pages).collect()), key=repr) == want


def test_links_between_hosts(spark):
    html = """<a href="http://B.net/x">b</a> <a class=k HREF='//c.net?y'>c</a> <a href="/own">own</a> <a href=https://a.net/>a</a>
              <a href="mailto:x@d.net">mail</a> <a href="http://b.net/other">b again</a>"""
    pages = spark.createDataFrame([("a.net", html), ("a.net", html), ("b.net", None), ("", html)], "host string, html string")
    assert sorted(map(tuple, host_links(pages).collect())) == [("a.net", "b.net"), ("a.net", "c.net")]


def test_propagation_equals_plain_iteration(spark):
    links = [(a, b) for a in range(12) for b in range(12) if a != b and (a * 7 + b * 5) % 4 == 0]
    seeds = {0: (1.0, 0.0), 3: (0.5, 0.25), 7: (0.0, 1.0)}
    want = []
    for k, ways in enumerate([links, [(b, a) for a, b in links]]):
        first = {h: s[k] for h, s in seeds.items()}
        score = dict(first)
        for _ in range(7):
            score = {h: 0.2 * first.get(h, 0) + sum(0.8 * score.get(a, 0) / sum(x == a for x, _ in ways) for a, b in ways if b == h)
                     for h in range(12)}
        want.append(score)
    got = propagate(spark.createDataFrame([(str(a), str(b)) for a, b in links], "source string, target string"),
                    spark.createDataFrame([(str(h), *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
                    damping=0.8, rounds=7)
    got = {int(r.host): (r.trust, r.distrust) for r in got.collect()}
    for h in range(12):
        assert got.get(h, (0, 0)) == pytest.approx((want[0][h], want[1][h]), abs=1e-8)


def test_hosts_without_rules_follow_their_links(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://good.org/", link("liked.net")), (2, "http://liked.net/a", None), (3, "http://bad.com/de/", None),
             (4, "http://feeder.net/a", link("bad.com")), (5, "http://alone.net/", "")]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES)
    assert dict(got.select("page_id", "verdict").collect()) == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow"}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), URL_RULES).count() == 0
