"""Url verdicts by rules and aliases. All urls are made up."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tallyworks.llm.url_filter import Rule, judge_urls, plain_address, redirect_links, resolved

RULES = (Rule("allow", "net", "/"), Rule("block", "bad.net", "/x"), Rule("block", "spam.com", "/"), Rule("allow", "spam.com", "/fine/"))
PAGES = "page_id long, url string, html string, host string, address long"


def judged(spark, rows):
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], PAGES)
    found = judge_urls(pages, redirect_links(pages), RULES).collect()
    assert len(found) == len(rows)
    return {r.page_id: r for r in found}


def test_rules_parts_and_odd_urls(spark):
    found = judged(
        spark,
        [
            (1, "https://A.Bad.NET/x1?q#f", None),
            (2, "http://notbad.net/x", ""),
            (3, "http://spam.com/fine/1", ""),
            (4, "http://spam.com", ""),
            (5, None, "<p>"),
            (6, "no scheme", ""),
            (7, "", None),
            (8, "http://É.example?a://b/c", ""),
            (9, "x://y://z/", ""),
        ],
    )
    assert [(found[k].host, found[k].path, found[k].rule, found[k].verdict) for k in sorted(found)] == [
        ("a.bad.net", "/x1", "bad.net/x", "block"),
        ("notbad.net", "/x", "net/", "allow"),
        ("spam.com", "/fine/1", "spam.com/fine/", "allow"),
        ("spam.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("É.example", "", None, "allow"),
        ("y:", "//z/", None, "allow"),
    ]


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link href="{}" rel="canonical">'.format
    found = judged(
        spark,
        [
            (1, "http://a.org/1", link("http://b.org/2")),
            (2, "https://www.b.org/2/", '<META http-equiv=refresh content="0; url=http://c.org/3">'),
            (3, "http://c.org/3?utm_source=x", link("//spam.com/home")),
            (4, "http://d.net/4", link("http://a.org/1")),
            (5, "http://e.org/5", link("/six")),
            (6, "http://e.org/six#top", "<a href='http://spam.com/'>"),
            (7, "http://a.org/1", ""),
        ],
    )
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "block"}
    assert found[1].blocked_aliases == 1 and found[4].rule == "net/"


def test_no_pages(spark):
    pages = spark.createDataFrame([], PAGES)
    assert judge_urls(pages, redirect_links(pages), RULES).count() == 0


def test_one_address_for_equivalent_urls(spark):
    urls = ["http://m.a.org:80/p.html?b=2&a=1&ref=z#x", "https://www.A.org/p/?a=1&b=2", "none"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(plain_address(F.col("url"))).collect()
    assert [r[0] for r in found] == ["a.org/p?a=1&b=2"] * 2 + [None]


def test_links_lead_where_browsers_go(spark):
    pages = ["http://a.org", "http://a.org/", "http://a.org/x/y.html?q=/1#f", "https://a.org/x/y/"]
    targets = ["page2.html", "?id=3", "?a=1&b=2", "/b/../c", "../d/./e", "../../../f?x=../y", "//b.org/g", "https://c.org/h", "i/", "."]
    rows = [(p, t) for p in pages for t in targets]
    found = spark.createDataFrame(rows, "url string, target string").select("url", "target", plain_address(resolved(F.col("target"), F.col("url"))).alias("x"))
    wanted = spark.createDataFrame([(p, t, urljoin(p, t)) for p, t in rows], "url string, target string, whole string").select("url", "target", plain_address(F.col("whole")).alias("x"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    odd = spark.createDataFrame([("mailto:a@b",), (" k.html?a=1&amp;b=2 ",), ("#top",)], "target string").select(resolved(F.col("target"), F.lit("http://a.org/x/y")))
    assert [r[0] for r in odd.collect()] == [None, "http://a.org/x/k.html?a=1&b=2", "http://a.org/x/y"]


def test_blocks_against_a_walk_over_all_links(spark):
    rng = random.Random(6)
    hosts = ["a.org", "b.org", "spam.com", "ok.net", "bad.net"]
    urls = sorted({f"http://{rng.choice(hosts)}/{rng.choice('xyz')}{k}" for k in range(150)})
    links = {u: rng.choice(urls) for u in rng.sample(urls, 90)}
    rows = [(k, u, f'<p>{"long text " * (20_000 if k == 7 else 1)}<link rel=canonical href="{links[u]}">' if u in links else None) for k, u in enumerate(urls)]
    near = {u: {u} for u in urls}
    for a, b in links.items():
        group = near[a] | near[b]
        for u in group:
            near[u] = group

    def rule(u):
        host, path = u[7:].split("/", 1)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and f"/{path}".startswith(r.path)]
        return max(fits, key=lambda r: len(r.host + r.path)).verdict if fits else None

    found = judged(spark, rows)
    for k, u in enumerate(urls):
        assert found[k].verdict == (rule(u) or ("block" if any(rule(v) == "block" for v in near[u]) else "allow"))
