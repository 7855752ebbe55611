"""Url parts and rules against plain Python, and template learning on made-up urls."""

from __future__ import annotations

from corpuskit.llm.url_filter import RULES, UrlRule, judge_urls


def slow_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host_end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[host_end:]
    path_end = min([path.find(c) for c in "?#" if c in path], default=len(path))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:host_end]), path[:path_end]


def slow_rule(host: str, path: str) -> UrlRule | None:
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_parts_and_rules(spark):
    urls = [
        None, "", "no-scheme/x", "http://", "http://A.Example.NET", "http://a.example.net/en/1", "x://É.ORG/fr/2#a/b",
        "http://example.com/de/?q", "http://notexample.com/de/", "http://xnet/", "http://net/", "http://a.org?u=http://b.net/",
        "http://a.org#/fr/", "http://a\n.org/fr/\n?x", "http://a.org/FR/", "http://example.com/de",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] * 2, "page_id int, url string, host string")
    got = judge_urls(pages).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path = slow_parts(urls[r.page_id])
        rule = slow_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path), urls[r.page_id]
        assert r.verdict == (rule.verdict if rule else "allow")
    assert judge_urls(pages.limit(0)).count() == 0


def test_tree_extends_labels_to_like_branches(spark):
    """On one made-up host the rules block every shop page they know; on the other they disagree."""
    rules = [UrlRule("a.test", f"/shop/{x}/", "block") for x in ("pills", "bets")]
    rules += [UrlRule("b.test", "/shop/pills/", "block"), UrlRule("b.test", "/shop/books/", "allow")]
    urls = [f"http://{h}.test/shop/{x}/{k}" for h in "ab" for x in ("pills", "bets", "books", "new") for k in range(30)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://a.test/about"])), "page_id int, url string")
    got = {urls[r.page_id].rsplit("/", 1)[0][7:] if r.page_id < len(urls) else "about": r.verdict for r in judge_urls(pages, rules).collect()}
    assert got["a.test/shop/new"] == got["a.test/shop/books"] == "block" and got["about"] == "allow"
    assert got["b.test/shop/new"] == got["b.test/shop/bets"] == got["b.test/shop/books"] == "allow"


def test_deep_rules_leave_their_neighbours_alone(spark):
    """Made-up urls: a rule six segments deep blocks one branch, not the clean one beside it."""
    rules = [UrlRule("a.test", "/s/t/u/v/w/bad/", "block")]
    urls = [f"http://a.test/s/t/u/v/w/{x}/{k}/page" for x in ("bad", "good") for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {(urls[r.page_id].split("/")[8], r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {("bad", "block"), ("good", "allow")}


def test_tree_learns_from_pages_and_host_names(spark):
    """Made-up pages without any rule: one branch of a host is junk, and one host is named for gambling."""
    clean, junk = "<style>###</style><p>Plain words about a garden</p>", "<p>Buy### now&amp;&amp;&amp; cheap*** and fast</p>"
    rows = [(f"http://a.test/{x}/{k}", html) for x, html in (("offers", junk), ("notes", clean)) for k in range(30)]
    # Single pages unlike their branch, or without text, go with the branch.
    rows += [("http://a.test/offers/77", None), ("http://a.test/offers/78", clean), ("http://a.test/notes/79", junk), ("http://a.test/notes/80", "")]
    rows += [(f"http://big-casino.test/{k}", clean) for k in range(3)] + [("http://alphabets.test/1", clean), (None, None)]
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id int, url string, html string")
    got = judge_urls(pages, []).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.verdict == ("block" if r.path.startswith("/offers") or r.host == "big-casino.test" else "allow"), r
