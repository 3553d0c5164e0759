"""Rule verdicts against checking every rule on every address."""

from payvault.llm.url_rules import RULES, UrlRule, judge_urls

URLS = [
    "https://m.example.com/en/1?x=/fr/", "http://www.example.com/en/2", "http://a.www.example.com/en/", "http://EXAMPLE.com/EN/1",
    "http://badexample.com/en/", "http://com/", "http://com", "http://x.net/es/1#top", "http://x.net/es", "http://x.net/fr/?q", "ftp://net/fr/a",
    "http://x.org/en/", "http://x.com?u=http://y.net/es/", "no address", "", None, "://", "http://x.com:80/en/", "http://x.com/a\nb/es/",
    "http://h.net/" + "es/" * 30_000,
]


def by_hand(url, rules):
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best.verdict if best else "allow"


def check(spark, rules):
    pages = spark.createDataFrame([(i % 15, u, "x") for i, u in enumerate(URLS)] * 2, "page_id long, url string, rule string")
    got = judge_urls(pages, rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in got.collect()), key=str)
    assert rows == sorted([(u, *by_hand(u, rules)) for u in URLS] * 2, key=str)


def test_default_rules(spark):
    check(spark, RULES)


def test_rules_without_path_or_closed_token(spark):
    check(spark, (*RULES, UrlRule("org", "", "block"), UrlRule("x.com", "/a", "block"), UrlRule("com", "", "block")))


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
