"""URL rules and the filter cascade against plain lookups."""

import re

import numpy as np

from quitanda.llm import urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/a": "block", "net/ab": "allow", "bare.org": "block"}


def expected(url, rules=RULES):
    host = path = ""
    if url is not None and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in rules:
        own, slash, rest = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


# Addresses made up for the test.
URLS = [
    None, "", "no scheme.com/en/", "http://", "http://com", "http://com/", "HTTP://WWW.Example.COM/en/x?y#z", "https://a.example.com/en/", "https://a.example.com/en",
    "https://example.com/EN/", "https://notexample.com/en/", "http://x.net/abc", "http://x.net/a?b", "http://x.net/b", "http://net/ab#c", "ftp://bare.org", "ftp://x.bare.org/y",
    "http://É.com/é", "http://a..com/", "http://x.com://net/a", "http://x.net/ab", "http://x.net/ab",
]


def judged(spark, texts, rules=RULES, **options):
    rows = [(i, u, "old") for i, u in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    listed = spark.createDataFrame([*rules.items()], "rule string, verdict string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, listed, **options).collect()}


def test_longest_rule_decides(spark):
    assert judged(spark, URLS) == {i: expected(u) for i, u in enumerate(URLS)}


def test_lists_too_long_for_one_filter_are_asked_in_parts(spark):
    assert judged(spark, URLS, most_bytes=16) == {i: expected(u) for i, u in enumerate(URLS)}


def test_no_rules_and_no_pages(spark):
    assert judged(spark, URLS[:3], {}) == {i: expected(u, {}) for i, u in enumerate(URLS[:3])}
    assert judged(spark, []) == {}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).selectExpr("concat('host', id) as key")
    listed = universe.where("substring(key, -1) = '7'")
    cascade = urls.build_cascade(listed, universe)
    rows = urls._hashed(universe).toPandas()
    got = cascade.holds(rows[["a", "b"]].to_numpy().astype(np.int64).view(np.uint64))
    assert (got == rows.key.str.endswith("7").to_numpy()).all()
    assert len(cascade.levels) > 2
    assert sum(x.words.nbytes for x in cascade.levels) < 4 * 2000
