"""URL rules against a check of every rule on every URL."""

from __future__ import annotations

import random

from keypool.llm.url_rules import RULES, apply_url_rules


def judge(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([i for i in map(rest.find, "/?#") if i >= 0] or [len(rest)])
        host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
        path = path[: min([i for i in map(path.find, "?#") if i >= 0] or [len(path)])]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def check(spark, urls, rules, partitions=7):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = apply_url_rules(pages, frame, partitions=partitions).collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert tuple(row)[1:] == judge(urls[row.page_id], rules), urls[row.page_id]


def test_default_rules_on_odd_urls(spark):
    urls = [
        None, "", "no scheme", "http://", "http://COM", "http://com/", "https://www.Example.com/en/a?b=/x#c", "x://example.com/en",
        "x://example.com/en/", "x://notexample.com/en/", "x://a.www.example.com/en/", "x://net/es/?q", "x://b.net/fr/1", "x://net?/es/",
        "x://a..com/é://y", "x://ÉX.com/\n/en/", "http://example.com:80/en/", "x://www.example.com/en/" + "long/" * 5000,
    ] + ["https://hot.example.com/en/1"] * 300
    check(spark, urls, RULES)


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(3)
    names, paths = ["a", "b", "ab", "c-d"], ["/", "/x", "/x/", "/x/y", "/xy/z/", ""]
    host = lambda: ".".join(rng.choice(names) for _ in range(rng.randint(1, 4)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), rng.choice(paths)) for _ in range(60))}.values())
    check(spark, [f"http://{host()}{rng.choice(paths)}{rng.choice(['', 'q', '?x', '#/x'])}" for _ in range(800)], rules)


def test_empty_tables(spark):
    check(spark, [], RULES)
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert apply_url_rules(pages, none, default="block").collect()[0].verdict == "block"
