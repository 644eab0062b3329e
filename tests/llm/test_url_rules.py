"""URL rules, against every rule tried on every URL."""

from __future__ import annotations

import random

from cinelake.llm.url_rules import judge_urls


def plain(url: str | None, rules: list[tuple]) -> tuple:
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=None)
    return (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_rules_equal_the_plain_version(spark):
    rng = random.Random(2)
    labels, steps = ["com", "org", "a", "b", "www", "é", ""], ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12/x", "/é", "/en/\U0010ffff!"]
    name = lambda: ".".join(rng.choice(labels) for _ in range(rng.randint(1, 4)))
    rules = [(name(), rng.choice(steps), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [rng.choice(["http://", "HTTPS://", "x"]) + name().upper() + rng.choice(steps) + rng.choice(["", "?q=/en/", "#/en"]) for _ in range(1500)]
    urls += [None, "", "://", "http://a.com://b.org/en/", "http://org?x/y", "http://" + "a." * 5000 + "com/en/", *["http://www.a.com/en/1"] * 500]
    rows = spark.createDataFrame([(i, x, "k", 0) for i, x in enumerate(urls)], "page_id long, url string, key string, row int")
    got = judge_urls(rows.repartition(4), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "key", "row", "host", "path", "rule", "verdict"]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert len(found) == len(urls)
    wrong = [(x, found[i], plain(x, rules)) for i, x in enumerate(urls) if found[i] != plain(x, rules)]
    assert not wrong, wrong[:3]


def test_no_rules_no_pages_and_repeated_rows(spark):
    pages = spark.createDataFrame([(None, "http://a.org/"), (1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in judge_urls(pages, none, default="block").collect()] == ["block"] * 3
    rules = spark.createDataFrame([("org", "/", "block"), ("org", "/", "allow"), (None, "/", "allow"), ("a.org", None, None)], none.schema)
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).collect()] == [("org/", "block")] * 3
    assert judge_urls(pages.where("false"), rules).collect() == []
