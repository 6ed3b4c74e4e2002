"""URL rules and trees on made-up addresses."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from channelmix.llm.url_filter import Rule, judge, train, with_parts

RULES = [Rule("allow", "org/"), Rule("block", "shop.org/sale/"), Rule("allow", "www.shop.org/sale/")]
URLS = [
    ("http://a.org/x", "a.org", "/x", "org/", "allow"),
    ("http://Shop.ORG/sale/1?x=/y#z", "shop.org", "/sale/1", "shop.org/sale/", "block"),
    ("https://deep.www.shop.org/sale/", "deep.www.shop.org", "/sale/", "www.shop.org/sale/", "allow"),
    ("https://myshop.org/sale/", "myshop.org", "/sale/", "org/", "allow"),
    ("https://shop.org?u=http://b.net/", "shop.org", "", None, None),
    ("ftp://É.org/É\n?q", "É.org", "/É\n", "org/", "allow"),
    ("shop.org/sale/", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None),
    ("http://x.net/" + "a/1" * 50_000, "x.net", "/" + "a/1" * 50_000, None, None),
]


def made_up(rng, blocked):
    name = "".join(rng.choices("abcdeimnorst", k=6))
    if blocked:
        return f"http://{name}{rng.randrange(10**6)}.net/a/b/{rng.randrange(10**9)}?id={rng.randrange(10**6)}&x=1&y=2"
    return f"https://{name}.net/{name}"


def test_rules_parts_and_held_out_trees(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, i % 2), i % 2) for i in range(1000)]
    learn = spark.createDataFrame([*rows[:700], (-1, None, 1), (-2, "http://a.net/", None)], "page_id long, url string, blocked int")
    model = train(with_parts(learn))
    tests = spark.createDataFrame([(r[0], r[1], "x") for r in rows[700:]] + [(5000 + i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in judge(tests, RULES, model).collect()}
    right = [(got[i].verdict == "block") == bool(blocked) for i, _, blocked in rows[700:]]
    assert sum(right) >= 0.97 * len(right)
    for i, (_, host, path, rule, verdict) in enumerate(URLS, 5000):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")


def test_empty_tables_and_single_label(spark):
    none = spark.createDataFrame([], "page_id long, url string, blocked int")
    one = spark.createDataFrame([(1, "http://a.b/c", 1)], "page_id long, url string, blocked int")
    assert judge(none, RULES, train(with_parts(none))).collect() == []
    assert judge(one, RULES, train(with_parts(none))).first().verdict == "allow"
    assert judge(one.union(one), RULES, train(with_parts(one))).select(F.min("verdict"), F.count("*")).first()[:] == ("block", 2)
