"""URL verdicts against every rule tried on every URL."""

import random
import re

from capstan.llm.url_filter import RULES, judge_urls

RULE_SCHEMA = "host string, path string, verdict string"
URLS = ["http://www.Example.com/en/1?x#y", "https://example.com/en/2", "http://a.b.example.com/en/",
        "http://example.com/de/1", "http://notexample.com/en/1", "http://x.net/es/9", "http://net/fr/",
        "http://x.net/es", "HTTP://X.NET/FR/1", "http://x.org/en/", "no scheme.com/en/", "", None,
        "http://", "://com/", "http://com", "http://example.com?/en/", "http://example.com#/en/",
        "http://a..com//en/", "http://.com/", "x\ny://example.com/en/\nz", "http://a.com/en/://b.net/es/",
        "http://ünï.com/é", "http://x.com/" + "long/" * 20_000]


def _plain(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if h and ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def _check(spark, urls, rules):
    frame = spark.createDataFrame([(i, u, 5) for i, u in enumerate(urls)], "page_id long, url string, host int")
    found = judge_urls(frame, spark.createDataFrame(rules, RULE_SCHEMA))
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {i: _plain(u, rules) for i, u in enumerate(urls)}


def test_given_rules(spark):
    _check(spark, URLS * 2, RULES)


def test_many_rules(spark):
    draw = random.Random(9)
    host = lambda n: ".".join(draw.choice("abc") for _ in range(n))
    path = lambda n: "/" + "".join(draw.choice("xy/") for _ in range(n))
    rules = {(host(draw.randint(1, 5)), path(draw.randint(0, 4))): draw.choice(["allow", "block"])
             for _ in range(400)}
    _check(spark, [f"http://{host(draw.randint(1, 6))}{path(6)}" for _ in range(500)],
           [(*k, v) for k, v in rules.items()])


def test_no_rules_and_no_urls(spark):
    rules = spark.createDataFrame([(None, "/", "block"), ("", "/", "block")], RULE_SCHEMA)
    one = spark.createDataFrame([("http://a.com/",)], "url string")
    assert judge_urls(one, rules).first().verdict == "allow"
    assert judge_urls(one.filter("false"), rules).count() == 0
