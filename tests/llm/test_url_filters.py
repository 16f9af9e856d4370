"""URL rules against a comparison of every URL with every rule."""

from __future__ import annotations

import random
import re

from apflow.llm.queries import CRAWL_RULES
from apflow.llm.url_filters import filter_rules, judge_urls

RULES = [
    *CRAWL_RULES,
    ("news.example.org", "/es/", "allow"),
    ("Example.ORG", "/es/a", "allow"),
    ("example.org", "/es/a", "block"),
    ("b.c", "/xy", "allow"),
    ("a.b.c", "/", "block"),
    ("c", "", "block"),
]


def brute(url, rules):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for at, begins, verdict in rules:
        at = at.lower()
        if (host == at or host.endswith("." + at)) and path.startswith(begins):
            fitting.append((len(at + begins), len(at), verdict == "block", at + begins, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, "allow")))


def test_verdicts_equal_a_comparison_with_every_rule(spark):
    rng = random.Random(2)
    hosts = ["org", "example.org", "EXAMPLE.org", "news.example.org", "notexample.org", "a.b.c", "x.a.b.c", "b.c", "É.com", "com", "", ".org", "org."]
    paths = ["", "/", "/es/", "/es/abc", "/es", "/en/1", "/en/12?x=/es/", "/xyz", "/fr/#/de/", "/de/" + "x" * 5000, "//", "?q=://org/"]
    urls = [f"{rng.choice(['http', 'x', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "example.org/es/", "a://b://org/", "http:/org/", "http://example.org/es/a\nb"] + urls[:5]
    pages = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate(urls)], "page_id long, url string, rule string, `best rule` string")
    found = judge_urls(pages, filter_rules(spark, RULES))
    assert found.columns == ["page_id", "url", "best rule", "host", "path", "rule", "verdict"]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {i: brute(u, RULES) for i, u in enumerate(urls)}


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([("http://a.org/",), (None,)], "url string")
    found = judge_urls(pages, filter_rules(spark, []), otherwise="block").collect()
    assert [(r.host, r.rule, r.verdict) for r in found] == [("a.org", None, "block"), ("", None, "block")]
    assert judge_urls(pages.limit(0), filter_rules(spark, RULES)).count() == 0
