import re

from rookery.llm.url_rules import RULES, judge_urls, url_verdicts

LISTED = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def plain_verdict(url, rules):
    m = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1])
    best = None
    for rule, verdict in rules:
        own, slash, path = rule.partition("/")
        if (host == own or host.endswith("." + own)) and m[2].startswith(slash + path):
            best = max(best or (0,), (len(rule), verdict == "block", rule, verdict))
    return host, m[2], best and best[2], best[3] if best else "allow"


def test_same_as_checking_every_rule(spark, tables):
    urls = [None, "", "no scheme.org/es/", "http://", "http://example.org", "http://EXAMPLE.org/es/x?y#z", "x://a.b.example.org/en/12",
            "http://example.org/EN/1", "http://badexample.org/es/", "https://m.shop.com/de/", "https://com/de/?q=/fr/", "http://a.com?/de/",
            "http://a.com#/de/", "ftp://x.org/es/://y.com/de/", "http://example.org./es/", "http://.org/", "http://org/", "http://x.com/d",
            "http://h.com/de/" + "x" * 100_000, "http://example.org/en/1", "http://example.org/en/1", "http://a.net/\n/de/"]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] + [(None, urls[5], "x", "y"), (3, urls[3], "x", "y")],
                                  "page_id long, url string, host string, verdict string")
    want = sorted(((p.page_id, *plain_verdict(p.url, LISTED)) for p in pages.collect()), key=str)
    rules = spark.sql(f"SELECT * FROM {RULES}")
    for most in (100, 0):  # sent to every task, and joined by shuffling
        assert sorted((tuple(r) for r in judge_urls(pages, rules, broadcast_rules=most).collect()), key=str) == want
    assert {r.rule for r in judge_urls(pages, rules.limit(0)).collect()} == {None}
    assert judge_urls(pages.limit(0), rules).count() == 0
    whole = spark.read.parquet(f"{tables}/pages.parquet")
    assert sorted(map(tuple, url_verdicts(spark, tables).collect())) == sorted(
        (p.page_id, *plain_verdict(p.url, LISTED)) for p in whole.select("page_id", "url").collect())


def test_block_wins_between_equal_rules(spark):
    rules = spark.createDataFrame([("a.org/x", "allow"), ("a.org/x", "block"), ("a.org/", None), ("bad", "block"), (None, "allow")],
                                  "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/xy")], "page_id long, url string")
    assert judge_urls(pages, rules).first()[3:] == ("a.org/x", "block")
