"""URL verdicts against a plain loop over all rules."""

from __future__ import annotations

import re

from retailseg.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
HOSTS = ["example.org", "a.b.Example.ORG", "notexample.org", "org", "shop.com", "com.", "x.net", "", "exämple.org", "a:80.org"]
PATHS = ["", "/", "/es/", "/es", "/en/12?q=/es/", "/de/a#b", "/fr/", "?x=://example.org/es/", "#/de/", "/fr//de/ü"]
URLS = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + [None, "", "example.org/es/", "://", "x://org/\nline", "https://ex\nample.org/es/\n?"]


def plain(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts(spark):
    rows = [(i, u, "old", 1) for i, u in enumerate(URLS + URLS[:5])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, short int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    judged = judge_urls(pages, rules)
    assert "short" in judged.columns
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found == {i: plain(u, RULES) for i, u, *_ in rows}


def test_no_rules_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, rules).select("host", "rule", "verdict").collect() == [("a.org", None, "allow")]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).count() == 0
