"""Address rules against a plain search through all rules."""

from cellguard.llm import url_filter
from cellguard.llm.url_filter import PAGE_RULES, Cascade, F, judge_urls

RULE_SCHEMA = "host string, path string, verdict string"
URLS = [
    None, "", "no address", "example.org/es/", "http://", "http:///org/", "https://example.org/es/1", "https://EXAMPLE.org/es/1", "https://example.org/ES/1",
    "https://m.example.org/en/12?x=/de/", "https://example.org/en/2", "https://badexample.org/es/9", "https://org", "https://org/", "https://org?/a", "x://a.com/fr/#/de/",
    "https://a.com/de/", "https://a.com/de", "https://com/de/x://org/", "https://example.org:80/es/", "https://a..org/\n/b", "http://ünï.example.org/es/ü", "://org/x",
]


def plain_version(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    ends = [rest.find(c) for c in "/?#" if c in rest]
    host, rest = (rest[: min(ends)], rest[min(ends) :]) if ends else (rest, "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    path = rest.split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, _, rule, verdict = max(fits, default=(0, 0, None, otherwise))
    return host, path, rule, verdict


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "rule", "key") for i, u in enumerate(urls)], "page_id long, url string, rule string, key string").repartition(3)
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()}
    assert got == {i: plain_version(u, rules) for i, u in enumerate(urls)}


def test_page_rules_fit_as_in_the_plain_search(spark):
    check(spark, URLS + URLS[6:9], PAGE_RULES)


def test_long_lists_with_all_kinds_of_ties(spark):
    hosts = [f"h{i}.{t}" for i in range(40) for t in ("net", "a.net")] + ["net", "a.net"]
    rules = [(h, p, "block" if (i * 7 + len(p)) % 3 else "allow") for i, h in enumerate(hosts) for p in ("/", "/b", "/cc/")[i % 3 :]]
    check(spark, [f"http://{s}{h}{p}" for h in hosts for s in ("", "x.", "y") for p in ("", "/", "/b1", "/cc/d", "/cc")], rules)


def test_empty_tables(spark):
    check(spark, [], PAGE_RULES)
    check(spark, URLS[:8], [])


def test_a_cascade_is_exact_for_the_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)  # many mistakes, so that the cascade gets deep
    corpus = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = Cascade(corpus.where("key like '%7'").union(spark.createDataFrame([("elsewhere",), (None,)], "key string")), corpus)
    assert len(cascade.filters) > 3
    assert corpus.where(cascade.has(F.col("key")) != F.col("key").like("%7")).count() == 0
