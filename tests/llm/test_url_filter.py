"""The URL filter against trying every rule on every address. All addresses are made up."""

import random

from tripflow.llm import url_filter
from tripflow.llm.url_filter import judge_urls

RULES = "host string, path string, blocked boolean"


def plainly(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, "block" if blocked else "allow") for h, p, blocked in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_every_rule_is_tried(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "FILE_RULES", 40)  # several files
    draw = random.Random(1)
    hosts = [".".join(draw.choice(["a", "b", "org", "É"]) for _ in range(draw.randrange(1, 5))) for _ in range(60)]
    paths = ["/" + "".join(draw.choice("ab/") for _ in range(draw.randrange(6))) for _ in range(60)]
    rules = {(draw.choice(hosts), draw.choice([*paths, ""])): draw.random() < 0.5 for _ in range(150)}
    rules = [(*rule, blocked) for rule, blocked in rules.items()]
    urls = [f"http://{draw.choice(['', 'x.', 'B.'])}{draw.choice(hosts)}{draw.choice([*paths, '', '?q=/a', '#/a://b'])}" for _ in range(500)]
    urls += [None, "", "org/a", "://", "http://", "http://.org./a", "http://a" + ".a" * 20_000 + "/" + "a" * 50_000, "x\ny://org/\n?"]
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)] + [(0, urls[0], None)], "page_id long, url string, host string")
    got = judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        assert tuple(row[1:]) == plainly(urls[row["page_id"]], rules)


def test_odd_rules_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://com/x"), (2, "http://Shop.com")], "page_id long, url string")
    odd = [(None, "/", True), ("", "/", True), ("co", "m", True), ("com/x", "", True), ("COM", "/x", None), ("com", "/x", True), ("com", None, False)]
    got = {tuple(row) for row in judge_urls(pages, spark.createDataFrame(odd, RULES)).collect()}
    assert got == {(1, "com", "/x", "com/x", "block"), (2, "shop.com", "", "com", "allow")}
    assert {row["verdict"] for row in judge_urls(pages, spark.createDataFrame([], RULES)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), spark.createDataFrame(odd, RULES)).count() == 0
