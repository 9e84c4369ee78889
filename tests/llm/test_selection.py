"""Benchmark search, mixing and URL verdicts against brute force."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest
from corpus import SCHEMA, lower, odd_rows, sentences, split_words
from pyspark.sql import functions as F

from loanrisk.llm.decontaminate import covered_words, find_benchmark_text
from loanrisk.llm.mixing import mix, source_targets
from loanrisk.llm.url_filter import Cascade, Rule, judge_urls

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("block_chars", [32_000_000, 300])
def test_benchmark_search(spark, block_chars):
    """Reading the benchmark in several blocks finds the same."""
    rows = odd_rows()
    items = [(1, "w1x, " + " ".join(rows[0][1].split(" ")[20:45])), (2, "One -- two"), (3, None), (4, "..."), (None, sentences(3, 15))]
    items += [(5, sentences(4, 12).upper()), (5, rows[0][1])]
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = _WORD.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add("" if name is None else str(name))
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_text(F.col("text"), benchmark, block_chars=block_chars)
    got = docs.select("text", found.alias("f")).select("text", "f.*", covered_words(F.col("f.spans")).alias("hit")).collect()
    assert len(got) == len(rows)
    for r in got:
        words, hit, names = _WORD.findall(lower(r["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if match := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= match
        assert (r["n_words"], r["hit"], r["items"]) == (len(words), len(hit), sorted(names))
        assert r["longest"] >= (10 if len(hit) >= 10 else 0)


def _longest_shared(words: list[str], items: list[list[str]]) -> int:
    best = 0
    for item in items:
        length = [0] * (len(item) + 1)
        for word in words:
            length = [0] + [length[k] + 1 if word == item[k] else 0 for k in range(len(item))]
            best = max(best, *length)
    return best


def test_longest_matches_of_repetitive_texts(spark):
    rng = random.Random(8)
    pick = lambda most: [rng.choice("aab") for _ in range(rng.randint(10, most))]
    items = [pick(40) for _ in range(6)] + [["a"] * 33, ["c"] * 12]
    texts = [pick(60) for _ in range(80)] + [["a"] * 50, ["a"] * 12 + ["c"] * 30, items[0] + ["b"] + items[1]]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string").coalesce(1)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    got = docs.select("text", find_benchmark_text(F.col("text"), benchmark)["longest"].alias("longest")).collect()
    for row in got:
        expected = _longest_shared(row["text"].split(" "), items)
        if expected >= 10:
            assert row["longest"] == expected


def test_very_long_matches_take_seconds(spark):
    """One word a few hundred thousand times, and an item of 100,000 words copied whole."""
    item = " ".join(f"w{k * 7919 % 50_021}" for k in range(100_000))
    texts = [(1, "spam " * 200_000), (2, "before " + item + " after"), (3, "spam and more")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "spam " * 5_000)], "item_id long, text string")
    began = time.monotonic()
    found = docs.select("doc_id", find_benchmark_text(F.col("text"), benchmark).alias("f")).select("doc_id", "f.*").collect()
    assert time.monotonic() - began < 60
    assert {r["doc_id"]: (r["spans"], r["items"], r["longest"]) for r in found} == {
        1: ([0, 200_000], ["2"], 5_000),
        2: ([1, 100_001], ["1"], 100_000),
        3: ([], [], 0),  # no whole window could begin there
    }


def test_empty_benchmark(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {tuple(r[0]) for r in docs.select(find_benchmark_text(F.col("text"), nothing)["spans"]).collect()} == {()}


def test_source_targets_share_out_the_excess():
    targets = source_targets([("b", 100), (None, 1000), ("a", 50)])
    # a (weight 5) and b (weight 2) are full at twice their size; the rest goes to the unnamed source.
    assert targets == [("a", 50, 100.0), ("b", 100, 200.0), (None, 1000, 1425.0)]
    assert source_targets([]) == []


def test_mix_follows_targets(spark):
    draw = random.Random(1)
    rows = [(i, sentences(i, draw.randrange(1, 60)), None, draw.choice("aaaab") if i % 7 else None, "r", "i") for i in range(900)]
    rows += odd_rows()[4:12]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix(docs).collect()
    assert sorted(r["size"] for r in got) == sorted(len(split_words(r[1])) for r in rows)
    taken, target = Counter(), {}
    for r in got:
        assert r["taken"] == r["size"] * r["repeats"] and 0 <= r["repeats"] <= 2
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.02 * t + 120 for s, t in target.items() if t > 500)
    assert sum(taken.values()) <= 1.5 * sum(r["size"] for r in got)
    assert sorted(map(str, mix(docs.repartition(3)).collect())) == sorted(map(str, got))
    assert mix(docs.limit(0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.filter("hash(key) % 9 = 0").union(spark.createDataFrame([(None,)], "key string"))
    cascade = Cascade.build(listed, universe)
    assert len(cascade.levels) > 1
    wrong = universe.filter(cascade.contains(F.col("key")) != F.expr("hash(key) % 9 = 0"))
    assert wrong.count() == 0


def test_url_verdicts(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    cases = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.com/en/?q=/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://bad.org#x/en": ("bad.org", "", None, "block"),
        "https://sub.bad.org/": ("sub.bad.org", "/", None, "block"),
        "https://notbad.org/": ("notbad.org", "/", None, "allow"),
        "https://notcom": ("notcom", "", None, "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, "https://notbad.org/"]
    pages = spark.createDataFrame([(i, u, "h", "k") for i, u in enumerate(urls)], "page_id long, url string, host string, keys string")
    got = judge_urls(pages, rules, spark.createDataFrame([("bad.org",), (None,)], "host string")).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[urls[r["id"]]]
    assert judge_urls(pages.limit(0), rules, pages.select("host").limit(0)).count() == 0
