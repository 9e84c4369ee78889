"""Personal data, quality, languages and the language model: exact parts and held-out accuracy."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, odd_rows, sentences, split_words
from pyspark.sql import functions as F

from loanrisk.llm.language import identify_language, learn_languages
from loanrisk.llm.language_model import score_texts
from loanrisk.llm.personal_data import describe_spans, estimate_reliabilities, find_personal_data, further_candidates
from loanrisk.llm.quality import learn_quality, quality_score

# Addresses and numbers here are made up for the tests.
PLAIN = {
    "mail a.b@c.org, x@y and q@r.s_t@u.vw": "email:5:14,email:24:29,email:29:36",
    "é 1.2.3.4.5 and 300.1.1.1 and 10.0.0.255": "ip:2:9,ip:30:40",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "card:0:19",
    "+49 (30) 123-4567 and +1 2": "phone:0:17",
    "@" * 50 + "a@b.c": "email:50:55",
    "1" * 20_000: "",
    None: "",
    "": "",
}


def test_plain_spans_and_additions(spark):
    texts = [*PLAIN, *["Please call (212) 555-0142 today", "write to jo.doe (at) mail (dot) org"] * 20, *["phone +1 212 555 0100"] * 50]
    docs = spark.createDataFrame([(i, t, None, None, "r", "i") for i, t in enumerate(texts)], SCHEMA)
    got = {r["id"]: r for r in find_personal_data(docs).select("id", describe_spans("plain").alias("plain"), describe_spans("spans").alias("spans")).collect()}
    assert [got[i]["plain"] for i in range(len(PLAIN))] == list(PLAIN.values())
    assert all(set(filter(None, r["plain"].split(","))) <= set(r["spans"].split(",")) for r in got.values())
    assert got[len(PLAIN)]["spans"] == "phone:12:26"
    assert find_personal_data(docs.limit(0)).count() == 0


def test_further_spans_of_a_long_text():
    """Each is compared with its surroundings only, so a directory of numbers takes seconds."""
    text = "(212) 555-0142, " * 100_000 + "n" * 100 + " (at) mail (dot) org"
    began = time.monotonic()
    found = further_candidates(text, [(3, 0, 14)])
    assert time.monotonic() - began < 20
    assert len(found) == 100_000
    assert found[0] == (0, 1_600_000, len(text)) and found[1] == (3, 16, 30)


def test_reliabilities_tell_a_good_labeler_from_a_random_one():
    draw = np.random.default_rng(1)
    truth = draw.random(4000) < 0.4
    votes = np.stack([np.where(draw.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.5)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    real, chance = estimate_reliabilities(patterns, counts.astype(float))
    assert chance[1, 0, 2] > 0.85 and abs(chance[1, 2, 2] - 0.5) < 0.1
    assert all((p > 0.5) == (v[0] == 1) for p, v in zip(real, patterns, strict=True) if v[0] == v[1])


def test_quality_held_out(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        good = draw.random() < 0.7
        text = sentences(i, 40) if good else " ".join(w.upper() + "!!" for w in sentences(i, 40).split())
        rows.append((i, text, None, None, "r", "i"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows + odd_rows()[4:], SCHEMA)
    table = spark.createDataFrame(labels[:300] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = learn_quality(docs, table)
    scored = docs.withColumn("score", quality_score(F.col("text"), model, spark)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    held_out = [(r["score"] >= 0.5) == labels[r["doc_id"]][1] for r in scored[300:400]]
    assert np.mean(held_out) > 0.95
    untrained = learn_quality(docs, table.limit(0))
    assert docs.limit(3).select(quality_score(F.col("text"), untrained, spark)).distinct().count() == 1


def test_languages_held_out(spark):
    alphabets = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ung", "ker", "ein"], "cc": ["ño", "qui", "eaux", "çe"]}
    draw = random.Random(4)
    rows = []
    for i in range(240):
        language = list(alphabets)[i % 3]
        text = " ".join("".join(draw.choices(alphabets[language], k=3)) for _ in range(30))
        rows.append((i, text, language, None, "r", "i"))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = learn_languages(docs.filter("doc_id < 150"))
    odd = spark.createDataFrame([(900, None, None, None, "r", "i"), (901, "123 !? ² ½", None, None, "r", "i"), (902, "", None, None, "r", "i")], SCHEMA)
    got = docs.union(odd).select("doc_id", "lang", identify_language(F.col("text"), model).alias("f")).collect()
    assert np.mean([r["f"]["language"] == r["lang"] for r in got if 150 <= r["doc_id"] < 900]) > 0.98
    assert {tuple(r["f"]) for r in got if r["doc_id"] >= 900} == {("und", 0.0)}
    nothing = learn_languages(docs.limit(0))
    assert {r[0]["language"] for r in docs.limit(5).select(identify_language(F.col("text"), nothing)).collect()} == {"und"}


def test_common_openings_do_not_hide_the_language(spark):
    draw = random.Random(8)
    opening = " ".join(f"notice{i}" for i in range(200))
    letters = {"aa": "abcdefghij", "bb": "efghijklmn"}
    words = {c: ["".join(draw.choices(letters[c], k=draw.randint(3, 9))) for _ in range(300)] for c in letters}
    rows = [(i, f"{opening} " + " ".join(draw.choices(words[c], k=1500)), c) for i in range(60) for c in words]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(c, " ".join(draw.choices(words[c], k=20))) for c in words for _ in range(50)]
    found = identify_language(F.col("text"), model)["language"].alias("found")
    got = spark.createDataFrame(texts, "lang string, text string").select("lang", found).collect()
    assert np.mean([r["lang"] == r["found"] for r in got]) > 0.95


def test_long_texts_keep_their_margin(spark):
    """A text of some megabytes is as clearly in its language as a short one."""
    draw = random.Random(6)
    words = {c: ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(500)] for c, letters in {"aa": "abcdefghij", "bb": "efghijklmn"}.items()}
    rows = [(i, " ".join(draw.choices(words[c], k=200)), c) for i in range(40) for c in words]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(c, n, " ".join(draw.choices(words[c], k=n))) for c in words for n in (1000, 400_000)]
    found = identify_language(F.col("text"), model).alias("f")
    got = {(r["lang"], r["n"]): r["f"] for r in spark.createDataFrame(texts, "lang string, n long, text string").select("lang", "n", found).collect()}
    for c in words:
        assert got[c, 1000]["language"] == got[c, 400_000]["language"] == c
        assert got[c, 400_000]["margin"] > got[c, 1000]["margin"] / 4


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_word_counts_and_scores(spark, frequent):
    """Counts that are sent to tasks and counts that are joined give the same."""
    rows = odd_rows() + [(300 + i, "the cat sat on the mat", "en", "a", "r", "i") for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    trained = [r for r in rows if r[0] is not None and r[0] % 3]
    got = score_texts(docs, docs.filter("doc_id % 3 <> 0"), frequent=frequent).collect()
    counts = Counter(w for r in trained for w in [*split_words(r[1]), None])
    total, size = sum(counts.values()), len(counts)
    expected = Counter()
    for r in rows:
        tokens = [*split_words(r[1]), None]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (size + 1))) for t in tokens)
        expected[r[0], len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)] += 1
    assert Counter((r["id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == expected
    cat = [r for r in got if (r["id"] or 0) >= 300]
    assert all(r["base_score"] < r["score"] < 0 for r in cat)
    assert score_texts(docs, docs.limit(0)).count() == len(rows)
