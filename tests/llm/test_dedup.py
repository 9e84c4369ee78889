"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import SCHEMA, lower, odd_rows, sentences, split_words

from loanrisk.llm import exact_dedup, near_dedup, repeated_text
from loanrisk.llm.components import connected_components
from loanrisk.llm.exact_dedup import mark_copies
from loanrisk.llm.near_dedup import near_duplicates
from loanrisk.llm.repeated_text import remove_repeated_text
from loanrisk.llm.suffix_sort import SuffixArray


@pytest.mark.parametrize("hot_share", [1000, 4])
def test_exact_copies(spark, monkeypatch, hot_share):
    """With a low share, common texts are sorted in pieces and merged."""
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", hot_share)
    rows = odd_rows() + [(100 + i, "Same", "en", "a", "r", "i") for i in range(40)]
    got = mark_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    assert len(got) == len(rows)
    kept = Counter()
    for r in got:
        text = lower(r["row"]["text"])
        ids = groups[text]
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert r["group_size"] == len(ids)
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        kept[text] += r["kept"]
        assert not r["kept"] or r["id"] == r["keep_id"]
    assert set(kept.values()) == {1}


def _components(rows):
    """Union-find over all pairs."""
    sets = defaultdict(list)
    for i, text, *_ in rows:
        words = split_words(text)
        if i is not None and words:
            sets[i].append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))})
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and any(100 * len(s & t) >= 75 * len(s | t) for s in sets[a] for t in sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("piece_rows", [20_000, 8])
def test_near_duplicates(spark, monkeypatch, piece_rows):
    """With small pieces, large buckets are searched in pairs of halves."""
    monkeypatch.setattr(near_dedup, "PIECE_ROWS", piece_rows)
    draw = random.Random(9)
    rows = odd_rows()
    base = sentences(20, 150).split(" ")
    for i in range(60):  # one large group of near copies
        words = list(base)
        words[draw.randrange(150)] = f"edit{i}"
        rows.append((200 + i, " ".join(words), "en", "a", "r", "i"))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = _components(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r["component_id"] == expected.get(r["id"], r["id"])
        assert r["kept"] == (r["component_id"] == r["id"])
    assert {r["id"]: r["n_shingles"] for r in got}[9] == 1


def test_links_are_joined_apart_from_their_verification(spark, monkeypatch):
    """A task with two Python steps would start, and keep, two workers."""
    plans = []

    def joined(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return connected_components(links)

    monkeypatch.setattr(near_dedup, "connected_components", joined)
    assert near_duplicates(spark.createDataFrame(odd_rows(), SCHEMA)).count() == len(odd_rows())
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(500, 400), (400, 500), (7, 7)]
    random.Random(3).shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()
    assert sorted(map(tuple, got)) == [(i, 1) for i in range(1, 201)] + [(400, 400), (500, 400)]


def _without_repeats(rows):
    """Place of the first occurrence of every 100-byte string, then what each document keeps."""
    texts = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    first, result = {}, {}
    for i in sorted(texts):
        text, gone = texts[i], np.zeros(len(texts[i]), bool)
        for k in range(len(text) - 99):
            if first.setdefault(text[k : k + 100], (i, k)) != (i, k):
                gone[k : k + 100] = True
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
        result[i] = len(text), int(gone.sum()), spans, bytes(np.frombuffer(text, np.uint8)[~gone])
    return result


@pytest.mark.parametrize("most_segments", [20_000, 2])
def test_repeated_text(spark, monkeypatch, most_segments):
    """With a low limit, strings around common anchors are compared by digest."""
    monkeypatch.setattr(repeated_text, "MOST_SEGMENTS", most_segments)
    passage = sentences(30, 25)
    rows = odd_rows() + [(50 + i, f"{sentences(60 + i, 20)} {passage} {i}é\0", "en", "a", "r", "i") for i in range(12)]
    got = remove_repeated_text(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = _without_repeats(rows)
    assert len(got) == len(rows)
    for r in got:
        if r["id"] is None:
            assert r["n_removed"] == 0
        else:
            assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == expected[r["id"]]


def test_places_of_a_common_line_are_not_gathered(spark, monkeypatch):
    """A line that stands in other surroundings each time is removed without sorting all of its places together."""
    monkeypatch.setattr(repeated_text, "MOST_SEGMENTS", 5)
    sort = repeated_text._sort_segments

    def bounded(batches):
        def watched():
            rows = Counter()
            for batch in batches:
                rows.update(batch.column(0).to_pylist())
                assert max(rows.values(), default=0) <= 5
                yield batch

        yield from sort(watched())

    monkeypatch.setattr(repeated_text, "_sort_segments", bounded)
    line = sentences(31, 25)[:120]
    rows = [(i, f"{sentences(100 + i, 30)}{line}{sentences(200 + i, 30)}") for i in range(40)]
    got = remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = _without_repeats(rows)
    assert {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected
    assert [r["n_removed"] >= 120 for r in sorted(got)] == [False] + [True] * 39


def test_suffix_array_order():
    draw = random.Random(5)
    for _ in range(100):
        segments = [bytes(draw.choice(b"ab\0\xff") for _ in range(draw.randrange(30))) for _ in range(1 + draw.randrange(9))]
        array = SuffixArray([*segments, b"a" * 20], 8)
        text = [x for s in [*segments, b"a" * 20] for x in [*(b + 1 for b in s), 0]]
        whole = [p for p in array.suffixes if 0 not in text[p : p + 8] and p + 8 <= len(text)]
        keys = [text[p : p + 8] for p in whole]
        assert sorted(array.suffixes) == list(range(len(text)))
        assert keys == sorted(keys)
        assert array.equal_neighbours(np.array(whole)).tolist() == [k > 0 and keys[k] == keys[k - 1] for k in range(len(keys))]


@pytest.mark.parametrize("operator", [mark_copies, near_duplicates, remove_repeated_text])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("piece_rows", [20_000, 30])
@pytest.mark.parametrize("length", [120, near_dedup.SAMPLE * 3 // 2])
def test_large_group_around_the_threshold(spark, monkeypatch, length, piece_rows):
    """Variants of one text whose pairs lie on both sides of the threshold; samples of the longer ones are partial."""
    monkeypatch.setattr(near_dedup, "PIECE_ROWS", piece_rows)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(length)]
    rows = []
    for i in range(150):
        text = list(base)
        for _ in range(draw.randint(0, length // 20)):
            text[draw.randrange(length)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(text), "en", "a", 0, ""))
    frame = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")
    want = _components(rows)
    assert 1 < len(set(want.values())) < 150
    assert {r["id"]: r["component_id"] for r in near_duplicates(frame).collect()} == want


def test_pages_on_one_template_are_searched_in_bounded_groups(spark, monkeypatch):
    """Pages that share half of their text share buckets, but hardly any are near copies."""
    monkeypatch.setattr(near_dedup, "PIECE_ROWS", 40)
    search, largest = near_dedup._search_buckets, []

    def measured(members):
        keys = [c for c in ("bucket", "piece", "other") if c in members.columns]
        largest.append(members.groupBy(keys).count().agg({"count": "max"}).first()[0])
        return search(members)

    monkeypatch.setattr(near_dedup, "_search_buckets", measured)
    template = " ".join(f"t{i}" for i in range(200))
    rows = [(i, f"{template} " + " ".join(f"p{i}x{k}" for k in range(70))) for i in range(300)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["kept"] for r in got)
    assert max(largest) <= 2 * 40
