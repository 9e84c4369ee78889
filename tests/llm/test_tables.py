"""Every corpus query and pipeline stage over whole tables, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from corpus import lower, split_words
from test_dedup import _components, _without_repeats

import corpus_pipeline
from loanrisk.llm import queries
from loanrisk.llm.storage import store

_ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]


def _fold(name: int) -> int:
    return crc32(str(name).encode()) % 5


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _spans(pattern: str, text: str, valid) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if valid(m[0])]


def _luhn(number: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", number)]
    total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


def test_personal_data(spark, odd_dir, documents):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    expected = {}
    for name, text, *_ in documents:
        found = {kind: _spans(pattern, text or "", valid) for kind, (pattern, valid) in kinds.items()}
        plain = [f"{kind}:{a}:{b}" for kind, spans in found.items() for a, b in spans]
        expected[name] = (*map(len, found.values()), _sha(",".join(plain))), set(plain)
    got = queries.document_personal_data(spark, odd_dir).collect()
    assert len(got) == len(documents)
    for r in got:
        assert tuple(r)[1:6] == expected[r["doc_id"]][0]
        assert expected[r["doc_id"]][1] <= set(r["spans"].split(","))
    assert sum(sum(tuple(r)[1:5]) for r in got) > 50


def test_quality(spark, odd_dir, documents, tmp_path):
    """Labels of the held-out fold only judge: with all of them turned, scores stay."""
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    known = {r["doc_id"]: r["quality"] for r in labels.collect()}
    got = {r["doc_id"]: r for r in queries.document_quality(spark, odd_dir).collect()}
    assert set(got) == {d[0] for d in documents}
    assert all(r["held_out"] == (_fold(i) == 0) and r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for i, r in got.items())
    right = [got[i]["predicted"] == q for i, q in known.items() if i in got and q is not None and _fold(i) == 0]
    assert len(right) > 30 and np.mean(right) > 0.85

    turned = [(i, q if q is None or _fold(i) else 1 - q) for i, q in known.items()]
    spark.createDataFrame(turned, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{odd_dir}/documents.parquet")
    again = {r["doc_id"]: r["score"] for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r["score"] for i, r in got.items()}, abs=1e-6)


def test_near_copies(spark, odd_dir, documents):
    expected, sizes = _components(documents), {}
    for name, text, *_ in documents:
        words = split_words(text)
        sizes[name] = len({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}) if words else 0
    for r in queries.near_copies(spark, odd_dir).collect():
        assert r["component_id"] == expected.get(r["doc_id"], r["doc_id"])
        assert r["kept"] == (r["component_id"] == r["doc_id"])
        assert r["n_shingles"] == sizes[r["doc_id"]]
    assert len(set(expected.values())) < len(expected)


def test_exact_copies(spark, odd_dir, documents):
    groups = defaultdict(list)
    for name, text, *_ in documents:
        groups[lower(text)].append(name)
    expected = Counter((i, max(g), len(g), i == max(g), _sha(t)) for t, g in groups.items() for i in g)
    assert Counter(map(tuple, queries.exact_copies(spark, odd_dir).collect())) == expected


def _targets(sizes: dict) -> dict:
    """Shares of 150 percent by weight, each at most twice its source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, targets, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        left, weight = total - sum(2 * sizes[s] for s in full), sum(w for s, w in weights.items() if s not in full)
        targets = {s: 2.0 * sizes[s] if s in full else left * w / weight for s, w in weights.items()}
        over = {s for s, t in targets.items() if s not in full and t > 2 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_source_mix(spark, odd_dir, documents):
    sizes, source_of, totals = {}, {}, Counter()
    for name, text, _, source in documents:
        sizes[name], source_of[name] = len(split_words(text)), source
        totals[source] += len(split_words(text))
    targets, taken = _targets(totals), Counter()
    for r in queries.source_mix(spark, odd_dir).collect():
        source = source_of[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], totals[source])
        assert r["target"] == pytest.approx(targets[source]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    longest = max(sizes.values())
    assert all(abs(taken[s] - t) <= longest for s, t in targets.items())


def test_url_verdicts_of_the_table(spark, odd_dir):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect()}
    verdicts = Counter()
    for r in queries.url_verdicts(spark, odd_dir).collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r["page_id"]] or "")
        host, path = (lower(match[1]), match[2]) if match else ("", "")
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        rule, verdict = max(fitting)[1:] if fitting else (None, None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        listed = any(term in host for term in queries.UNWANTED_HOST_TERMS)
        assert r["verdict"] == (verdict or ("block" if listed else "allow"))
        verdicts[r["verdict"]] += 1
    assert len(verdicts) == 2


def test_languages(spark, odd_dir, documents):
    known = {d[0]: d for d in documents}
    got = queries.document_languages(spark, odd_dir).collect()
    right = []
    for r in got:
        _, text, language, _ = known[r["doc_id"]]
        assert r["held_out"] == (_fold(r["doc_id"]) == 0) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        if r["held_out"] and language and r["lang_pred"] != "und":
            right.append(r["lang_pred"] == language)
    assert len(got) == len(documents) and np.mean(right) > 0.9


def test_text_probabilities(spark, odd_dir, documents):
    counts = Counter(t for i, text, *_ in documents if _fold(i) != 1 for t in [*split_words(text), None])
    total, size = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in queries.text_probabilities(spark, odd_dir).collect()}
    gains = []
    for name, text, *_ in documents:
        tokens, r = [*split_words(text), None], got[name]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (size + 1))) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r["held_out"] == (_fold(name) == 1) and r["base_score"] == pytest.approx(base) and r["score"] < 0
        if r["held_out"]:
            gains.append((r["score"] - base) / len(tokens))
    assert np.mean(gains) > 0


def test_repeated_passages(spark, odd_dir, documents):
    expected = {i: (n, gone, spans, _sha(kept)) for i, (n, gone, spans, kept) in _without_repeats(documents).items()}
    got = queries.repeated_passages(spark, odd_dir).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected


def _benchmark_hits(spark, tables_dir, documents) -> dict:
    """Words, hit words and items of each document."""
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text").collect():
        words = _ITEM_WORD.findall(lower(r["text"]))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k : k + size])].add(str(r["item_id"]))
    found = {}
    for name, text, *_ in documents:
        words, hit, items = _ITEM_WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if match := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= match
        found[name] = len(words), len(hit), sorted(items)
    return found


def test_benchmark_leaks(spark, odd_dir, documents):
    found = _benchmark_hits(spark, odd_dir, documents)
    expected = {i: (n, hit, len(items), _sha(",".join(items)), hit > 0) for i, (n, hit, items) in found.items()}
    assert {r["doc_id"]: tuple(r)[1:6] for r in queries.benchmark_leaks(spark, odd_dir).collect()} == expected
    assert sum(e[1] > 0 for e in expected.values()) > 3


def test_pipeline_stages(spark, odd_dir):
    """Each stage keeps what it should of its own input, with columns whose names the stages use themselves."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.selectExpr("*", "doc_id AS id", "0 AS digest", "'x' AS finish", "1 AS repeats", "text AS row")
    for name, stage in corpus_pipeline.STAGES:
        before = [tuple(r) for r in docs.select("doc_id", "text", "lang", "source").collect()]
        result = store(stage(spark, docs, odd_dir), f"test-{name}")
        kept = Counter(r["doc_id"] for r in result.collect())
        if name == "language":
            lettered = {i for i, text, *_ in before if any(c.isalpha() for c in text or "")}
            assert set(kept) <= lettered and len(kept) > 0.97 * len(lettered)
        elif name == "exact_dedup":
            last = {lower(text): i for i, text, *_ in sorted(before, key=lambda r: r[0])}
            assert kept == Counter(last.values())
        elif name == "near_dedup":
            groups = _components(before)
            assert kept == Counter(i for i, *_ in before if groups.get(i, i) == i)
        elif name == "decontamination":
            hits = _benchmark_hits(spark, odd_dir, before)
            assert kept == Counter(i for i, *_ in before if not hits[i][1])
        else:
            sizes, totals, taken = {i: len(split_words(t)) for i, t, *_ in before}, Counter(), Counter()
            for i, _, _, source in before:
                totals[source] += sizes[i]
                taken[source] += sizes[i] * kept[i]
            assert max(kept.values()) <= 2
            assert all(abs(taken[s] - t) <= max(sizes.values()) for s, t in _targets(totals).items())
            assert set(docs.columns) <= set(result.columns) and "reading" in result.columns
            break
        assert result.columns == docs.columns
        docs = result


def test_pipeline_of_nothing(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
