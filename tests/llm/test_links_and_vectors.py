"""The shingle join, spelling variants and whitening against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, odd_rows, sentences, split_words

from loanrisk.llm import queries, shingle_join, spelling, whitening
from loanrisk.llm.bidiagonal import strongest_directions
from loanrisk.llm.shingle_join import similar_sets
from loanrisk.llm.spelling import spelling_variants
from loanrisk.llm.whitening import whiten


def _shingles(text: str | None) -> frozenset:
    words = split_words(text)
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def _smallest_linked(rows: list[tuple]) -> list[tuple]:
    """(id, set size, smallest linked id) of each row, from all pairs."""
    sets = [_shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and root[i] != root[j] and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for r, row in zip(root, rows, strict=True):
        least[r] = min((i for i in (least.get(r), row[0]) if i is not None), default=None)
    return [(row[0], len(s), least[r]) for r, row, s in zip(root, rows, sets, strict=True)]


@pytest.mark.parametrize("block_shingles", [250_000, 1500])
def test_shingle_join(spark, monkeypatch, block_shingles):
    """With small blocks, large groups are searched in parts."""
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block_shingles)
    draw = random.Random(5)
    rows = odd_rows()
    for group, size in enumerate((70, 25)):  # copies whose similarity lies around the threshold
        base = sentences(30 + group, 150).split(" ")
        for i in range(size):
            words = list(base)
            for at in draw.sample(range(150), draw.choice([1, 2, 3, 4])):
                words[at] = f"edit{draw.randrange(10**6)}"
            rows.append((200 + 100 * group + i, " ".join(words), "en", "a", "r", "i"))
    licence = sentences(50, 60)
    rows += [(400 + i, f"{sentences(60 + i, 40 + i)} {licence}", "en", "a", "r", "i") for i in range(40)]
    rows += [(500 + i, " ".join(["w"] * (i + 1)), "en", "a", "r", "i") for i in range(12)]
    got = similar_sets(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = _smallest_linked(rows)
    assert len({c for _, _, c in expected}) > 80
    assert Counter(map(tuple, got)) == Counter(expected)


def test_shingle_join_of_nothing(spark):
    assert similar_sets(spark.createDataFrame([], SCHEMA)).collect() == []


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _spellings(rows: list[tuple]) -> set[tuple]:
    """Every column of every word, from all pairs of words."""
    counts: Counter[str] = Counter()
    for name, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            checksum = zlib.crc32(f"{'' if name is None else name}:{run}".encode())
            if checksum % 199 == 0:
                run = run[: checksum % len(run)] + run[checksum % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {}
    for word, n in words.items():
        near[word] = sorted((-words[other], other) for other in words if _near(word, other))
        if near[word] and -near[word][0][0] >= 5 * n:
            forms[word] = near[word][0][1]
    found = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.add((word, form, root, n, len(near[word]), words.get(form)))
    return found


def test_words_in_small_tiles(monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 3)
    draw = random.Random(6)
    by_length = {n: sorted({"".join(draw.choice("abc") for _ in range(n)) for _ in range(40)}) for n in (6, 7)}
    short, long = (spelling._Length(words, [5] * len(words)) for words in by_length.values())
    for a, b in ((short, short), (short, long)):
        found = [(a.words[i], b.words[j]) for left, right in spelling._near_in(a, b) for i, j in zip(left, right, strict=True)]
        expected = {(v, w) for v in a.words for w in b.words if _near(v, w) and (a is not b or v < w)}
        assert len(found) == len(set(found))
        assert set(found) == expected


def test_spelling_variants(spark):
    draw = random.Random(8)
    letters = "abé×"
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(5, 10))) for _ in range(120)]
    words += ["colour", "color", "colours", "colouurs", "cölour", "Colour", "COLOUR", "aaaaaa", "aaaaaaa", "abcdefg", "bacdefg"]
    words += ["x" * 3000, "x" * 3001, "straße", "STRASSE"]
    words += ["chainaa"] * 10 + ["chainba"] * 2
    rows = []
    for i in range(60):
        text = " ".join(w for k, w in enumerate(words) for _ in range(draw.randrange(1 + 5 ** (k % 4)) // 6))
        rows.append((i, text))
    rows += [(i, "chainbb " * 5) for i in range(2)] + [(i, "chainba " * 30) for i in range(60)] + [(i, "chainaa " * 300) for i in range(60)]
    rows += [(None, "colour colour null"), (70, None), (71, ""), (71, "colour 1colours2"), (71, "colour 1colours2")]
    got = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = _spellings(rows)
    assert len(got) == len(expected) > 50
    assert {tuple(r) for r in got} == expected
    assert any(r["root"] not in (r["word"], r["form"]) for r in got)


def test_spelling_variants_of_the_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = queries.word_spellings(spark, small_dir).collect()
    assert {tuple(r) for r in got} == _spellings([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_overlapping_documents_of_the_table(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, queries.overlapping_documents(spark, odd_dir).collect())) == Counter(_smallest_linked(rows))


def _check_whitened(got: list, rows: list[tuple], components: int = 4) -> None:
    usable = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows]
    fit = np.array(sorted({tuple(x.tolist()) for _, x in usable}))
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (fit - sums / n).T @ (fit - sums / n) / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == len(usable) * components
    by_row = Counter()
    for i, x in usable:
        deviation = int(((n * x - sums) ** 2).sum())
        for k in range(components):
            by_row[i, k + 1, deviation, round(abs(float((x - sums / n) @ vectors[:, k]) / values[k] ** 0.5), 7)] += 1
    found = Counter((r["id"], r["component"], r["deviation"], round(abs(r["whitened"]), 7)) for r in got)
    assert found == by_row
    for r in got:
        assert r["n"] == n
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_whitening(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    draw = np.random.default_rng(4)
    scales = np.array([3, 2, 1, 0.5, 0.2, 0.1, 0.0])
    vectors = (draw.standard_normal((300, 7)) * scales + 0.3).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5, vectors[5]), (900, vectors[5]), (None, vectors[6])]
    odd = [(901, None), (902, [None] + vectors[0][1:]), (903, [float("nan")] * 7), (904, [float("inf")] * 7), (905, []), (906, [1.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, embedding array<double>, id string, n int")
    _check_whitened(whiten(table.repartition(9)).collect(), rows)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    one = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 4.0])], schema)).collect()
    assert sorted((r["id"], r["component"], round(abs(r["whitened"]), 9), r["explained"]) for r in one) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
    huge = whiten(spark.createDataFrame([(1, [1e30, 2.0]), (2, [0.0, 4.0])], schema)).collect()
    assert {r["deviation"] for r in huge} == {None}


def test_whitened_embeddings_of_the_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect() if r["embedding"] and None not in r["embedding"]]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all()]
    _check_whitened(queries.whitened_embeddings(spark, odd_dir).withColumnRenamed("vec_id", "id").collect(), rows)


@pytest.mark.parametrize("spread", [[5.0] * 6 + [1.0] * 14, [5 + 1e-9 * i for i in range(6)] + [1.0] * 14, [10.0**-i for i in range(20)]])
def test_directions_of_equal_and_close_values(spread):
    draw = np.random.default_rng(2)
    left, right = (np.linalg.qr(draw.standard_normal((20, 20)))[0] for _ in range(2))
    matrix = (left * np.array(spread)) @ right
    values, vectors, total = strongest_directions(matrix, 4)
    assert np.allclose(values, np.sort(np.square(spread))[::-1][:4], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-11)
    assert total == pytest.approx(np.square(spread).sum())
