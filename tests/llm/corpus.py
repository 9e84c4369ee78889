"""Small invented corpora with odd rows, made up for the tests."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, row string, id string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def sentences(seed: int, count: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}x" for _ in range(count))


def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, near copies, repeated rows; `row` and `id` are clashing names."""
    base = sentences(1, 120)
    words = base.split(" ")
    near = " ".join([*words[:60], "changed", *words[61:]])
    far = " ".join([*words[:40], *sentences(2, 80).split(" ")])
    long = sentences(3, 30_000)
    texts = [base, base.upper(), near, far, None, "", None, "", " \t\n", "one two", "One two", "été Été", "ÉTÉ été", long]
    texts += [near + " tail", sentences(4, 50), sentences(5, 50) + " " + base, "x" * 5000, "ab" * 400, "one two three four five"]
    rows = [(i, t, ["en", None, "fr"][i % 3], ["b", None, "a", "é"][i % 4], "r", "i") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[3], (None, base, None, None, None, None), (None, None, None, None, None, None)]
