"""Personal data in text: fixed patterns, and weakly supervised further spans.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain
forms are found by exact patterns.  Other ways of writing them (`name (at) host
(dot) org`, national phone numbers, defanged addresses, oddly grouped cards) are
candidates.  Three labelers vote on every span: its shape, gazetteers of name
endings and number prefixes, and the words around it.  Expectation-maximisation
over how the votes agree estimates each labeler's reliability, and a logistic
classifier of spans, trained on the resulting probabilities, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

KINDS = ("email", "ip", "card", "phone")
ACCEPT = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins with a whole run of digits, so looking only there keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SPELLED_AT = re.compile(r"[\[({]\s?(?:at|AT|@)\s?[\])}]\s?")
_SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:\s?(?:[\[({]\s?(?:dot|DOT|\.)\s?[\])}]|\.)\s?[A-Za-z0-9-]{1,63}){1,4}")
_DEFANGED_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])")
_GROUPED_CARD = re.compile(r"(?<![0-9])[0-9]{4}(?:[./_ ][0-9]{4}){3}(?![0-9])")
_NATIONAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?![0-9-])")

# Common endings of mail hosts.
_NAME_ENDINGS = frozenset("at au be biz br ca ch cn com cz de dk edu es eu fi fr gov in info io it jp mil net nl no nz org pl pt ru se uk us".split())
_CONTEXT_CHARS = 40
_SUPPORTING = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|server|host|login|client|adresse|servidor)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|amex|payment|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell|telefon|téléphone|teléfono)\b", re.I),
}
_OPPOSING = re.compile(r"\b(?:version|release|isbn|issn|order|invoice|serial|part|model|build|section|article)\b", re.I)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(number: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(doubled) + sum(int(d) for d in number[-1::-2])) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in re.split(r"[^0-9]+", text)]
    return all(len(p) <= 3 and int(p or "0") <= 255 for p in parts)


def _is_card(text: str) -> bool:
    number = _digits(text)
    return 13 <= len(number) <= 19 and _luhn(number)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # neither a match nor a failed local part is read again
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that the exact patterns find, leftmost first per kind."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(m[0])]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def further_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans in other notations that overlap none of `taken`."""
    found = []
    for m in _SPELLED_AT.finditer(text):
        end = m.start() - (text[max(0, m.start() - 1)] == " ")
        name = end
        while name > 0 and text[name - 1] in _LOCAL:
            name -= 1
        if name < end and (domain := _SPELLED_DOMAIN.match(text, m.end())):
            found.append((0, name, domain.end()))
    found += [(1, *m.span()) for m in _DEFANGED_IP.finditer(text) if _is_ip(m[0])]
    found += [(2, *m.span()) for m in _GROUPED_CARD.finditer(text) if _is_card(m[0])]
    found += [(3, *m.span()) for m in _NATIONAL_PHONE.finditer(text)]
    covered = bytearray(len(text))
    for _, start, end in taken:
        covered[start:end] = b"\1" * (end - start)
    free = []
    for kind, start, end in found:
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            free.append((kind, start, end))
    return free


def _shape_vote(kind: int, span: str) -> int:
    """Does the span have the kind's usual length and grouping?"""
    number = _digits(span)
    if kind == 0:
        return 1 if 6 <= len(span) <= 80 else -1
    if kind == 1:
        return 1 if len(number) >= 6 else -1
    if kind == 2:
        return 1 if len(number) in (15, 16) else 0
    return 1 if 10 <= len(number) <= 13 else 0


def _gazetteer_vote(kind: int, span: str) -> int:
    """Is its ending or prefix one that is in use?"""
    number = _digits(span)
    if kind == 0:
        return 1 if re.split(r"[^A-Za-z0-9]+", span)[-1].lower() in _NAME_ENDINGS else -1
    if kind == 1:
        return -1 if number[0] == "0" else 1
    if kind == 2:
        return 1 if number[0] in "3456" else -1
    return -1 if span[0] != "+" and (number[0] in "01" or number[3] in "01") else 1


def _context_vote(kind: int, before: str) -> int:
    """Do the words before it speak for or against the kind?"""
    if _SUPPORTING[KINDS[kind]].search(before):
        return 1
    return -1 if _OPPOSING.search(before) else 0


def span_code(text: str, kind: int, start: int, end: int, plain: bool) -> int:
    """Kind, votes and notation in one number, of at most 4 * 27 * 2 values."""
    span, before = text[start:end], text[max(0, start - _CONTEXT_CHARS) : start]
    code = kind
    for vote in (_shape_vote(kind, span), _gazetteer_vote(kind, span), _context_vote(kind, before)):
        code = code * 3 + vote + 1
    return code * 2 + plain


def _read_code(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes (-1, 0, 1 for each labeler) and notation of codes."""
    plain, rest = codes % 2, codes // 2
    return rest // 27, np.stack([rest // 9 % 3, rest // 3 % 3, rest % 3], axis=1) - 1, plain


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns of one kind.

    Returns each pattern's probability of being real, and the chance of every
    vote of every labeler given a false (0) and a real (1) span.
    """
    real = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    chance = np.zeros((2, votes.shape[1], 3))
    for _ in range(rounds):
        weight = np.stack([(1 - real) * counts, real * counts])
        for z in range(2):
            for labeler in range(votes.shape[1]):
                # One earlier observation for each vote, two for the one that tells the truth.
                seen = np.bincount(votes[:, labeler] + 1, weights=weight[z], minlength=3) + [1 + (z == 0), 1, 1 + (z == 1)]
                chance[z, labeler] = seen / seen.sum()
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + sum(np.log(chance[:, k, votes[:, k] + 1]) for k in range(votes.shape[1]))
        real = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return real, chance


def _features(kinds: np.ndarray, votes: np.ndarray, plain: np.ndarray) -> np.ndarray:
    own_kind = np.eye(len(KINDS))[kinds]
    return np.concatenate([own_kind, votes == 1, votes == -1, plain[:, None]], axis=1).astype(float)


def train_span_classifier(features: np.ndarray, real: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights for soft targets, by Newton steps with a small ridge."""
    weights, share = np.zeros(features.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (share * (p - real)) + 1e-4 * weights
        hessian = (features * (share * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return weights


def accepted_codes(counts: dict[int, int], accept: float = ACCEPT) -> list[int]:
    """The codes that the trained classifier takes for personal data."""
    if not counts:
        return []
    codes, seen = np.array(sorted(counts)), np.array([counts[c] for c in sorted(counts)], dtype=float)
    kinds, votes, plain = _read_code(codes)
    real = np.zeros(len(codes))
    for kind in np.unique(kinds):
        own = kinds == kind
        real[own], _ = estimate_reliabilities(votes[own], seen[own])
    features = _features(kinds, votes, plain)
    score = 1 / (1 + np.exp(-features @ train_span_classifier(features, real, seen)))
    return [int(c) for c, s in zip(codes, score, strict=True) if s >= accept]


_SPANS = "array<struct<kind:int,start:int,end:int,code:int>>"


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for value in texts:
        text = value.as_py() or ""
        plain = plain_spans(text)
        other = further_candidates(text, plain)
        rows.append(
            {
                name: [
                    {"kind": k, "start": s, "end": e, "code": span_code(text, k, s, e, name == "plain")} for k, s, e in spans
                ]
                for name, spans in (("plain", plain), ("other", other))
            }
        )
    span = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end", "code")]))
    return pa.array(rows, pa.struct([("plain", span), ("other", span)]))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in whole texts; null reads as empty.

    Returns one row per input row: `id`, `plain` (spans of the exact patterns) and
    `spans` (these and the ones that the classifier adds), both sorted by kind
    and start.  A span has `kind` (its place in KINDS), `start` and `end` in code
    points, end exclusive.  The driver receives one count per vote pattern.
    """
    scan = F.arrow_udf(_scan, f"plain {_SPANS}, other {_SPANS}")
    found = docs.select(docs[f"`{id_column}`"].alias("id"), scan(docs[f"`{text_column}`"]).alias("found"))
    found = store(found.select("id", "found.*"), "personal-data")
    votes = found.select(F.explode(F.concat("plain", "other")).alias("span")).groupBy("span.code").count()
    accepted = accepted_codes({r["code"]: r["count"] for r in votes.collect()})
    added = F.filter("other", lambda s: s["code"].isin(accepted)) if accepted else F.filter("other", lambda s: F.lit(False))
    return found.select("id", _sorted(F.col("plain")).alias("plain"), _sorted(F.concat("plain", added)).alias("spans"))


def _sorted(spans):
    return F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def describe_spans(spans):
    """Spans as text: kind:start:end, comma-joined."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
