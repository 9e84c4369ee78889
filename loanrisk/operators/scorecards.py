"""Published linear scorecards.

A scorecard is a list of `(term, weight)` rows: the `intercept` and weights of
named features; a feature it does not list contributes nothing.  Scorecards
form a catalogue of fixed size, so they are read to the driver and turned into column expressions: scoring every loan with every scorecard
is then one generator in the feature scan, with no join.  Many scorecards are
scored in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.scoring import linear_score, predicted_class, probability
from loanrisk.layout import LOAN_KEY

# Scorecards scored by one generator; larger catalogues are processed in chunks.
SCORECARDS_PER_PASS = 64


@dataclass(frozen=True)
class Scorecard:
    scorecard_id: str
    intercept: float
    weights: tuple[tuple[str, float], ...]

    def score(self):
        return linear_score(dict(self.weights), self.intercept)


def load_scorecards(scorecards: DataFrame, ids: Sequence[str] | None = None) -> list[Scorecard]:
    """Read scorecard rows (`scorecard_id, term, weight`) into `Scorecard`s.

    The catalogue lists what people have published; it doesn't grow with the loans.
    """
    rows_df = scorecards.select("scorecard_id", "term", "weight")
    if ids is not None:
        rows_df = rows_df.where(F.col("scorecard_id").isin(*ids))
    rows = rows_df.distinct().collect()
    cards: dict[str, dict[str, float]] = {}
    for r in rows:
        cards.setdefault(r["scorecard_id"], {})[r["term"]] = float(r["weight"])
    out = []
    for sid in sorted(cards):
        terms = cards[sid]
        intercept = terms.pop("intercept", 0.0)
        out.append(Scorecard(sid, intercept, tuple(sorted(terms.items()))))
    return out


def score_with_scorecards(
    features: DataFrame, cards: Sequence[Scorecard], keep: Sequence[str] = (LOAN_KEY,)
) -> DataFrame:
    """One row per feature row and scorecard: score, probability and prediction."""
    parts = []
    for start in range(0, len(cards), SCORECARDS_PER_PASS):
        chunk = cards[start : start + SCORECARDS_PER_PASS]
        scored = F.inline(
            F.array(
                *[
                    F.struct(F.lit(c.scorecard_id).alias("scorecard_id"), c.score().alias("score"))
                    for c in chunk
                ]
            )
        )
        parts.append(features.select(*keep, scored))
    if not parts:
        raise ValueError("no scorecards to score with")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns(
        {"probability": probability(F.col("score")), "prediction": predicted_class(F.col("score"))}
    )


def refusal_reasons(features: DataFrame, cards: Sequence[Scorecard], most: int = 4) -> DataFrame:
    """Why each scorecard predicts default for a loan: its costliest terms.

    A term's `points` are what the loan's value adds to the score compared with the best
    value that any of `features` has.  Returns up to `most` terms with points above 0 for
    every feature row and scorecard that predicts default, ranked from 1; equal points go by
    term.  `features` is read twice, so it should be a stored table.
    """
    names = sorted({name for card in cards for name, _ in card.weights})
    extremes = features.agg(*[f(n).cast("double").alias(f"{k}_{n}") for n in names for k, f in (("min", F.min), ("max", F.max))]).first()
    refused = []
    for card in cards:
        points = []
        for name, weight in card.weights:
            best = extremes[f"{'min' if weight >= 0 else 'max'}_{name}"]
            if best is not None:
                cost = F.lit(weight) * F.col(name).cast("double") - F.lit(weight * best)
                points.append(F.struct((-cost).alias("saved"), F.lit(name).alias("term")))
        if points:
            ranked = F.slice(F.array_sort(F.filter(F.array(*points), lambda p: p["saved"] < 0)), 1, most)
            refused.append(
                F.struct(F.lit(card.scorecard_id).alias("scorecard_id"), F.when(card.score() > 0, ranked).alias("reasons"))
            )
    if not refused:
        raise ValueError("no scorecards to explain")
    rows = features.select(LOAN_KEY, F.inline(F.array(*refused)))
    placed = rows.select(LOAN_KEY, "scorecard_id", F.posexplode("reasons").alias("place", "reason"))
    return placed.select(
        LOAN_KEY,
        "scorecard_id",
        (F.col("place") + 1).alias("reason_rank"),
        F.col("reason.term").alias("term"),
        (-F.col("reason.saved")).alias("points"),
    )
