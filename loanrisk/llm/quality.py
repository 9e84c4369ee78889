"""Text quality by a linear classifier over scaled n-gram indicators.

A text is the set of its byte n-grams, hashed into bins.  Each bin's indicator is
scaled by the log ratio of its counts in the two classes, as in naive Bayes,
and a hinge-loss model over the scaled indicators is fitted by dual coordinate
descent.  Blocks of labelled rows are fitted side by side and averaged; rows
kept apart turn margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store
from loanrisk.llm.words import mix, text_bytes, text_slices

BINS = 1 << 18
REPETITION_STEPS = 24
FEATURES = BINS + 25 * REPETITION_STEPS
ORDERS = (2, 4)
MAX_TRAINING_ROWS = 20_000
BLOCK_ROWS = 4_000
COST = 0.01
EPOCHS = 12


def _repetition(distinct: int, size: int) -> np.ndarray:
    """Indicators of how few distinct n-grams a text of this size has.

    The bins after the n-grams' own are told apart by the size's order of
    magnitude; a text that repeats itself more has more of them.
    """
    if not distinct:
        return np.zeros(0, np.int32)
    level = min(size.bit_length(), 24)
    steps = min(REPETITION_STEPS, int(3 * np.log2(len(ORDERS) * size / distinct)))
    return BINS + level * REPETITION_STEPS + np.arange(max(steps, 0), dtype=np.int32)


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct bins of each text's n-grams and its repetition; none for null and empty texts."""
    data, offsets = text_bytes(texts)
    for first, last in text_slices(offsets):
        lo, hi = int(offsets[first]), int(offsets[last])
        raw = data[lo:hi].astype(np.uint64)
        bins = []
        for order in ORDERS:
            code = np.full(max(0, len(raw) - order + 1), order, dtype=np.uint64)
            for k in range(order):
                code = (code << np.uint64(8)) | raw[k : k + len(code)]
            bins.append((mix(code) >> np.uint64(46)).astype(np.int32))
        for i in range(first, last):
            start, end = int(offsets[i]) - lo, int(offsets[i + 1]) - lo
            own = [b[start : max(start, end - order + 1)] for b, order in zip(bins, ORDERS, strict=True)]
            distinct = np.unique(np.concatenate(own))
            yield np.concatenate([distinct, _repetition(len(distinct), end - start)])


def log_count_ratio(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """log of each bin's smoothed share in the positive class over that in the negative."""
    positive, negative = positive + 1.0, negative + 1.0
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum())


def dual_coordinate_descent(
    sets: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = COST, epochs: int = EPOCHS
) -> np.ndarray:
    """Hinge-loss weights over `scale`d indicators, L2-regularised; the last weight is the bias.

    Each step solves exactly for one row's dual variable, within 0 and `cost`.
    """
    weights = np.zeros(len(scale) + 1)
    dual = np.zeros(len(sets))
    values = [scale[s] for s in sets]
    curvature = np.array([v @ v + 1.0 for v in values])
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(sets)):
            y, at, x = labels[i], sets[i], values[i]
            gradient = y * (weights[at] @ x + weights[-1]) - 1.0
            new = min(max(dual[i] - gradient / curvature[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * y
                weights[at] += step * x
                weights[-1] += step
                dual[i] = new
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A weight for each bin, scaling included, and the margin's logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margin = np.array([self.weights[s].sum(dtype=np.float64) for s in ngram_sets(texts)])
        return 1 / (1 + np.exp(-np.clip(self.slope * (margin + self.bias) + self.intercept, -50, 50)))


def _logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities, by Newton steps."""
    # Softened targets keep the curve finite when the classes don't overlap.
    up, down = good.sum(), (1 - good).sum()
    target = np.where(good == 1, (up + 1) / (up + 2), 1 / (down + 2))
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (curve - [1.0, 0.0]))
        curve -= np.clip(step, -2, 2)
    return float(max(curve[0], 1e-3)), float(curve[1])


def _training_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array(list(ngram_sets(batch.column(2))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], ["block", "good", "bins"])


def _bin_counts(table: pa.Table) -> pa.Table:
    good = table["good"].to_numpy()
    counts = [np.zeros(FEATURES, np.int64), np.zeros(FEATURES, np.int64)]
    for label, bins in zip(good, table["bins"], strict=True):
        counts[label][bins.values.to_numpy()] += 1
    return pa.table({"negative": [counts[0].tobytes()], "positive": [counts[1].tobytes()]})


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the classifier on at most `max_rows` labelled documents.

    Rows are chosen by a hash of the id; a fifth of them sets the probabilities.
    Rows with a null id or label teach nothing.  Without both classes, every
    text gets the share of good rows (one half if there are none).
    """
    chosen = (
        labels.select(
            labels[f"`{id_column}`"].alias("id"), (labels[f"`{label_column}`"] > 0).cast("int").alias("good")
        )
        .dropna()
        .withColumn("place", F.xxhash64(F.col("id").cast("string"), F.lit("quality")))
        .orderBy("place", "id", "good")
        .limit(max_rows)
    )
    blocks = -(-max_rows // BLOCK_ROWS)
    block = F.when(F.pmod("place", F.lit(5)) == 0, 0).otherwise(1 + F.pmod(F.shiftright("place", 8), F.lit(blocks)))
    rows = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text")).join(
        F.broadcast(chosen.select("id", "good", block.cast("int").alias("block"))), "id"
    )
    sets = store(
        rows.select("block", "good", "text").mapInArrow(_training_sets, "block int, good int, bins array<int>"), "quality"
    )
    size = {r["good"]: r["count"] for r in sets.groupBy("good").count().collect()}
    if len(size) < 2:
        share = float(next(iter(size))) if size else 0.5
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 0.0, float(np.log((share + 0.01) / (1.01 - share))))

    counted = sets.filter("block > 0").groupBy("block").applyInArrow(_bin_counts, "negative binary, positive binary")
    counts = np.zeros((2, FEATURES), np.int64)
    for r in counted.toLocalIterator():
        counts += [np.frombuffer(r["negative"], np.int64), np.frombuffer(r["positive"], np.int64)]
    scale = sets.sparkSession.sparkContext.broadcast(log_count_ratio(counts[1], counts[0]))

    def fit(table: pa.Table) -> pa.Table:
        bins = [b.values.to_numpy() for b in table["bins"]]
        weights = dual_coordinate_descent(bins, 2 * table["good"].to_numpy() - 1, scale.value)
        return pa.table({"rows": [len(bins)], "weights": [weights.tobytes()]})

    total, weights = 0, np.zeros(FEATURES + 1)
    fitted = sets.filter("block > 0").groupBy("block").applyInArrow(fit, "rows long, weights binary")
    for r in fitted.toLocalIterator():
        total += r["rows"]
        weights += r["rows"] * np.frombuffer(r["weights"])
    weights /= max(total, 1)
    combined, bias = (weights[:-1] * scale.value).astype(np.float32), float(weights[-1])

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = [float(combined[b.values.to_numpy()].sum(dtype=np.float64)) + bias for b in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(margin, pa.float64())], ["good", "margin"])

    apart = sets.filter("block = 0").select("good", "bins").mapInArrow(margins, "good int, margin double").collect()
    slope, intercept = _logistic_curve(np.array([r["margin"] for r in apart]), np.array([r["good"] for r in apart]))
    return QualityModel(combined, bias, slope, intercept)


def quality_score(text: Column, model: QualityModel, spark) -> Column:
    """The probability that a text is good, from 0 to 1; null reads as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probabilities(texts), pa.float64())

    return score(text)
