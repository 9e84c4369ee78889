"""A hashed maximum-entropy language model over words.

The probability of a word is that of its class given the words before it, times
that of its place within the class, again given the words before, times that of the word among
those that share class and place.  Classes are word endings, which tell
languages and word forms apart; places are hashes of the word, so most frequent words have
one to themselves.  Softmaxes over hashed features of the context
(the word before, the two before, and the one before last alone) give class and place;
smoothed counts of the whole training corpus give the word.

The softmaxes are trained in rounds.  In each, every task adds up the gradient over
its share of that round's documents, the sums meet in a tree, and the driver
takes one step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store
from loanrisk.llm.words import Words, mix, words

# Classes, and places in each.
CLASSES = 16
BINS = 1 << 15
ROUNDS = 3
# Counts of this many most frequent words are sent to all tasks; the others are joined.
FREQUENT = 1 << 16
_END = np.uint64(0x656E64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TOKENS_AT_ONCE = 1 << 17


def tokens(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text followed by one end token: hashes, cells (class * CLASSES + place) and bounds."""
    bounds = found.bounds + np.arange(len(found.bounds))
    ends = np.zeros(bounds[-1], dtype=bool)
    ends[bounds[1:] - 1] = True
    hashes = np.full(bounds[-1], _END)
    hashes[~ends] = found.hashes
    cells = np.zeros(bounds[-1], dtype=np.int64)
    classes = 1 + (mix(found.endings.astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int64)
    cells[~ends] = classes * CLASSES + (mix(found.hashes ^ _STEP) % np.uint64(CLASSES)).astype(np.int64)
    return hashes, cells, bounds


def context_features(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Three features of each token: the word before, both words before, the one before last."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = [np.where(place >= k, np.roll(hashes, k), np.uint64(k)) for k in (1, 2)]
    return np.stack([before[0], before[0] * _STEP + before[1], before[1] ^ _STEP])


def choices(features: np.ndarray, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bins, bias row and outcome of each token's two choices: its class, then its place in it."""
    classes, places = np.divmod(cells, CLASSES)
    yield (mix(features) % np.uint64(BINS)).astype(np.int64), np.zeros(len(cells), np.int64), classes
    within = features + (classes + 1).astype(np.uint64) * _STEP
    yield (mix(within) % np.uint64(BINS)).astype(np.int64), classes + 1, places


def log_probabilities(weights: np.ndarray, bias: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Natural logs of the softmax over outcomes, one row per token."""
    scores = weights[bins[0]] + weights[bins[1]] + weights[bins[2]] + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _gradient(weights: np.ndarray, bias: np.ndarray, bins: np.ndarray, outcomes: np.ndarray, total: np.ndarray) -> None:
    """Add observed (total[0]) and expected (total[1]) outcomes of every bin."""
    expected = np.exp(log_probabilities(weights, bias, bins))
    for own in bins:
        total[0] += np.bincount(own * CLASSES + outcomes, minlength=BINS * CLASSES).reshape(BINS, CLASSES)
        order = np.argsort(own.astype(np.uint16), kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(own[order]) != 0]))
        total[1][own[order[first]]] += np.add.reduceat(expected[order], first, axis=0)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column(0)):
            hashes, cells, _ = tokens(found)
            token, first, count = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(token.view(np.int64)), pa.array(cells[first], pa.int32()), pa.array(count, pa.int64())],
                ["token", "cell", "count"],
            )


def add_gradients(found: Words, weights: np.ndarray, bias: np.ndarray, total: np.ndarray) -> None:
    """Add what the texts say about the weights of both choices."""
    hashes, cells, bounds = tokens(found)
    features = context_features(hashes, bounds)
    for k in range(0, len(hashes), _TOKENS_AT_ONCE):
        part = slice(k, k + _TOKENS_AT_ONCE)
        for choice, (bins, row, outcomes) in enumerate(choices(features[:, part], cells[part])):
            _gradient(weights[choice], bias[row], bins, outcomes, total[choice])


def improve(weights: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One preconditioned step; three features share each token, so each takes a third of it."""
    observed, expected = total[:, 0], total[:, 1]
    step = (observed - expected) / (3 * (expected + 0.05 * expected.sum(axis=2, keepdims=True) + 2.0))
    return (weights + np.clip(step, -2, 2)).astype(np.float32)


def outcome_bias(cell_counts: np.ndarray) -> np.ndarray:
    """Logs of each class's share (first row), then of each place's share within every class."""
    cells = cell_counts.reshape(CLASSES, CLASSES) + 0.5
    counts = np.concatenate([cells.sum(axis=1)[None], cells])
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def train_softmaxes(texts: DataFrame, bias: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Fit both softmaxes by `rounds` gradient steps.

    `texts` has columns `text` and `place`, a hash that deals every text to one round.
    """
    weights = np.zeros((2, BINS, CLASSES), dtype=np.float32)
    context = texts.sparkSession.sparkContext
    for number in range(rounds):
        shared = context.broadcast((weights, bias))

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, 2, BINS, CLASSES))
            for batch in batches:
                for found in words(batch.column(0)):
                    add_gradients(found, *shared.value, total)
            yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float32).tobytes()]})

        share = texts.filter(F.pmod("place", F.lit(rounds)) == number).select("text")
        sums = share.mapInArrow(add_up, "total binary").rdd.map(lambda r: np.frombuffer(r["total"], np.float32))
        zero = np.zeros(4 * BINS * CLASSES, np.float32)
        # Deep enough that the driver, like every task, adds up about 16 sums of 8 MB.
        depth = max(2, math.ceil(math.log(max(sums.getNumPartitions(), 1), 16)))
        weights = improve(weights, sums.treeAggregate(zero, np.add, np.add, depth).reshape(2, 2, BINS, CLASSES))
    return weights


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT
) -> DataFrame:
    """Train on `training` and score every text of `docs`; both have the same columns.

    Tokens are words between whitespace, A-Z lower-cased, and one end token per
    text.  Null texts read as empty.  Returns one row per input row: `id`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability by smoothed word counts alone) and `score` (log10
    probability by the model).  With nothing to train on, no token is known.

    Word counts cover the whole training corpus and grow with it.  The most
    frequent words' counts, `frequent` at most, go to all tasks; no other word
    holds a large share of the rows, so these are joined by word.
    """
    spark = docs.sparkSession
    texts = training.select(
        training[f"`{text_column}`"].alias("text"),
        F.xxhash64(training[f"`{id_column}`"].cast("string"), F.lit("round")).alias("place"),
    )
    counted = texts.select("text").mapInArrow(_count_tokens, "token long, cell int, count long")
    counts = store(counted.groupBy("token", "cell").agg(F.sum("count").alias("count")), "language-model")
    cell_sizes = np.zeros((2, CLASSES * CLASSES))
    for r in counts.groupBy("cell").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():
        cell_sizes[:, r["cell"]] = r["tokens"], r["words"]
    total, vocabulary = int(cell_sizes[0].sum()), int(cell_sizes[1].sum())

    top = counts.orderBy(F.desc("count"), "token").limit(frequent).select("token", "count").toPandas()
    known = np.array(top["token"], dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    bias = outcome_bias(cell_sizes[0])
    model = spark.sparkContext.broadcast(
        {
            "known": known[order],
            "logs": np.log10(np.array(top["count"], dtype=float)[order] + 0.5),
            "weights": train_softmaxes(texts, bias),
            "bias": bias,
            "cell_logs": np.log10(cell_sizes[0] + 0.5 * (cell_sizes[1] + 1)),
        }
    )
    source = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    kind = source.schema["id"].dataType.simpleString()
    rare = source.mapInArrow(lambda b: _rare_tokens(b, model), f"id {kind}, digest long, token long, times int")
    joined = rare.join(counts.select("token", "count"), "token", "left")
    # Rows that repeat id and text are counted by their rows that stand for no word.
    rare_sums = joined.groupBy(F.col("id").alias("rare_id"), F.col("digest").alias("rare_digest")).agg(
        F.count(F.when(F.col("times") == 0, 1)).alias("copies"),
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs"),
    )
    scored = source.mapInArrow(
        lambda b: _score(b, model), f"id {kind}, digest long, n_tokens long, known_here long, logs_here double, cell_logs double"
    )
    result = scored.join(
        rare_sums, F.col("id").eqNullSafe(F.col("rare_id")) & (F.col("digest") == F.col("rare_digest")), "left"
    )
    word_logs = F.col("logs_here") + F.coalesce(F.col("logs") / F.col("copies"), F.lit(0.0))
    return result.select(
        "id",
        "n_tokens",
        (F.col("known_here") + F.coalesce(F.col("known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (word_logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (vocabulary + 1)))).alias("base_score"),
        (word_logs + F.col("cell_logs")).alias("score"),
    )


def _look_up(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of hashes in the sorted table, and whether they are there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _rare_tokens(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Each text's words that aren't among the frequent ones, and one row that stands for none.

    The latter has `times` 0 and any number for a word, so that these rows spread over the join's tasks.
    """
    known = model.value["known"]
    for batch in batches:
        for found in words(batch.column(1)):
            hashes, _, bounds = tokens(found)
            _, frequent = _look_up(known, hashes)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[~frequent]
            token = hashes[~frequent]
            order = np.lexsort((token, text))
            text, token = text[order], token[order]
            first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (token[1:] != token[:-1])])) if len(text) else text
            times = np.diff(np.append(first, len(text)))
            texts = len(bounds) - 1
            rows = pa.array(np.concatenate([text[first], np.arange(texts)]) + found.first)
            spread = mix(np.arange(texts, dtype=np.uint64) + np.uint64(found.first) + hashes[0])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    batch.column(2).take(rows),
                    pa.array(np.concatenate([token[first], spread]).view(np.int64)),
                    pa.array(np.concatenate([times, np.zeros(texts, np.int64)]), pa.int32()),
                ],
                ["id", "digest", "token", "times"],
            )


def choice_logs(found: Words, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's class and place."""
    hashes, cells, bounds = tokens(found)
    features, result = context_features(hashes, bounds), np.zeros(len(hashes))
    for k in range(0, len(hashes), _TOKENS_AT_ONCE):
        part = slice(k, k + _TOKENS_AT_ONCE)
        for choice, (bins, row, outcomes) in enumerate(choices(features[:, part], cells[part])):
            logs = log_probabilities(weights[choice], bias[row], bins)
            result[part] += logs[np.arange(len(logs)), outcomes] / np.log(10)
    return result


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Sums over each text's tokens of everything but the rare words' counts."""
    known, logs, weights, bias, cell_logs = (model.value[k] for k in ("known", "logs", "weights", "bias", "cell_logs"))
    for batch in batches:
        for found in words(batch.column(1)):
            hashes, cells, bounds = tokens(found)
            cell_part = choice_logs(found, weights, bias) - cell_logs[cells]
            at, frequent = _look_up(known, hashes)
            word_part = np.where(frequent, logs[at], 0.0) if len(logs) else np.zeros(len(hashes))
            texts = found.last - found.first
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(found.first, texts),
                    batch.column(2).slice(found.first, texts),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(frequent.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(word_part, bounds[:-1])),
                    pa.array(np.add.reduceat(cell_part, bounds[:-1])),
                ],
                ["id", "digest", "n_tokens", "known_here", "logs_here", "cell_logs"],
            )
