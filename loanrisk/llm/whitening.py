"""Whitening of embeddings: projections on their strongest directions, each with variance 1."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.bidiagonal import strongest_directions
from loanrisk.llm.storage import store

# Entries are rounded down to multiples of 1 / GRID, so that sums over them are exact.
GRID = 256
COMPONENTS = 4
# Triangular factors that one task merges.
MERGED = 32
_BLOCK_ROWS = 4096
_LONG = 2**63 - 1


def _matrix(column: pa.ListArray) -> np.ndarray:
    """The column's lists, all of one length, as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _centred(x: np.ndarray, count: int, sums: list[int]) -> tuple[np.ndarray, list[int | None]]:
    """Exact `count * x - sums`, rounded once to floating point, and its squared
    length per row, which is None beyond 64 bits."""
    largest = count * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) + max(map(abs, sums), default=0)
    if x.shape[1] * largest**2 <= _LONG:
        centred = count * x - np.array(sums, dtype=np.int64)
        return centred.astype(float), (centred**2).sum(axis=1).tolist()
    wide = count * x.astype(object) - np.array(sums, dtype=object)
    return wide.astype(float), [s if s <= _LONG else None for s in (wide**2).sum(axis=1).tolist()]


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | int = 0
    for batch in batches:
        x = _matrix(batch.column(0))
        if len(x):
            safe = len(x) * max(abs(int(x.min())), abs(int(x.max()))) <= _LONG
            sums = x.sum(axis=0) if safe else x.astype(object).sum(axis=0)
            total = total + np.concatenate([[len(x)], sums.astype(object)])
    values = [] if isinstance(total, int) else total.tolist()
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(values)), pa.int32()), pa.array(values, pa.decimal128(38, 0))], ["place", "value"]
    )


def _triangle(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The triangular factor of all rows, updated block by block."""
    triangle = None
    for rows in batches:
        for start in range(0, len(rows), _BLOCK_ROWS):
            block = rows[start : start + _BLOCK_ROWS]
            triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
    rows = [] if triangle is None else list(triangle)
    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])


def _triangular_factor(fit: DataFrame, length: int, count: int, sums: list[int]) -> np.ndarray:
    """R of a QR factorisation of the centred vectors.

    Each task reduces its own vectors to one triangle; tasks then merge MERGED
    triangles at a time, so none handles more, however many vectors there are.
    """

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangle(_centred(_matrix(b.column(0)), count, sums)[0] / count for b in batches)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _triangle(_matrix(b.column(0)) for b in batches)

    triangles = store(fit.mapInArrow(centred, "row array<double>"), "whitening")
    while True:
        groups = -(-triangles.count() // (MERGED * length))
        merged = triangles.repartition(max(groups, 1)).mapInArrow(merge, "row array<double>")
        if groups <= 1:
            rows = np.array([r[0] for r in merged.collect()]).reshape(-1, length)
            return np.vstack([rows, np.zeros((length - len(rows), length))])
        triangles = store(merged, "whitening")


def _identity_error(fit: DataFrame, project, found: int) -> float:
    """How far the covariance of the projected vectors is from the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((found, found)), 0
        for batch in batches:
            y = project(_matrix(batch.column(0)))[0]
            total, rows = total + y.T @ y, rows + len(y)
        places = pa.array(range(found * found + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([places, pa.array([*total.ravel().tolist(), float(rows)])], ["place", "value"])

    sums = fit.mapInArrow(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = np.array([r["value"] for r in sums.orderBy("place").collect()])
    return float(np.abs(values[:-1].reshape(found, found) / values[-1] - np.eye(found)).max())


def whiten(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Project vectors on the directions in which they vary most.

    Entries are rounded down to multiples of 1 / GRID and counted in that unit
    (`x`).  The directions are fitted on the distinct vectors `x`, so copies don't
    weigh more.  Returns for each row and component: `id`, `component` (1 is the
    strongest), `n` (distinct vectors), `deviation` (the exact squared length of
    n * x - sum, NULL beyond 64 bits), `whitened`, `explained` (the component's
    share of the variance) and `identity_error` (the largest error in the
    covariance of all whitened columns).

    Left out are vectors that are null or hold a null, NaN or infinite entry, and
    those of another length than most (of equally common lengths, the largest
    counts).  Directions without variance are no components: a table whose vectors
    are all equal gives no rows.  Rows that repeat an id each keep their own.
    """
    vector = rows[f"`{vector_column}`"]
    given = rows.select(rows[f"`{id_column}`"].alias("id"), vector.alias("vector")).filter(
        vector.isNotNull()
        & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    )
    usable = given.select("id", F.transform("vector", lambda c: F.floor(c.cast("double") * GRID).cast("long")).alias("x"))
    lengths = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = (
        "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    id_type = usable.schema["id"].dataType.simpleString()
    nothing = rows.sparkSession.createDataFrame([], f"id {id_type}, {schema}")
    if lengths is None or not lengths["length"]:
        return nothing
    length = lengths["length"]
    usable = usable.filter(F.size("x") == length)
    fit = store(usable.select("x").distinct(), "whitening")
    totals = fit.mapInArrow(_column_sums, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value"))
    count, *sums = (int(r["value"]) for r in totals.orderBy("place").collect())

    squares, directions, total = strongest_directions(_triangular_factor(fit, length, count, sums), components)
    found = len(squares)
    if not found:
        return nothing
    weights = directions / np.sqrt(squares / count) / count

    def project(x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
        centred, deviation = _centred(x, count, sums)
        return centred @ weights, deviation

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            whitened, deviation = project(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"],
            )

    error = _identity_error(fit, project, found)
    scored = usable.mapInArrow(score, f"id {id_type}, deviation bigint, whitened array<double>")
    shares = F.array(*[F.lit(float(s / total)) for s in squares])
    return scored.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
