"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch: its edges become links to the smallest node."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[x] != top:
                parent[x], x = top, parent[x]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        linked = [(x, root(x)) for x in list(parent) if root(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in linked], pa.int64()), pa.array([r for _, r in linked], pa.int64())], ["a", "b"]
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    `edges` has long columns `a` and `b`.  Returns `node` and `component`.

    Union-find within each batch first shortens the edge list to a forest.  Then
    every node's neighbours are linked to the smallest among them, first those
    above the node, next those below, until nothing changes.  Each of these steps
    is an aggregate and a join, so a node with very many neighbours is never
    gathered in one place, and every step is stored.
    """
    links = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")
    links = store(links.mapInArrow(_forest, "a long, b long").distinct(), "components")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        up = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = down.union(least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()
        links = store(down, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
