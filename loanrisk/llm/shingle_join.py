"""Similarity join of word-shingle sets by the number of shingles that they share.

Three steps narrow the search without losing a pair.  First every set shows its
smallest shingles, enough for a partner to share several of them; sets that share too few
with any other set are done.  Next the shared ones are ordered from rare to common,
and sets that have a rare one in common form groups.  Last, each group's whole sets
are searched by DivideSkip: the short inverted lists of a set's shingles are
merged, and the long ones only probed for the candidates found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.components import connected_components
from loanrisk.llm.storage import store
from loanrisk.llm.superminhash import shingle_sets
from loanrisk.llm.words import words

SIMILARITY_PERCENT = 80
# Larger groups are searched in blocks of about so many shingles.
BLOCK_SHINGLES = 250_000
# Places in the bitmap of ids whose texts are read again: 2 MB.
MARKS = 1 << 24
# How many long lists to set aside: a larger weight merges more lists and probes fewer.
MERGE_WEIGHT = 0.01

_SUMMARY = "id long, n_shingles long, set_low long, set_high long, shown array<long>"
_SETS = "id long, n_shingles long, set_low long, set_high long, shingles array<long>"


def least_overlap(size):
    """Shingles that a set of this size shares with any partner, at least."""
    return (SIMILARITY_PERCENT * size + 99) // 100


def _spare(size):
    """Shingles of a set that a partner may lack."""
    return size - least_overlap(size)


def _common(size):
    """How many of the shown shingles a set of this size shares with any partner of at least its size."""
    return 3 * _spare(size) // 4 + 1


def _sums(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))


def _read_sets(batches: Iterator[pa.RecordBatch], name: str, whole: bool) -> Iterator[pa.RecordBatch]:
    """Each text's set: its size, two hashes that name it, and its shingles in order.

    Unless `whole`, only the first ones: all that a partner may lack, and `_common` more.
    The smallest common shingles are among the first of both sets, so two partners
    share as many of these as `_common` gives for the smaller set.
    """
    for batch in batches:
        for found in words(batch.column(1)):
            sets, bounds = shingle_sets(found)
            sizes = np.diff(bounds)
            low = _sums(sets * np.uint64(0xD6E8FEB86659FD93) ^ (sets >> np.uint64(29)), bounds)
            high = _sums((sets ^ np.uint64(0x5851F42D4C957F2D)) * (sets | np.uint64(1)), bounds)
            shown = sizes if whole else np.minimum(_spare(sizes) + _common(sizes), sizes)
            place = np.arange(len(sets)) - np.repeat(bounds[:-1], sizes)
            values = sets[place < np.repeat(shown, sizes)].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(shown)]), pa.int32()), pa.array(values))
            ids = batch.column(0).slice(found.first, found.last - found.first)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), low, high, lists], ["id", "n_shingles", "set_low", "set_high", name]
            )


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _read_sets(batches, "shown", whole=False)


def _whole_sets_of(source: DataFrame, ids: DataFrame) -> DataFrame:
    """Whole sets of the texts whose id is in `ids` (`first_id`), and of a few others.

    Texts are never shuffled for this.  The ids are hashed to a bitmap of fixed size,
    and tasks pass over texts whose place in it is empty.  The more ids there are, the more
    other sets slip through, which the caller's join drops.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS)).cast("int").alias("place")

    marks = np.zeros(MARKS, dtype=bool)
    marks[ids.select(place("first_id")).distinct().toArrow().column(0).to_numpy()] = True
    packed = source.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def wanted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column(2).to_numpy()
                marked = (packed.value[at >> 3] >> (7 - (at & 7))) & 1
                yield batch.filter(pa.array(marked.astype(bool)))

        return _read_sets(wanted(), "shingles", whole=True)

    return source.select("id", "text", place("id")).mapInArrow(read, _SETS)


class ListIndex:
    """Inverted lists over the sets of one block, with the clusters linked so far."""

    def __init__(self, sets: list[np.ndarray], clusters: np.ndarray, parts: np.ndarray | None = None) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        tokens, self.lists = np.unique(np.concatenate(sets), return_inverse=True)
        # Stable, so that every list names its sets in ascending order.
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self.lists, kind="stable")]
        self.ends = np.cumsum(np.bincount(self.lists, minlength=len(tokens)))
        self.lengths = np.diff(self.ends, prepend=0)
        self.clusters, self.parts = clusters, parts

    def _entries(self, token: int) -> np.ndarray:
        return self.members[self.ends[token] - self.lengths[token] : self.ends[token]]

    def partners(self, query: int) -> np.ndarray:
        """Earlier sets of other clusters that are similar to `query`."""
        own = self.lists[self.starts[query] : self.starts[query + 1]]
        own = own[np.argsort(self.lengths[own], kind="stable")]
        size, needed = len(own), least_overlap(len(own))
        longest = int(self.lengths[own[-1]])
        if longest < 2:
            return np.zeros(0, np.int64)
        aside = min(int(needed / (MERGE_WEIGHT * np.log2(longest) + 1)), needed - 1)
        short, long = own[: size - aside], own[size - aside :]
        short = short[self.lengths[short] > 1]
        if not len(short):
            return np.zeros(0, np.int64)
        # The lists are ascending runs, which a stable sort merges as a heap would.
        merged = np.sort(np.concatenate([self._entries(t) for t in short]), kind="stable")
        merged = merged[: np.searchsorted(merged, query)]
        first = np.flatnonzero(np.diff(merged, prepend=-1))
        found, shared = merged[first], np.diff(first, append=len(merged))
        smaller, larger = np.minimum(self.sizes[found], size), np.maximum(self.sizes[found], size)
        possible = (shared >= needed - aside) & (self.clusters[found] != self.clusters[query])
        possible &= 100 * smaller >= SIMILARITY_PERCENT * larger
        if self.parts is not None:
            possible &= self.parts[found] != self.parts[query]
        found, shared = found[possible], shared[possible]
        for probed, token in enumerate(long):
            if not len(found):
                break
            entries = self._entries(token)
            at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            shared = shared + (entries[at] == found)
            if probed % 16 == 15:
                hopeful = shared + len(long) - probed - 1 >= needed
                found, shared = found[hopeful], shared[hopeful]
        return found[100 * shared >= SIMILARITY_PERCENT * (size + self.sizes[found] - shared)]

    def links(self) -> Iterator[tuple[int, int]]:
        """One link for every two clusters that turn out to belong together."""
        for query in range(len(self.sizes)):
            for partner in self.partners(query).tolist():
                if self.clusters[partner] != self.clusters[query]:
                    self.clusters[self.clusters == self.clusters[partner]] = self.clusters[query]
                    yield partner, query


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block; rows come sorted by block and node."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        nodes, parts, clusters, sets = zip(*rows, strict=True)
        known = np.unique(np.array(clusters), return_inverse=True)[1]
        several = np.array(parts) if len(set(parts)) > 1 else None
        found = [(nodes[a], nodes[b]) for a, b in ListIndex(list(sets), known, several).links()]
        return pa.RecordBatch.from_arrays(
            [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"]
        )

    key, rows = None, []
    for batch in batches:
        shingles = batch.column(5)
        for i, (group, block, node, part, cluster) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True)):
            if key != (group, block):
                if len(rows) > 1:
                    yield links(rows)
                key, rows = (group, block), []
            if not rows or rows[-1][0] != node:
                rows.append((node, part, cluster, shingles[i].values.to_numpy()))
    if len(rows) > 1:
        yield links(rows)


def _search(dealt: DataFrame) -> DataFrame:
    """Run `_search_blocks` over (group, block, node, part, cluster, shingles)."""
    partitions = int(dealt.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = dealt.select("group", "block", "node", "part", "cluster", "shingles").repartition(partitions, "group", "block")
    return store(ordered.sortWithinPartitions("group", "block", "node").mapInArrow(_search_blocks, "a long, b long"), "shingle-join")


def _groups(shown: DataFrame) -> DataFrame:
    """Sets (`node`) that may have partners, each with its `group`; partners share one.

    `shown` has a row for each shown shingle of a set.  Partners have `fewest` of
    these in common.  So each can pass over all but one of that many, starting with the
    most common, and still meet the other.
    """
    common = store(shown.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1"), "shingle-join")
    smallest_partner = f"({SIMILARITY_PERCENT} * n_shingles + 99) div 100"
    spare = f"({smallest_partner} - ({SIMILARITY_PERCENT} * ({smallest_partner}) + 99) div 100)"
    fewest = F.expr(f"3 * {spare} div 4 + 1")
    own = Window.partitionBy("node")
    # Both sides grow with the corpus, so none is broadcast, however small it starts.
    ranked = shown.join(common.hint("merge"), "shingle").select(
        "node",
        "shingle",
        F.row_number().over(own.orderBy("sets", "shingle")).alias("rank"),
        (F.count("*").over(own) - fewest + 1).alias("kept"),
    )
    rare = store(ranked.filter("rank <= kept").select("node", "shingle"), "shingle-join")
    hubs = rare.groupBy("shingle").agg(F.min("node").alias("hub"))
    edges = rare.join(hubs, "shingle").filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    return connected_components(edges.distinct()).select("node", F.col("component").alias("group"))


def _place(seed: str, count: str) -> Column:
    """A block below `count`, drawn by a hash of the set."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count))


def _blocks_needed(shingles: Column) -> Column:
    return F.ceil(shingles / BLOCK_SHINGLES).cast("long")


def _between_clusters(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Search large groups for the links that searching single blocks can't find.

    The group's largest cluster needs no search within itself.  Its blocks meet only
    those of the other sets, which also meet one another, so the copies made of a
    set grow with the number of sets outside the largest cluster.
    """
    clusters = connected_components(links)
    large = sets.filter("blocks > 1")
    marked = large.select("group", "node", "n_shingles").join(clusters, "node", "left")
    marked = store(marked.withColumn("cluster", F.coalesce("component", "node")), "shingle-join")
    sizes = marked.groupBy("group", "cluster").agg(F.sum("n_shingles").alias("size"))
    plan = sizes.groupBy("group").agg(
        F.max_by("cluster", F.struct("size", "cluster")).alias("main"),
        _blocks_needed(F.max("size")).alias("inner"),
        _blocks_needed(F.sum("size") - F.max("size")).alias("outer"),
    )
    parts = marked.join(plan.filter("outer > 0"), "group").select(
        "node",
        "cluster",
        "inner",
        (F.col("inner") + F.col("outer")).alias("all"),
        F.when(F.col("cluster") == F.col("main"), _place("part", "inner"))
        .otherwise(F.col("inner") + _place("part", "outer"))
        .alias("part"),
    )
    others = F.sequence(F.when(F.col("part") < F.col("inner"), F.col("inner")).otherwise(0), F.col("all") - 1)
    pairs = F.transform(others, lambda o: F.least("part", o) * F.col("all") + F.greatest("part", o))
    dealt = large.join(parts, "node").select("group", F.explode(pairs).alias("block"), "node", "part", "cluster", "shingles")
    return _search(dealt)


def similar_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose sets of 5-word shingles overlap by at least 80 percent.

    Words lie between whitespace, A-Z lower-cased; fewer than five are one shingle.
    Returns one row per input row: `id`, `n_shingles` and `component_id`, the
    smallest id reachable through links.  Every pair counts, whatever its size.  Texts that are
    null or without words are linked with nothing.  Ids are whole numbers.  Rows that
    repeat an id are each judged by their own text, and a null id is never the smallest.
    """
    source = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), docs[f"`{text_column}`"].alias("text"))
    key = ["set_low", "set_high", "n_shingles"]
    # Equal sets are one node.
    named = source.mapInArrow(_summaries, _SUMMARY).filter("n_shingles > 0")
    nodes = named.groupBy(*key).agg(F.min("id").alias("first_id"), F.first("shown").alias("shown"))
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()), "shingle-join")
    shown = nodes.select("node", "n_shingles", F.explode("shown").alias("shingle"))
    nodes = nodes.drop("shown")

    members = nodes.join(_groups(shown), "node")
    totals = members.groupBy("group").agg(_blocks_needed(F.sum("n_shingles")).alias("blocks"))
    members = store(members.join(totals, "group"), "shingle-join")
    found = _whole_sets_of(source, members).join(members, key).filter(F.col("id").eqNullSafe(F.col("first_id")))
    sets = store(found.drop("id", "first_id"), "shingle-join")

    # Two ways of dealing a large group to blocks join most of what belongs together.
    deals = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array(_place("first", "blocks"), F.col("blocks") + _place("second", "blocks"))
    )
    alone = sets.select("group", F.explode(deals).alias("block"), "node", F.lit(0).alias("part"), F.col("node").alias("cluster"), "shingles")
    links = _search(alone)
    if not members.filter("blocks > 1").isEmpty():
        links = links.union(_between_clusters(sets, links))

    components = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = components.join(smallest, "component").select(*key, "component_id")
    return source.mapInArrow(_summaries, _SUMMARY).select("id", *key).join(found, key, "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
