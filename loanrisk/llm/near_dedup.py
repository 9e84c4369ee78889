"""Near duplicates: SuperMinHash signatures, banding, verification, union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.components import connected_components
from loanrisk.llm.storage import store
from loanrisk.llm.superminhash import COMPONENTS, bands, shingle_sets, signatures
from loanrisk.llm.words import words

SIMILARITY_PERCENT = 75
# 21 bands of 3 components miss a pair of similarity 0.75 once in 100,000 times.
BAND_ROWS = 3
# Sets that agree in fewer components are far below the threshold (more than 4 deviations).
LEAST_AGREEING = COMPONENTS // 2
# The smallest hashes of a set are a random sample of it; smaller sets are sampled whole.
SAMPLE = 1024
DEVIATIONS = 4.5
_WHOLE = 2**32 - 1
# Larger buckets are cut into halves of such a piece, and any two halves are searched together.
PIECE_ROWS = 20_000
_ROOM = 16

_ROWS_AT_ONCE = 500
_SUMMARY = "id long, n_shingles long, set_low long, set_high long, signature binary, sample binary, buckets array<long>"


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column(1)):
            sets, bounds = shingle_sets(found)
            values = signatures(sets, bounds)
            buckets = bands(values, BAND_ROWS).view(np.int64)
            sizes = np.diff(bounds)
            # Equal sets have equal sums of two independent hashes of their elements.
            low = _row_sums(sets * np.uint64(0xD6E8FEB86659FD93) ^ (sets >> np.uint64(29)), bounds)
            high = _row_sums((sets ^ np.uint64(0x5851F42D4C957F2D)) * (sets | np.uint64(1)), bounds)
            tops = (sets >> np.uint64(32)).astype(np.uint32)
            small = np.ascontiguousarray((values ^ (values >> np.uint64(23))).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(found.first, found.last - found.first),
                    pa.array(sizes, pa.int64()),
                    pa.array(low.view(np.int64)),
                    pa.array(high.view(np.int64)),
                    pa.array([row.tobytes() for row in small], pa.binary()),
                    pa.array([tops[lo : min(lo + SAMPLE, hi)].tobytes() for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1) * buckets.shape[1], pa.int32()), pa.array(buckets.ravel())
                    ),
                ],
                ["id", "n_shingles", "set_low", "set_high", "signature", "sample", "buckets"],
            )


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in words(batch.column(1)):
            sets, bounds = shingle_sets(found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(found.first, found.last - found.first),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64))),
                ],
                ["id", "shingles"],
            )


class _Bucket:
    """Members of one bucket, or of two halves of it, in clusters of those that are surely linked.

    A member needs one link to each cluster that it belongs with, so members of
    the same cluster are not compared again.
    """

    def __init__(self, key: tuple[int, int, int]) -> None:
        self.key, self.count = key, 0
        self.ids, self.clusters = np.zeros(_ROOM, np.int64), np.zeros(_ROOM, np.int64)
        self.halves, self.cuts = np.zeros(_ROOM, np.int32), np.zeros(_ROOM, np.uint32)
        self.sizes = np.zeros(_ROOM, np.int64)
        self.signatures = np.zeros((_ROOM, COMPONENTS), np.uint8)
        self.samples: list[np.ndarray] = []

    def _similarity(self, sample: np.ndarray, cut: int, others: np.ndarray, common) -> tuple[np.ndarray, np.ndarray]:
        """Similarity to other members, and how far it may be off (0 where samples are whole sets).

        `common` tells which values are in `sample`.
        """
        values = np.concatenate([self.samples[i] for i in others])
        starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        cuts, within = self.cuts[others], values <= cut
        shared = np.add.reduceat(common(values) & within, starts, dtype=np.int32)
        sampled = np.add.reduceat(within, starts, dtype=np.int32) + np.searchsorted(sample, cuts, side="right")
        either = np.maximum(sampled - shared, 1)
        whole = (cuts == _WHOLE) & (cut == _WHOLE)
        return shared / either, np.where(whole, 0, DEVIATIONS * np.sqrt(0.75 * 0.25 / either))

    def _possible(self, sample: np.ndarray, cut: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The other members that may be similar, and the least similarity that each surely has."""
        least = SIMILARITY_PERCENT / 100
        marks = np.zeros(1 << 16, bool)
        marks[sample & 0xFFFF] = True
        # A quick look that can only find too many common values leaves few members for the exact one.
        for common in (
            lambda values: marks[values & 0xFFFF],
            lambda values: sample[np.minimum(np.searchsorted(sample, values), len(sample) - 1)] == values,
        ):
            if not len(others):
                return others, np.zeros(0)
            similarity, error = self._similarity(sample, cut, others, common)
            near = similarity + error >= least
            others, surely = others[near], (similarity - error)[near]
        return others, surely

    def _link(self, n: int, lo: int, hi: int) -> list[int]:
        """Link member `n` to those from `lo` up to `hi`, and return the ones to verify it with."""
        agreeing = (self.signatures[lo:hi] == self.signatures[n]).sum(axis=1)
        clusters, partners = self.clusters[: self.count], []
        own, sample, cut = clusters[n], self.samples[n], int(self.cuts[n])
        alike = np.flatnonzero(agreeing >= LEAST_AGREEING)
        alike = lo + alike[np.argsort(-agreeing[alike], kind="stable")]
        alike = alike[clusters[alike] != own]
        # The most promising member of each cluster first, then all of the clusters left.
        for others in (alike[np.unique(clusters[alike], return_index=True)[1]], alike):
            others = others[clusters[others] != own]
            if not len(others):
                break
            possible, surely = self._possible(sample, cut, others)
            sure = possible[np.argsort(-surely, kind="stable")][: np.count_nonzero(surely >= SIMILARITY_PERCENT / 100)]
            joined, first = np.unique(clusters[sure], return_index=True)
            partners += self.ids[sure[first]].tolist()
            clusters[np.isin(clusters, joined)] = own
        else:
            partners += self.ids[possible[clusters[possible] != own]].tolist()
        return partners

    def add(self, member: int, half: int, signature: np.ndarray, sample: np.ndarray, cut: int) -> list[int]:
        """Add a member and return those of its half to verify it with."""
        n = self.count
        if n == len(self.ids):
            for name in ("ids", "clusters", "halves", "cuts", "sizes", "signatures"):
                values = getattr(self, name)
                setattr(self, name, np.concatenate([values, np.zeros_like(values)]))
        self.ids[n], self.clusters[n], self.halves[n], self.cuts[n], self.signatures[n] = member, n, half, cut, signature
        self.sizes[n] = len(sample)
        self.samples.append(sample)
        self.count += 1
        return self._link(n, int(np.searchsorted(self.halves[:n], half)), n)

    def between(self) -> Iterator[tuple[int, list[int]]]:
        """Each member of the second half, with those of the first to verify it with."""
        second = int(np.searchsorted(self.halves[: self.count], self.halves[0], side="right")) if self.count else 0
        for n in range(second, self.count):
            yield int(self.ids[n]), self._link(n, 0, second)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to verify, from members sorted by bucket, pair of halves and half."""
    found = None

    def batch_of(rows: list[tuple[int, list[int]]]) -> pa.RecordBatch:
        pairs = [(min(m, p), max(m, p)) for m, partners in rows for p in partners if p != m]
        low, high = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["a", "b"])

    # Few rows at once are turned into Python values: each has a sample of up to 4 KB.
    for batch in (whole.slice(k, _ROWS_AT_ONCE) for whole in batches for k in range(0, len(whole), _ROWS_AT_ONCE)):
        out: list[tuple[int, list[int]]] = []
        for bucket, piece, other, half, member, n_shingles, signature, sample in zip(
            *(c.to_pylist() for c in batch.columns), strict=True
        ):
            if found is None or found.key != (bucket, piece, other):
                if found is not None:
                    out += found.between()
                found = _Bucket((bucket, piece, other))
            values = np.frombuffer(sample, np.uint32)
            cut = _WHOLE if n_shingles <= SAMPLE else int(values[-1])
            out.append((member, found.add(member, half, np.frombuffer(signature, np.uint8), values, cut)))
        yield batch_of(out)
    if found is not None:
        yield batch_of(list(found.between()))


def _pair_halves(entries: DataFrame) -> DataFrame:
    """Deal the members of each bucket to groups of at most about PIECE_ROWS.

    Any two members of a bucket meet in a group.  A large bucket is cut into
    halves of a piece by a hash of the id, and each pair of halves (`piece`,
    `other`) is a group.
    """
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    halves = F.when(F.col("members") > PIECE_ROWS, F.ceil(2 * F.col("members") / PIECE_ROWS)).otherwise(1).cast("int")
    dealt = entries.join(shared, "bucket").select("bucket", "id", halves.alias("halves"))
    dealt = dealt.withColumn("half", F.pmod(F.xxhash64("id", F.lit("half")), F.col("halves")).cast("int"))
    others = F.when(F.col("halves") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("halves") - 1), F.col("half"))
    )
    return dealt.select("bucket", "id", "half", F.explode(others).alias("with")).select(
        "bucket", F.least("half", "with").alias("piece"), F.greatest("half", "with").alias("other"), "half", "id"
    )


def _search_buckets(members: DataFrame) -> DataFrame:
    """Run `_candidates` over members with their signatures and samples."""
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = ["bucket", "piece", "other"]
    dealt = members.select(*group, "half", "id", "n_shingles", "signature", "sample").repartition(partitions, *group)
    ordered = dealt.sortWithinPartitions(*group, "half", F.xxhash64("id"), "id")
    return ordered.mapInArrow(_candidates, "a long, b long")


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        left, right = batch.column(2), batch.column(3)
        for i in range(len(batch)):
            a, b = left[i].values.to_numpy(), right[i].values.to_numpy()
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose 5-word shingles overlap by at least 75 percent.

    Words lie between whitespace, A-Z lower-cased.  Returns one row per input
    row: `id`, `n_shingles`, `component_id` (the smallest id reachable through
    links) and `kept` (whether it is that document).  Ids are whole numbers and
    name documents, so rows that repeat an id belong together.  Texts that are
    null or without words are linked with nothing, and neither are rows with a
    null id, which are all kept.

    Documents with equal sets are one class, represented by its smallest id.
    Classes that share a band of their signatures are candidates.  Samples of their
    sets rule out most pairs and those that would only link a cluster once more;
    each pair left is verified on its full sets before it links.
    """
    source = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), docs[f"`{text_column}`"].alias("text"))
    summary = store(source.mapInArrow(_summarise, _SUMMARY), "near-dedup")
    named = summary.filter("n_shingles > 0 and id is not null")
    classes = store(
        named.groupBy("set_low", "set_high", "n_shingles").agg(F.min("id").alias("class_id")), "near-dedup"
    )
    first = classes.select(F.col("class_id").alias("id"), "set_low", "set_high", "n_shingles")
    unique = named.join(first, ["id", "set_low", "set_high", "n_shingles"])

    entries = unique.select(F.explode("buckets").alias("bucket"), "id")
    members = store(_pair_halves(entries), "near-dedup")
    # Only texts that share a bucket move with their samples.
    sharing = store(members.select("id").distinct(), "near-dedup")
    sketches = unique.select("id", "n_shingles", "signature", "sample").join(sharing, "id", "left_semi")
    pairs = store(_search_buckets(members.join(sketches, "id")).distinct(), "near-dedup")

    # Stored, the ids have a known size: while they are few, Spark sends them to the texts.
    involved = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-dedup")
    sets = store(source.join(involved, "id", "left_semi").mapInArrow(_shingle_lists, "id long, shingles array<long>"), "near-dedup")
    compared = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
    )
    # Stored, so that no task runs this and the next Python step at once: each takes a worker, which stays.
    links = store(compared.mapInArrow(_similar, "a long, b long"), "near-dedup")
    # Rows that repeat an id with different texts tie their classes together.
    components = connected_components(links).select(F.col("node").alias("class_id"), "component")
    grouped = classes.join(components, "class_id", "left").select(
        "set_low", "set_high", "n_shingles", F.coalesce("component", "class_id").alias("component_id")
    )
    result = summary.select("id", "n_shingles", "set_low", "set_high").join(
        grouped, ["set_low", "set_high", "n_shingles"], "left"
    )
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return result.select(
        "id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )
