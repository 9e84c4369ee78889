"""Remove long byte strings that occurred before, anywhere in the corpus.

A string of 100 bytes is repeated if it also starts earlier.  Comparing every
position with every other would shuffle the corpus many times over, so the work
is narrowed without losing a match:

1. Every 100-byte string has an anchor, the 24-byte substring with the smallest
   hash.  Equal strings have equal anchors at the same place, so only strings
   around an anchor that occurs twice can repeat.  Consecutive strings share an
   anchor; together they are a segment of about 135 bytes.
2. Of segments with equal content, all but the earliest are repeated.
3. The earliest ones that share an anchor but not their content are sorted into
   suffix arrays, where equal 100-byte strings are neighbours.  Where an anchor
   has very many of them, the first place of each string is looked up by its
   digest instead, so that no task gathers the places of a common string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store
from loanrisk.llm.suffix_sort import SuffixArray
from loanrisk.llm.words import mix, text_bytes, text_slices

LENGTH = 100
_ANCHOR = 24
_WINDOW = LENGTH - _ANCHOR + 1
_PLACE_BITS = 20
_PIECE = (1 << _PLACE_BITS) - LENGTH
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
# Bytes of segments sorted together, unless one anchor has more.
_SORTED_BYTES = 2 << 20
# The strings of an anchor with more different segments are compared by digest.
MOST_SEGMENTS = 20_000

_OCCURRENCES = "anchor long, content long, id long, start long, strings int, repeated boolean"


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers((1 << _PLACE_BITS) + 1, _BASE), _powers((1 << _PLACE_BITS) + 1, pow(_BASE, -1, 2**64))


def _prefix_hashes(raw: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[raw] * _UP[: len(raw)], out=sums[1:])
    return sums


def _string_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _DOWN[start])


def _segments(raw: np.ndarray, bounds: np.ndarray):
    """Anchor hash, content hash, start and number of strings of every segment in joined texts."""
    sums = _prefix_hashes(raw)
    at = np.arange(len(raw) - _ANCHOR + 1)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    least = (_string_hashes(sums, at, at + _ANCHOR) & ~place) | at.astype(np.uint64)
    width = 1
    while 2 * width <= _WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _WINDOW - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    start = np.flatnonzero(np.arange(len(least)) + LENGTH <= np.repeat(bounds[1:], np.diff(bounds))[: len(least)])
    anchor = (least[start] & place).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    start, strings, anchor = start[first], np.diff(np.append(first, len(new))), anchor[first]
    content = _string_hashes(sums, start, start + strings + LENGTH - 1)
    content = mix(content ^ (anchor - start).astype(np.uint64))
    return _string_hashes(sums, anchor, anchor + _ANCHOR), content, start, strings


def _later_copies(groups: tuple[np.ndarray, ...], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by group, id and start, and which rows so ordered come after their group's first place.

    Rows at the very same place belong to rows that repeat an id; neither is later.
    """
    order = np.lexsort((starts, ids, *reversed(groups)))
    new = np.ones(len(order), dtype=bool)
    if len(order):
        new[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, (ids[order] != ids[first]) | (starts[order] != starts[first])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of each slice of texts; copies within the slice are settled at once."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        data, offsets = text_bytes(batch.column(1))
        for first, last in text_slices(offsets):
            low, high = int(offsets[first]), int(offsets[last])
            for piece in range(low, high, _PIECE):
                # The next piece's first strings begin here, so pieces overlap by one byte less than a string.
                end = min(high, piece + _PIECE + LENGTH - 1)
                if end - piece < LENGTH:
                    continue
                bounds = np.clip(offsets[first : last + 1], piece, end) - piece
                anchor, content, start, strings = _segments(data[piece:end], bounds)
                text = np.searchsorted(bounds, start, side="right") - 1
                start = start + piece - offsets[first + text]
                owner = ids[first + text]
                order, repeated = _later_copies((anchor, content), owner, start)
                # A settled copy needs no partner, so it may go to any task.
                anchor = np.where(repeated, mix(content[order] ^ start[order].astype(np.uint64) ^ owner[order].astype(np.uint64)), anchor[order])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(content[order].view(np.int64)),
                        pa.array(owner[order], pa.int64()),
                        pa.array(start[order], pa.int64()),
                        pa.array(strings[order], pa.int32()),
                        pa.array(repeated),
                    ],
                    ["anchor", "content", "id", "start", "strings", "repeated"],
                )


def _compare_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read occurrences sorted by anchor, content, id and start.

    Keeps repeated segments (without an anchor) and the first segment of each
    content where an anchor has several (with it).  The rest is unique.
    """
    names = ["anchor", "id", "start", "strings"]
    schema = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("strings", pa.int32())])
    held = None  # the last content's first row, and whether its anchor had another content before

    def give(anchor, row, repeated):
        anchors = pa.array(anchor, pa.int64(), mask=np.asarray(repeated, dtype=bool))
        return pa.RecordBatch.from_arrays([anchors, *[pa.array(c, t.type) for c, t in zip(row, list(schema)[1:], strict=True)]], names)

    for batch in batches:
        anchor, content, ids, start, strings, settled = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(anchor):
            continue
        loose = np.flatnonzero(settled)
        if len(loose):
            yield give(anchor[loose], (ids[loose], start[loose], strings[loose]), np.ones(len(loose)))
        rows = np.flatnonzero(~settled)
        if not len(rows):
            continue
        table = np.stack([anchor[rows], content[rows], ids[rows], start[rows], strings[rows].astype(np.int64)])
        shared_before = False
        if held is not None:
            table, shared_before = np.concatenate([held[0][:, None], table], axis=1), held[1]
        a, c, i, s, n = table
        same_anchor = np.concatenate([[False], a[1:] == a[:-1]])
        new = np.concatenate([[True], (a[1:] != a[:-1]) | (c[1:] != c[:-1])])
        first = np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))
        later = (i != i[first]) | (s != s[first])
        # A content shares its anchor if another content of that anchor comes before or after it.
        heads = np.flatnonzero(new)
        before = same_anchor[heads]
        before[0] = shared_before
        after = np.append(same_anchor[heads[1:]], False)
        held = (table[:, heads[-1]].copy(), bool(before[-1]))
        compare = heads[:-1][(before | after)[:-1]]
        keep = np.concatenate([np.flatnonzero(later), compare])
        if len(keep):
            yield give(a[keep], (i[keep], s[keep], n[keep]), later[keep])
    if held is not None and held[1]:
        a, _, i, s, n = held[0]
        yield give([a], ([i], [s], [n]), [False])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [compressor.compress(t.as_buffer() or b"") if t.is_valid else compressor.compress(b"") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments wanted from each text."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        keys, ids, starts, strings, contents = [], [], [], [], []
        for owner, packed, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            text = unpack.decompress(packed.as_buffer())
            for segment in wanted:
                start, count = segment["start"], segment["strings"]
                keys.append(segment["anchor"])
                ids.append(owner)
                starts.append(start)
                strings.append(count)
                contents.append(text[start : start + count + LENGTH - 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(strings, pa.int32()), pa.array(contents, pa.binary())],
            ["anchor", "id", "start", "strings", "bytes"],
        )


def _digest_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest and place of every string in the segments wanted from each text."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for owner, packed, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            text = unpack.decompress(packed.as_buffer())
            starts = [s["start"] + k for s in wanted for k in range(s["strings"]) if s["start"] + k + LENGTH <= len(text)]
            digests = b"".join(hashlib.blake2b(text[k : k + LENGTH], digest_size=16).digest() for k in starts)
            low, high = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(low), pa.array(high), pa.array([owner] * len(starts), pa.int64()), pa.array(starts, pa.int64())],
                ["low", "high", "id", "start"],
            )


def _later_strings(strings: DataFrame) -> DataFrame:
    """The places of strings that also stand at an earlier one."""
    place = F.struct("id", "start")
    # Counting and the least place are aggregated within each task first, whatever a string's share.
    first = strings.groupBy("low", "high").agg(F.min(place).alias("first"), F.count("*").alias("places"))
    first = store(first.filter("places > 1").drop("places"), "repeated-text")
    return strings.join(first, ["low", "high"]).filter(place != F.col("first")).select("id", "start", F.lit(1).alias("strings"))


def _repeated_strings(ids: np.ndarray, starts: np.ndarray, strings: np.ndarray, contents: list[bytes]) -> pa.RecordBatch:
    """Sort segments into one suffix array and return the stretches that occurred before."""
    array = SuffixArray(contents, LENGTH)
    total = int(array.starts[-1]) + len(contents[-1]) + 1
    segment = np.repeat(np.arange(len(contents)), np.diff(np.append(array.starts, total)))
    suffixes = array.suffixes
    suffixes = suffixes[suffixes - array.starts[segment[suffixes]] < strings[segment[suffixes]]]
    group = np.cumsum(~array.equal_neighbours(suffixes))
    owner, start = ids[segment[suffixes]], (starts - array.starts)[segment[suffixes]] + suffixes
    order, later = _later_copies((group,), owner, start)
    at = np.sort(suffixes[order[later]])
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1] + 1) | (segment[at[1:]] != segment[at[:-1]])])) if len(at) else at
    head = at[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[segment[head]], pa.int64()),
            pa.array((starts - array.starts)[segment[head]] + head, pa.int64()),
            pa.array(np.diff(np.append(first, len(at))), pa.int32()),
        ],
        ["id", "start", "strings"],
    )


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read segments grouped by anchor and sort whole groups, several at a time."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        ids, starts, strings = (table[n].to_numpy() for n in ("id", "start", "strings"))
        return _repeated_strings(ids, starts, strings, table["bytes"].to_pylist())

    for batch in batches:
        anchor = batch.column(0).to_numpy()
        ends = np.append(np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, len(anchor)) if len(anchor) else []
        low = 0
        lengths = np.cumsum(batch.column(3).to_numpy().astype(np.int64) + LENGTH)
        for begin, end in zip([0, *ends[:-1]], ends, strict=False):
            is_new = not (begin == 0 and waiting and waiting[-1].column(0)[-1].as_py() == anchor[0])
            gathered = size + int(lengths[begin - 1] - (lengths[low - 1] if low else 0)) if begin else size
            if is_new and gathered >= _SORTED_BYTES:
                yield settle([*waiting, batch.slice(low, begin - low)])
                waiting, size, low = [], 0, begin
        if len(anchor) > low:
            waiting.append(batch.slice(low))
            size += int(lengths[-1] - (lengths[low - 1] if low else 0))
    if waiting:
        yield settle(waiting)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        rows = []
        for packed, stretches in zip(batch.column(1), batch.column(2), strict=True):
            text = np.frombuffer(unpack.decompress(packed.as_buffer()), dtype=np.uint8)
            change = np.zeros(len(text) + 1, dtype=np.int32)
            if stretches.is_valid:
                found = stretches.values
                start = found.field("start").to_numpy()
                np.add.at(change, start, 1)
                np.add.at(change, start + found.field("strings").to_numpy() + LENGTH - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            begins = removed & ~np.concatenate([[False], removed[:-1]])
            kept = text[~removed].tobytes()
            rows.append((len(text), int(removed.sum()), int(begins.sum()), kept))
        size, gone, spans, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Strings are judged on the input, overlaps count, and none crosses
    documents.  Returns one row per input row: `id`, `n_bytes`, `n_removed`,
    `n_spans` (stretches removed) and `kept` (the remaining bytes, which may cut a
    character).  Null texts read as empty.  Ids are whole numbers and name
    documents: rows that repeat an id are not held against each other, and rows
    with a null id are returned whole.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), docs[f"`{text_column}`"].alias("text"))
    named = source.filter("id is not null")
    places = named.mapInArrow(_occurrences, _OCCURRENCES).repartition(partitions, "anchor")
    places = places.sortWithinPartitions("anchor", "content", "id", "start")
    found = store(places.mapInArrow(_compare_contents, "anchor long, id long, start long, strings int"), "repeated-text")

    unsure = found.filter("anchor is not null")
    crowded = unsure.groupBy("anchor").count().filter(F.col("count") > MOST_SEGMENTS).select("anchor")
    crowded = store(crowded, "repeated-text")
    packed = source.mapInArrow(_pack, "id long, packed binary")

    def texts_with(segments: DataFrame) -> DataFrame:
        wanted = segments.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("wanted"))
        return packed.join(wanted, "id")

    segments = texts_with(unsure.join(crowded, "anchor", "left_anti")).mapInArrow(
        _cut_segments, "anchor long, id long, start long, strings int, bytes binary"
    )
    segments = segments.repartition(partitions, "anchor").sortWithinPartitions("anchor")
    compared = store(segments.mapInArrow(_sort_segments, "id long, start long, strings int"), "repeated-text")

    repeated = found.filter("anchor is null").select("id", "start", "strings").union(compared)
    if not crowded.isEmpty():
        strings = texts_with(unsure.join(crowded, "anchor", "left_semi")).mapInArrow(
            _digest_strings, "low long, high long, id long, start long"
        )
        repeated = repeated.union(_later_strings(store(strings, "repeated-text")))
    stretches = repeated.groupBy("id").agg(F.collect_list(F.struct("start", "strings")).alias("stretches"))
    return packed.join(stretches, "id", "left").mapInArrow(
        _remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
