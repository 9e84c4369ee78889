"""Judge URLs against listed hosts and paths with a cascade of Bloom filters.

A Bloom filter of the listed keys also accepts some keys that aren't listed.
The corpus's keys are all known, so those false positives can be found and
encoded in a second filter, the listed keys which that one wrongly accepts in
a third, and so on until none is left.  The cascade then answers exactly for
every key of the corpus, as an expression over the key alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.storage import store

BITS_PER_KEY = 10
HASHES = 5


@dataclass(frozen=True)
class Rule:
    """`verdict` for a host, all its subdomains, and paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part between `://` and the next `/`, `?` or `#`, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """The keys under which a URL can be listed, longest first.

    Each is the host or a parent domain, followed by the path's first
    characters, for each length that listed paths have.
    """
    labels = F.split(host, r"\.")
    count = F.size(labels)
    hosts = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    starts = F.array(*[F.substring(path, 1, n) for n in path_lengths])
    starts = F.array_distinct(F.filter(starts, lambda p: p != ""))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    keys = F.array_distinct(F.filter(keys, lambda k: ~k.startswith("/")))
    by_length = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key")))
    return F.transform(F.array_sort(by_length), lambda k: k["key"])


@dataclass(frozen=True)
class BloomFilter:
    """The bits of a set of keys, as 64-bit words."""

    words: tuple[int, ...]
    seed: int

    @staticmethod
    def _positions(key: Column, seed: int, bits: int) -> Column:
        first, step = F.xxhash64(key, F.lit(seed)), F.xxhash64(F.lit(seed), key)
        return F.array(*[F.pmod(F.shiftright(first, 8) + i * F.shiftright(step, 8), F.lit(bits)) for i in range(HASHES)])

    @classmethod
    def of(cls, keys: DataFrame, count: int, seed: int) -> BloomFilter:
        """Encode the column `key`.  The driver receives the filter's words, never the keys."""
        size = max(1, -(-count * BITS_PER_KEY // 64))
        position = keys.select(F.explode(cls._positions(F.col("key"), seed, size * 64)).alias("bit"))
        words = position.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
        )
        found = {r["word"]: r["bits"] for r in words.collect()}
        return cls(tuple(found.get(i, 0) for i in range(size)), seed)

    def accepts(self, key: Column) -> Column:
        # Spark folds the split text into one array constant.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        positions = self._positions(key, self.seed, 64 * len(self.words))
        return F.forall(
            positions, lambda p: F.getbit(F.get(words, (p / 64).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1
        )


@dataclass(frozen=True)
class Cascade:
    """Exact membership in a list, for all keys of the universe it was built over."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """Encode `listed` against `universe`; both have a text column `key`.

        Null keys are in no list.  An empty list accepts nothing.
        """
        listed = store(listed.select("key").dropna().distinct(), "url-filter")
        count = listed.count()
        if not count:
            return cls(())
        levels = [BloomFilter.of(listed, count, 0)]
        wrong = universe.select("key").filter(levels[0].accepts(F.col("key"))).distinct()
        wrong = store(wrong.join(listed, "key", "left_anti"), "url-filter")
        right = listed
        while count := wrong.count():
            levels.append(BloomFilter.of(wrong, count, len(levels)))
            # Keys of the other side that the newest level accepts need a level of their own.
            right, wrong = wrong, store(right.filter(levels[-1].accepts(F.col("key"))), "url-filter")
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(self.levels):
            answer = level.accepts(key) & ~answer
        return F.coalesce(answer, F.lit(False))


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    blocked_hosts: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Give every URL a verdict.

    The longest fitting rule decides.  Where none fits, a URL is blocked when its
    host or a parent domain is among `blocked_hosts` (column `host`), else
    allowed.  Returns `id`, `host`, `path`, `rule` (host and path of the rule,
    or null) and `verdict` (`allow` or `block`), one row per input row.  URLs
    that are null or have no `://` have an empty host and path, which no list
    contains.
    """
    spark = pages.sparkSession
    url = pages[f"`{url_column}`"]
    lengths = sorted({len(r.path) for r in rules} | {1})
    parts = pages.select(pages[f"`{id_column}`"].alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    # A listed host is stored under the key `host/`, which any path of it has.
    parts = parts.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths)).withColumn(
        "host_keys", url_keys(F.col("host"), F.lit("/"), [1])
    )
    rule_keys = spark.createDataFrame([(r.key, r.verdict) for r in rules], "key string, verdict string")
    rule_universe = parts.select(F.explode("keys").alias("key"))
    host_universe = parts.select(F.explode("host_keys").alias("key"))
    ruled = Cascade.build(rule_keys, rule_universe)
    blocking = Cascade.build(rule_keys.filter("verdict = 'block'"), rule_universe)
    listed = Cascade.build(blocked_hosts.select(F.concat("host", F.lit("/")).alias("key")), host_universe)

    rule = F.get(F.filter("keys", ruled.contains), F.lit(0))
    judged = parts.withColumn("rule", rule)
    block = F.when(F.col("rule").isNotNull(), blocking.contains(F.col("rule"))).otherwise(
        F.exists("host_keys", listed.contains)
    )
    return judged.select("id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"))
