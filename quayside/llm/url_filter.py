"""Block and allow lists for URLs, held in cascades of Bloom filters.

A rule names a host with its subdomains and the start of a path. Every URL has a
few candidate keys: its host's suffixes joined with its path's prefixes. A cascade
tells which of them are listed, without a join: its first filter holds the listed
keys, the second those keys of the corpus that the first takes for listed by
mistake, the third the listed keys that the second mistakes, and so on until no
mistake is left. As the keys of the whole corpus are known when it is built, the
answer is exact for every one of them.

The filters together need some 1.44 * log2(corpus keys / listed keys) + 5 bits per
listed key, so their size follows the list and not the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import lower_ascii

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; '' for null and for text without '://'."""
    return lower_ascii(F.regexp_extract(url, _PARTS, 1))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; '' for null and for text without '://'."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


@dataclass(frozen=True)
class BloomFilter:
    """Bits as an array of longs, tested with ``hashes`` probes."""

    words: np.ndarray
    bits: int
    hashes: int
    seed: int

    def might_hold(self, key: Column) -> Column:
        words, test = F.lit(self.words), F.lit(True)
        for position in _positions(key, self.bits, self.hashes, self.seed):
            word = F.get(words, F.shiftright(position, 6).cast("int"))
            test = test & (F.getbit(word, position.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return test


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * 64 + i), key), F.lit(bits).cast("long"))
            for i in range(hashes)]


def bloom_filter(keys: DataFrame, count: int, error: float, seed: int,
                 most_bits: int = 1 << 33) -> BloomFilter:
    """Filter over the ``key`` column of ``keys`` with about the given error rate.

    ``most_bits`` bounds its size; a filter that is too small lets more keys pass.
    """
    hashes = max(1, round(-math.log2(error)))
    bits = min(most_bits, max(64, math.ceil(count * hashes / math.log(2))))
    spots = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, hashes, seed))).alias("at"))
    words = spots.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("set"))
    filled = np.zeros(bits // 64 + 1, dtype=np.int64)
    for row in words.toLocalIterator():
        filled[row["word"]] = row["set"]
    return BloomFilter(filled, bits, hashes, seed)


@dataclass(frozen=True)
class Cascade:
    """Alternating filters: listed keys, then mistakes, then mistakes about those."""

    levels: tuple[BloomFilter, ...]

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(~self.levels[i].might_hold(key), F.lit(i % 2 == 1)).otherwise(answer)
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade that is exact for every ``key`` of ``universe`` and ``listed``."""
    inside = listed.select("key").distinct()
    outside = stored(universe.select("key").distinct().join(inside, "key", "left_anti"), "unlisted_keys")
    n_in, n_out = inside.count(), outside.count()
    if not n_in:
        return Cascade(())
    error = min(0.5, n_in / max(n_out, 1))
    levels: list[BloomFilter] = []
    while n_in:
        levels.append(bloom_filter(inside, n_in, error if not levels else 0.5, len(levels)))
        mistaken = stored(outside.where(levels[-1].might_hold(F.col("key"))), "mistaken_keys")
        inside, outside = mistaken, inside
        n_in = mistaken.count()
    return Cascade(tuple(levels))


def _candidates(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Keys 'host path' that a listed rule could have for this URL, longest first."""
    names = F.split(host, r"\.")
    hosts = F.filter(
        F.array(*[F.when(F.size(names) >= n, F.substring_index(host, ".", -n)) for n in labels]),
        lambda h: h.isNotNull())
    paths = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]),
        lambda p: p.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("host_order"),
        F.concat(h, F.lit(" "), p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the URLs.

    ``rules`` has ``host``, ``path`` and ``verdict`` (block or allow). A rule fits
    its host and all subdomains where the path starts with the rule's; the longest
    that fits wins, with equal lengths the one with the longer host, and block
    before allow where one key has both. URLs that no rule fits, null and empty
    ones among them, get ``default`` and a null rule. Rules with a null field are
    ignored. Columns of ``urls`` with the names of the added ones are replaced.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"])
    shape = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))).alias("labels"),
        F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    parts = (urls.withColumn("host", url_host(F.col(url_col)))
             .withColumn("path", url_path(F.col(url_col))))
    if not shape["labels"]:
        return (parts.withColumn("rule", F.lit(None).cast("string"))
                .withColumn("verdict", F.lit(default)))
    candidates = _candidates(F.col("host"), F.col("path"), shape["labels"], shape["lengths"])
    universe = stored(parts.select(F.explode(candidates).alias("key")).distinct(), "url_keys")
    listed = rules.select(F.concat("host", F.lit(" "), "path").alias("key"), "verdict")
    block = build_cascade(listed.where("verdict = 'block'"), universe)
    allow = build_cascade(listed.where("verdict = 'allow'"), universe)
    fitting = F.get(F.filter(candidates, lambda k: block.holds(k) | allow.holds(k)), F.lit(0))
    return (parts.withColumn("rule", fitting)
            .withColumn("verdict", F.when(F.col("rule").isNull(), F.lit(default))
                        .when(block.holds(F.col("rule")), F.lit("block")).otherwise(F.lit("allow")))
            .withColumn("rule", F.replace(F.col("rule"), F.lit(" "), F.lit(""))))
