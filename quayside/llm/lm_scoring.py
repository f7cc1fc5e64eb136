"""Score texts with a bigram model held in a log-frequency Bloom filter.

Counts of words and word pairs are rounded to a logarithmic scale, and an n-gram of
level q is put into the filter q times, each time with another number beside it. To
look up a count, the filter is probed for level 1, 2, 3 and so on until it misses.
A word's probability leans on the pair's count, and on the word's own probability
where the word before it is rare.

All training texts are counted, and the filter grows with their n-grams. It is cut
into parts of bounded size, and a worker holds one part at a time: it looks up those
n-grams of a slice of texts that belong to the part, then takes the next part.
Beside the model's score each text gets an exact unigram score: frequent words are
looked up in place, rare ones by a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frequency import most_frequent
from quayside.llm.hashing import mix, slices, words_of
from quayside.llm.storage import stored

END = np.uint64(1)
#: Ratio of neighbouring levels, and the highest level.
LEVEL_RATIO, LEVELS = 1.5, 80
#: Bits set per entry, room per entry, and bits of the filter that a worker holds at once.
PROBES, ENTRY_BITS, MOST_BITS = 4, 12, 1 << 29
#: N-grams that one task adds to the filter, about.
SEGMENT_TOKENS = 1 << 20
#: Bytes of text that take each part of the filter together.
SLICE = 8 << 20
#: Tokens or n-grams that are looked up and scored at once.
BLOCK = 1 << 18
#: Words whose exact counts every worker holds.
FREQUENT = 1 << 17
#: Weight of the single word's probability, as a number of observations.
PRIOR = 1000.0


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens in a row, an end after each text, and tokens per text."""
    words, sizes = words_of(texts)
    return np.insert(words, np.cumsum(sizes), END), sizes + 1


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; an end stands before a text."""
    return mix(mix(np.append(END, tokens[:-1])) + tokens)


def singles_of(tokens: np.ndarray) -> np.ndarray:
    return mix(tokens + np.uint64(0x1234567))


def level_counts() -> np.ndarray:
    """Typical count for each level; level 0 stands for none."""
    edges = LEVEL_RATIO ** np.arange(LEVELS + 1)
    low, high = np.ceil(edges[:-1]), np.ceil(edges[1:]) - 1
    return np.append(0.0, (low + np.maximum(low, high)) / 2)


@dataclass(frozen=True)
class CountFilter:
    """Segments, each a Bloom filter for its share of the n-grams, in broadcast parts.

    ``part``, ``start`` and ``size`` tell for each segment where its bits are.
    """

    parts: list[Broadcast]
    part: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def bits(self, number: int) -> np.ndarray:
        """Bits of one part; the other parts leave this worker's memory."""
        for i, other in enumerate(self.parts):
            if i != number and getattr(other, "_path", None):
                vars(other).pop("_value", None)  # is read from its file again when needed
        return self.parts[number].value

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram. Every part is taken once, and read in blocks."""
        levels = np.zeros(len(grams), dtype=np.uint8)
        owner = np.empty(len(grams), dtype=np.int32)
        for at in range(0, len(grams), BLOCK):
            owner[at:at + BLOCK] = self.part[segment_of(grams[at:at + BLOCK], len(self.part))]
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner, np.arange(1, len(self.parts)), sorter=order)
        for number, wanted in enumerate(np.split(order, cuts)):
            for at in range(0, len(wanted), BLOCK):
                self._find(grams, wanted[at:at + BLOCK], self.bits(number), levels)
        return levels

    def _find(self, grams: np.ndarray, alive: np.ndarray, bits: np.ndarray, levels: np.ndarray) -> None:
        """Set the levels of the n-grams at ``alive``, which all belong to one part."""
        for level in range(1, LEVELS + 1):
            for probe in range(PROBES):
                own = segment_of(grams[alive], len(self.part))
                at = spots(grams[alive], level, probe, self.size[own]) + self.start[own]
                alive = alive[bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1]
            if not len(alive):
                break
            levels[alive] = level


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)


def spots(grams: np.ndarray, level: int, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    return mix(grams + np.uint64(level * PROBES + probe)) % size


def fill_segment(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """Bits of one segment, which has room for all its n-grams."""
    order = np.argsort(grams)
    grams, starts = np.unique(grams[order], return_index=True)
    counts = np.add.reduceat(counts[order], starts)
    levels = np.searchsorted(LEVEL_RATIO ** np.arange(LEVELS), counts, side="right")
    flags = np.zeros(-(-int(levels.sum()) * ENTRY_BITS // 64) * 64, dtype=np.uint8)
    for level in range(1, int(levels.max()) + 1):
        here = grams[levels >= level]
        for probe in range(PROBES):
            flags[spots(here, level, probe, np.uint64(len(flags)))] = 1
    return np.packbits(flags, bitorder="little").tobytes()


def count_filter(texts: DataFrame, tokens: int) -> CountFilter:
    """Filter over all words and word pairs of ``texts``, which have ``tokens`` tokens."""
    segments = 1 << max(0, math.ceil(math.log2(max(tokens, 1) / SEGMENT_TOKENS)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, most=16 << 20):
            found = tokens_of(part["text"].tolist())[0]
            grams, counts = np.unique(np.concatenate([pairs_of(found), singles_of(found)]), return_counts=True)
            owner = segment_of(grams, segments)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(1, segments))
            yield pd.DataFrame({
                "segment": np.arange(segments),
                "grams": [g.tobytes() for g in np.split(grams[order], cuts)],
                "counts": [c.tobytes() for c in np.split(counts[order].astype(np.uint32), cuts)]})

    def filled(part: pd.DataFrame) -> pd.DataFrame:
        grams = np.frombuffer(b"".join(part["grams"]), dtype=np.uint64)
        counts = np.frombuffer(b"".join(part["counts"]), dtype=np.uint32).astype(np.int64)
        return pd.DataFrame({"segment": part["segment"][:1],
                             "bits": [fill_segment(grams, counts) if len(grams) else bytes(8)]})

    rows = (texts.select("text").mapInPandas(counted, "segment int, grams binary, counts binary")
            .groupBy("segment").applyInPandas(filled, "segment int, bits binary"))
    part, start = np.zeros(segments, dtype=np.int32), np.zeros(segments, dtype=np.uint64)
    size = np.full(segments, 64, dtype=np.uint64)
    parts, held, filled_bits = [], [bytes(8)], 64  # segments without any n-gram share the first bits
    for row in rows.toLocalIterator():
        bits, segment = row["bits"], row["segment"]
        if filled_bits and filled_bits + len(bits) * 8 > MOST_BITS:
            parts.append(texts.sparkSession.sparkContext.broadcast(np.frombuffer(b"".join(held), dtype=np.uint8)))
            held, filled_bits = [], 0
        part[segment], start[segment], size[segment] = len(parts), filled_bits, len(bits) * 8
        held.append(bits)
        filled_bits += len(bits) * 8
    parts.append(texts.sparkSession.sparkContext.broadcast(np.frombuffer(b"".join(held), dtype=np.uint8)))
    return CountFilter(parts, part, start, size)


def word_counts(texts: DataFrame) -> DataFrame:
    """Exact count of every token: ``word`` (its hash) and ``n``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, most=32 << 20):
            words, counts = np.unique(tokens_of(part["text"].tolist())[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": counts})

    return texts.select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def _scorer(model: CountFilter, words: np.ndarray, counts: np.ndarray, tokens: int,
            distinct: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    total = tokens + 0.5 * (distinct + 1)
    typical = level_counts()
    ends = counts[np.searchsorted(words, END)] if len(words) else 0.0

    def exact_counts(found: np.ndarray) -> np.ndarray:
        """Exact counts of frequent tokens, and -1 for others."""
        if not len(words):
            return np.full(len(found), -1.0)
        at = np.minimum(np.searchsorted(words, found), len(words) - 1)
        return np.where(words[at] == found, counts[at], -1.0)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, most=SLICE):
            found, sizes = tokens_of(part["text"].tolist())
            pairs = model.levels(pairs_of(found))
            blocks = range(0, len(found), BLOCK)
            rare = np.concatenate([at + np.flatnonzero(exact_counts(found[at:at + BLOCK]) < 0) for at in blocks])
            singles = model.levels(singles_of(found[rare]))
            sums, before, upto = np.zeros((3, len(sizes))), ends, np.cumsum(sizes)
            for at in blocks:
                own = exact_counts(found[at:at + BLOCK])
                known = own >= 0
                text = np.searchsorted(upto, np.arange(at, at + len(own)), side="right")
                exact = np.where(known, np.log10(np.maximum(own, 0) + 0.5), 0.0)
                own[~known] = typical[singles[slice(*np.searchsorted(rare, [at, at + len(own)]))]]
                previous = np.append(before, own[:-1])
                pair = np.minimum(typical[pairs[at:at + BLOCK]], np.minimum(own, previous))
                chance = (pair + PRIOR * (own + 0.5) / total) / (previous + PRIOR)
                for i, value in enumerate((known, exact, np.log10(chance))):
                    sums[i] += np.bincount(text, value, minlength=len(sizes))
                before = own[-1]
            yield pd.DataFrame({
                "row": part["row"], "n_tokens": sizes, "known": sums[0].astype(np.int64), "exact": sums[1],
                "score": sums[2], "rare": np.split(found[rare].view(np.int64), np.searchsorted(rare, upto[:-1]))})

    return scored


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``held_out`` is not true.

    Returns one row per row of ``docs``: the id, ``held_out``, ``n_tokens`` with the
    end of the text, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (exact unigram score) and ``score``, both as log10 probabilities.
    A null text counts as empty and has only its end. Rows may repeat, ids may be
    null, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    training = texts.where("not held_out")
    counts = stored(word_counts(training), "word_counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = total["tokens"] or 0, total["distinct"]
    top = most_frequent(counts, FREQUENT)
    words = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    scored = _scorer(count_filter(training, tokens), words[order], top["n"].to_numpy(dtype=np.float64)[order], tokens, distinct)

    # Ids travel as text: pandas would round large numbers that stand beside a null.
    numbered = texts.withColumn("row", F.struct(F.col("id").cast("string").alias("id"), "held_out",
                                                F.monotonically_increasing_id().alias("at")))
    rows = stored(numbered.select("row", "text").mapInPandas(
        scored, "row struct<id:string,held_out:boolean,at:long>, n_tokens long, known long, exact double, score double, rare array<long>"), "scored_texts")
    rare = (rows.select(F.col("row.at").alias("at"), F.explode("rare").alias("word"))
            .join(counts, "word", "left").groupBy("at")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("more_known")))
    scale = math.log10(tokens + 0.5 * (distinct + 1))
    return (rows.drop("rare").withColumn("at", F.col("row.at")).join(rare, "at", "left").select(
        F.col("row.id").cast(docs.schema[id_col].dataType).alias(id_col), "row.held_out", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("exact") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"), "score"))
