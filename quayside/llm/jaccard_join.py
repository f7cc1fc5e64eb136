"""Exact near-duplicate classes by a grouped prefix join on word shingles.

A document is the set of its 5-word shingles. With the shingles of every set in one
global order, rare ones first, two sets that are similar enough share one of their
first few, the prefix. Sets with the same size and prefix form one group, and only
groups are joined on the shingles of their prefixes; their members are compared
shingle by shingle afterwards.

Classes need no more links than hold them together. So among the groups that share a
shingle each is first compared with one central group and with one of like size, and
those that are similar join classes. Then every pair of sets that share a shingle and
still lie in different classes is compared, unless their sketches already differ in more
places than similar sets can. A family of thousands of near copies costs thousands of
comparisons and not millions, and no link between two classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.frequency import most_frequent
from quayside.llm.hashing import mix, ngram_hashes, slices, words_of
from quayside.llm.storage import stored
from quayside.llm.url_filter import bloom_filter

SHINGLE_WORDS = 5
#: Least similarity in percent.
PERCENT = 75
#: Most frequent shingles that are put last in the order. Any order gives the same
#: result; this one keeps passages that many documents share out of the prefixes.
FREQUENT = 1 << 19
#: Documents counted together that must share a shingle for it to be reported.
OFTEN = 3
#: Shingles that are counted together.
COUNTED = 1 << 22
#: Bytes of text that go to a Python worker at once.
BATCH = 4 << 20
#: Parts of 64 bits of a set's sketch. It tells sets of up to some 450 shingles apart;
#: between larger ones it rules out less, and their shingles decide.
SKETCH = [f"sketch{i}" for i in range(4)]
#: Largest filter, in bits, that picks the texts to compare.
NEEDED_BITS = 1 << 24


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, sizes = words_of(texts)
    ends = np.cumsum(sizes)
    for start, end in zip(ends - sizes, ends):
        yield np.unique(ngram_hashes(words[start:end], SHINGLE_WORDS))


def often_shared(sets: Iterator[np.ndarray], together: int = COUNTED) -> Iterator[pd.DataFrame]:
    """Shingles that ``OFTEN`` or more sets share, counted over ``together`` shingles at a time."""
    def report() -> pd.DataFrame:
        shingles = np.concatenate(found)
        found.clear()
        shingles.sort()
        # Of n equal shingles in a row, all but the first OFTEN - 1 match the one so many places before.
        again = shingles[OFTEN - 1:][shingles[OFTEN - 1:] == shingles[:len(shingles) - OFTEN + 1]]
        values, counts = np.unique(again, return_counts=True)
        return pd.DataFrame({"shingle": values.view(np.int64), "n": counts + OFTEN - 1})

    found, size = [], 0
    for shingles in sets:
        found.append(shingles)
        size += len(shingles)
        if size >= together:
            yield report()
            size = 0
    if size >= OFTEN:
        yield report()


def _frequent(texts: DataFrame) -> np.ndarray:
    """Frequent shingles, the most frequent last."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return often_shared(s for part in slices(batches) for s in shingle_sets(part["text"].tolist()))

    counts = stored(texts.select("text").mapInPandas(counted, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "frequent_shingles", BATCH)
    rows = most_frequent(counts, FREQUENT).sort_values(["n", "shingle"])
    return rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit per position: whether an odd number of the shingles falls on it.

    What two sets share cancels out, so their sketches never differ in more bits than
    the sets differ in shingles.
    """
    places = mix(shingles + np.uint64(3)) % np.uint64(64 * len(SKETCH))
    odd = np.bincount(places.astype(np.int64), minlength=64 * len(SKETCH)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefixes(batches: Iterator[pd.DataFrame], frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """Size, digests, sketch and prefix of each set."""
    by_value = np.argsort(frequent)
    values = frequent[by_value]
    for part in slices(batches):
        rows = []
        for key, found in zip(part["id"], shingle_sets(part["text"].tolist())):
            n = len(found)
            digests = [mix(found + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64) for seed in (1, 2)]
            at = np.minimum(np.searchsorted(values, found), max(len(values) - 1, 0))
            late = values[at] == found if len(values) else np.zeros(n, dtype=bool)
            order = np.concatenate([found[~late], frequent[np.sort(by_value[at[late]])]])
            prefix = order[:n - -(-PERCENT * n // 100) + 1]
            rows.append((key, n, *digests, *sketch(found), prefix.view(np.int64)))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "d1", "d2", *SKETCH, "prefix"])


def _promising(pairs: DataFrame, lists: DataFrame) -> DataFrame:
    """Pairs whose prefixes have enough in common for the sets to be similar.

    What two sets share beyond their prefixes is less than the rest of the longer one,
    so the prefixes must hold what is missing to the least overlap. ``pairs`` has the
    two ids, groups and sizes, ``lists`` the shared prefix shingles of each group.
    """
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(lists.select(F.col("grp").alias(f"grp_{side}"), F.col("shingles").alias(f"list_{side}")),
                             f"grp_{side}", "left")
    least = F.ceil((F.col("size_a") + F.col("size_b")) * PERCENT / (100 + PERCENT))
    rest = F.ceil(F.greatest("size_a", "size_b") * PERCENT / 100) - 1
    return joined.where((F.col("grp_a") == F.col("grp_b")) | (
        F.size(F.array_intersect("list_a", "list_b")) >= least - rest)).select("a", "b").distinct()


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the stored pairs ``a``, ``b`` whose sets are similar enough."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, "text_a"):
            keep = []
            for one, other in zip(shingle_sets(part["text_a"].tolist()), shingle_sets(part["text_b"].tolist())):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(one) + len(other) - both))
            yield part.loc[keep, ["a", "b"]]

    # Texts that no pair needs are dropped where they are read, apart from a few.
    ids = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    needed = bloom_filter(ids, ids.count(), 0.01, 0, NEEDED_BITS)
    wanted = stored(texts.where(needed.might_hold(F.col("id"))).dropDuplicates(["id"]), "compared_texts")
    first = wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return stored(pairs.join(first, "a").join(second, "b").mapInPandas(compared, "a long, b long"),
                  "similar_texts", BATCH)


def _close_sizes(one: str, other: str) -> str:
    return f"least({one}, {other}) * 100 >= greatest({one}, {other}) * {PERCENT}"


def _neighbours(entries: DataFrame, lists: DataFrame) -> DataFrame:
    """Each group paired with the one before it and with the centre of each list.

    The centre is the group that shares most of its prefix with others. An original
    shares all of it with its near copies, while they hold changes of their own.
    """
    ranked = entries.join(lists.select("grp", F.size("shingles").alias("shares")), "grp")
    centres = ranked.groupBy("shingle").agg(F.max(F.struct("shares", "grp", "size")).alias("centre"))
    star = entries.join(centres, "shingle").select(
        "grp", "size", F.col("centre.grp").alias("other"), F.col("centre.size").alias("other_size"))
    chain = entries.where("before is not null").select("grp", "size", F.col("before").alias("other"),
                                                       F.col("size_before").alias("other_size"))
    return (star.unionByName(chain).where(F.expr("grp != other and " + _close_sizes("size", "other_size")))
            .select(F.col("grp").alias("a"), F.col("other").alias("b"), F.col("grp").alias("grp_a"),
                    F.col("other").alias("grp_b"), F.col("size").alias("size_a"),
                    F.col("other_size").alias("size_b")).distinct())


def _across(shared: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs of sets that share a prefix shingle and lie in different classes.

    The largest class of each shingle's list is only joined with the others, so the
    members of a big family never meet each other here. The first shingle that two
    similar sets share stands so early in both that enough can follow, and their sketches
    differ in few bits. Two sets with the same shingle just before this one have met there
    already, so a run of common shingles makes one pair and not one each.
    """
    placed = (members.select("id", *SKETCH).join(classes.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("class", F.coalesce("component", "id")).drop("component"))
    rows = shared.join(placed, "id")
    parts = rows.groupBy("shingle", "class").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("shingle").agg(F.max(F.struct("n", "class")).alias("top"), F.count("*").alias("classes"))
               .where("classes > 1").select("shingle", F.col("top.class").alias("top")))
    mixed = stored(rows.join(largest, "shingle"), "mixed_lists")
    columns = ["id", "grp", "size", "pos", "previous", "class", *SKETCH]
    small = mixed.where("class != top").select("shingle", *[F.col(c).alias(f"{c}_a") for c in columns])
    least = f"ceil((size_a + size) * {PERCENT} / {100 + PERCENT})"
    differing = " + ".join(f"bit_count({part}_a ^ {part})" for part in SKETCH)
    pairs = small.join(mixed, "shingle").where(F.expr(
        f"class_a != class and (class = top or id_a < id) and {_close_sizes('size_a', 'size')} "
        f"and coalesce(previous_a != previous, true) and least(size_a - pos_a, size - pos) >= {least} "
        f"and ({differing}) * {100 + PERCENT} <= (size_a + size) * {100 - PERCENT}"))
    return pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b"), "grp_a", F.col("grp").alias("grp_b"),
                        "size_a", F.col("size").alias("size_b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of each document under links between similar shingle sets.

    Returns one row per row of ``docs``: the id, ``n_shingles`` and ``component_id``,
    the smallest id that can be reached by links of similarity ``PERCENT`` or more.
    A text of fewer than ``SHINGLE_WORDS`` words is one shingle. Null and empty texts
    have no shingles and link with nothing, and neither do rows without an id. Rows
    that share an id link with whatever one of them links with. Other columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    frequent = _frequent(texts)
    # Ids travel as text: pandas would round large numbers that stand beside a null.
    named = texts.withColumn("id", F.col("id").cast("string"))
    rows = stored(named.mapInPandas(lambda batches: _prefixes(batches, frequent),
                                    "id string, n_shingles long, d1 long, d2 long, "
                                    + "".join(f"{part} long, " for part in SKETCH) + "prefix array<long>")
                  .withColumn("id", F.col("id").cast("long"))
                  .withColumn("p1", F.xxhash64(F.lit(1), "prefix"))
                  .withColumn("p2", F.xxhash64(F.lit(2), "prefix")), "shingle_prefixes", BATCH)
    filled = rows.where("n_shingles > 0 and id is not null")
    group = ["n_shingles", "p1", "p2"]
    groups = stored(filled.groupBy(*group).agg(F.min("id").alias("grp"), F.first("prefix").alias("prefix")),
                    "prefix_groups")
    # Equal sets are one member, under their smallest id.
    sets = filled.groupBy(*group, "d1", "d2").agg(F.min("id").alias("id"), *[F.first(s).alias(s) for s in SKETCH])
    members = stored(sets.join(groups.drop("prefix"), group)
                     .select("id", "grp", F.col("n_shingles").alias("size"), "d1", "d2", *SKETCH), "group_members")

    order = Window.partitionBy("shingle").orderBy("size", "grp")
    entries = stored(
        groups.select(F.posexplode("prefix").alias("pos", "shingle"), F.col("n_shingles").alias("size"), "grp", "prefix")
        .withColumn("previous", F.get("prefix", F.col("pos") - 1)).drop("prefix")
        .withColumn("before", F.lag("grp").over(order)).withColumn("size_before", F.lag("size").over(order))
        .withColumn("after", F.lead("grp").over(order))
        .where("before is not null or after is not null").drop("after"), "shared_shingles")
    lists = stored(entries.groupBy("grp").agg(F.collect_list("shingle").alias("shingles")), "shared_prefixes")
    crowded = members.where("id != grp")
    own_lists = (crowded.select("grp").distinct().join(members, "grp")
                 .select(F.xxhash64(F.lit("group"), "grp").alias("shingle"), "id", "grp", "size", F.lit(0).alias("pos"),
                         F.lit(None).cast("long").alias("previous")))
    shared = stored(entries.select("shingle", "grp", "pos", "previous").join(members, "grp")
                    .select("shingle", "id", "grp", "size", "pos", "previous").unionByName(own_lists), "shared_members")

    near = stored(_promising(_neighbours(entries, lists), lists).unionByName(
        crowded.select(F.col("id").alias("a"), F.col("grp").alias("b"))), "neighbours")
    links = _alike(near, texts)
    across = stored(_promising(_across(shared, members, components(links)), lists), "pairs_across")
    links = links.unionByName(_alike(across, texts))
    # Copies hang on the member that stands for their set.
    copies = (filled.select("id", "n_shingles", "d1", "d2")
              .join(members.select(F.col("id").alias("b"), F.col("size").alias("n_shingles"), "d1", "d2"),
                    ["n_shingles", "d1", "d2"]).where("id != b").select(F.col("id").alias("a"), "b"))
    classes = components(links.unionByName(copies))
    return rows.join(classes, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their class, with all their columns.

    The row with the smallest id stays; rows without an id all stay.
    """
    dropped = (near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
               .select(F.col(id_col).alias("dropped_id")))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    return rows.join(dropped, F.col("id") == F.col("dropped_id"), "left_anti").select("doc.*")
