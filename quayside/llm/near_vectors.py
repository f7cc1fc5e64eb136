"""Find near-duplicate vectors with spherical-cap filters.

A filter is a direction; a vector passes the few filters that lie closest to it, so
every vector passes equally many. Directions come from a random product code: the
rotated space is cut into two blocks with a small codebook each, and every combination
of codewords is a direction. So the filters that a vector passes are found from its
block scores, without looking at all directions. Similar vectors pass common filters;
those that do are compared exactly.

The number of directions follows the number of vectors, so a filter holds about as
many of them at any size. Filters that hold many more, such as those of a large family
of near copies, are cut into chunks, and tasks compare one pair of chunks each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.storage import stored

LEAST_COSINE = 0.95
#: Independent codes. A region of the space that one code covers thinly is covered by
#: another, which lifts recall for families of near copies that lie in such a region.
CODES = 4
#: Filters of a code that each vector passes, and vectors that pass a filter on average.
PASSED, HELD = 12, 16
#: Widest angle of a cap, as a cosine, for vectors of few dimensions.
WIDEST = 0.6
#: Vectors of one filter that are compared in one piece.
CHUNK = 2000
#: Scores of vectors with codewords that are held at once.
SCORES = 1 << 22


class ProductCode:
    """Directions made of codewords; a vector passes those that lie closest to it."""

    def __init__(self, dims: int, vectors: int, seed: int = 0):
        share = max(min(0.5, HELD / max(vectors, 1)), 1 - NormalDist().cdf(WIDEST * math.sqrt(dims)))
        blocks = min(2, dims)
        self.words = max(PASSED, math.ceil((PASSED / share) ** (1 / blocks)))
        random = np.random.default_rng((dims, seed))
        self.rotation = np.linalg.qr(random.normal(size=(dims, dims)))[0]
        self.books = []
        for part in np.array_split(np.arange(dims), blocks):
            book = random.normal(size=(self.words, len(part)))
            self.books.append((part, book / np.linalg.norm(book, axis=1, keepdims=True)))

    def passed(self, units: np.ndarray) -> np.ndarray:
        """Numbers of the ``PASSED`` filters closest to each unit vector, a row each."""
        step = max(1, SCORES // self.words)
        return np.concatenate([self._closest(units[i:i + step]) for i in range(0, len(units), step)])

    def _closest(self, units: np.ndarray) -> np.ndarray:
        turned = units @ self.rotation
        sums, numbers = np.zeros((len(units), 1)), np.zeros((len(units), 1), dtype=np.int64)
        for part, book in self.books:
            scores = turned[:, part] @ book.T
            word = np.argpartition(-scores, PASSED - 1, axis=1)[:, :PASSED]
            grown = (sums[:, :, None] + np.take_along_axis(scores, word, 1)[:, None, :]).reshape(len(units), -1)
            named = (numbers[:, :, None] * self.words + word[:, None, :]).reshape(len(units), -1)
            best = np.argpartition(-grown, PASSED - 1, axis=1)[:, :PASSED]
            sums, numbers = np.take_along_axis(grown, best, 1), np.take_along_axis(named, best, 1)
        return numbers


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(axis=1, keepdims=True)  # squares of tiny or huge values stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _linked(cells: DataFrame, cosine: float) -> DataFrame:
    """Pairs of similar vectors within each cell; rows arrive sorted by cell."""
    def pairs(rows: pd.DataFrame) -> Iterator[np.ndarray]:
        units, ids, side = _units(rows["vector"]), rows["id"].to_numpy(), rows["side"].to_numpy()
        cell = rows[["filter", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(rows)]):
            if end - start > 1:
                one, other = np.nonzero(np.triu(units[start:end] @ units[start:end].T >= cosine, 1))
                if cell[start, 1] != cell[start, 2]:
                    across = side[start + one] != side[start + other]
                    one, other = one[across], other[across]
                yield np.stack([ids[start + one], ids[start + other]], axis=1)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            cell = rows[["filter", "low", "high"]].to_numpy()
            open_from = int(np.argmax((cell == cell[-1]).all(axis=1)))
            held = rows[open_from:]
            if open_from:
                found = list(pairs(rows[:open_from]))
                if found:
                    yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])
        if held is not None:
            for found in pairs(held):
                yield pd.DataFrame(found, columns=["a", "b"])

    found = cells.mapInPandas(linked, "a long, b long")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similar_pairs(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """Pairs ``a`` > ``b`` of different vectors whose cosine is at least ``cosine``.

    ``vectors`` has a unique ``id`` and a usable ``vector``. Only vectors of equal
    length can link.
    """
    sizes = {r["dims"]: r["n"] for r in vectors.groupBy(F.size("vector").alias("dims")).agg(
        F.count("*").alias("n")).collect()}
    every = None
    for dims, count in sorted(sizes.items()):
        codes = [ProductCode(dims, count, seed) for seed in range(CODES)]

        def passed(batches: Iterator[pd.DataFrame], codes: list[ProductCode] = codes) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    units = _units(batch["vector"])
                    filters = [code.passed(units) * CODES + c for c, code in enumerate(codes)]
                    yield pd.DataFrame({"id": batch["id"], "filters": list(np.concatenate(filters, axis=1))})

        own = vectors.where(F.size("vector") == dims)
        filters = stored(own.mapInPandas(passed, "id long, filters array<long>")
                         .select("id", F.explode("filters").alias("filter")), "passed_filters")
        held = (filters.groupBy("filter").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
        side = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
        cells = (filters.join(held, "filter").withColumn("side", side)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
                 .select("id", "filter", F.least("side", "other").alias("low"),
                         F.greatest("side", "other").alias("high"), "side")
                 .join(own, "id").repartition("filter", "low", "high")
                 .sortWithinPartitions("filter", "low", "high"))
        found = _linked(cells, cosine)
        every = found if every is None else every.unionByName(found)
    return every if every is not None else vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))


def near_copies(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and class of each vector.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other ids linked
    directly), ``component_id`` (smallest id that links lead to) and ``kept``. Vectors
    that are null, empty or zero, or hold null or non-finite components, link with
    nothing. Equal vectors are compared once. Rows that repeat id and vector count
    once as a partner, rows without an id not at all. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.select("id", "vector", _usable(F.col("vector")).alias("usable"),
                       F.xxhash64(F.lit(1), "vector").alias("h1"), F.xxhash64(F.lit(2), "vector").alias("h2"))
    usable = rows.where("usable and id is not null")
    same = stored(usable.select("id", "h1", "h2").distinct().groupBy("h1", "h2").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")), "equal_vectors")
    distinct = stored(usable.join(same, ["h1", "h2"]).where("id = first").select("id", "vector")
                      .dropDuplicates(["id"]), "distinct_vectors")
    links = stored(similar_pairs(distinct, cosine), "vector_links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    partners = (both.join(same.select(F.col("first").alias("b"), "copies"), "b")
                .groupBy(F.col("a").alias("first")).agg(F.sum("copies").alias("partners")))
    classes = components(links).withColumnRenamed("node", "first")
    summary = (same.join(partners, "first", "left").join(classes, "first", "left")
               .select("h1", "h2", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "first").alias("component")))
    found = rows.drop("vector").join(summary, ["h1", "h2"], "left")
    counted = F.col("usable") & F.col("id").isNotNull()
    component = F.when(counted, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), F.when(counted, F.col("links")).otherwise(0).cast("long").alias("n_links"),
                        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
