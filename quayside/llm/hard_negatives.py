"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Scores are integer inner products. Before any is computed, codes tell between which
bounds it lies. A vector is rotated and its signs are kept as a one-bit code, with the
vector's alignment with that code; what the code leaves over is coded the same way, a few
times. An anchor is rounded to a few bits per component, so its inner product with a code
is a sum of popcounts. By the Cauchy-Schwarz inequality, what the codes and the rounding
leave over can change the estimate by no more than the product of the lengths. Only rows
whose interval reaches the scores sought are scored.

Anchors are compared with all rows in blocks: each task takes one block of anchors and one
stripe of rows, both of bounded size, and passes on only the best few of each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest scaled component; sums of products stay within 64 bits.
LARGEST = 1 << 24
#: One-bit codes of each vector, and bits of an anchor's components.
CODES, ANCHOR_BITS = 4, 6
#: Anchors and rows that one task compares, and pairs whose bounds are held at once.
BLOCK, STRIPE, PAIRS = 1 << 14, 1 << 14, 1 << 20
POSITIVES, NEGATIVES = 5, 5
#: Least score of a negative in percent of the positive's.
LEAST_PERCENT = 80

BEST = "anchor long, positive long, positive_score long, id long, score long"


@cache
def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same for every worker."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """The last axis as words of 64 bits."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Rotate rows, filled up with zeros to whole words of 64 components."""
    dims = -(-vectors.shape[1] // 64) * 64
    return np.pad(vectors.astype(float), ((0, 0), (0, dims - vectors.shape[1]))) @ rotation(dims)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of each row, its alignment with them, and the length of what is left."""
    rest = _rotated(vectors)
    codes, alignment = [], []
    for _ in range(CODES):
        signs = np.where(rest >= 0, 1.0, -1.0)
        along = np.abs(rest).mean(axis=1)
        rest = rest - along[:, None] * signs
        codes.append(_packed(signs > 0))
        alignment.append(along)
    return np.stack(codes, axis=1), np.stack(alignment, axis=1), np.linalg.norm(rest, axis=1)


@dataclass(frozen=True)
class Anchors:
    """Anchors as planes of bits: component = step * (bits as a number) - shift."""

    planes: np.ndarray
    step: np.ndarray
    shift: np.ndarray
    total: np.ndarray
    length: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Anchors:
        rotated = _rotated(vectors)
        shift = np.abs(rotated).max(axis=1, initial=0) + 1e-9
        step = 2 * shift / ((1 << ANCHOR_BITS) - 1)
        level = np.rint((rotated + shift[:, None]) / step[:, None]).astype(np.uint8)
        planes = np.stack([_packed(level >> bit & 1) for bit in range(ANCHOR_BITS)], axis=1)
        left = rotated - (level * step[:, None] - shift[:, None])
        return cls(planes, step, shift, level.sum(axis=1, dtype=np.int64), np.linalg.norm(rotated, axis=1),
                   np.linalg.norm(left, axis=1))

    def bounds(self, part: slice, codes: np.ndarray, alignment: np.ndarray,
               left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor of ``part`` with each row."""
        planes, dims = self.planes[part], codes.shape[2] * 64
        estimate = np.zeros((len(planes), len(codes)))
        for code in range(CODES):
            sums = 2 * np.bitwise_count(codes[:, code]).sum(axis=1, dtype=np.int64) - dims
            ones = np.zeros(estimate.shape, dtype=np.int32)
            for word in range(codes.shape[2]):
                for bit in range(ANCHOR_BITS):
                    both = planes[:, None, bit, word] & codes[None, :, code, word]
                    ones += np.bitwise_count(both).astype(np.int32) << bit
            product = (self.step[part, None] * (2 * ones - self.total[part, None])
                       - self.shift[part, None] * sums)
            estimate += alignment[None, :, code] * product
        coded = alignment.sum(axis=1) * dims ** 0.5
        slack = self.left[part, None] * coded[None, :] + self.length[part, None] * left[None, :]
        slack += 1e-6 * (1 + self.length[part, None] * (coded + left)[None, :])  # for rounded sums
        return estimate - slack, estimate + slack


def _vectors(column: pd.Series, dims: int) -> np.ndarray:
    """Packed rows as integers, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, dtype=np.int32) for v in column]
    out = np.zeros((len(rows), dims), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _best(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, most: int) -> pd.DataFrame:
    """The best ``most`` rows of one stripe for each positive of each anchor.

    With ``same_label`` other rows of the anchor's label count, otherwise rows of other
    labels whose scores lie in the positive's range.
    """
    if not len(anchors) or not len(rows):
        return pd.DataFrame(columns=["anchor", "positive", "positive_score", "id", "score"])
    dims = max(map(len, [*anchors["vector"], *rows["vector"]])) // 4
    asked, held = _vectors(anchors["vector"], dims), _vectors(rows["vector"], dims)
    coded, prepared = encode(held), Anchors.of(asked)
    lines = anchors.drop(columns="vector").reset_index(drop=True).explode(["positive", "positive_score"])
    place = lines.index.to_numpy()
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own, own_label = lines["id"].to_numpy(), lines["label"].to_numpy()
    upper = lines["positive_score"].to_numpy(dtype=np.int64)
    found = []
    height = max(1, PAIRS // len(rows))
    for start in range(0, len(lines), height):
        part = slice(start, start + height)
        first, last = place[part][[0, -1]]
        low, high = (side[place[part] - first] for side in prepared.bounds(slice(first, last + 1), *coded))
        wanted = labels[None, :] == own_label[part, None]
        if same_label:
            wanted &= ids[None, :] != own[part, None]
            certain = wanted
        else:
            top = upper[part, None]
            wanted = ~wanted & (low <= top) & (high * 100 >= LEAST_PERCENT * top)
            certain = wanted & (high <= top) & (low * 100 >= LEAST_PERCENT * top)
        if len(rows) > most:  # at least ``most`` rows reach this score
            sure = np.where(certain, low, -np.inf)
            wanted &= high >= np.partition(sure, -most, axis=1)[:, -most, None]
        line, row = np.nonzero(wanted)
        line += start
        for at in range(0, len(line), PAIRS // 8):
            a, r = line[at:at + PAIRS // 8], row[at:at + PAIRS // 8]
            score = np.einsum("ij,ij->i", asked[place[a]], held[r])
            if not same_label:
                fits = (100 * score <= 100 * upper[a]) & (100 * score >= LEAST_PERCENT * upper[a])
                a, r, score = a[fits], r[fits], score[fits]
            found.append(pd.DataFrame({"line": a, "id": ids[r], "score": score}))
    best = pd.concat(found).sort_values(["line", "score", "id"], ascending=[True, False, True])
    best = best.groupby("line").head(most)
    line = best["line"].to_numpy()
    return pd.DataFrame({"anchor": own[line], "positive": lines["positive"].to_numpy(dtype=np.int64)[line],
                         "positive_score": upper[line],
                         "id": best["id"].to_numpy(), "score": best["score"].to_numpy()})


def _compared(anchors: DataFrame, rows: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
              sizes: tuple[int, int]) -> DataFrame:
    """Run ``compare`` on every block of anchors with every stripe of rows."""
    blocks, stripes = (max(1, -(-n // most)) for n, most in zip(sizes, (BLOCK, STRIPE)))

    def place(id_col: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    left = anchors.withColumn("block", place("id", blocks)).withColumn("stripe", every(stripes))
    right = rows.withColumn("stripe", place("id", stripes)).withColumn("block", every(blocks))
    return left.groupBy("block", "stripe").cogroup(right.groupBy("block", "stripe")).applyInPandas(compare, BEST)


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Number the first rows of each group by score, then by id."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _usable(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and the scaled components, packed, of rows that take part."""
    scaled = F.transform("vector", lambda x: F.floor(SCALE * x.cast("double")))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < LARGEST, F.lit(False)))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                        & (F.size("vector") > 0) & fits)
    one = usable.groupBy("id").agg(F.min(F.struct("label", scaled.cast("array<int>").alias("scaled"))).alias("r"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["vector"] = [np.asarray(v, dtype=np.int32).tobytes() for v in batch["vector"]]
            yield batch

    return one.select("id", F.col("r.label").cast("long").alias("label"), F.col("r.scaled").alias("vector")).mapInPandas(
        packed, "id long, label long, vector binary")


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``is_anchor`` is a condition on the id column. Scores are integer inner products of
    the components times ``SCALE``, rounded down. An anchor's positives are the
    ``POSITIVES`` other rows of its label with the highest scores. For each positive the
    ``NEGATIVES`` best rows of other labels are returned that score at most as high and at
    least ``LEAST_PERCENT`` percent as high; ties go to the smaller id. Columns:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows take no part if id, label or vector is null, or if the vector is empty or has a
    component that is null, not finite or beyond ``LARGEST`` when scaled. Of rows that
    repeat an id the least one counts. A shorter vector counts as filled up with zeros.
    An empty table gives no rows, and other columns are ignored.
    """
    rows = stored(_usable(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                         F.col(vector_col).alias("vector"))), "scaled_vectors")
    chosen = rows.join(vectors.where(is_anchor).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    none = F.array(F.lit(0).cast("long"))
    anchors = stored(chosen.select("id", "label", "vector", none.alias("positive"), none.alias("positive_score")), "anchors")
    total, asked = rows.count(), anchors.count()
    near = _compared(anchors, rows, lambda a, r: _best(a, r, True, POSITIVES), (asked, total))
    positives = stored(_first(near, ["anchor"], POSITIVES).groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct("id", "score")).alias("p"))
        .select("id", F.col("p.id").alias("positive"), F.col("p.score").alias("positive_score")), "positives")
    pairs = anchors.select("id", "label", "vector").join(positives, "id")
    found = _compared(pairs, rows, lambda a, r: _best(a, r, False, NEGATIVES), (asked, total))
    return _first(found, ["anchor", "positive"], NEGATIVES).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
