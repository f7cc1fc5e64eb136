"""Select documents that resemble good ones, by importance resampling.

Two generative models over hashed words and word pairs are counted: one from documents
labelled good, one from all documents. A document's weight is the log ratio of its
probabilities under the two. Gumbel noise is added to the weights and the top k
stay, which samples without replacement in proportion to the weights. k is the
number of documents whose weight passes the cut that parts the labelled documents
best, so the share that stays follows the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.hashing import mix, slices, words_of
from quayside.llm.storage import stored
from quayside.operators.ordering import global_rank

#: Buckets that words and word pairs are hashed into.
BUCKETS = 1 << 16
#: At most this many labelled documents of each kind fit the model and the cut.
LABELLED = 20_000
SCHEMA_COUNTS = "bucket int, good long, every long"


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of some texts, and the text of each.

    A word that follows itself gives the same pair whatever the word, so that texts
    which repeat themselves differ from those which don't.
    """
    words, sizes = words_of(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    first, second = words[:-1], words[1:]
    pairs = np.where(first == second, np.uint64(1), mix(first) + second)
    inside = owner[:-1] == owner[1:]
    grams = np.concatenate([words, mix(pairs[inside])]) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))


def labelled_ids(labels: DataFrame, good: bool, id_col: str = "doc_id",
                 quality_col: str = "quality") -> np.ndarray:
    """Sorted ids of up to ``LABELLED`` documents of one kind, drawn by their hash."""
    rows = (labels.where((F.col(quality_col) == int(good)) & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id")).orderBy(F.xxhash64("id"), "id").limit(LABELLED))
    return np.unique(np.array([r["id"] for r in rows.collect()], dtype=np.int64))


def fit_ratio(docs: DataFrame, good: np.ndarray, id_col: str = "doc_id",
              text_col: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability among good and among all documents."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for part in slices(batches):
            grams, owner = ngram_buckets(part["text"].tolist())
            counts[1] += np.bincount(grams, minlength=BUCKETS)
            counts[0] += np.bincount(grams[part["id"].isin(good).to_numpy()[owner]], minlength=BUCKETS)
        seen = np.flatnonzero(counts[1])
        yield pd.DataFrame({"bucket": seen, "good": counts[0][seen], "every": counts[1][seen]})

    sums = (_texts(docs, id_col, text_col).mapInPandas(counted, SCHEMA_COUNTS)
            .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("every").alias("every")))
    counts = np.ones((2, BUCKETS))
    for row in sums.collect():  # one row per bucket at most
        counts[:, row["bucket"]] += (row["good"], row["every"])
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on documents count as good with the fewest errors."""
    if not len(weights):
        return -np.inf
    order = np.argsort(-weights, kind="stable")
    ranked, gain = weights[order], np.cumsum(np.where(good[order], 1, -1))
    last_of_tie = np.append(np.diff(ranked) != 0, True)
    at = int(np.argmax(np.where(last_of_tie, gain, -len(gain) - 1)))
    return float((ranked[at] + ranked[at + 1]) / 2 if at + 1 < len(ranked) else ranked[at])


def select_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Weigh all documents and mark those that stay.

    Returns one row per row of ``docs``: the id, ``log_weight`` and ``kept``. A null
    or empty text weighs 0. Documents without an id can stay too. The noise comes from
    the id, so reruns agree. Without labels of both kinds every document stays. Other
    columns are ignored, and an empty table gives an empty result.
    """
    good, bad = (labelled_ids(labels, kind) for kind in (True, False))
    ratio = fit_ratio(docs, good, id_col, text_col)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            grams, owner = ngram_buckets(part["text"].tolist())
            weights = np.bincount(owner, weights=ratio[grams], minlength=len(part))
            yield pd.DataFrame({"id": part["id"], "log_weight": weights})

    # Ids travel as text: pandas would round large numbers that stand beside a null.
    named = _texts(docs, id_col, text_col).withColumn("id", F.col("id").cast("string"))
    rows = stored(named.mapInPandas(weighed, "id string, log_weight double").withColumn("id", F.col("id").cast("long")),
                  "document_weights")
    fit = rows.select("log_weight", F.xxhash64("id").alias("draw"), "id").join(
        docs.sparkSession.createDataFrame(
            pd.DataFrame({"id": np.concatenate([good, bad]),
                          "good": np.repeat([True, False], [len(good), len(bad)])}),
            "id long, good boolean"), "id").select("log_weight", "good").toPandas()
    cut = (best_cut(fit["log_weight"].to_numpy(), fit["good"].to_numpy(dtype=bool))
           if len(good) and len(bad) else -np.inf)
    size = rows.where(F.col("log_weight") >= F.lit(cut)).count()
    chance = (F.pmod(F.xxhash64(F.lit("gumbel"), "id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    noisy = rows.withColumn("noisy", F.col("log_weight") - F.log(-F.log(chance)))
    ranked = global_rank(noisy, [F.col("noisy").desc(), F.col("id")])
    return ranked.select(F.col("id").alias(id_col), "log_weight", (F.col("rank") <= size).alias("kept"))


def without_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that share an id stay if one of them does.
    """
    kept = (select_documents(docs, labels, id_col, text_col).where("kept")
            .select(F.col(id_col).alias("kept_id")).distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    return rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi").select("doc.*")
