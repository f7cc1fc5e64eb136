"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored


def _hung(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` only neighbours larger than the node move, otherwise only
    smaller ones and the node itself. ``links`` has ``a`` and ``b`` with a > b.
    """
    both = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            if larger_only else links)
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a"), F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .unionByName(least.select("a", F.col("least").alias("b"))))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has ``a`` and ``b``. Alternating large-star and small-star steps turn
    every component into a star around its smallest node within a few rounds, also
    for long chains. Nodes without links are left out.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(pairs.where("a > b").distinct(), "links")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        current = stored(_hung(_hung(current, True), False), "links")
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
