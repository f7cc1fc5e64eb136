"""Exact de-duplication by deterministic naming of text blocks.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are
sorted and numbered, so equal blocks share one integer name. Then names of
neighbouring blocks are paired, the distinct pairs are sorted and numbered in the
same way, and so on until one name is left per text. Two texts end with the same
name if and only if they are equal.

Blocks travel once, to prove that their 128-bit keys are free of collisions in
this corpus (another seed is taken if they are not). All later steps move only
keys and integers, so a third of all rows may be copies of one text without any
task holding them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import lower_ascii

BLOCK_BYTES = 8192


def _blocks(text: Column, size: int) -> Column:
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(data) / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _key(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed), block).alias("k1"),
            F.xxhash64(F.lit(2 * seed + 1), block).alias("k2")]


def _numbered(keys: DataFrame, purpose: str) -> DataFrame:
    """Give each row of ``keys`` an integer name that follows the sort order."""
    return stored(keys.orderBy(*keys.columns)
                  .withColumn("name", F.monotonically_increasing_id()), purpose)


def _block_names(texts: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Names of the distinct blocks by key, and the seed of those keys."""
    seed = 0
    while True:
        block = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
        distinct = block.select(*_key(F.col("block"), seed), "block").distinct()
        keys = stored(distinct.groupBy("k1", "k2").agg(F.count("*").alias("blocks")),
                      "block_keys")
        if keys.where("blocks > 1").isEmpty():
            return _numbered(keys.select("k1", "k2"), "block_names"), seed
        seed += 1


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the copies of every text, ignoring the case of A-Z.

    Returns one row per row of ``docs``: the id, ``keep_id`` (largest id of its
    group), ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    A null text counts as empty, and empty texts are copies of each other. Of rows
    that repeat both text and id, one is kept. A null id counts as the smallest.
    Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    names, seed = _block_names(texts, block_bytes)
    rows = stored(texts.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_bytes),
                    lambda b: F.struct(*_key(b, seed))).alias("keys")), "text_keys")
    parts = (rows.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("pos", "key"))
             .select("row", "left", "pos", "key.k1", "key.k2")
             .join(names, ["k1", "k2"]).select("row", "left", "pos", "name"))
    parts = stored(parts, "named_blocks")
    level, named = 0, [parts.where("left = 1").select("row", F.lit(0).alias("level"), "name")]
    longest = parts.agg(F.max("left")).first()[0] or 1
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        pairs = (parts.where("left > 1")
                 .groupBy("row", F.ceil(F.col("left") / 2).alias("left"),
                          F.floor(F.col("pos") / 2).alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))),
                                 F.lit(-1)).alias("b")))
        pairs = stored(pairs, "block_pairs")
        names = _numbered(pairs.select("a", "b").distinct(), "pair_names")
        parts = stored(pairs.join(names, ["a", "b"]).select("row", "left", "pos", "name"),
                       "named_pairs")
        named.append(parts.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
    identity = named[0]
    for more in named[1:]:
        identity = identity.unionByName(more)
    identity = stored(identity.join(rows.select("row", "id", "text_sha256"), "row"), "identities")
    # Stored, so that the join below meets plain tables and can split a hot group.
    groups = stored(identity.groupBy("level", "name").agg(
        F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size")), "copy_groups")
    return identity.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns.

    Rows that repeat both id and text leave one row.
    """
    groups = copy_groups(docs, id_col, text_col)
    kept = groups.groupBy(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("sha")).agg(
        F.count("*").alias("rows"), F.max("kept").alias("kept")).where("kept").drop("kept")
    row = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                      F.sha2(lower_ascii(F.col(text_col)).cast("binary"), 256).alias("text_sha"))
    found = row.join(kept, F.col("id").eqNullSafe(F.col("kept_id"))
                     & (F.col("text_sha") == F.col("sha")))
    once = found.where("rows = 1").select("doc.*")
    repeated = found.where("rows > 1").dropDuplicates(["id", "text_sha"]).select("doc.*")
    return once.unionByName(repeated)
