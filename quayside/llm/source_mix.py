"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

The words of each source, its documents in a shuffled but repeatable order, are
cut into blocks of equal length, which differs a little between sources. The mix is a
row of slots, one block each, shared out by target over block length.
Slot i takes the point frac(i * golden ratio), and the source whose share of the
unit interval holds that point fills the slot. Such points are spread evenly over
any stretch of slots, so each source comes near its target throughout the mix. The
slots of a source are ranked, and the rank tells which of its blocks is next; a
source that gets more slots than it has blocks starts again from its first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import word_count

BLOCK_WORDS = 128
MOST_REPEATS = 3
#: Buckets of the shuffled order in which running sums are taken side by side.
ORDER_BUCKETS = 4096
#: Consecutive slots whose ranks are counted together.
SLOT_CHUNK = 1 << 16
#: Equal cells of the unit interval, by which slots find their source.
CELLS = 4096
#: 2**53 / golden ratio, odd, so that points are exact in integer arithmetic.
GOLDEN_STEP = 5566755282872655
POINTS = 1 << 53


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets per source from ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, ... and share the
    total size. No target exceeds ``MOST_REPEATS`` times its source's size; the rest
    goes to the others by weight. Sources that fill up first have the least capacity
    per weight, so running sums in that order find which do.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    full = Window.orderBy("room", "source")
    size, cap = F.col("source_size"), F.col("source_size") * MOST_REPEATS
    table = (sizes.withColumn("weight", (F.row_number().over(ordered) - 1) % 3 + 1)
             .withColumn("room", cap / F.col("weight"))
             .withColumn("rest", F.sum(size).over(Window.partitionBy()) - F.coalesce(
                 F.sum(cap).over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("level", F.col("rest") / F.sum("weight").over(
                 full.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("open_level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level")))
                         .over(Window.partitionBy())))
    return table.select("source", "source_size", F.least(
        cap.cast("double"), F.col("weight") * F.coalesce("open_level", F.lit(float("inf")))).alias("target"))


def _running(df: DataFrame, keys: list[str], value: Column, order: list[str],
             name: str) -> DataFrame:
    """Sum of ``value`` over earlier rows of each ``keys`` group, bucket by bucket."""
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys, "bucket").agg(F.sum(value).alias("in_bucket"))
               .withColumn("offset", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)))
               .drop("in_bucket"))
    inside = (Window.partitionBy(*keys, "bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, [*keys, "bucket"])
            .withColumn(name, F.col("offset") + F.col("inside"))
            .drop("offset", "inside", "bucket"))


def _block_at(word: Column) -> Column:
    """Number of the block that holds a word. The first ``longer`` blocks of a source have
    a word more than ``length``, the others have ``length``."""
    upto = F.col("longer") * (F.col("length") + 1)
    return F.when(word < upto, F.floor(word / (F.col("length") + 1))).otherwise(
        F.col("longer") + F.floor((word - upto) / F.col("length")))


def _block_start(block: Column) -> Column:
    return block * F.col("length") + F.least(block, F.col("longer"))


def block_uses(targets: DataFrame) -> DataFrame:
    """How often the schedule uses each block of each source: part, block, uses.

    ``targets`` has ``part``, ``source_size``, ``blocks`` and ``target``, one row per source.
    """
    order, cell = Window.orderBy("part"), POINTS // CELLS
    wanted = targets.where("source_size > 0").withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
    whole = F.sum("slots").over(Window.partitionBy())
    shares = (wanted
              .withColumn("high", F.round(F.sum("slots").over(order) / whole * POINTS).cast("long"))
              .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0)))
              .where("low < high")
              .select("part", "low", "high", "blocks", F.explode(F.sequence(
                  F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))).alias("cell")))
    count = wanted.agg(F.ceil(F.sum("slots"))).first()[0] or 0
    slots = (targets.sparkSession.range(count)
             .withColumn("point", F.expr(
                 f"cast(cast(id as decimal(20,0)) * {GOLDEN_STEP} % {POINTS} as long)"))
             .withColumn("cell", F.floor(F.col("point") / cell)))
    filled = (slots.join(shares, "cell").where("point >= low and point < high")
              .select("part", "blocks", "id", F.floor(F.col("id") / SLOT_CHUNK).alias("bucket")))
    ranked = _running(filled, ["part"], F.lit(1), ["id"], "rank")
    return (ranked.where(F.col("rank") < F.col("blocks") * MOST_REPEATS)
            .groupBy("part", (F.col("rank") % F.col("blocks")).alias("block"))
            .agg(F.count("*").alias("uses")))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per row of ``docs``: the id, ``size`` in words, ``source_size``,
    the source's ``target`` and ``taken``, at most ``MOST_REPEATS`` times the size.
    Block edges may cut a document. A null text has no words, a null source is a
    source of its own that comes last, rows may repeat, other columns are ignored,
    and an empty table gives an empty plan. Reruns give the same plan.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("part"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col)).alias("shuffled")), "document_sizes")
    sizes = rows.groupBy("part", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes).withColumn(
        "part", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("length", F.expr("source_size div blocks")).withColumn("longer", F.expr("source_size % blocks")), "source_targets")
    placed = _running(
        rows.where("size > 0").withColumn("bucket", F.pmod("shuffled", F.lit(ORDER_BUCKETS))),
        ["part"], F.col("size"), ["shuffled", "id", "size"], "start")
    first, last = _block_at(F.col("start")), _block_at(F.col("start") + F.col("size") - 1)
    overlap = (F.least(F.col("start") + F.col("size"), _block_start(F.col("block") + 1))
               - F.greatest(F.col("start"), _block_start(F.col("block"))))
    pieces = (placed.join(targets.select("part", "length", "longer"), "part")
              .withColumn("block", F.explode(F.sequence(first, last)))
              .select("id", "part", "size", "start", "block", overlap.alias("overlap")))
    taken = (pieces.join(block_uses(targets), ["part", "block"], "left")
             .groupBy("id", "part", "size", "start")
             .agg(F.sum(F.col("overlap") * F.coalesce("uses", F.lit(0))).alias("taken")).drop("start"))
    empty = rows.where("size = 0").select("id", "part", "size", F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(empty).join(targets, "part").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.col("taken").cast("long"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The mix as whole documents: rows of ``docs``, repeated or left out.

    A document that the plan takes 1.4 times appears once or twice, the second copy
    with a chance of 0.4 drawn from its id, so sources stay near their targets.
    Documents without words are left out. Rows that share an id share their copies.
    """
    plan = mix_plan(docs, id_col, text_col, source_col).where("size > 0")
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    copies = (plan.groupBy(F.col(id_col).alias("mixed_id"))
              .agg(F.floor(F.sum("taken") / F.sum("size") + F.first(draw)).cast("int").alias("copies"))
              .where("copies > 0"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("mixed_id")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("doc.*"))
