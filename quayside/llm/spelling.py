"""Group spelling variants: words that differ by one character.

Every word gets an end marker and is rotated to start after each of its characters in
turn, so that the character just passed comes last. Words that differ in one character
have rotations that are equal up to the last character, and a word that lacks a character
has a rotation that equals all of the other's but the last. So the rotations, sorted by
what stands before the last character, put all near words into small groups: a group has
at most one word per letter of the alphabet and a shorter one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import lower_ascii

#: Latin letters; A-Z count as lower case.
LETTERS = r"a-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How much more frequent the usual form of a word must be.
USUAL_RATIO = 10
MARKER = "$"


def words_in(text: Column, least: int = LEAST_LENGTH) -> Column:
    """All runs of at least ``least`` letters; null gives none."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))


def _rotations(word: Column) -> Column:
    """Groups that a word belongs to, as structs of ``rest``, ``whole`` and ``first``.

    ``whole`` marks the word as the shorter one of its group. Of equal neighbouring
    characters, lacking any gives the same shorter word, so only the ``first`` links to it.
    """
    size = F.length(word)

    def after(i: Column, kept: Column) -> Column:
        return F.concat(F.substring(word, i + 1, size), F.lit(MARKER), F.substring(word, F.lit(1), kept))

    edited = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        after(i, i - 1).alias("rest"), F.lit(False).alias("whole"),
        ((i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        after(i, i).alias("rest"), F.lit(True).alias("whole"), F.lit(True).alias("first")))
    return F.concat(edited, whole)


def near_words(counts: DataFrame) -> DataFrame:
    """Words that have near ones: ``word``, ``n_near``, ``form_n`` and ``form``.

    ``counts`` has different words ``word`` with their number ``n``. Near words differ
    by exactly one inserted, deleted or replaced character. ``form`` is the most frequent
    of them, the first in code-point order if several are.
    """
    rotated = counts.select("word", "n", F.inline(_rotations(F.col("word"))))
    groups = (rotated.groupBy("rest")
              .agg(F.collect_list(F.struct("word", "n", "whole", "first")).alias("members"))
              .where(F.size("members") > 1))

    def others(member: Column) -> Column:
        """Near words of a member within its group, the most frequent first."""
        near = F.filter("members", lambda o: F.when(o["whole"] | member["whole"], o["first"] & member["first"])
                        .otherwise(True) & (o["word"] != member["word"]))
        return F.array_sort(F.transform(near, lambda o: F.struct((-o["n"]).alias("rank"), o["word"].alias("form"))))

    found = groups.select(F.inline(F.transform("members", lambda m: F.struct(
        m["word"].alias("word"), others(m).alias("near"))))).where(F.size("near") > 0)
    best = found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.col("near")[0]).alias("best"))
    return best.select("word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.form").alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word has no form: ``word``, ``root``.

    Each round doubles the steps taken. A form is far more frequent than its word, so
    there are no circles and a few rounds do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while roots.where("moved").limit(1).count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "roots")
    return roots.drop("moved")


def variant_groups(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Near words and usual form of every frequent word.

    ``words`` has a row for every occurrence of a word, without the marker ``$``. Words
    of at least ``LEAST_LENGTH`` characters that occur ``LEAST_COUNT`` times or more are
    compared. Returns per word: ``word``, its number ``n``, the number of its near words
    ``n_near``, its usual ``form`` with that one's number ``form_n`` (null if no near word
    is ``USUAL_RATIO`` times as frequent), and ``root``, the last form that forms lead to.
    Null and shorter words are left out, an empty table gives no rows, and other columns
    are ignored.
    """
    word = F.col(word_col)
    counts = stored(words.where(F.length(word) >= LEAST_LENGTH).groupBy(word.alias("word"))
                    .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT), "word_counts")
    usual = F.col("form_n") >= USUAL_RATIO * F.col("n")
    found = stored(counts.join(near_words(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")), "near_words")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``variant_groups`` of all words in the whole texts of ``docs``; null texts have none."""
    return variant_groups(docs.select(F.explode(words_in(F.col(text_col))).alias("word")))
