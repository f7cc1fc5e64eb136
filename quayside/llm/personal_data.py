"""Find personal identifiers in texts, by their form and by where they stand.

Identifiers of known form are found first. These seeds show which words tend to
stand before each kind: a pattern is a kind with the two words before it. Patterns
and the tokens that follow them form a graph, on which trust is passed back and
forth: a pattern is as reliable as the tokens it precedes, and a token as the patterns
that precede it, starting from the seeds. Patterns that stay reliable, with enough
different seeds, then mark further tokens as identifiers that no fixed form covers.

Everything is a DataFrame expression. Texts that no step needs are never moved: only
identifiers, short contexts and counts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.llm.text import lower_ascii
from quayside.llm.url_filter import bloom_filter

#: Forms by kind. Possessive parts match the same text as plain ones without going back.
FORMS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
#: Tokens that may be identifiers of an unknown form: they hold a digit or an @. The first
#: group runs on to the next such character and back to the space before its word, so
#: ordinary words are passed over in one go.
TOKEN = r"\G((?:[^0-9@]*\s)?+)([^\s0-9@]*+[0-9@]\S*+)"
#: Different seeds that a pattern needs, and its least reliability.
LEAST_SEEDS, LEAST_TRUST = 5, 0.8
#: Shares of the texts searched in turn for words that rule patterns out.
SLICES = (1 / 64, 1 / 8, 1)
#: Change of a score from which on it still counts as moving.
MOVING = 1e-6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check sum of a string of digits is right."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)),
                         lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda s, v: s + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _passes(match: Column) -> Column:
    """Whether a match of a form is an identifier of column ``kind``."""
    digits = _digits(match)
    small = F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    return (F.when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
            .when(F.col("kind") == "phone", F.length(digits).between(8, 15)).otherwise(True))


def _words(text: Column) -> Column:
    return F.split(lower_ascii(text), r"\s+")


def _token_contexts(text: Column) -> Column:
    """The two words before each word that holds a digit or an @, null if there are fewer."""
    def contexts(words: Column) -> Column:
        def context(word: Column, i: Column) -> Column:
            before = F.when((i >= 2) & (F.get(words, i - 2) != ""),
                            F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1)))
            return F.when(word.rlike("[0-9@]"), F.struct(before.alias("context")))

        return F.array_compact(F.transform(words, context))

    # The outer array binds the words, so the text is split once.
    return F.get(F.transform(F.array(_words(text)), contexts), F.lit(0))


def _matches(text: Column, kind: str, form: str) -> Column:
    """Matches of a form in order, each with the length of the text between it and the one
    before; tokens also with their context."""
    held = text.contains("@") if kind == "email" else text.rlike("[0-9]")
    if kind == "token":
        held = held | text.contains("@")
        gaps = F.transform(F.regexp_extract_all(text, F.lit(form), F.lit(1)), F.length)
        found, contexts = F.regexp_extract_all(text, F.lit(form), F.lit(2)), _token_contexts(text)
    else:
        found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
        gaps = F.slice(F.transform(F.split(text, form, -1), F.length), 1, F.greatest(F.size(found), F.lit(0)))
        contexts = F.array().cast("array<struct<context:string>>")
    return F.when(held, F.transform(
        F.arrays_zip(found.alias("match"), gaps.alias("gap"), contexts.alias("held")),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["match"].alias("match"), m["gap"].alias("gap"),
                           m["held"]["context"].alias("context"))))


def _spans(rows: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per match of the stored kinds: row, kind, start, end, match, context."""
    each = [rows.select("row", F.posexplode(kind)) for kind in kinds]
    found = each[0]
    for more in each[1:]:
        found = found.unionByName(more)
    found = found.select("row", "pos", "col.*")
    upto = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return (found.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(upto))
            .withColumn("start", F.col("end") - F.length("match")).drop("pos", "gap"))


def _ordinary(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern's words stand before an ordinary word: ``context``, ``ordinary``.

    A Bloom filter over the patterns' words drops nearly all other places before any
    row is made of them; the join then drops the rest.
    """
    contexts = patterns.select("context").distinct()
    listed = bloom_filter(contexts.withColumnRenamed("context", "key"), contexts.count(), 0.001, 0)
    words = F.col("words")
    places = F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)).alias("context"), F.get(words, i + 2).alias("next"))),
        lambda place: listed.might_hold(place["context"]) & ~place["next"].rlike("[0-9@]"))
    return (texts.select(_words(F.col("text")).alias("words")).where(F.size("words") >= 3)
            .select(F.inline(places)).groupBy("context").agg(F.count("*").alias("ordinary"))
            .join(contexts, "context"))


def possible_patterns(texts: DataFrame, patterns: DataFrame, slices: tuple[float, ...] = SLICES) -> DataFrame:
    """Patterns that ordinary words don't rule out, with ``all``, how often their words occur.

    ``patterns`` has ``open_or_seed``, the identifier-like tokens behind each. Even if all
    of them were identifiers, a pattern that too many ordinary words follow can't be
    reliable. Common words show that in a small slice of the texts already, so only the
    patterns that are left are looked for in the next, larger one; the last is all texts.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    for share in slices:
        ordinary = _ordinary(texts.where(draw < share) if share < 1 else texts, patterns)
        counted = patterns.join(ordinary, "context", "left").withColumn(
            "all", F.col("open_or_seed") + F.coalesce("ordinary", F.lit(0))).drop("ordinary")
        kept = stored(counted.where(F.col("open_or_seed") >= LEAST_TRUST * F.col("all")), "possible_patterns")
        patterns = kept.drop("all")
        if patterns.isEmpty():
            break
    return kept


def reliable_patterns(texts: DataFrame, seeds: DataFrame, tokens: DataFrame) -> DataFrame:
    """Patterns that nearly always stand before identifiers: ``kind``, ``context``.

    ``seeds`` has ``kind``, ``context``, ``token`` and ``match`` of identifiers found by
    form, ``tokens`` the ``context`` and ``token`` of everything that may be one. Ordinary
    words have no trust, seeds have all of it, and other tokens take the mean of their
    patterns, where a pattern that ordinary words rule out counts as 0. Scores are closed in
    from below and above until it is settled for every pattern on which side of the least
    trust it ends. What a pattern gets back through its own followers is solved for at once,
    so that patterns which mostly precede unseen identifiers don't need more rounds.
    """
    patterns = stored(seeds.where("context is not null").groupBy("kind", "context")
                      .agg(F.countDistinct("match").alias("seeds"))
                      .where(F.col("seeds") >= LEAST_SEEDS).drop("seeds"), "identifier_patterns")
    if patterns.isEmpty():
        return patterns
    known = seeds.select("kind", lower_ascii(F.col("token")).alias("token"), F.lit(1.0).alias("seed")).distinct()
    graph = stored(tokens.groupBy("context", lower_ascii(F.col("token")).alias("token")).agg(F.count("*").alias("n"))
                   .join(patterns, "context").join(known, ["kind", "token"], "left"), "pattern_graph")
    behind = graph.groupBy("kind", "context").agg(
        F.sum("n").alias("open_or_seed"), F.sum(F.col("n") * F.coalesce("seed", F.lit(0.0))).alias("seeds"))
    possible = possible_patterns(texts, stored(behind, "pattern_followers"))
    unseen = graph.where("seed is null")
    uses = unseen.groupBy("kind", "token").agg(F.sum("n").alias("uses"))
    edges = stored(unseen.join(possible.select("kind", "context"), ["kind", "context"]).join(uses, ["kind", "token"])
                   .select("kind", "context", "token", "n", (F.col("n") / F.col("uses")).alias("share")), "open_followers")
    own = edges.groupBy("kind", "context").agg(F.sum(F.col("n") * F.col("share")).alias("own"))
    fixed = stored(possible.join(own, ["kind", "context"], "left").fillna(0.0, ["own"]), "pattern_seeds")
    scores = fixed.select("kind", "context", F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    while True:
        tokens = edges.join(scores, ["kind", "context"]).groupBy("kind", "token").agg(
            *[F.sum(F.col("share") * F.col(side)).alias(side) for side in ("low", "high")])
        given = edges.join(tokens, ["kind", "token"]).groupBy("kind", "context").agg(
            *[F.sum(F.col("n") * F.col(side)).alias(f"{side}_given") for side in ("low", "high")])
        rest = F.col("all") - F.col("own")
        scores = stored(fixed.join(scores, ["kind", "context"]).join(given, ["kind", "context"], "left").select(
            "kind", "context", *[F.when(rest > MOVING, (
                F.col("seeds") + F.coalesce(f"{side}_given", F.lit(0.0)) - F.col("own") * F.col(side)) / rest)
                .otherwise(0.0).alias(side) for side in ("low", "high")],
            F.col("low").alias("low_before"), F.col("high").alias("high_before")), "pattern_scores")
        moving = F.greatest(F.abs(F.col("low") - F.col("low_before")), F.abs(F.col("high") - F.col("high_before"))) > MOVING
        if scores.where((F.col("low") < LEAST_TRUST) & (F.col("high") >= LEAST_TRUST) & moving).isEmpty():
            return scores.where(F.col("low") >= LEAST_TRUST - MOVING).select("kind", "context")
        scores = scores.select("kind", "context", "low", "high")


def _listed(spans: Column) -> Column:
    """Spans as 'kind:start:end', by kind and start, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["order"]), s["start"], s["end"])), ",")


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal identifiers in every whole text.

    Returns one row per row of ``docs``: the id, the number of identifiers of each kind
    found by form (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), ``base``, which lists
    them as 'kind:start:end', and ``spans``, which also lists those found by patterns.
    Positions count code points, the end is exclusive. A null text counts as empty, rows
    may repeat, ids may be null, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    forms = FORMS | {"token": TOKEN}
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "id", *[
        _matches(F.col("text"), kind, form).alias(kind) for kind, form in forms.items()]), "identifier_matches")
    base = stored(_spans(rows, KINDS).where(_passes(F.col("match"))).drop("context"), "identifiers")
    tokens = _spans(rows, ["token"]).drop("kind")

    # Along each text, every identifier meets the token that it starts in.
    along = Window.partitionBy("row").orderBy("start", F.col("kind").isNotNull())
    token = F.struct(F.col("start").alias("at"), "context", F.col("match").alias("token"))
    line = stored(
        tokens.withColumn("kind", F.lit(None).cast("string")).unionByName(base, allowMissingColumns=True)
        .withColumn("own", F.last(F.when(F.col("kind").isNull(), token), ignorenulls=True).over(along))
        .withColumn("covered", F.coalesce(F.max(F.when(F.col("kind").isNotNull(), F.col("end"))).over(
            along.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"), F.lit(False))), "identifier_line")
    seeds = line.where("kind is not null").select("row", "kind", "match", "own.*")
    patterns = reliable_patterns(texts, seeds, line.where("kind is null").select("context", F.col("match").alias("token")))
    free = (line.where("kind is null and not covered").drop("kind", "own")
            .join(seeds.select("row", F.col("at").alias("start")).distinct(), ["row", "start"], "left_anti"))
    bare = F.length(F.regexp_replace("match", r"[\p{Punct}]+$", ""))
    added = (free.join(patterns, "context").where(bare > 0)
             .groupBy("row", "start").agg(F.min("kind").alias("kind"), F.min(F.col("start") + bare).alias("end")))

    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(order.alias("order"), "start", "end")
    every = (base.select("row", "kind", span.alias("span"), F.lit(True).alias("by_form"))
             .unionByName(added.select("row", "kind", span.alias("span"), F.lit(False).alias("by_form"))))
    by_text = every.groupBy("row").agg(
        *[F.count_if(F.col("by_form") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS],
        _listed(F.collect_list(F.when(F.col("by_form"), F.col("span")))).alias("base"),
        _listed(F.collect_list("span")).alias("spans"))
    return rows.select("row", F.col("id").alias(id_col)).join(by_text, "row", "left").drop("row").fillna(
        0, [f"n_{kind}" for kind in KINDS]).fillna("", ["base", "spans"])
