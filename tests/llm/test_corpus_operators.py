"""Corpus operators against brute force on small rows, odd ones among them.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import os
import random
import re
import string
from array import array
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.llm import (byte_bpe, exact_dedup, jaccard_join, lm_scoring, near_vectors,
                          personal_data, quality, source_mix, storage, url_filter, warc)
from quayside.session import scratch

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, source string, id string, row int, name string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def texts():
    draw = random.Random(7)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(300)]
    base = [" ".join(draw.choices(vocabulary, k=60)) for _ in range(12)]
    out = [None, None, "", " \t\n", "one", "One", "a b c", "x" * 30_000, "y z " * 20_000]
    for text in base:
        out += [text, text.upper(), text + " more"]
        for _ in range(4):
            changed = text.split()
            changed[draw.randrange(60)] = "changed"
            out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def rows():
    """Documents with extra columns whose names operators also use inside."""
    return [(i, text, None if i % 7 == 0 else f"s{i % 3}", "x", 1, None) for i, text in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


OPERATORS = {
    "copies": exact_dedup.copy_groups, "without copies": exact_dedup.without_copies,
    "near": jaccard_join.near_duplicates, "mix": source_mix.mix_plan,
    "mixed": source_mix.mixed_documents, "identifiers": personal_data.find_identifiers,
    "scores": lambda d: lm_scoring.score_texts(d, F.col("doc_id") % 2 == 1),
    "quality": lambda d: quality.select_documents(d, d.selectExpr("doc_id", "1 as quality")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_missing_or_repeated_ids(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "a b c d e f", None, None, None, None), (None, None, "s", None, None, None),
           (5, "a b c d e f", "s", "5", 5, "n"), (5, "a b c d e f", "s", "5", 5, "n")]
    found = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).count()
    if name not in ("without copies", "mixed"):
        assert found == len(odd)


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    found = exact_dedup.copy_groups(docs, block_bytes=64)
    assert {tuple(r) for r in found.collect()} == expected
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_near_duplicate_classes(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        own = words(text)
        sets[i] = {tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set()
    component = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = jaccard_join.near_duplicates(docs).collect()
    assert {tuple(r) for r in found} == {(i, len(s), component[i]) for i, s in sets.items()}


def test_shared_shingles_are_counted_across_batches():
    sets = [np.array(own, dtype=np.uint64) for own in ([1, 5, 9], [], [5, 9], [2, 5, 9], [1, 5], [7, 9])]
    found = [dict(part[["shingle", "n"]].to_numpy().tolist()) for part in jaccard_join.often_shared(iter(sets))]
    assert found == [{5: 4, 9: 4}]
    found = [dict(part[["shingle", "n"]].to_numpy().tolist()) for part in jaccard_join.often_shared(iter(sets), 8)]
    assert found == [{5: 3, 9: 3}, {}]


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for part in batches:
            yield pd.DataFrame({"size": [part["text"].map(len).sum()]})

    before = spark.conf.get(storage.BATCH_BYTES)
    texts = spark.range(0, 400, 1, 1).selectExpr("repeat('word ', 2000) as text")
    found = storage.stored(texts.mapInPandas(sizes, "size long"), "sizes", 1 << 20).toPandas()["size"]
    assert found.sum() == 4_000_000 and found.max() <= (1 << 20) + 10_000
    assert spark.conf.get(storage.BATCH_BYTES) == before


def test_sketches_never_differ_more_than_their_sets():
    draw = np.random.default_rng(5)
    for size in (0, 1, 5, 60, 400, 3000):
        one = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
        for changed in (0, 1, size // 8, size):
            other = np.unique(np.concatenate([one[changed:], draw.integers(0, 1 << 63, changed).astype(np.uint64)]))
            bits = sum(int(bits).bit_count() for bits in
                       (jaccard_join.sketch(one) ^ jaccard_join.sketch(other)).view(np.uint64))
            assert bits <= len(np.setxor1d(one, other))
            assert size != 400 or changed < size or bits > 2 * size / 7


def test_mix_meets_targets_and_repeats_no_text_too_often(docs, rows):
    plan = source_mix.mix_plan(docs, block_words=8)
    found = {r["doc_id"]: r for r in plan.collect()}
    assert all(found[i]["size"] == len(words(text)) for i, text, *_ in rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found.values())
    taken, target = Counter(), {}
    for i, _, source, *_ in rows:
        taken[source] += found[i]["taken"]
        target[source] = found[i]["target"]
    assert all(abs(taken[s] - target[s]) <= max(40, 0.02 * target[s]) for s in target)
    assert {tuple(r) for r in source_mix.mix_plan(docs, block_words=8).collect()} == {
        tuple(r) for r in found.values()}


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 1000)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 300, "b": 3, "c": 30, None: 778})


def test_tokens_decode_to_the_text(spark, docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    by_id = {i: text or "" for i, text, *_ in rows}
    for row in found:
        assert row["ids"] == other.encode_ordinary(by_id[row["doc_id"]])
        assert bytes(row["decoded"]).decode() == by_id[row["doc_id"]]


@pytest.fixture(scope="module")
def encoder():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.Encoder(ranks, byte_bpe.model_from_ranks(ranks))


def test_known_words_are_not_split_again(encoder, monkeypatch):
    class Counted:
        read = 0

        def findall(self, text, own=encoder.pattern):
            self.read += len(text)
            return own.findall(text)

    monkeypatch.setattr(encoder, "pattern", Counted())
    distinct = [f"zq{a}{b}xv" for a in string.ascii_lowercase for b in string.ascii_lowercase]
    once, often = encoder.encode([" ".join(["", *distinct]), " ".join(["", *distinct * 50])])
    assert often == once * 50
    assert encoder.pattern.read == sum(len(word) + 1 for word in distinct)


@pytest.mark.parametrize("sizes", [{}, {"TOGETHER": 12, "STRETCH": 3, "LONG_WORD": 4}])
def test_words_are_cut_where_pre_tokens_end(encoder, monkeypatch, sizes):
    tiktoken = pytest.importorskip("tiktoken")
    for name, size in sizes.items():
        monkeypatch.setattr(byte_bpe, name, size)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(11)
    parts = [*" " * 4, *"\n\t\x1c\x85\xa0\u3000\u0301\0ab\u00e9\u0967\u6f22\U0001f6001!.'", "'s", "'re", "ll", "word"]
    made_up = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(3000)]
    assert [array("i", ids).tolist() for ids in encoder.encode(made_up)] == other.encode_ordinary_batch(made_up)


def test_scores(docs, rows):
    tokens = {i: [*words(text), None] for i, text, *_ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    found = lm_scoring.score_texts(docs, F.col("doc_id") % 2 == 1).collect()
    for row in found:
        own = tokens[row["doc_id"]]
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base)
    held = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_do_not_depend_on_how_much_of_the_filter_fits_in_memory(docs, monkeypatch):
    def scores():
        found = lm_scoring.score_texts(docs, F.col("doc_id") % 2 == 1).collect()
        return {r["doc_id"]: r["score"] for r in found}

    monkeypatch.setattr(lm_scoring, "SEGMENT_TOKENS", 1 << 12)
    whole = scores()
    monkeypatch.setattr(lm_scoring, "MOST_BITS", 1 << 12)
    monkeypatch.setattr(lm_scoring, "BLOCK", 100)
    assert scores() == pytest.approx(whole)


def test_quality_keeps_good_documents(spark):
    draw = random.Random(3)
    good = [" ".join(draw.choices([f"word{i}" for i in range(50)], k=40)) for _ in range(60)]
    bad = [" ".join([f"junk{i}"] * 30) for i in range(20)]
    table = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 80, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.without_rejected(table, labels).collect()}
    assert len(kept & set(range(60))) >= 58 and len(kept - set(range(60))) <= 2


def test_patterns_are_the_same_however_hopeless_ones_are_dropped(spark, monkeypatch):
    rows = [f"IPv4 2 address: 10.0.0.{i} write to user{i}@mail{i}.org" for i in range(30)]
    rows += ["IPv4 2 address: node-77x", "write to node-78x", *["we write to them and write to you"] * 60]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")

    def spans():
        return {r["doc_id"]: r["spans"] for r in personal_data.find_identifiers(table).collect()}

    sliced = spans()
    assert sliced[30] == "ip:16:24" and sliced[31] == ""
    monkeypatch.setattr(personal_data.possible_patterns, "__defaults__", ((1,),))
    assert spans() == sliced


def test_tokens_are_found_in_two_passes_with_the_text_between_them(spark):
    rng = random.Random(4)
    parts = ["a", "Word", "b1", "7", "@", "x@y.z", " ", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\xa0", "é", "😀", "."]
    texts = [None, "", "a " * 50_000 + "1 b", *("".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500))] * 2
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", personal_data._matches(F.col("text"), "token", personal_data.TOKEN).alias("found"))
    for row in found.collect():
        expected, end = [], 0
        for token in re.finditer(r"(?a)(?<!\S)[^\s0-9@]*[0-9@]\S*", row["text"] or ""):
            expected.append((token[0], token.start() - end))
            end = token.end()
        assert [(m["match"], m["gap"]) for m in row["found"] or []] == expected
    assert found._jdf.queryExecution().optimizedPlan().toString().count(personal_data.TOKEN) == 2


def test_identifiers_by_form_and_by_pattern(spark):
    rows = [(i, f"please write to my handle user{i}x@mail{i}.example.com now") for i in range(30)]
    rows += [(100, "please write to my handle user77(at)corp soon"), (101, "a@b.cc_x@d.ee a@b@c.de 300.1.1.1 1.2.3.4.5"),
             (102, "é 4111 1111-1111 1111, 4111111111111112 +1 (222) 333-4444-"), (103, None),
             (104, "a." * 20_000 + "@b.c" + ".d" * 9_000), (105, "1 " * 20_000)]
    found = {r["doc_id"]: r for r in personal_data.find_identifiers(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100]["spans"] == "email:26:40" and found[100]["base"] == ""
    assert found[101]["base"] == "email:0:6,email:6:13,email:16:22,ip:33:40"
    assert found[102]["base"] == "card:2:21,phone:40:57"
    assert found[103]["base"] == "" and found[103]["n_email"] == 0
    assert found[104]["n_email"] == 1 and found[105]["base"] == ""


def test_patterns_that_mostly_precede_unseen_identifiers(spark):
    rows = [(i, f"write to my handle user{i}x@mail{i}.example.com now") for i in range(10)]
    rows += [(i, f"write to my handle user{i}(at)corp now") for i in range(10, 40)]
    rows += [(i, f"we sold about {i}{'k' if i % 2 else '@'} units") for i in range(40, 60)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_identifiers(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == "email:19:33" for i in range(10, 40))
    assert all(found[i] == "" for i in range(40, 60))


def test_similar_vectors(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(40, 16))
    vectors = [c + random_.normal(size=16) * 0.05 for c in centres for _ in range(6)] + [centres[0]] * 5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    found = {r["vec_id"]: r for r in near_vectors.near_copies(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(r["n_links"] for r in found.values()) >= 0.99 * links.sum()
    assert all(found[i]["n_links"] <= n for i, n in enumerate(links))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))


def test_similar_vectors_share_a_filter_in_tables_of_any_size():
    random_ = np.random.default_rng(2)
    one, other = np.linalg.qr(random_.normal(size=(300, 64, 2)))[0].transpose(2, 0, 1)
    near = 0.951 * one + (1 - 0.951 ** 2) ** 0.5 * other
    for vectors in (10 ** 6, 10 ** 7):
        shared = np.zeros(300, dtype=bool)
        for seed in range(near_vectors.CODES):
            code = near_vectors.ProductCode(64, vectors, seed)
            shared |= [bool(set(a) & set(b)) for a, b in zip(code.passed(one), code.passed(near))]
        assert shared.mean() >= 0.99


def test_archives_return_every_page(spark):
    body = "<p>é</p>" * 30
    rows = [(3, "http://a/ b", body), (1, None, body), (2, "u", "short"), (4, "u", "short"), (5, "u\r\nX: y", None),
            (6, "u", "\r\n\r\n" * 50)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"),
                                scratch(spark, "archive_of_pages"))
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (
            len(data), hashlib.sha256(data).hexdigest())
    assert found[3]["refers_to"] == 1 and found[3]["record_type"] == "revisit"
    assert [found[i]["record_type"] for i in (1, 2, 4, 5, 6)] == ["response"] * 5
    assert warc.read_records(index.where("page_id = 6")).count() == 1


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/x", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://A.net/en/1": "allow", "http://a.net/de/1": "block", "http://a.net": "allow",
             "https://x.b.org/xy?q": "block", "https://xb.org/x": "allow", "no url": "allow", None: "allow"}
    table = spark.createDataFrame([(u, "kept") for u in cases], "url string, key string")
    found = url_filter.judge_urls(table, rules)
    assert {r["url"]: r["verdict"] for r in found.collect()} == cases
    assert url_filter.judge_urls(table, rules.limit(0)).where("verdict = 'allow'").count() == len(cases)
