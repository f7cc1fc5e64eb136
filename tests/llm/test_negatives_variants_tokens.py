"""Hard negatives, spelling variants and token counts against plain versions.

All texts and vectors are made up for these tests.
"""

import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import hard_negatives, spelling, token_counts

VECTOR_SCHEMA = "vec_id long, label int, embedding array<double>, id string, stripe int, score string"


def brute_negatives(rows):
    usable = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (label, own) in usable.items():
        scored = sorted((-int(own @ v), i, other) for i, (other, v) in usable.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5] if a % 10 == 0 else []:
            fits = [s for s in scored if s[2] != label and -80 * score <= -100 * s[0] <= -100 * score][:5]
            out |= {(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("dims", [5, 64, 100])
def test_hard_negatives_match_all_scores(spark, monkeypatch, dims):
    monkeypatch.setattr(hard_negatives, "STRIPE", 150)
    monkeypatch.setattr(hard_negatives, "BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "PAIRS", 1000)
    draw = np.random.default_rng(dims)
    centres = draw.standard_normal((6, dims))
    big = 1 << 60
    rows = [(big + i, i % 4, (centres[i % 6] + draw.standard_normal(dims) * (i % 3)).tolist()) for i in range(400)]
    rows += [(big + 400 + i, i % 4, rows[i][2]) for i in range(20)]  # ties
    rows += [(big + 430, 1, None), (big + 440, None, rows[0][2]), (big + 450, 1, [0.0] * dims), (big + 460, 1, []),
             (big + 470, 1, [float("nan")] * dims), (big + 480, 1, [None] * dims), (big + 490, 2, [float("inf")] * dims)]
    table = spark.createDataFrame([(*r, "x", 1, None) for r in rows] + [(None, 1, rows[0][2], "x", 1, None), (*rows[7], "x", 1, None)],
                                  VECTOR_SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = brute_negatives(rows)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_codes_bound_every_score():
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * draw.standard_normal((300, 64))).astype(np.int64)
    low, high = hard_negatives.Anchors.of(vectors[:20]).bounds(slice(0, 20), *hard_negatives.encode(vectors))
    scores = vectors[:20] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    assert np.mean(high - low) < 0.5 * np.ptp(scores)


def test_no_vectors_no_negatives(spark):
    empty = spark.createDataFrame([], VECTOR_SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    draw = random.Random(3)
    counts = Counter({"aaaaaaa": 300, "aaaaaaaa": 30, "aaaaaaab": 2, "différence": 500, "differénce": 3})
    for base in ("abababab", "naïveté", "occurrence", "mississippi"):
        counts[base] = 2000
        for _ in range(25):
            word = base
            for _ in range(draw.choice([1, 1, 2, 3])):
                i, letter = draw.randrange(len(word)), draw.choice("abiesé")
                word = draw.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])
            counts[word] += draw.choice([1, 2, 2, 15, 150])
    text = " ".join(w for word, n in counts.items() for w in [word.upper() if word.isascii() else word] * n)
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    form = {}
    for word, n in kept.items():
        best = min(((-m, w) for w, m in kept.items() if near(w, word)), default=(0, None))
        form[word] = best[1] if -best[0] >= 10 * n else None
    expected = set()
    for word, n in kept.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, n, sum(near(w, word) for w in kept), form[word], kept.get(form[word]), root))
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (None, "1 2", "x")],
                                 "doc_id long, text string, word string")
    assert {tuple(r) for r in spelling.document_variants(docs).collect()} == expected
    assert any(row[5] != row[3] for row in expected if row[3])
    assert spelling.document_variants(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def odd_texts():
    draw = random.Random(5)
    pieces = ["word", "don't", "we'll", "İstanbul", "été", "<|endoftext|>", "<|startof", "text|>", "12345",
              "漢字仮名", "한국어", "한", "...!?", "😀👍🏽", " \t\n", "　", "ab", "ﬁn", "'s", "'", "́"]
    mixed = ["".join(draw.choice(pieces) + draw.choice(["", "", " "]) for _ in range(n)) for n in (0, 1, 50, 3000, 9000)]
    return [*mixed, "", "x" * 5000, "abc" * 3000 + " " + "é" * 4000, " " * 9000, "a b " * 3000, "<|endoftext|>" * 900]


def test_spliced_counts_equal_whole_ones(definition):
    whole = Tokenizer.from_str(definition)
    for chunk, overlap in ((300, 100), (1000, 200)):
        counter = token_counts.TokenCounter(definition, chunk, overlap)
        texts = odd_texts()
        assert counter.count(texts) == [len(whole.encode(t, add_special_tokens=False)) for t in texts]


def test_repeated_pieces_are_encoded_once(definition):
    encoded = []

    class Watched(token_counts.TokenCounter):
        def _count_whole(self, texts):
            encoded.extend(texts)
            return super()._count_whole(texts)

    whole = Tokenizer.from_str(definition)
    counter = Watched(definition, 1 << 20, spaces_separate=True)
    texts = [*odd_texts(), "one two\none  two"] * 2
    for part in (texts, texts[::-1]):
        assert counter.count(part) == [len(whole.encode(t, add_special_tokens=False)) for t in part]
    assert len(encoded) == len(set(encoded)) and {"one", "two"} <= set(encoded)


def test_token_counts_of_a_table(spark, definition):
    cut = json.dumps(json.loads(definition) | {"truncation": {
        "direction": "Right", "max_length": 4, "strategy": "LongestFirst", "stride": 0}})
    big = (1 << 60) + 1
    texts = [None, "", "one two", "one two", "word " * 40_000]
    docs = spark.createDataFrame([(big + i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, cut).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted([
        (None, 0, 0, False), (big + 1, 0, 0, False), (big + 2, 7, 2, False), (big + 3, 7, 2, False),
        (big + 4, 200_000, 40_000, True)], key=str)
    assert token_counts.count_tokens(docs.limit(0), cut).count() == 0
