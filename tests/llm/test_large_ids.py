"""Ids beyond 2**53 beside null ids, which floating-point numbers can't tell apart.

All texts are made up for these tests.
"""

import gzip

import pytest
from pyspark.sql import functions as F

from quayside.llm import byte_bpe, jaccard_join, lm_scoring, quality, source_mix, warc
from quayside.session import scratch

BIG = 1 << 60


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG + i if i else None, f"some words of text {i} " * 3, "s") for i in range(9)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)


@pytest.mark.parametrize("operator", [
    jaccard_join.near_duplicates, source_mix.mix_plan,
    lambda d: lm_scoring.score_texts(d, F.col("doc_id") % 2 == 1),
    lambda d: byte_bpe.encode_texts(d, {bytes([i]): i for i in range(256)}),
    lambda d: quality.select_documents(d, d.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))])
def test_ids_stay_exact(docs, operator):
    assert {r["doc_id"] for r in operator(docs).collect()} == {None, *range(BIG + 1, BIG + 9)}


def test_revisits_name_the_record_they_repeat(spark):
    rows = [(BIG + 1, "a"), (BIG + 3, "a"), (BIG + 5, "b"), (None, "c"), (BIG + 7, "a")]
    pages = spark.createDataFrame([(i, f"http://x.org/{i}", html * 200) for i, html in rows],
                                  "page_id long, url string, html string").coalesce(1)
    index = warc.write_archives(pages, scratch(spark, "archives_test"))
    found = {r["page_id"]: r["refers_to"] for r in warc.read_records(index).collect()}
    assert found == {BIG + 1: None, BIG + 3: BIG + 1, BIG + 5: None, None: None, BIG + 7: BIG + 1}
    path = index.first()["path"].removeprefix("file:")
    with gzip.open(path) as archive:
        records = [dict(line.split(b": ", 1) for line in part.split(b"\r\n") if b": " in line)
                   for part in archive.read().split(b"WARC/1.1\r\n")[1:]]
    ids = {r.get(b"WARC-Page-ID"): r[b"WARC-Record-ID"] for r in records}
    assert len(set(ids.values())) == 5
    assert {r[b"WARC-Refers-To"] for r in records if b"WARC-Refers-To" in r} == {ids[f"<urn:page:{BIG + 1}>".encode()]}


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, "w " * 10, f"s{i:02}") for i in range(30)] + [(100 + i, "w " * 1000, "t") for i in range(50)]
    plan = source_mix.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    small = [r for r in plan if r["doc_id"] < 100]
    assert all(r["target"] == 30 for r in small)
    assert all(20 <= r["taken"] <= 30 for r in small) and sum(r["taken"] for r in small) >= 800
