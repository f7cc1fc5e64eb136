"""Corpus jobs over the tables of a folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (byte_bpe, exact_dedup, jaccard_join, lm_scoring, near_vectors,
                          personal_data, quality, source_mix, token_counts, url_filter, warc)
from quayside.session import scratch
from quayside.sources.tables import read_table

#: Hosts and paths that are blocked or allowed, with all their subdomains.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, and which row of each group stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL held against the block and allow rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).drop("url")


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return source_mix.mix_plan(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back through the index."""
    index = warc.write_archives(read_table(spark, folder, "pages"), scratch(spark, "archives"))
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vocabulary() -> dict[bytes, int]:
    """The English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = vocabulary()
    ids = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(ids, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least three quarters of their shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether it stays."""
    return quality.select_documents(read_table(spark, folder, "documents"),
                                    read_table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all embeddings by cosine."""
    return near_vectors.near_copies(read_table(spark, folder, "embeddings"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, a fifth of which is held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return lm_scoring.score_texts(read_table(spark, folder, "documents"), fold == 1)


def documents_with_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in all documents, as counts and positions."""
    found = personal_data.find_identifiers(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents by the lower-casing word vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return token_counts.count_tokens(read_table(spark, folder, "documents"), file.read(), spaces_separate=True)
