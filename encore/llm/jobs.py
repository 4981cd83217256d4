"""Corpus jobs: each applies one operator to the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    decontaminate, html_text, importance, language, line_quality, piece_codec, simhash, token_files, vector_search,
    web_archive,
)
from encore.llm.common import corpus_table, stage_table

END_OF_TEXT = 2
NEIGHBOURS = 20
QUERY_EVERY = 20


def tokenizer_path(name: str) -> str:
    """File ``name`` in the folder of tokenizer definitions that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of the benchmark's items."""
    return decontaminate.contamination_report(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(corpus_table(spark, root, "documents"))


def packed_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as bit-packed token files and list what they hold."""
    manifest = token_files.write_token_files(
        corpus_table(spark, root, "documents"), tokenizer or tokenizer_path("byte_bpe_50k.json"), END_OF_TEXT)
    return token_files.token_file_index(manifest)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_pages(corpus_table(spark, root, "pages"))


def piece_round_trip(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Checksums of every document's pieces and of the text they decode to."""
    encoded = piece_codec.encode_documents(
        corpus_table(spark, root, "documents"), model or tokenizer_path("piece_bpe_32k.model"), with_text=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def labelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose language is given, to train on."""
    return corpus_table(spark, root, "documents").select("doc_id", "text", F.col("lang").alias("language"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document from its text and its source."""
    model = language.train_model(labelled_documents(spark, root))
    return language.identify_languages(corpus_table(spark, root, "documents"), model, host="source")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page from its text, its markup's declaration, its address suffix and its host."""
    model = language.train_model(labelled_documents(spark, root))
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    pages = corpus_table(spark, root, "pages").select(
        F.col("page_id").alias("doc_id"), visible.alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract("url", r"://([^/?#:]+)", 1).alias("host"))
    found = language.identify_languages(pages, model, host="host", declared="declared")
    return found.select(F.col("doc_id").alias("page_id"), "language", "confidence", "accepted")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as web archives and their capture history as a table, and list the records found through it."""
    runs = web_archive.write_archives(corpus_table(spark, root, "pages"))
    history = stage_table(web_archive.merge_index(runs), "capture-history")
    return web_archive.read_archives(history).drop("html", "url")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Nearest other vectors of every twentieth vector."""
    return vector_search.nearest(
        corpus_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether it is worth keeping."""
    return line_quality.clean_documents(corpus_table(spark, root, "documents")).drop("text")


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts, among all others."""
    return importance.resample(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
