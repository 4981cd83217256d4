"""Prepare a document table for training: known languages, no near duplicates, no benchmark text, token ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root), where ``root`` is the folder of the
corpus tables, and works on everything the step before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import decontaminate, language, piece_codec, simhash
from encore.llm.common import corpus_table, stage_table
from encore.llm.jobs import labelled_documents, tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages."""
    return language.keep_known_languages(docs, language.train_model(labelled_documents(spark, root)), host="source")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, corpus_table(spark, root, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every remaining document."""
    return piece_codec.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is written and read back."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
