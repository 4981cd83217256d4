"""Draw documents that resemble a target corpus, by importance resampling over hashed word runs.

Both corpora are described by how often runs of one to three words fall into each of a fixed number of
buckets.  A bucket's gain is the logarithm of its share in the target over its share in the documents,
and a document's weight is the sum of the gains of its runs.  Noise that depends on the document's id
alone is added to the weight, so the highest scores are a draw without replacement in proportion to
the documents' importance, and the same documents are drawn however the rows are spread over tasks.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stage_table
from encore.operators.ranking import add_exact_position

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
# Lower-cases A-Z and blanks every byte that belongs to no word.
_TO_WORDS = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


def word_run_sums(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words in a UTF-8 ``text``, and the checksum of each of its runs of one to three words.

    A checksum can be carried on, so a longer run starts from that of the run it extends.
    """
    words = (text or b"").translate(_TO_WORDS).split()
    single = list(map(crc32, words))
    spaced = [b" " + word for word in words[1:]]
    pairs = list(map(crc32, spaced, single))
    triples = list(map(crc32, spaced[1:], pairs))
    return len(words), np.array(single + pairs + triples, np.uint32)


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[int] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update((word_run_sums(text.as_py())[1] % buckets).tolist())
    yield pa.RecordBatch.from_pydict({"bucket": list(counts.keys()), "n": list(counts.values())},
                                     pa.schema({"bucket": pa.int32(), "n": pa.int64()}))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Word runs of all texts in each bucket."""
    found = docs.select(F.col("text").cast("binary")).mapInArrow(
        lambda batches: _count(batches, buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    counts = [0] * buckets
    for bucket, n in found.collect():  # one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    all_source, all_target = sum(source) + len(source), sum(target) + len(target)
    return np.array([floor(1000 * log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            n_words, sums = word_run_sums(text.as_py())
            rows.append((n_words, len(sums), int(gains[sums % len(gains)].sum())))
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])


def document_weights(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How much more each document resembles ``target`` than the other documents.

    Takes ``docs`` (doc_id, text) and ``target`` (text); other columns are ignored.  Returns one row per
    input row: doc_id, n_words, n_features and weight.  A null or empty text has no words and weighs 0.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        lambda batches: _weigh(batches, gains), "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words by their importance for ``target``.

    Takes and returns what :func:`document_weights` does, with each document's score and its rank among
    the drawn ones, which is null for all others.  Equal scores are ranked by doc_id, a missing one first;
    it counts as an empty name in the noise.  Rows that share a doc_id share their noise.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn_number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn_number + 0.5) / 2 ** 32)))
    scored = stage_table(document_weights(docs, target, buckets).withColumn("score", F.col("weight") + noise), "scores")
    enough = scored.where(F.col("n_words") >= min_words)
    size = percent * enough.count() // 100
    ranked = add_exact_position(enough.withColumn("_falling", -F.col("score")), "_falling", out="rank", tiebreak=["doc_id"])
    ranked = ranked.drop("_falling").withColumn("rank", F.when(F.col("rank") < size, F.col("rank") + 1))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
