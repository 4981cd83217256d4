"""Language of a text from all the evidence around it.

Three kinds of evidence are multiplied: how likely the text is in each language (letter trigrams),
how likely its declared language is given the true one, and how common each language is where the text
comes from.  The last is learned from the corpus itself: the languages of a host's texts, smoothed by
those of its address suffix, smoothed by those of the whole corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import broadcast_if_small, small_text_batches, stage_table, text_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
TRAINING_ROWS = 20_000
MIN_CONFIDENCE = 0.5
# Weight of the coarser level, in texts, when a host's or suffix's languages are estimated.
PRIOR_WEIGHT = 20.0
_BUCKET_BITS = 18
_CHUNK_BYTES = 1 << 19
# Each letter is in three trigrams, so their likelihoods count a third.
_OVERLAP = 3.0
# Capital letters become small, other ASCII characters than letters become spaces.
_FOLD = np.array([c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)], np.uint8)


@dataclass
class LanguageModel:
    """``scores[bucket, i]``: log-likelihood of a trigram in ``languages[i]``; the last one is "unknown"."""

    languages: list[str]
    scores: np.ndarray


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram buckets of ``texts``: first and last text, bucket of each trigram, whether it has a letter, text ends.

    A text longer than a chunk comes in several pieces that overlap by two bytes.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _CHUNK_BYTES, "right")) - 1)
        for start in range(int(ends[first]), max(int(ends[last]) - 2, int(ends[first]) + 1), _CHUNK_BYTES):
            stop = min(start + _CHUNK_BYTES + 2, int(ends[last]))
            folded = _FOLD[data[start:stop]].astype(np.uint32)
            grams = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
            buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - _BUCKET_BITS)
            use = grams != 0x202020
            inner = ends[first + 1:last] - start  # trigrams across two texts belong to neither
            for back in (1, 2):
                at = inner - back
                use[at[(at >= 0) & (at < len(use))]] = False
            yield first, last, buckets, use, ends[first:last] - start
        first = last


def _count(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.int64)
    for batch in batches:
        codes = np.array([languages.index(x) for x in batch.column("language").to_pylist()])
        for i, name in enumerate(languages):
            own = batch.column("text").filter(pa.array(codes == i))
            for _, _, buckets, use, _ in _chunks(own):
                counts[i] += np.bincount(buckets[use], minlength=1 << _BUCKET_BITS)
    for i, name in enumerate(languages):
        used = np.flatnonzero(counts[i])
        yield pa.RecordBatch.from_arrays([pa.array([i] * len(used), pa.int32()), pa.array(used, pa.int32()),
                                          pa.array(counts[i][used])], ["language", "bucket", "n"])


def _rows_each(sizes: list[int], max_rows: int) -> int:
    """Most rows per language such that all take ``max_rows`` together; what small ones leave goes to the others."""
    each = 0
    for i, size in enumerate(sorted(sizes)):
        each = max_rows // (len(sizes) - i)
        if size > each:
            break
        max_rows -= size
    return max(each, 1)


def train_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Trigram model from ``labelled`` (doc_id, text, language).

    At most about ``max_rows`` rows are used, dealt evenly over the languages and chosen by a hash; a
    language with few rows gives all of them.  Rows without a text or a language are left out.  The driver receives one number per language and trigram bucket.
    """
    labelled = labelled.select("doc_id", "text", "language").where("text is not null and language is not null")
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if sum(sizes.values()) > max_rows:
        size = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("language")]
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), size) < _rows_each([*sizes.values()], max_rows))
    counted = labelled.select("text", "language").mapInArrow(lambda b: _count(b, languages), "language int, bucket int, n long")
    with small_text_batches(labelled.sparkSession):
        rows = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 << _BUCKET_BITS, len(languages) + 1))
    counts[rows["bucket"].to_numpy(), rows["language"].to_numpy()] = rows["n"].to_numpy()
    # In an unknown language every trigram is as likely as any other.
    smoothed = counts + 0.05
    return LanguageModel([*languages, UNKNOWN], np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def _probabilities(logs: np.ndarray) -> np.ndarray:
    """Each row of log-likelihoods as shares of one."""
    shares = np.exp(logs - logs.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _score(batches: Iterator[pa.RecordBatch], scores: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("")
        total = np.zeros((len(texts), scores.shape[1]))
        seen = np.zeros(len(texts), np.int64)
        for first, last, buckets, use, starts in _chunks(texts):
            starts = np.clip(starts, 0, len(use))
            for column, values in enumerate(scores.T):
                sums = np.append(0, np.cumsum(np.where(use, values[buckets], 0), dtype=np.float64))
                total[first:last, column] += np.diff(np.append(sums[starts], sums[-1]))
            sums = np.append(0, np.cumsum(use))
            seen[first:last] += np.diff(np.append(sums[starts], sums[-1]))
        total /= _OVERLAP
        kept = ["doc_id", "text_key", "declared", "host"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(seen), _lists(total), _lists(_probabilities(total))],
            [*kept, "n_trigrams", "scores", "p"])


def _shares(scored: DataFrame, by: list[str], n: int, prefix: str) -> DataFrame:
    """Sum of the text probabilities of each language per group."""
    return scored.groupBy(*by).agg(F.array(*(F.sum(F.col("p")[i]) for i in range(n))).alias(prefix))


def _smoothed(own: str, parent: str) -> Column:
    size = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, parent, lambda x, p: (x + PRIOR_WEIGHT * p) / (size + PRIOR_WEIGHT))


def identify_languages(docs: DataFrame, model: LanguageModel, host: str | None = None, declared: str | None = None,
                       min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Language of every document.

    Takes ``docs`` (doc_id, text) and the names of the columns with its host or source and with its
    declared language, if it has them; other columns are ignored.  Returns one row per input row:
    doc_id, text_key, language, confidence and accepted.  A text is rejected if it has no trigram with
    a letter in it, as null and empty texts, if it looks like none of the model's languages (then its language is "und"),
    or if the best language is less likely than ``min_confidence``.  Without a host or a declaration
    the other evidence decides.
    """
    names, n, scores = model.languages, len(model.languages), model.scores
    code = lambda name: F.col(name).cast("string") if name else F.lit(None).cast("string")
    columns = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"),
                          F.substring(F.lower(F.trim(code(declared))), 1, 2).alias("declared"), code(host).alias("host"))
    kind = dict(docs.dtypes)["doc_id"]
    scored = columns.mapInArrow(
        lambda b: _score(b, scores),
        f"doc_id {kind}, text_key long, declared string, host string, n_trigrams long, scores array<double>, p array<double>") \
        .withColumn("suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)))
    with small_text_batches(docs.sparkSession):
        scored = stage_table(scored, "language-scores")
    known = scored.where("n_trigrams > 0")
    everywhere = _shares(known, [], n, "counts").first()["counts"]
    total = sum(x or 0 for x in everywhere)
    prior = F.lit([((x or 0) + 1) / (total + n) for x in everywhere])
    suffixes = _shares(known, ["suffix"], n, "own").select(
        F.col("suffix").alias("_suffix"), _smoothed("own", prior).alias("suffix_prior"))
    hosts = _shares(known.where("host is not null"), ["host", "suffix"], n, "own").join(
        suffixes, F.col("suffix").eqNullSafe(F.col("_suffix"))).select(
        F.col("host").alias("_host"), _smoothed("own", "suffix_prior").alias("host_prior"))
    # How often texts of each language carry each declaration.
    said = _shares(known.where("declared is not null"), ["declared"], n, "own")
    sums = said.agg(*(F.sum(F.col("own")[i]) for i in range(n))).first()
    said = said.select(F.col("declared").alias("_declared"), F.array(*(
        F.log((F.col("own")[i] + 0.5) / F.lit((sums[i] or 0.0) + 0.5 * (n + 1))) for i in range(n))).alias("said"))
    hosts, said = (stage_table(x, "language-priors") for x in (hosts, said))
    judged = (scored.join(broadcast_if_small(hosts, 8 * n + 64), F.col("host") == F.col("_host"), "left")
              .join(broadcast_if_small(said, 8 * n + 32), F.col("declared") == F.col("_declared"), "left"))

    @F.pandas_udf("best int, confidence double")
    def fused(scores: pd.Series, prior: pd.Series, said: pd.Series) -> pd.DataFrame:
        shares = _probabilities(np.stack(scores) + np.log(np.stack(prior)) + np.stack(said))
        return pd.DataFrame({"best": shares.argmax(axis=1), "confidence": shares.max(axis=1)})

    evidence = fused("scores", F.coalesce("host_prior", prior), F.coalesce("said", F.array_repeat(F.lit(0.0), n)))
    judged = judged.withColumn("fused", evidence).withColumn("confidence", F.col("fused.confidence"))
    best = F.get(F.lit(names), F.col("fused.best"))
    judged = judged.withColumn("language", F.when(F.col("n_trigrams") > 0, best).otherwise(UNKNOWN))
    return judged.select("doc_id", "text_key", "language", "confidence", (
        (F.col("language") != UNKNOWN) & (F.col("confidence") >= min_confidence)).alias("accepted"))


def keep_known_languages(docs: DataFrame, model: LanguageModel, host: str | None = None,
                         declared: str | None = None) -> DataFrame:
    """Rows of ``docs`` whose language is accepted, with their columns unchanged."""
    rejected = identify_languages(docs, model, host, declared).where("not accepted").select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    rejected = broadcast_if_small(stage_table(rejected, "rejected-languages"), 64)
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["_doc"]) & (text_key(docs["text"]) == rejected["_key"]), "left_anti")
