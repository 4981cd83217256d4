"""Benchmark decontamination with a positional inverted index.

The corpus is read once.  Every occurrence of a word that some benchmark item uses becomes a
posting ``(term, document, position)`` in a stored table; words no item uses can never take part
in a match and are left out.  A phrase is then looked up by its two rarest words: their posting
lists, each shifted by the word's place in the item, are intersected, and only the alignments
both lists agree on are compared word by word with the document.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import ascii_lower, broadcast_if_small, stage_table, text_key

# A word is a run of digits, lower-case a-z and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Term number of the marker that stands after a document's last word; its position is the word count.
END_TERM = -1


def words_of(text: Column) -> Column:
    """Words of ``text`` in order, with A-Z lower-cased; null text has none."""
    return F.regexp_extract_all(F.coalesce(ascii_lower(text), F.lit("")), F.lit(WORD_PATTERN), F.lit(0))


@dataclass
class PositionalIndex:
    """``terms``: (word, term, n_postings) of the benchmark's words; ``postings``: (term, doc_id, text_key, pos)."""

    terms: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame, items: DataFrame) -> PositionalIndex:
    """Store the postings of every word of ``items`` in ``docs``, and one end marker per document."""
    vocabulary = stage_table(
        items.select(F.explode(words_of(F.col("text"))).alias("word")).distinct()
        .withColumn("term", F.monotonically_increasing_id()), "benchmark-vocabulary")
    vocabulary = vocabulary.unionByName(
        docs.sparkSession.createDataFrame([("", END_TERM)], "word string, term long"))
    lookup = broadcast_if_small(vocabulary, F.octet_length("word") + 48)
    tokens = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"),
        F.posexplode(F.concat(words_of(F.col("text")), F.array(F.lit("")))).alias("pos", "word"))
    postings = stage_table(tokens.join(lookup, "word").select("term", "doc_id", "text_key", "pos"), "postings")
    counts = postings.groupBy("term").agg(F.count("*").alias("n_postings"))
    terms = vocabulary.where(F.col("term") != END_TERM).join(counts, "term", "left").fillna(0, ["n_postings"])
    return PositionalIndex(terms, postings)


def _item_terms(items: DataFrame, index: PositionalIndex) -> DataFrame:
    """One row per item: its words, and (n_postings, pos, term) of each word in item order."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    words = words.withColumn("item_key", F.xxhash64("item_id", "words"))
    placed = words.select("item_key", "item_id", "words", F.posexplode("words").alias("pos", "word"))
    return (placed.join(index.terms, "word")
            .groupBy("item_key", "item_id", "words")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "n_postings", "term"))).alias("terms")))


def _rarest(terms: Column, k: int) -> Column:
    """The ``k`` entries of ``terms`` with the fewest postings, earlier positions first among equals."""
    by_count = F.transform(terms, lambda t: F.struct(t.n_postings.alias("n"), t.pos.alias("pos"), t.term.alias("term")))
    return F.slice(F.array_sort(by_count), 1, k)


def phrase_alignments(index: PositionalIndex, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Places where the two rarest words of some window of an item stand at the right distance.

    Returns (doc_id, text_key, item_id, words, shift): word ``i`` of the item would be word
    ``shift + i`` of the document.  Every true occurrence of a window is among them.
    """
    described = stage_table(
        _item_terms(items, index).withColumn("pairs", F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0))),
            lambda s: F.transform(_rarest(F.slice("terms", s + 1, window), 2), lambda t: F.struct(t.pos, t.term)))),
        "benchmark-windows")
    anchors = described.select("item_key", F.explode(F.array_distinct(F.flatten("pairs"))).alias("anchor")).select(
        "item_key", F.col("anchor.pos").alias("item_pos"), F.col("anchor.term").alias("term"))
    seen = (index.postings.join(broadcast_if_small(anchors, 64), "term")
            .groupBy("doc_id", "text_key", "item_key", (F.col("pos") - F.col("item_pos")).alias("shift"))
            .agg(F.collect_set("item_pos").alias("seen")))
    size = F.octet_length(F.to_json("words")) + 24 * F.size("pairs") + 64
    return (seen.join(broadcast_if_small(described.select("item_key", "item_id", "words", "pairs"), size), "item_key")
            .where(F.exists("pairs", lambda pair: F.forall(pair, lambda t: F.array_contains("seen", t.pos))))
            .select("doc_id", "text_key", "item_id", "words", "shift"))


def _occurrences(doc_words: Column, alignment: Column, window: int) -> Column:
    """Windows of the aligned item that the document really holds, as (start, end, item_id)."""
    length = F.least(F.size(alignment.words), F.lit(window))

    def compare(seen: Column, word: Column) -> Column:
        run = F.when(F.get(doc_words, alignment["shift"] + seen.i) == word, seen.run + 1).otherwise(0)
        ends = F.when(run >= length, F.concat(seen.ends, F.array(seen.i + 1))).otherwise(seen.ends)
        return F.struct((seen.i + 1).alias("i"), run.alias("run"), ends.alias("ends"))

    nothing = F.struct(F.lit(0).alias("i"), F.lit(0).alias("run"), F.array().cast("array<int>").alias("ends"))
    return F.transform(F.aggregate(alignment.words, nothing, compare).ends, lambda end: F.struct(
        (alignment["shift"] + end - length).alias("start"), (alignment["shift"] + end).alias("end"),
        alignment.item_id.alias("item_id")))


def phrase_matches(docs: DataFrame, index: PositionalIndex, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a window of ``window`` consecutive words of an item.

    Returns (doc_id, text_key, matches), where ``matches`` lists (start, end, item_id) in word
    positions.  An item of fewer words is one window; an item without words never matches.
    """
    found = stage_table(
        phrase_alignments(index, items, window).groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("item_id", "words", "shift")).alias("alignments")), "alignments")
    wanted = broadcast_if_small(found, F.octet_length(F.to_json("alignments")) + 64)
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")).join(
        wanted.withColumnRenamed("doc_id", "_doc").withColumnRenamed("text_key", "_key"),
        F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")))
    # Written, so that a text is split into words once and not again for every word compared.
    texts = stage_table(texts.select("doc_id", "text_key", words_of(F.col("text")).alias("doc_words"), "alignments"),
                        "aligned-documents")
    return (texts.select("doc_id", "text_key", F.flatten(F.transform(
                "alignments", lambda a: _occurrences(F.col("doc_words"), a, window))).alias("matches"))
            .where(F.size("matches") > 0).dropDuplicates(["doc_id", "text_key"]))


def proximity_matches(index: PositionalIndex, items: DataFrame, k: int = 3, span: int = 20) -> DataFrame:
    """Documents in which the ``k`` rarest words of an item stand within ``span`` words, in any order.

    Returns distinct (doc_id, text_key, item_id).  An item with fewer than ``k`` words needs all of them.
    """
    rare = _item_terms(items, index).select(
        "item_key", "item_id", F.array_distinct(F.transform(_rarest(F.col("terms"), k), lambda t: t.term)).alias("wanted"))
    rare = rare.select("item_key", "item_id", F.size("wanted").alias("n"), F.explode("wanted").alias("term"))
    # Stretches of 2 * span words that overlap by half hold every stretch of span words.
    near = (index.postings.join(broadcast_if_small(rare, 80), "term")
            .withColumn("block", F.explode(F.array(F.floor(F.col("pos") / span), F.floor(F.col("pos") / span) - 1)))
            .groupBy("doc_id", "text_key", "item_key", "item_id", "n", "block")
            .agg(F.collect_set(F.struct("pos", "term")).alias("hits"))
            .where(F.size("hits") >= F.col("n")))
    together = F.exists("hits", lambda a: F.size(F.array_distinct(F.transform(
        F.filter("hits", lambda b: (b.pos >= a.pos) & (b.pos < a.pos + span)), lambda b: b.term))) == F.col("n"))
    return near.where(together).select("doc_id", "text_key", "item_id").distinct()


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    Takes ``docs`` (doc_id, text) and ``items`` (item_id, text); other columns are ignored.  Returns
    one row per distinct (doc_id, text): doc_id, n_words, n_hit (words inside an occurring window),
    n_items, items_sha256 (of the sorted item ids, joined by commas), contaminated, text_key and
    n_near_items (items whose rarest words stand close together, in any order).
    Null and empty texts have no words.  A null item id counts as one item and is left out of the list.
    """
    index = build_index(docs, items)
    lengths = index.postings.where(F.col("term") == END_TERM).select(
        "doc_id", "text_key", F.col("pos").cast("long").alias("n_words")).distinct()
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda acc, m: F.struct(
            (acc.n + F.greatest(m.end - F.greatest(acc.end, m.start), F.lit(0))).alias("n"),
            F.greatest(acc.end, m.end).alias("end")))
    ids = F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string")))
    hits = phrase_matches(docs, index, items, window).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), covered.n.alias("n_hit"), ids.alias("items"))
    near = proximity_matches(index, items).groupBy(F.col("doc_id").alias("_near_doc"), F.col("text_key").alias("_near_key")).agg(
        F.count("*").alias("n_near"))
    return (lengths.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
            .join(near, F.col("doc_id").eqNullSafe(F.col("_near_doc")) & (F.col("text_key") == F.col("_near_key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join(F.array_sort("items"), ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), "text_key",
                    F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows of ``docs`` that hold no window of a benchmark item, with their columns unchanged."""
    found = phrase_matches(docs, build_index(docs, items), items, window).select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
    found = broadcast_if_small(stage_table(found, "contaminated"), 64)
    return docs.join(
        found, docs["doc_id"].eqNullSafe(found["_doc"]) & (text_key(docs["text"]) == found["_key"]), "left_anti")
