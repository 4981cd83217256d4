"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of the text's word
shingles.  Two documents are linked if their fingerprints differ in at most ``radius`` bits.  To find
every such pair, fingerprints are grouped by what ``2**(radius + 1) - 1`` fixed bit masks leave of
them.  The masks come from a linear code: each bit position gets a non-zero vector of ``radius + 1``
binary digits, and mask ``v`` keeps the positions whose vector has an odd product with ``v``.  Any
``radius`` vectors leave some ``v`` that has an even product with all of them, so any pair within
the radius agrees on at least one mask.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import broadcast_if_small, small_text_batches, stage_table, text_key
from encore.operators.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Fingerprints compared with each other in one task; larger groups are linked through shared neighbours.
GROUP_LIMIT = 20_000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of ``text``; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams: Iterator[bytes] = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    votes, n = np.zeros(BITS, dtype=np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(g, HASH_SEED) for g in itertools.islice(grams, _HASHES_AT_ONCE)]:
        raw = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(raw, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row; the fingerprint is the signed form of the 64 bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), signed("text").alias("fingerprint"))


def covering_masks(radius: int) -> list[int]:
    """Unsigned 64-bit masks such that any two numbers within ``radius`` bits agree under one of them."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, u in enumerate(vectors) if (u & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _links_within(group: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join each connected set of ``group`` to one of its members."""
    left, out = group.view(np.uint64), []
    while left.size > 1:
        root, queue, left = int(left[:1].view(np.int64)[0]), [left[0]], left[1:]
        while queue and left.size:
            near = np.bitwise_count(left ^ queue.pop()) <= radius
            if near.any():
                queue.extend(left[near])
                out.extend((x, root) for x in left[near].view(np.int64).tolist())
                left = left[~near]
    return out


def _tables(nodes: DataFrame, radius: int) -> DataFrame:
    """Every fingerprint once for each mask, with the group it falls in."""
    keep: list[Column] = [F.xxhash64(F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))))
                          for t, m in enumerate(covering_masks(radius))]
    return nodes.select("fingerprint", F.explode(F.array(*keep)).alias("group"))


def _links_in_large_groups(members: DataFrame, radius: int) -> DataFrame:
    """Links inside groups of any size, in work proportional to their members.

    Two numbers within ``radius`` bits have a common neighbour half-way.  So each member is listed
    under all numbers up to half the radius away, and what is listed under one number is linked.
    """
    half = radius // 2
    flips = F.lit([0] + [_signed(1 << i) for i in range(BITS)])
    listed = members.select("fingerprint", F.col("fingerprint").alias("middle"), F.lit(0).alias("distance"))
    for _ in range(radius - half):
        listed = listed.select("fingerprint", "middle", "distance", F.explode(flips).alias("flip")).select(
            "fingerprint", F.col("middle").bitwiseXOR(F.col("flip")).alias("middle"),
            (F.col("distance") + (F.col("flip") != 0).cast("int")).alias("distance"))
    roots = F.min(F.when(F.col("distance") <= half, F.col("fingerprint")))
    return (listed.groupBy("middle").agg(roots.alias("b"), F.collect_set("fingerprint").alias("near"))
            .where(F.col("b").isNotNull() & (F.size("near") > 1))
            .select(F.explode("near").alias("a"), "b").where("a != b").distinct())


def near_links(nodes: DataFrame, radius: int = RADIUS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Not every close pair is listed, but every close pair is connected by links of close pairs.
    """
    keyed = _tables(nodes, radius)
    large = stage_table(keyed.groupBy("group").count().where(F.col("count") > group_limit).select("group"), "large-groups")
    has_large = bool(large.take(1))
    small = keyed.join(broadcast_if_small(large, 16), "group", "left_anti") if has_large else keyed

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def link(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _links_within(np.asarray(g, dtype=np.int64), radius)]
                          for g in groups])

    found = (small.groupBy("group").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select(F.explode(link("members")).alias("link")).select("link.a", "link.b"))
    if has_large:
        members = keyed.join(broadcast_if_small(large, 16), "group", "left_semi").select("fingerprint").distinct()
        found = found.unionByName(_links_in_large_groups(members, radius))
    return found.distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS,
                          group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Takes ``docs`` (doc_id, text); other columns are ignored.  Returns one row per input row: doc_id,
    text_key, fingerprint (16 hex digits) and component_id, the smallest doc_id that chains of links
    reach; ``group_key`` names the group even if no row in it has a doc_id.  Texts without words, null
    ones included, have fingerprint 0 and are linked like any other.
    """
    with small_text_batches(docs.sparkSession):
        marked = stage_table(fingerprints(docs, shingle), "fingerprints")
    nodes = stage_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes, radius, group_limit))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = stage_table(rooted.join(smallest, "root"), "fingerprint-groups")
    return marked.join(broadcast_if_small(groups, 64), "fingerprint").select(
        "doc_id", "text_key", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
        F.col("root").alias("group_key"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows of ``docs`` without the near duplicates: of each group the row with the smallest doc_id stays.

    A row without a doc_id stays only in a group where no row has one.  Among rows that share the
    smallest doc_id the one with the smallest text hash stays, and of its exact repeats any one.
    """
    # Repeats are counted before the smallest row is taken, as only they need their texts dealt out by key.
    rows = near_duplicate_groups(docs, shingle, radius).groupBy("group_key", "doc_id", "text_key").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "count")).alias("first")
    kept = stage_table(rows.groupBy("group_key").agg(first).select(
        F.col("first.doc_id").alias("_doc"), F.col("first.text_key").alias("_key"), F.col("first.count").alias("_rows")),
        "kept-documents")
    # Longer than every name in the table, so it hides none of them.
    own_key = max(docs.columns, key=len) + "_key"
    keyed = docs.withColumn(own_key, text_key(F.col("text")))

    def rows_of(chosen: DataFrame) -> DataFrame:
        chosen = broadcast_if_small(chosen, 64)
        return keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen["_doc"]) & (keyed[own_key] == chosen["_key"]), "left_semi")

    repeated = kept.where("_rows > 1")
    if not repeated.take(1):
        return rows_of(kept).drop(own_key)
    once = rows_of(repeated).dropDuplicates(["doc_id", own_key])
    return rows_of(kept.where("_rows = 1")).unionByName(once).drop(own_key)
