"""Fingerprints against a plain vote, masks against their guarantee, groups against all pairs."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import simhash as s


def plain(text):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, radius):
    """Smallest id reachable from every (id, fingerprint) by links."""
    best = {k: k[0] for k in pairs}
    for _ in pairs:
        for a, b in itertools.combinations(pairs, 2):
            if (a[1] ^ b[1]).bit_count() <= radius:
                best[a] = best[b] = min(x for x in (best[a], best[b]) if x is not None) if best[a] != best[b] else best[a]
    return best


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_every_pair_within_the_radius(radius):
    masks, rng = s.covering_masks(radius), random.Random(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not difference & m for m in masks)


def test_fingerprint(texts):
    assert [s.fingerprint(t) for t in texts] == [plain(t) for t in texts]


@pytest.mark.parametrize("group_limit", [s.GROUP_LIMIT, 2])
@pytest.mark.parametrize("radius", [3, 4])
def test_links_connect_what_all_pairs_connect(spark, radius, group_limit):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(6)]
    found = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)})
    nodes = spark.createDataFrame([(s._signed(x),) for x in found], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in s.near_links(nodes, radius, group_limit).collect()]
    assert all((a ^ b).bit_count() <= radius or group_limit > 2 for a, b in links)

    def roots(edges):
        root = {x: x for x in found}
        for _ in found:
            for a, b in edges:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert roots(links) == roots([p for p in itertools.combinations(found, 2) if (p[0] ^ p[1]).bit_count() <= radius])


def test_groups_and_kept_rows(spark, docs, no_docs):
    rows = s.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    expected = groups(list({(r.doc_id, int(r.fingerprint, 16)) for r in rows if r.doc_id is not None}), s.RADIUS)
    assert all(r.component_id == expected[r.doc_id, int(r.fingerprint, 16)] for r in rows if r.doc_id is not None)
    kept = s.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}
    assert s.near_duplicate_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark, docs):
    copies = [(None, "no id and many copies of it", None, 1, "z")] * 3 + [(900, "an id and many copies of it", "s", i, "z") for i in range(3)]
    docs = docs.unionByName(spark.createDataFrame(copies, docs.schema))
    n_groups = s.near_duplicate_groups(docs).select("group_key").distinct().count()
    kept = s.keep_one_of_each(docs).collect()
    assert len(kept) == n_groups
    assert sorted(r.doc_id or 0 for r in kept if r.word == "z") == [0, 900]


def test_columns_of_any_name_are_kept(spark, docs):
    named = docs.select("*", F.lit("own").alias("_text_key"), F.lit("own").alias("_key"), F.lit("own").alias("_doc"))
    kept = s.keep_one_of_each(named)
    assert kept.columns == named.columns
    assert {(r["_text_key"], r["_key"], r["_doc"]) for r in kept.collect()} == {("own", "own", "own")}
