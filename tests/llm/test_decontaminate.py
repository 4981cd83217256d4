"""Benchmark passages against a search for every window in every text."""

import hashlib
import re

from encore.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def expected(docs, items, window):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            n = min(window, len(w))
            for s in range(len(w) - n + 1 if w else 0):
                for k in range(len(own) - n + 1):
                    if own[k:k + n] == w[s:s + n]:
                        hit.update(range(k, k + n))
                        found.add(item_id)
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        out[doc_id, len(own)] = (len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest())
    return out


def make_items(texts):
    piece = lambda i, a, b: " ".join(texts[i].split()[a:b])
    return [(1, piece(0, 2, 16)), (2, piece(4, 0, 4)), (11, piece(6, 5, 30).upper()), (3, None), (4, "..."), (5, "a"),
            (None, piece(8, 1, 14)), (1, piece(0, 2, 16)), (7, "words that stand nowhere at all in these texts I hope")]


def test_report_equals_search(spark, docs, texts):
    items = make_items(texts)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.n_words): (r.n_hit, r.n_items, r.items_sha256) for r in d.contamination_report(docs, table).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], items, d.WINDOW_WORDS)


def test_drop_keeps_clean_rows_and_columns(spark, docs, texts):
    table = spark.createDataFrame(make_items(texts), "item_id long, text string")
    kept = d.drop_contaminated(docs, table)
    dirty = {k[0] for k, v in expected([(r.doc_id, r.text) for r in docs.collect()], make_items(texts), 10).items() if v[0]}
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted(
        r.doc_id or -1 for r in docs.collect() if r.doc_id not in dirty)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red x x green x blue"), (2, "red " + "x " * 30 + "green blue"), (3, "blue green")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(9, "green blue red")], "item_id long, text string")
    found = d.proximity_matches(d.build_index(docs, items), items, k=3, span=6).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 9)]
    report = d.contamination_report(docs, items).collect()
    assert {r.doc_id: (r.n_items, r.n_near_items) for r in report} == {1: (0, 1), 2: (0, 0), 3: (0, 0)}


def test_empty_tables(spark, docs, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert d.contamination_report(no_docs, items).count() == 0
    assert d.contamination_report(docs, items).where("contaminated").count() == 0
