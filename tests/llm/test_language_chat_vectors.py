"""Languages by held-out accuracy, chats by a round trip, neighbours by brute force."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from encore.llm import chat_trees, jobs, language, vector_search

# Syllables of made-up languages.
SYLLABLES = {"aa": "ba ko ri tu ze na".split(), "bb": "schu brö wick pfen gra ström".split(),
             "cc": "llw yff dda gwy".split(), "dd": "xoq iqu pax uxt".split()}


def speak(rng, name, n):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=3)) for _ in range(n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, speak(rng, n := rng.choice(["aa", "bb"]), rng.randint(1, 40)), n, f"{n}.example", n) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, language string, host string, declared string")
    model = language.train_model(known.where("doc_id < 200"), max_rows=150)
    unseen = known.where("doc_id >= 200")
    truth = {r[0]: r[2] for r in rows}
    for evidence in ({}, {"host": "host", "declared": "declared"}):
        found = language.identify_languages(unseen, model, **evidence).collect()
        assert len(found) == 200
        assert np.mean([r.language == truth[r.doc_id] and r.accepted for r in found]) > 0.98
    odd = [(1, None), (2, ""), (3, "123 ... \n"), (4, "漢字仮名交じり文章" * 20), (5, speak(rng, "aa", 500_000)), (None, "ba"), (6, "b")]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(odd, model).collect()}
    assert [found[i].accepted for i in (1, 2, 3, 4, 5)] == [False] * 4 + [True] and len(found) == 7
    assert {r.doc_id for r in language.keep_known_languages(odd, model).collect()} >= {5}
    assert language.identify_languages(odd.where("false"), model).count() == 0


def test_rare_languages_are_learned_from_a_sample(spark):
    rng = random.Random(6)
    names = ["aa"] * 600 + ["bb"] * 300 + ["cc"] * 3 + ["dd"] * 2
    known = spark.createDataFrame([(i, speak(rng, n, 60), n) for i, n in enumerate(names)], "doc_id long, text string, language string")
    model = language.train_model(known, max_rows=60)
    found = language.identify_languages(known, model).collect()
    assert all(r.accepted and r.language == names[r.doc_id] for r in found)
    assert [language._rows_each(sizes, 60) for sizes in ([600, 300, 3, 2], [100], [20, 20, 90], [9] * 100)] == [27, 60, 20, 1]


def test_declaration_and_host_decide_where_the_text_cannot(spark):
    rng = random.Random(4)
    rows = [(i, speak(rng, "aa" if i % 2 else "bb", 20), "aa" if i % 2 else "bb") for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, language string").withColumn(
        "host", F.concat("language", F.lit(".example"))).withColumn("declared", F.col("language"))
    model = language.train_model(known)
    unclear = spark.createDataFrame([(-1, "xyz", "aa.example", "aa"), (-2, "xyz", "bb.example", "bb")],
                                    "doc_id long, text string, host string, declared string")
    both = known.select("doc_id", "text", "host", "declared").unionByName(unclear)
    found = {r.doc_id: r.language for r in language.identify_languages(both, model, "host", "declared").collect()}
    assert (found[-1], found[-2]) == ("aa", "bb")


def test_pages_in_known_languages(spark, tmp_path):
    rng = random.Random(8)
    known = [(i, speak(rng, n := "aa" if i % 2 else "bb", 30), n) for i in range(200)]
    spark.createDataFrame(known, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    # Made-up pages; scripts and markup are in no language, whatever letters they hold.
    script = f"<script>{speak(rng, 'bb', 200)}</script>"
    pages = [(i, f"https://{n}.example/{i}", f"<html lang={n}>{script if n == 'aa' else ''}<p>{speak(rng, n, 25)}</p></html>")
             for i, n in enumerate(["aa", "bb"] * 10)] + [(50, None, None), (51, "no address", "<p>123</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in jobs.page_languages(spark, str(tmp_path)).collect()}
    assert len(found) == 22 and not found[50].accepted and not found[51].accepted
    assert all(found[i].accepted and found[i].language == ["aa", "bb"][i % 2] for i in range(20))


def test_chat_escape_round_trip(spark):
    # Made-up turns that hold control strings and half-escaped ones.
    turns = ["<|im_end|>", r"<\|x", r"<\\|", "<", "|", "<<||>>", "a\nb", "", None, "é🙂", "<|im_start|>user\nhi"]
    rows = [(1, i, "assistant" if i % 2 else "user\n<|", t) for i, t in enumerate(turns)] + [(2, 0, None, "x"), (None, 3, "user", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat_trees.format_threads(table)
    parsed = written.select("conv_id", "loss_chars", chat_trees.parsed_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in parsed} == {
        1: [(r[2], r[3] or "") for r in rows[:-2]], 2: [("", "x")], None: [("user", "y")]}
    assert {r.loss_chars for r in parsed if r.conv_id == 1} == {sum(len(t or "") for t in turns[1::2])}
    assert chat_trees.format_threads(table.where("false")).count() == 0


def test_branches(spark):
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 1.0), ("t", 3, 1, 5.0), ("t", 4, 2, 1.0), ("t", 5, 2, None),
            ("t", 8, 9, 1.0), ("t", 9, 8, 1.0), ("t", 7, 6, 9.0), ("u", 1, None, 2.0)] + [
            ("long", i, i - 1 if i else None, 1.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double").withColumn(
        "role", F.lit("user")).withColumn("text", F.col("node").cast("string"))
    found = {(r.tree, r["rank"]): [int(t.text) for t in r.turns] for r in chat_trees.branches(messages).collect()}
    assert found == {("t", 1): [1, 3], ("t", 2): [1, 2, 4], ("t", 3): [1, 2, 5], ("u", 1): [1], ("long", 1): list(range(70))}


def test_nearest(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(30, size=3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:160] = vectors[7]  # one vector many times
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    table = spark.createDataFrame(rows + [(9000 + 20 * i, v, 0) for i, v in enumerate(bad)], "vec_id long, embedding array<float>, id int")
    got = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    wide, hits = vectors.astype(np.float64), 0
    assert sorted(got) == list(range(0, 3000, 20))
    for q, found in got.items():
        scores = wide @ wide[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(12)))[:10]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert len(found) == 10 and np.allclose([s for _, s in found], [scores[i] for i, _ in found], atol=1e-12)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
    assert hits / (10 * len(got)) >= 0.9
    assert [i for i, _ in got[100]] == [7, *range(101, 110)]
    few = vector_search.nearest(table.where("vec_id < 4"), F.lit(True), 10)
    assert few.count() == 12 and vector_search.nearest(table.where("false"), F.lit(True), 5).count() == 0


def test_long_lists_are_divided_again(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 40)
    monkeypatch.setattr(vector_search, "MAX_LISTS", 6)
    divided, seen = vector_search._divide_long_lists, []

    def watch(*args):
        seen.append(divided(*args))
        return seen[-1]

    monkeypatch.setattr(vector_search, "_divide_long_lists", watch)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(40, 12))[rng.integers(40, size=4000)] + 0.4 * rng.normal(size=(4000, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, 10, long_list=300).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    hits = 0
    for query in range(0, 4000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & set(found[query]))
        assert len(found[query]) == 10 and all(abs(scores[i] - s) < 1e-9 for i, s in found[query].items())
    assert hits >= 0.9 * 10 * 200

    members, _ = seen[0]
    assert members.select("id").distinct().count() == 4000
    lengths = [r["count"] for r in members.groupBy("list", "sub").count().collect()]
    assert len(lengths) > 6 and max(lengths) < 600
    assert members.select("list").distinct().count() <= 6


def test_queries_are_handed_over_in_bounded_batches():
    # Made-up vectors; a ratio this large sends each query to every list.
    points = np.random.default_rng(1).normal(size=(2000, 4))
    index = vector_search.fit_lists(points, 2000 * 20, float(np.sqrt((points ** 2).sum(axis=1)).max()), 5)
    index.ratio = 1e9
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(points.tolist())], ["id", "vector"])
    sizes = [b.num_rows for b in vector_search._route(iter([batch]), index, np.full(len(index.centroids), 250), 5)]
    assert sum(sizes) == 2000 * len(index.centroids) and max(sizes) <= 10_000
