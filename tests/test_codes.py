"""Category codes against plain SQL, plus decode round trips."""

import pytest
from pyspark.sql import functions as F

from encore.operators import encoding
from encore.operators.encoding import apply_dictionary, decode, first_seen_dictionary
from encore.plans import codes, reference_sql
from tests.conftest import assert_same

JOBS = ["label_encode_contexts", "first_seen_codes", "category_dictionary", "apply_fitted_codes"]


@pytest.mark.parametrize("name", JOBS)
def test_codes_match_sql(spark, root, name):
    df = getattr(codes, name)(spark, root)
    assert_same(df, reference_sql(name), root)


def test_decode_reverses_encode(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    d = first_seen_dictionary(plays, ["msno"], "row_id")
    coded = codes.first_seen_play_codes(plays).select("row_id", "msno_code").dropDuplicates(["row_id"])
    back = decode(coded, d, "msno_code", "msno", "decoded")
    mism = back.join(plays.dropDuplicates(["row_id"]).select("row_id", "msno"), "row_id") \
               .where(~F.col("decoded").eqNullSafe(F.col("msno"))).count()
    assert mism == 0


def test_short_columns_are_coded_before_rows_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", 100)
    rows = spark.createDataFrame([(f"user {i}", "radio") for i in range(9)], "user string, kind string")
    dictionary = spark.createDataFrame([("user", i + 1, f"user {i}") for i in range(9)] + [("kind", 1, "radio")],
                                       "column_name string, code int, value string")
    coded = apply_dictionary(rows, dictionary, {"user": "user_code", "kind": "kind_code"})
    joins = [x for x in coded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]  # the last one first
    assert ["broadcast" in x for x in joins] == [False, True]
    assert coded.columns == ["user", "kind", "user_code", "kind_code"]
    assert sorted(coded.select("user_code", "kind_code").collect()) == [(i + 1, 1) for i in range(9)]


def test_positions_over_many_sorted_ranges(spark, small_root):
    # Ranges of a few rows each; positions must still run from 0 without gaps.
    from encore.operators.ranking import add_exact_position
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    first = plays.groupBy("song_id").agg(F.min("row_id").alias("first"))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ranked = add_exact_position(first, "first", out="pos", tiebreak=["song_id"])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = [r["song_id"] for r in ranked.orderBy("pos").collect()]
    want = [r["song_id"] for r in first.orderBy("first", "song_id").collect()]
    assert got == want
    assert [r["pos"] for r in ranked.orderBy("pos").collect()] == list(range(len(want)))


def test_positions_restart_in_each_group(spark):
    from encore.operators.ranking import add_exact_position
    rows = [(g, i) for g in ["a", None, "b"] for i in range(50)]
    got = add_exact_position(spark.createDataFrame(rows, "g string, i int").repartition(7), "i", by=["g"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(g, i, i) for g, i in rows], key=str)


def test_context_codes_leave_the_log_in_place(spark, small_root):
    plan = codes.label_encode_contexts(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3 and "hashpartitioning" not in plan
