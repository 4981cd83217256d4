"""Data checks and the joined play table against plain SQL over the same tables."""

import pytest

from encore.plans import quality, reference_sql
from tests.conftest import assert_same

JOBS = [
    "null_profile", "orphan_plays", "invalid_member_values", "bad_genre_tokens",
    "duplicate_play_report", "late_play_report", "isrc_format_check", "region_top_k",
    "dedup_plays", "play_star_join",
]


@pytest.mark.parametrize("name", JOBS)
def test_check_matches_sql(spark, root, name):
    df = getattr(quality, name)(spark, root)
    assert_same(df, reference_sql(name), root)


def test_dedup_is_idempotent(spark, small_root):
    once = quality.dedup_plays(spark, small_root)
    twice = quality.distinct_records(once)
    assert once.count() == twice.count() == once.select("row_id").distinct().count()


def test_bad_genre_tokens_on_made_up_rows(spark):
    # Made-up genre strings covering blanks, words, overflow and trailing separators.
    rows = [("a", "465"), ("b", "465|"), ("c", " 7 | x"), ("d", "99999999999"), ("e", None), ("f", "1|2|3")]
    df = spark.createDataFrame(rows, "song_id string, genre_ids string")
    got = {r["song_id"]: (r["tokens"], r["bad_tokens"]) for r in quality.genre_token_check(df).collect()}
    assert got == {"b": (2, 1), "c": (2, 1), "d": (1, 1)}


def test_orphans_are_sought_without_moving_plays(spark):
    # Made-up ids: of three plays, one has an unknown user and one an unknown song.
    plays = spark.createDataFrame([(1, "u1", "s1"), (2, "x", "s1"), (3, "u1", "y")], "row_id long, msno string, song_id string")
    members, songs = (spark.createDataFrame([(f"{k}{i}",) for i in range(5000)], f"{c} string") for k, c in [("u", "msno"), ("s", "song_id")])
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20k")
    try:
        found = quality.find_orphans(plays, members, songs)
        assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
        assert sorted(map(tuple, found.collect())) == [(2, "x", "s1", True, False), (3, "u1", "y", False, True)]
    finally:
        spark.conf.set(setting, before)
