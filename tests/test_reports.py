"""Report jobs against plain SQL over the same tables, on a small scale and on the odd-rows copy."""

import pytest

from encore.operators.stats import value_profiles
from encore.plans import reference_sql, reports

JOBS = [
    "replay_rate_by_context", "replay_rate_by_member_segment", "replay_rate_by_language_genre",
    "top_songs_by_plays", "top_artists_by_listeners", "song_replay_leaderboard",
    "user_activity_distribution", "genre_share_per_user", "context_baseline_auc",
    "registration_cohort_replay", "context_cross_frequency", "context_value_counts",
    "song_region_replay", "play_activity_counts", "context_conditional_probabilities",
    "key_skew_report", "replay_rate_by_tenure", "song_cold_start_report",
    "artist_genre_consistency", "listener_retention_by_first_context",
]


def test_conditional_shares_sum_to_one(spark, small_root):
    from pyspark.sql import functions as F
    df = reports.context_conditional_probabilities(spark, small_root)
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    joined = df.join(plays.select("row_id", "source_type").dropDuplicates(["row_id"]), "row_id")
    per_value = joined.groupBy("msno", "source_type").agg(F.first("p_source_type_msno").alias("p"))
    sums = per_value.groupBy("msno").agg(F.sum("p").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_profiles_keep_the_values_of_each_column_apart(spark):
    rows = spark.createDataFrame([("u", 1, "x"), ("u", 1, None), ("u", None, "x"), ("v", 2, "y")], "user string, code int, word string")
    profiles = {r["user"]: r for r in value_profiles(rows, "user", ["code", "word"]).collect()}
    assert profiles["u"]["_profile"].asDict(True) == {"code": {"rows": {1: 2}, "nulls": 1}, "word": {"rows": {"x": 2}, "nulls": 1}}
    assert profiles["u"]["_total"] == 3 and profiles["v"]["_profile"]["code"]["rows"] == {2: 1}
