"""Member and song feature stages and their fill steps against plain SQL."""

import pytest

from encore.plans import features, reference_sql

JOBS = ["member_age_fill", "member_features", "genre_mode_cascade", "language_fill",
        "song_features", "imputation_audit", "global_fill_values"]


def test_audit_never_rises(spark, small_root):
    rows = sorted(features.imputation_audit(spark, small_root).collect(), key=lambda r: r["step_no"])
    for col in ["genre_id_1", "language"]:
        seq = [r["missing"] for r in rows if r["column_name"] == col]
        assert seq == sorted(seq, reverse=True)


def test_cascade_counts_earlier_fills(spark):
    # Made-up catalogue: song c gets its genre from b's lyricist only because b was filled by artist first.
    rows = [("a", "x", None, None, 7), ("b", "x", "L", None, None), ("c", None, "L", None, None),
            ("d", None, "L", None, None), ("e", "y", "M", "C", None)]
    df = spark.createDataFrame(rows, "song_id string, artist_name string, lyricist string, "
                                     "composer string, g int")
    out = features.fill_steps(df, "g", features.GENRE_KEYS, "g")
    got = {r["song_id"]: (r["g3"], r["how"]) for r in
           out.select("song_id", "g3", features.filled_by("g", features.GENRE_KEYS).alias("how")).collect()}
    assert got == {"a": (7, "original"), "b": (7, "artist_name"), "c": (7, "lyricist"),
                   "d": (7, "lyricist"), "e": (None, None)}
