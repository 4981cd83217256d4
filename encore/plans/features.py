"""Member and song feature stages and the fill steps behind them.

Both stages cover their whole tables (every member, every catalogue song), not
only the ids that appear in a play sample: group modes, codes and the common
regions depend on the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import (
    age_state,
    genre_token,
    isrc_region,
    log_days_since,
    log_positive,
    null_sentinel,
    parse_int_date,
    threshold_flag,
    valid_age,
    year_of_int_date,
)
from encore.operators.encoding import apply_dictionary, first_seen_dictionary
from encore.operators.stats import group_mode, top_k
from encore.session import new_run_dir
from encore.sources.tables import read_table, write_table, written

DEFAULT_AS_OF = "2026-07-01"
GENRE_KEYS = ["artist_name", "lyricist", "composer"]
LANGUAGE_KEYS = ["lyricist", "region"]
SHORT_MS = 60_000
LONG_MS = 600_000


def _mode_fill(df: DataFrame, key: str, source: str, target: str) -> DataFrame:
    """``target`` = ``source``, or where null the mode of ``source`` among rows sharing a non-null ``key``."""
    modes = written(group_mode(df, key, source, "_m").where(F.col("_m").isNotNull()), "fill_modes")
    return df.join(modes, on=key, how="left") \
             .withColumn(target, F.coalesce(F.col(source), F.col("_m"))).drop("_m")


def fill_steps(df: DataFrame, base: str, keys: list[str], prefix: str) -> DataFrame:
    """Cascade of group-mode fills, keeping each step as ``<prefix>0`` .. ``<prefix>N``.

    Step i fills from rows sharing ``keys[i]``, counting values filled before.  Only the modes of each
    step are written.  ``df`` is read once per step and once more, so it should be a stored table.
    """
    out = df.withColumn(f"{prefix}0", F.col(base))
    for i, key in enumerate(keys):
        out = _mode_fill(out, key, f"{prefix}{i}", f"{prefix}{i + 1}")
    return out


def filled_by(prefix: str, keys: list[str], labels: list[str] | None = None) -> F.Column:
    """Which step supplied the final value: 'original', a key's label, or null if still missing."""
    labels = labels or keys
    expr = F.when(F.col(f"{prefix}0").isNotNull(), F.lit("original"))
    for i, label in enumerate(labels):
        expr = expr.when(F.col(f"{prefix}{i + 1}").isNotNull(), F.lit(label))
    return expr


# ---------------------------------------------------------------- members

def age_fill(members: DataFrame) -> DataFrame:
    """Impossible ages nulled, then filled with the commonest valid age of the member's city."""
    clean = members.withColumn("_bd_valid", valid_age("bd"))
    modes = group_mode(clean, "city", "_bd_valid", "_city_mode")
    out = clean.join(modes, on="city", how="left")
    return out.withColumn("bd_filled", F.coalesce(F.col("_bd_valid"), F.col("_city_mode"))) \
              .withColumn("filled", F.col("_bd_valid").isNull() & F.col("_city_mode").isNotNull()) \
              .drop("_city_mode")


def member_age_fill(spark: SparkSession, root: str) -> DataFrame:
    """Null out impossible member ages and fill them with the city's commonest valid age."""
    out = age_fill(read_table(spark, root, "members"))
    return out.select("msno", "city", F.col("bd_filled").alias("bd"), "filled",
                      age_state("bd_filled").alias("age_state"))


MEMBER_CODE_COLUMNS = ["city", "gender", "registered_via"]


def build_member_features(members: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Codes by first appearance in file order, cleaned age, age band, registration year, log tenure."""
    dictionary = written(first_seen_dictionary(members, MEMBER_CODE_COLUMNS, "member_row_id"), "member_codes")
    out = apply_dictionary(age_fill(members), dictionary, {c: f"_{c}_code" for c in MEMBER_CODE_COLUMNS})
    return out.select(
        "msno",
        F.col("_city_code").alias("city"),
        F.col("bd_filled").alias("bd"),
        F.col("_gender_code").alias("gender"),
        F.col("_registered_via_code").alias("registered_via"),
        age_state("bd_filled").alias("age_state"),
        year_of_int_date("registration_init_time").alias("registration_year"),
        log_days_since(parse_int_date("registration_init_time"), as_of).alias("active_time_log"),
    )


def member_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Writes the member feature table (one row per member) and returns it."""
    path = new_run_dir(spark, "member_features")
    write_table(build_member_features(read_table(spark, root, "members"), as_of), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ songs

def song_fill_table(songs: DataFrame, extra: DataFrame) -> DataFrame:
    """Songs with extra information, parsed genres, and every genre and language fill step.

    Columns ``g0``..``g3`` hold the main genre initially and after the artist,
    lyricist and composer steps; ``l0``..``l2`` hold the language (-1 as null)
    initially and after the lyricist and region steps.
    """
    base = songs.join(extra.select("song_id", "name", "isrc"), on="song_id", how="left") \
        .withColumn("region", isrc_region("isrc")) \
        .withColumn("genre_id_1_raw", genre_token("genre_ids", 1)) \
        .withColumn("language_raw", null_sentinel("language", -1))
    genres = fill_steps(written(base, "songs_with_extra"), "genre_id_1_raw", GENRE_KEYS, "g")
    return fill_steps(genres, "language_raw", LANGUAGE_KEYS, "l")


def build_song_features(steps: DataFrame, k: int = 15) -> DataFrame:
    """Song features from the filled songs of ``song_fill_table``."""
    regions = steps.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    ranks = top_k(regions, k, [F.desc("n"), F.asc("region")], "region_rank").select("region", "region_rank")
    out = steps.join(ranks, on="region", how="left")
    return out.select(
        "song_id", "artist_name", "composer", "lyricist",
        F.col("l2").cast("int").alias("language"),
        log_positive("song_length").alias("song_length_log"),
        threshold_flag("song_length", below=SHORT_MS).alias("song_length_short_than_1min"),
        threshold_flag("song_length", above=LONG_MS).alias("song_length_long_than_10min"),
        F.col("g3").cast("int").alias("genre_id_1"),
        genre_token("genre_ids", 2).alias("genre_id_2"),
        genre_token("genre_ids", 3).alias("genre_id_3"),
        "name", "region", F.col("region_rank").cast("int").alias("region_rank"),
    )


def write_song_features(songs: DataFrame, extra: DataFrame, path: str, k: int = 15) -> DataFrame:
    """Write the song features to ``path/features`` and the genres and languages missing before and
    after each fill to ``path/missing_counts``; return the features."""
    steps = song_fill_table(songs, extra)
    write_table(missing_counts(steps), f"{path}/missing_counts")
    write_table(build_song_features(steps, k), f"{path}/features")
    return songs.sparkSession.read.parquet(f"{path}/features")


def song_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Writes the song feature table (one row per catalogue song) beside the missing counts of its
    fills, and returns it."""
    return write_song_features(read_table(spark, root, "songs"), read_table(spark, root, "song_extra"),
                               new_run_dir(spark, "song_features"), k)


def genre_mode_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Each song's main genre after filling from the same artist, then lyricist, then composer."""
    songs = read_table(spark, root, "songs").withColumn("genre_id_1_raw", genre_token("genre_ids", 1))
    steps = fill_steps(songs, "genre_id_1_raw", GENRE_KEYS, "g")
    return steps.select("song_id", F.col("g3").cast("int").alias("genre_id_1"),
                        filled_by("g", GENRE_KEYS).alias("filled_by"))


def language_fill(spark: SparkSession, root: str) -> DataFrame:
    """Each song's language (-1 as unknown) after filling from the same lyricist, then region."""
    songs = read_table(spark, root, "songs")
    extra = read_table(spark, root, "song_extra")
    base = songs.join(extra.select("song_id", "isrc"), on="song_id", how="left") \
        .withColumn("region", isrc_region("isrc")).withColumn("language_raw", null_sentinel("language", -1))
    stored = written(base.select("song_id", "language_raw", *LANGUAGE_KEYS), "song_languages")
    steps = fill_steps(stored, "language_raw", LANGUAGE_KEYS, "l")
    return steps.select("song_id", F.col("l2").cast("int").alias("language"),
                        filled_by("l", LANGUAGE_KEYS).alias("filled_by"))


AUDIT_STEPS = [
    (1, "genre_id_1", "initial", "g0"), (2, "genre_id_1", "by_artist", "g1"),
    (3, "genre_id_1", "by_lyricist", "g2"), (4, "genre_id_1", "by_composer", "g3"),
    (5, "language", "initial", "l0"), (6, "language", "by_lyricist", "l1"),
    (7, "language", "by_region", "l2"),
]


def missing_counts(steps: DataFrame) -> DataFrame:
    """Missing genres and languages before and after each fill step of ``song_fill_table``."""
    wide = steps.agg(*[F.count_if(F.col(c).isNull()).alias(c) for _, _, _, c in AUDIT_STEPS])
    entries = [F.struct(F.lit(no).cast("int").alias("step_no"), F.lit(col).alias("column_name"),
                        F.lit(step).alias("step"), F.col(c).cast("long").alias("missing"))
               for no, col, step, c in AUDIT_STEPS]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def imputation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns the missing genre and language counts before and after each fill step."""
    path = new_run_dir(spark, "imputation_audit")
    steps = song_fill_table(read_table(spark, root, "songs"), read_table(spark, root, "song_extra"))
    write_table(missing_counts(steps), path)
    return spark.read.parquet(path)


def play_weighted_fill_values(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Modes of language and main genre and the mean log length, weighted by plays.

    Plays are reduced to a count per song before meeting the catalogue, so the
    join and the statistics see one row per played song.
    """
    per_song = plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("w"))
    attrs = songs.select("song_id", null_sentinel("language", -1).alias("language"),
                         genre_token("genre_ids", 1).alias("genre_id_1"),
                         log_positive("song_length").alias("song_length_log"))
    j = per_song.join(attrs, on="song_id", how="inner")
    modes = {}
    for c in ["language", "genre_id_1"]:
        counts = j.where(F.col(c).isNotNull()).groupBy(c).agg(F.sum("w").alias("n"))
        best = counts.orderBy(F.desc("n"), F.asc(c)).limit(1).collect()
        modes[c] = float(best[0][c]) if best else None
    mean = j.agg((F.sum(F.col("w") * F.col("song_length_log"))
                  / F.sum(F.when(F.col("song_length_log").isNotNull(), F.col("w")))).alias("v")).first()["v"]
    rows = [("language", "mode", modes["language"]), ("genre_id_1", "mode", modes["genre_id_1"]),
            ("song_length_log", "mean", mean)]
    return plays.sparkSession.createDataFrame(rows, "column_name string, statistic string, value double")


def global_fill_values(spark: SparkSession, root: str) -> DataFrame:
    """Play-weighted fill values for song attributes."""
    return play_weighted_fill_values(read_table(spark, root, "plays"), read_table(spark, root, "songs"))
