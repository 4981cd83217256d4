"""Replay reports over the play log and its dimensions.

Rows of the play log are counted as delivered (repeated deliveries included)
unless a report says otherwise.  Wherever a report needs one figure per user or
per song, plays are first reduced to that grain by an aggregation (which
combines partially on every map task) and only then joined to a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.columns import age_band, genre_token, isrc_region, null_sentinel, rate
from encore.operators.metrics import auc_of_counts
from encore.operators.stats import (
    conditional_shares,
    label_rate_by,
    power_of_two_floor,
    top_k,
    unpivot_columns,
)
from encore.sources.tables import read_table, written

CONTEXT_COLUMNS = ["source_system_tab", "source_screen_name", "source_type"]


def context_replay_rates(plays: DataFrame) -> DataFrame:
    """Replay rate per value of each context column; null is its own value."""
    long = unpivot_columns(plays, CONTEXT_COLUMNS, ids=["target"])
    return label_rate_by(long, ["column_name", "value"]).select(
        "column_name", "value", "plays", "replays", "replay_rate")


def replay_rate_by_context(spark: SparkSession, root: str) -> DataFrame:
    """Replay rate for each value of each play context column, nulls grouped."""
    return context_replay_rates(read_table(spark, root, "plays"))


def _per_user(plays: DataFrame) -> DataFrame:
    return plays.groupBy("msno").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("replays"))


def member_segment_replay(plays: DataFrame, members: DataFrame) -> DataFrame:
    """Plays, listeners and replay rate by age band and gender of members who played."""
    users = _per_user(plays)
    segs = members.select("msno", age_band("bd").alias("age_band"),
                          F.coalesce(F.col("gender"), F.lit("unknown")).alias("gender"))
    joined = users.join(segs, on="msno", how="inner")
    return joined.groupBy("age_band", "gender").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.countDistinct("msno").alias("listeners"),
        rate(F.sum("replays"), F.sum("plays")).alias("replay_rate"))


def replay_rate_by_member_segment(spark: SparkSession, root: str) -> DataFrame:
    """Replay rate by age band and gender of the listening member."""
    return member_segment_replay(read_table(spark, root, "plays"), read_table(spark, root, "members"))


def song_attributes(songs: DataFrame) -> DataFrame:
    """Song id with its language (-1 as null) and main genre code."""
    return songs.select("song_id", null_sentinel("language", -1).alias("language"),
                        genre_token("genre_ids", 1).alias("genre_id_1"), "artist_name")


def language_genre_replay(plays: DataFrame, songs: DataFrame) -> DataFrame:
    joined = plays.select("msno", "song_id", "target").join(
        song_attributes(songs).select("song_id", "language", "genre_id_1"), on="song_id", how="left")
    return label_rate_by(joined, ["language", "genre_id_1"], positives_name=None,
                         extra=[F.countDistinct("msno").alias("listeners")]).select(
        "language", "genre_id_1", "plays", "listeners", "replay_rate")


def replay_rate_by_language_genre(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners and replay rate by song language and main genre."""
    return language_genre_replay(read_table(spark, root, "plays"), read_table(spark, root, "songs"))


def song_totals(plays: DataFrame) -> DataFrame:
    """Per song: plays, distinct listeners and replays."""
    return label_rate_by(plays, ["song_id"], extra=[F.countDistinct("msno").alias("listeners")])


def most_played_songs(plays: DataFrame, songs: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_k(song_totals(plays), k, [F.desc("plays"), F.asc("song_id")])
    artists = songs.select("song_id", "artist_name")
    return ranked.join(artists, on="song_id", how="left").select(
        "rank", "song_id", "plays", "listeners", "artist_name", "replay_rate")


def top_songs_by_plays(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most played songs with listeners, artist and replay rate."""
    return most_played_songs(read_table(spark, root, "plays"), read_table(spark, root, "songs"), k)


def artists_by_listeners(plays: DataFrame, songs: DataFrame, k: int = 50) -> DataFrame:
    pairs = plays.groupBy("song_id", "msno").agg(F.count(F.lit(1)).alias("n"))
    joined = pairs.join(songs.select("song_id", "artist_name").where(F.col("artist_name").isNotNull()),
                        on="song_id", how="inner")
    per_artist = joined.groupBy("artist_name").agg(
        F.countDistinct("msno").alias("listeners"), F.sum("n").cast("long").alias("plays"),
        F.countDistinct("song_id").alias("songs"))
    return top_k(per_artist, k, [F.desc("listeners"), F.desc("plays"), F.asc("artist_name")]).select(
        "rank", "artist_name", "listeners", "plays", "songs")


def top_artists_by_listeners(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` artists reaching the most distinct listeners."""
    return artists_by_listeners(read_table(spark, root, "plays"), read_table(spark, root, "songs"), k)


def replay_leaderboard(plays: DataFrame, min_plays: int = 100) -> DataFrame:
    """Songs with at least ``min_plays`` plays ranked by replay rate, then plays, then id.

    The ranking window sees only songs past the threshold, at most rows / min_plays of them.
    """
    per_song = label_rate_by(plays, ["song_id"]).where(F.col("plays") >= min_plays)
    w = Window.orderBy(F.desc("replay_rate"), F.desc("plays"), F.asc("song_id"))
    return per_song.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "song_id", "plays", "replays", "replay_rate", "rank")


def song_replay_leaderboard(spark: SparkSession, root: str, min_plays: int = 100) -> DataFrame:
    """Rank songs with enough plays by replay rate."""
    return replay_leaderboard(read_table(spark, root, "plays"), min_plays)


def activity_histogram(plays: DataFrame) -> DataFrame:
    users = plays.groupBy("msno").agg(F.count(F.lit(1)).alias("c"))
    return users.groupBy(power_of_two_floor(F.col("c")).alias("bucket_lower")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("c").cast("long").alias("plays"))


def user_activity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Users by number of plays in power-of-two buckets."""
    return activity_histogram(read_table(spark, root, "plays"))


def favourite_genres(plays: DataFrame, songs: DataFrame) -> DataFrame:
    genres = songs.select("song_id", genre_token("genre_ids", 1).alias("genre_id_1"))
    joined = plays.select("msno", "song_id").join(genres, on="song_id", how="left")
    per_pair = joined.groupBy("msno", "genre_id_1").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_pair.groupBy("msno").agg(
        F.sum("n").alias("total"),
        F.count("genre_id_1").alias("genres"),
        F.max(F.when(F.col("genre_id_1").isNotNull(),
                     F.struct(F.col("n"), (-F.col("genre_id_1")).alias("neg_genre")))).alias("best"))
    return per_user.where(F.col("genres") > 0).select(
        "msno", (-F.col("best.neg_genre")).cast("int").alias("top_genre"),
        F.col("best.n").cast("long").alias("genre_plays"),
        rate(F.col("best.n"), F.col("total")).alias("share"),
        F.col("genres").cast("long").alias("genres"))


def genre_share_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's favourite main genre and its share of the user's plays."""
    return favourite_genres(read_table(spark, root, "plays"), read_table(spark, root, "songs"))


def source_type_baseline_auc(plays: DataFrame) -> DataFrame:
    """AUC of scoring each play by the replay rate of its source type (null its own type)."""
    # The counts per type hold all that the AUC needs; the log is read once.
    rates = label_rate_by(plays, ["source_type"], rate_name="score")
    pos, neg, auc = auc_of_counts(rates.groupBy("score").agg(
        F.sum("replays").alias("positives"), F.sum(F.col("plays") - F.col("replays")).alias("negatives")))
    spark = plays.sparkSession
    return spark.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")


def context_baseline_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of a baseline that scores plays by their source type's replay rate."""
    return source_type_baseline_auc(read_table(spark, root, "plays"))


def cohort_replay(plays: DataFrame, members: DataFrame) -> DataFrame:
    users = _per_user(plays)
    m = members.select("msno", F.floor(F.col("registration_init_time") / 10000).cast("int")
                       .alias("registration_year"))
    rows = m.join(users, on="msno", how="left")
    member_side = rows.groupBy("registration_year").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("plays") > 0, 1)).alias("active"))
    # A member id listed twice in a year still owns its plays once.
    distinct_ids = rows.select("registration_year", "msno", "plays", "replays").dropDuplicates(
        ["registration_year", "msno"])
    play_side = distinct_ids.groupBy("registration_year").agg(
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.sum("replays"), F.lit(0)).cast("long").alias("replays"))
    out = member_side.join(play_side, on="registration_year", how="left")
    return out.select("registration_year", "members", "active", "plays",
                      rate(F.col("replays"), F.col("plays")).alias("replay_rate"))


def registration_cohort_replay(spark: SparkSession, root: str) -> DataFrame:
    """Members, active members, plays and replay rate by registration year."""
    return cohort_replay(read_table(spark, root, "plays"), read_table(spark, root, "members"))


def context_cross(plays: DataFrame) -> DataFrame:
    filled = plays.fillna(" ", subset=CONTEXT_COLUMNS)
    cross = F.concat(F.col("source_screen_name"), F.lit("+"), F.col("source_system_tab"), F.lit("+"),
                     F.col("source_type"))
    return label_rate_by(filled.withColumn("cross", cross), ["cross"]).select(
        "cross", "plays", "replays", "replay_rate")


def context_cross_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Plays and replay rate per combination of screen, tab and type (nulls as one space)."""
    return context_cross(read_table(spark, root, "plays"))


def context_counts(plays: DataFrame) -> DataFrame:
    long = unpivot_columns(plays, CONTEXT_COLUMNS).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("plays"))


def context_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each non-null value of the three context columns."""
    return context_counts(read_table(spark, root, "plays"))


def region_replay(plays: DataFrame, extra: DataFrame) -> DataFrame:
    regions = extra.select("song_id", isrc_region("isrc", upper=True).alias("region"))
    joined = plays.select("msno", "song_id", "target").join(regions, on="song_id", how="left")
    return label_rate_by(joined, ["region"], positives_name=None, extra=[
        F.countDistinct("song_id").alias("songs"), F.countDistinct("msno").alias("listeners")]).select(
        "region", "plays", "songs", "listeners", "replay_rate")


def song_region_replay(spark: SparkSession, root: str) -> DataFrame:
    """Plays, songs played, listeners and replay rate by recording region (upper-cased)."""
    return region_replay(read_table(spark, root, "plays"), read_table(spark, root, "song_extra"))


def activity_counts(plays: DataFrame) -> DataFrame:
    users = plays.groupBy(F.col("msno").alias("id")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("song_id").alias("partners"))
    songs = plays.groupBy(F.col("song_id").alias("id")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("msno").alias("partners"))
    return users.select(F.lit("user").alias("entity"), "*").unionByName(
        songs.select(F.lit("song").alias("entity"), "*"))


def play_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct partners for every user and every song."""
    return activity_counts(read_table(spark, root, "plays"))


def conditional_probabilities(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Per play: shares of its user's and its song's plays sharing its context value,
    and of its user's plays by its artist."""
    joined = written(plays.select("row_id", "msno", "song_id", *CONTEXT_COLUMNS).join(
        songs.select("song_id", "artist_name"), on="song_id", how="left"), "plays_with_artist")
    order = ["source_type", "source_screen_name", "source_system_tab"]
    by_user = conditional_shares(joined, "msno", order + ["artist_name"], wide_values=["artist_name"])
    both = conditional_shares(by_user, "song_id", order, counted=joined)
    return both.select("row_id", "msno", "song_id",
                       *[f"p_{v}_msno" for v in order], *[f"p_{v}_song_id" for v in order],
                       "p_artist_name_msno")


def context_conditional_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Per play, the share of its user's and song's plays with its context value and artist."""
    return conditional_probabilities(read_table(spark, root, "plays"), read_table(spark, root, "songs"))


def heavy_keys(plays: DataFrame, min_share: float = 0.01) -> DataFrame:
    total = plays.count()
    threshold = min_share * total
    out = None
    for key in ["msno", "song_id"]:
        part = plays.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("plays")) \
                    .where(F.col("plays") >= F.lit(threshold)) \
                    .select(F.lit(key).alias("key_column"), "key", "plays",
                            (F.col("plays") / F.lit(float(total))).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


def key_skew_report(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Users and songs that each hold at least ``min_share`` of all plays."""
    return heavy_keys(read_table(spark, root, "plays"), min_share)


TENURE_BANDS = [(0, "under_30_days"), (30, "30_to_179_days"), (180, "180_to_364_days"), (365, "1_to_2_years"),
                (730, "2_years_plus")]


def tenure_replay(plays: DataFrame, members: DataFrame) -> DataFrame:
    """Replay rate by membership tenure at the time of the play.

    Tenure is whole days from the registration date to the play's UTC date;
    plays without an event time, a member row or a real registration date fall
    in band 'unknown', as do plays dated before registration.
    """
    from encore.functions.columns import parse_int_date
    from encore.plans.quality import utc_day
    reg = members.select("msno", parse_int_date("registration_init_time").alias("reg")) \
                 .dropDuplicates(["msno"])
    days = F.datediff(utc_day(F.col("played_at")), F.col("reg"))
    band = F.lit("unknown")
    for lo, name in TENURE_BANDS:
        band = F.when(days >= lo, F.lit(name)).otherwise(band)
    joined = plays.select("msno", "played_at", "target").join(reg, on="msno", how="left")
    return label_rate_by(joined.withColumn("tenure_band", band), ["tenure_band"],
                         extra=[F.countDistinct("msno").alias("listeners")]).select(
        "tenure_band", "plays", "listeners", "replays", "replay_rate")


def replay_rate_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Replay rate by bands of membership tenure at play time."""
    return tenure_replay(read_table(spark, root, "plays"), read_table(spark, root, "members"))


COLD_START_DAYS = 7


def cold_start(plays: DataFrame, days: int = COLD_START_DAYS) -> DataFrame:
    """Plays and replay rate of songs in their first ``days`` days after their first play, and later.

    A song's first play is its earliest event time in the log; plays without an
    event time are left out.
    """
    timed = plays.where(F.col("played_at").isNotNull()).select("song_id", "played_at", "target")
    first = timed.groupBy("song_id").agg(F.min("played_at").alias("_first"))
    age = (F.unix_micros("played_at") - F.unix_micros("_first")) < F.lit(days * 86_400 * 1_000_000)
    phase = F.when(age, F.lit("first_week")).otherwise(F.lit("later"))
    joined = timed.join(first, on="song_id").withColumn("phase", phase)
    return label_rate_by(joined, ["phase"], extra=[F.countDistinct("song_id").alias("songs")]).select(
        "phase", "plays", "songs", "replays", "replay_rate")


def song_cold_start_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays and replay rate of songs in their first week versus later."""
    return cold_start(read_table(spark, root, "plays"))


def genre_consistency(songs: DataFrame) -> DataFrame:
    """Per artist, the commonest main genre and language and their shares of the songs that have one.

    Songs are counted per artist and value first, so a very large artist is a few counts.
    """
    long = songs.where(F.col("artist_name").isNotNull()).select(
        "artist_name", F.explode(F.array(
            F.struct(F.lit("genre").alias("kind"), genre_token("genre_ids", 1).alias("value")),
            F.struct(F.lit("language").alias("kind"), null_sentinel("language", -1).alias("value")))).alias("v"))
    counts = long.groupBy("artist_name", "v").agg(F.count(F.lit(1)).alias("n"))

    def known(kind: str, value) -> F.Column:
        return F.when((F.col("v.kind") == kind) & F.col("v.value").isNotNull(), value)

    main = F.struct("n", (-F.col("v.value").cast("long")).alias("least"), F.col("v.value").alias("value"))
    per_artist = counts.groupBy("artist_name").agg(
        F.sum(F.when(F.col("v.kind") == "genre", F.col("n"))).alias("songs"),
        *[agg for kind in ["genre", "language"] for agg in (
            F.coalesce(F.sum(known(kind, F.col("n"))), F.lit(0)).alias(f"{kind}_songs"),
            F.max(known(kind, main)).alias(kind))])
    return per_artist.select(
        "artist_name", "songs",
        "genre_songs", F.col("genre.value").alias("main_genre"), rate(F.col("genre.n"), F.col("genre_songs")).alias("genre_share"),
        "language_songs", F.col("language.value").alias("main_language"),
        rate(F.col("language.n"), F.col("language_songs")).alias("language_share"))


def artist_genre_consistency(spark: SparkSession, root: str) -> DataFrame:
    """How far each artist keeps to one genre and language: the premise of filling both from related songs."""
    return genre_consistency(read_table(spark, root, "songs"))


DAY_MICROS = 86_400_000_000


def first_context_retention(plays: DataFrame, after_days: int = 30, window_days: int = 7) -> DataFrame:
    """Users by the context of their first play, and how many play again ``after_days`` later.

    A user counts as observed if the log lasts until the end of their window of ``window_days``.
    """
    timed = plays.where(F.col("played_at").isNotNull()).withColumn("_at", F.unix_micros("played_at"))
    last = F.lit(timed.agg(F.max("_at")).first()[0])
    first = timed.groupBy("msno").agg(F.min(F.struct("_at", "row_id", *CONTEXT_COLUMNS)).alias("first"))
    since = F.col("_at") - F.col("first._at")
    start, end = after_days * DAY_MICROS, (after_days + window_days) * DAY_MICROS
    users = timed.select("msno", "_at").join(first, on="msno").groupBy("msno", "first").agg(
        F.max((since >= start) & (since < end)).alias("returned"))
    users = users.select("first.*", (last - F.col("first._at") >= end).alias("observed"), "returned")
    long = unpivot_columns(users, CONTEXT_COLUMNS, ids=["observed", "returned"])
    out = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("observed").alias("observed"),
        F.count_if(F.col("observed") & F.col("returned")).alias("retained"))
    return out.withColumn("retention", rate(F.col("retained"), F.col("observed")))


def listener_retention_by_first_context(spark: SparkSession, root: str) -> DataFrame:
    """Share of users still playing a month after their first play, by the context of that play."""
    return first_context_retention(read_table(spark, root, "plays"))
