"""Data checks over the raw tables: missing values, orphans, malformed codes, repeats, lateness.

Each check is one or two aggregations over a whole table; none of them
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import blank_text, is_int_token, isrc_region, parse_int_date
from encore.operators.stats import top_k
from encore.session import new_run_dir
from encore.sources.tables import SCHEMAS, read_table, write_table, written

RAW_TABLES = ["plays", "members", "songs", "song_extra"]
MICROS_PER_SECOND = 1_000_000


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and blank texts of every column of one table, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n_{field.name}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(blank_text(field.name)).alias(f"b_{field.name}"))
    wide = df.agg(*aggs)
    entries = []
    for field in df.schema.fields:
        blanks = F.col(f"b_{field.name}") if isinstance(field.dataType, T.StringType) \
            else F.lit(None).cast("long")
        entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                F.col(f"n_{field.name}").cast("long").alias("nulls"),
                                blanks.cast("long").alias("blanks")))
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").cast("long").alias("rows"),
                       F.explode(F.array(*entries)).alias("e")) \
               .select("table_name", "e.column_name", "rows", "e.nulls", "e.blanks")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and blank texts in every column of the four raw tables."""
    out = None
    for name in RAW_TABLES:
        part = column_profile(read_table(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def find_orphans(plays: DataFrame, members: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays with an unknown user or song.

    Unknown ids are few, so they are sought among the distinct ids first, and the plays stay where they are.
    """
    out = plays.select("row_id", "msno", "song_id")
    for key, known, flag in [("msno", members, "no_member"), ("song_id", songs, "no_song")]:
        unknown = written(plays.select(key).distinct().join(known.select(key), key, "left_anti"), f"unknown_{key}")
        unknown = unknown.select(F.col(key).alias("_unknown"), F.lit(True).alias(flag))
        out = out.join(unknown, F.col(key).eqNullSafe(F.col("_unknown")), "left").drop("_unknown").fillna(False, [flag])
    return out.where(F.col("no_member") | F.col("no_song"))


def orphan_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays whose user has no member row or whose song has no catalogue row."""
    return find_orphans(read_table(spark, root, "plays"), read_table(spark, root, "members"),
                        read_table(spark, root, "songs"))


def member_issues(members: DataFrame) -> DataFrame:
    reg = parse_int_date("registration_init_time")
    exp = parse_int_date("expiration_date")
    checks = [
        ("age_out_of_range", (F.col("bd") <= 5) | (F.col("bd") >= 100)),
        ("bad_registration_date", reg.isNull()),
        ("bad_expiration_date", exp.isNull()),
        ("expires_before_registration", reg.isNotNull() & exp.isNotNull() & (exp < reg)),
    ]
    issues = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return members.select("msno", issues.alias("issues")).where(F.size("issues") > 0)


def invalid_member_values(spark: SparkSession, root: str) -> DataFrame:
    """Members with out-of-range ages or impossible or inconsistent dates."""
    return member_issues(read_table(spark, root, "members"))


def genre_token_check(songs: DataFrame) -> DataFrame:
    tokens = F.split(F.col("genre_ids"), r"\|", -1)
    bad = F.size(F.filter(tokens, lambda t: ~is_int_token(t)))
    return songs.where(F.col("genre_ids").isNotNull()).select(
        "song_id", "genre_ids", F.size(tokens).alias("tokens"), bad.alias("bad_tokens")) \
        .where(F.col("bad_tokens") > 0)


def bad_genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue songs whose genre list holds a token that is not an integer."""
    return genre_token_check(read_table(spark, root, "songs"))


def repeated_records(plays: DataFrame) -> DataFrame:
    """Per repeated row id: copies, and whether all copies are equal in every column."""
    variants = plays.groupBy(*plays.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("row_id").agg(F.sum("_n").cast("long").alias("copies"),
                                            F.count(F.lit(1)).alias("_variants"))
    return per_id.where(F.col("copies") > 1).select(
        "row_id", "copies", (F.col("_variants") == 1).alias("identical"))


def duplicate_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Play records delivered more than once, how often, and whether the copies agree."""
    return repeated_records(read_table(spark, root, "plays"))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def lateness_by_day(plays: DataFrame) -> DataFrame:
    records = plays.dropDuplicates(["row_id"])
    delay = F.unix_micros("logged_at") - F.unix_micros("played_at")
    per_row = records.select(utc_day(F.col("played_at")).alias("day"), delay.alias("_d"))
    return per_row.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_d") > 3600 * MICROS_PER_SECOND).alias("late"),
        F.count_if(F.col("_d") > 2 * 86_400 * MICROS_PER_SECOND).alias("very_late"),
        F.count_if(F.col("_d") < 0).alias("ahead"),
        (F.max("_d") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_delay_seconds"))


def late_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: plays, late and very late arrivals, clocks ahead, largest delay."""
    return lateness_by_day(read_table(spark, root, "plays"))


ISRC_PATTERN = r"^[A-Z]{2}[A-Z0-9]{3}[0-9]{7}\z"


def isrc_check(extra: DataFrame) -> DataFrame:
    normalised = F.upper(F.regexp_replace(F.col("isrc"), r"[- ]", ""))
    return extra.where(F.col("isrc").isNotNull() & ~F.col("isrc").rlike(ISRC_PATTERN)).select(
        "song_id", "isrc", F.when(normalised.rlike(ISRC_PATTERN), normalised).alias("normalised"))


def isrc_format_check(spark: SparkSession, root: str) -> DataFrame:
    """Extra-information rows whose recording code is not well formed, with a repair if one exists."""
    return isrc_check(read_table(spark, root, "song_extra"))


def common_regions(songs: DataFrame, extra: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` regions with most catalogue songs, ties by region code."""
    regions = songs.select("song_id").join(extra.select("song_id", "isrc"), on="song_id", how="left") \
        .select(isrc_region("isrc").alias("region")).where(F.col("region").isNotNull())
    counts = regions.groupBy("region").agg(F.count(F.lit(1)).alias("songs"))
    return top_k(counts, k, [F.desc("songs"), F.asc("region")]).select("rank", "region", "songs")


def region_top_k(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The most common recording regions in the song catalogue."""
    return common_regions(read_table(spark, root, "songs"), read_table(spark, root, "song_extra"), k)


def distinct_records(plays: DataFrame) -> DataFrame:
    """One row per row id: copies of a record are identical, so any copy is the record."""
    return plays.dropDuplicates(["row_id"])


def dedup_plays(spark: SparkSession, root: str) -> DataFrame:
    """Collapse repeated deliveries; writes the deduplicated play table and returns it."""
    path = new_run_dir(spark, "dedup_plays")
    write_table(distinct_records(read_table(spark, root, "plays")), path)
    return spark.read.schema(SCHEMAS["plays"]).parquet(path)


STAR_COLUMNS = ["row_id", "msno", "song_id", "target", "song_length", "genre_ids", "artist_name",
                "language", "city", "bd", "gender"]


def star_join(plays: DataFrame, songs: DataFrame, members: DataFrame) -> DataFrame:
    """Every play with its song's and member's attributes; unknown songs or members give nulls.

    Both joins are left joins on one key.  Adaptive execution broadcasts a
    dimension whose measured size is small and otherwise splits the hot keys'
    partitions of the play side.
    """
    s = songs.select("song_id", "song_length", "genre_ids", "artist_name", "language")
    m = members.select("msno", "city", "bd", "gender")
    return plays.select("row_id", "msno", "song_id", "target") \
        .join(s, on="song_id", how="left").join(m, on="msno", how="left").select(*STAR_COLUMNS)


def play_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Writes the joined play table (one row per play) and returns it."""
    path = new_run_dir(spark, "play_star_join")
    joined = star_join(read_table(spark, root, "plays"), read_table(spark, root, "songs"),
                       read_table(spark, root, "members"))
    write_table(joined, path)
    return spark.read.parquet(path)
