"""How far later plays have moved away from those a model was fitted on, to tell when it needs retraining."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import genre_token, null_sentinel
from encore.operators.stats import unpivot_columns
from encore.plans.quality import distinct_records, utc_day
from encore.plans.replay_model import at_utc
from encore.sources.tables import read_table, written

FITTED_UNTIL = dt.date(2026, 5, 1)
CONTEXT = ["source_system_tab", "source_screen_name", "source_type"]
SONG_INPUTS = ["song_id", "artist_name", "language", "genre_id_1"]
MEMBER_INPUTS = ["msno", "city", "gender", "registered_via"]


def value_counts_by_month(plays: DataFrame, members: DataFrame, songs: DataFrame, until: dt.date = FITTED_UNTIL) -> DataFrame:
    """Plays for each value of each model input and month: column_name, month (null: before ``until``), value, n.

    Plays are counted per song, per user and per context first, so that only these counts meet the catalogue and the members.
    """
    month = F.when(F.col("logged_at") >= at_utc(until), F.trunc(utc_day(F.col("logged_at")), "month"))
    records = written(distinct_records(plays).select(month.alias("month"), "msno", "song_id", *CONTEXT), "records_by_month")
    attributes = songs.select("song_id", "artist_name", null_sentinel("language", -1).alias("language"),
                              genre_token("genre_ids", 1).alias("genre_id_1"))

    def counted(keys: list[str]) -> DataFrame:
        return records.groupBy("month", *keys).agg(F.count("*").alias("n"))

    parts = [(counted(CONTEXT), CONTEXT), (counted(["song_id"]).join(attributes, "song_id", "left"), SONG_INPUTS),
             (counted(["msno"]).join(members.select(MEMBER_INPUTS), "msno", "left"), MEMBER_INPUTS)]
    long = [unpivot_columns(part, columns, ids=["month", "n"]) for part, columns in parts]
    return long[0].unionByName(long[1]).unionByName(long[2]).groupBy("column_name", "month", "value").agg(F.sum("n").alias("n"))


def drift(counts: DataFrame) -> DataFrame:
    """Per input and later month: its plays, the share of values no fitted play has, and the distance of the two mixes.

    The distance is half the sum of all differences between a value's shares: 0 for the same mix, 1 if nothing is
    shared.  ``counts`` is a written table as :func:`value_counts_by_month` makes it.
    """
    fitted = counts.where("month IS NULL").select(F.col("column_name").alias("_column"), F.col("value").alias("_value"), F.col("n").alias("_n"))
    sizes = fitted.groupBy("_column").agg(F.sum("_n").alias("_fitted"))
    later = counts.where("month IS NOT NULL")
    # At most one row per input and month.
    months = later.groupBy("column_name", "month").agg(F.sum("n").alias("plays")).join(
        sizes, F.col("column_name") == F.col("_column"), "left").drop("_column")
    seen = later.join(fitted, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    share, before = F.col("n") / F.col("plays"), F.coalesce(F.col("_n") / F.col("_fitted"), F.lit(0.0))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    # Values that a month lacks add their whole fitted share: all shares less those of the values it has.
    lacking = F.when(F.max("_fitted").isNotNull(), 1 - F.sum(before)).otherwise(0)
    return seen.join(months, ["column_name", "month"]).groupBy("month", "column_name", "plays").agg(
        (total(F.when(F.col("_n").isNull(), F.col("n"))) / F.col("plays")).alias("unseen_share"),
        ((F.sum(F.abs(share - before)) + lacking) / 2).alias("distance"))


def play_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per model input, how far each later month's plays have moved away from those the model was fitted on."""
    tables = [read_table(spark, root, name) for name in ("plays", "members", "songs")]
    return drift(written(value_counts_by_month(*tables), "value_counts"))
