"""Category codes for plays and songs: sorted codes, first-seen codes, saved dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.encoding import (
    apply_dictionary, first_places, first_seen_dictionary, number_values, sorted_dictionary,
)
from encore.session import new_run_dir
from encore.sources.tables import read_table, write_table, written

CONTEXT_CODE_NAMES = {"source_system_tab": "tab_code", "source_screen_name": "screen_code",
                      "source_type": "type_code"}
PLAY_CODE_NAMES = {"msno": "msno_code", "song_id": "song_code", **CONTEXT_CODE_NAMES}
SONG_CATEGORIES = ["artist_name", "composer", "lyricist", "language"]
DEFAULT_FIT_END = "2026-05-01T00:00:00Z"


def sorted_context_codes(plays: DataFrame) -> DataFrame:
    """Each context column coded 0, 1, ... in code-point order of its values; null stays null."""
    dictionary = written(sorted_dictionary(plays, list(CONTEXT_CODE_NAMES)), "context_codes")
    out = apply_dictionary(plays.select("row_id", *CONTEXT_CODE_NAMES), dictionary, CONTEXT_CODE_NAMES, null_code=None)
    return out.select("row_id", *CONTEXT_CODE_NAMES.values())


def label_encode_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Code each play context column by the sorted order of its distinct values."""
    return sorted_context_codes(read_table(spark, root, "plays"))


def first_seen_play_codes(plays: DataFrame) -> DataFrame:
    """Users, songs and contexts coded 1, 2, ... by the smallest row id they occur at; null is 0."""
    dictionary = written(first_seen_dictionary(plays, list(PLAY_CODE_NAMES), "row_id"), "play_codes")
    out = apply_dictionary(plays.select("row_id", *PLAY_CODE_NAMES), dictionary, PLAY_CODE_NAMES)
    return out.select("row_id", *PLAY_CODE_NAMES.values())


def first_seen_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code users, songs and play contexts by order of first appearance in the log."""
    return first_seen_play_codes(read_table(spark, root, "plays"))


def play_song_dictionary(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Code-to-value dictionary of play and song categories, in order of first appearance.

    A song's attributes first appear with the song, so the catalogue joins one row per song played.
    """
    from_plays = first_places(plays, list(PLAY_CODE_NAMES), "row_id")
    first_played = from_plays.where(F.col("column_name") == "song_id").select(
        F.col("value").alias("song_id"), F.col("first").alias("row_id"))
    from_songs = first_places(songs.join(first_played, on="song_id"), SONG_CATEGORIES, "row_id")
    return number_values(from_plays.unionByName(from_songs))


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Writes the category dictionary partitioned by column name and returns it."""
    path = new_run_dir(spark, "category_dictionary")
    dictionary = play_song_dictionary(read_table(spark, root, "plays"), read_table(spark, root, "songs"))
    write_table(dictionary, path, partition_by=["column_name"])
    return read_dictionary(spark, path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary written partitioned by column name."""
    return spark.read.schema("code int, value string, column_name string").parquet(path) \
        .select("column_name", "code", "value")


FITTED_CODE_NAMES = {"msno": "msno_code", "song_id": "song_code", "source_type": "type_code"}


def fit_and_apply_codes(spark: SparkSession, plays: DataFrame, fit_end: str = DEFAULT_FIT_END,
                        dictionary_path: str | None = None) -> DataFrame:
    """Fit first-seen codes on plays logged before ``fit_end``, save the dictionary,
    then code the later plays from the saved copy (unknown values get null)."""
    cut = F.to_timestamp(F.lit(fit_end))
    fit_part = plays.where(F.col("logged_at") < cut)
    apply_part = plays.where(F.col("logged_at") >= cut)
    path = dictionary_path or new_run_dir(spark, "fitted_codes")
    write_table(first_seen_dictionary(fit_part, list(FITTED_CODE_NAMES), "row_id"), path,
                partition_by=["column_name"])
    saved = read_dictionary(spark, path)
    out = apply_dictionary(apply_part.select("row_id", *FITTED_CODE_NAMES), saved, FITTED_CODE_NAMES)
    return out.select("row_id", *FITTED_CODE_NAMES.values())


def apply_fitted_codes(spark: SparkSession, root: str) -> DataFrame:
    """Fit codes on earlier plays, save the dictionary, and code the later plays with it."""
    return fit_and_apply_codes(spark, read_table(spark, root, "plays"))
