"""Declared schemas of the four raw tables and the readers and writers jobs share.

Every read passes a schema, never an inferred one, so a malformed file fails
at the scan instead of silently changing a column's type downstream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import new_run_dir

PLAYS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("msno", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("source_system_tab", T.StringType()),
    T.StructField("source_screen_name", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("member_row_id", T.LongType()),
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.IntegerType()),
    T.StructField("bd", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.IntegerType()),
    T.StructField("registration_init_time", T.IntegerType()),
    T.StructField("expiration_date", T.IntegerType()),
])

SONGS_SCHEMA = T.StructType([
    T.StructField("song_row_id", T.LongType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("song_length", T.LongType()),
    T.StructField("genre_ids", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("composer", T.StringType()),
    T.StructField("lyricist", T.StringType()),
    T.StructField("language", T.IntegerType()),
])

SONG_EXTRA_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("isrc", T.StringType()),
])

SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "songs": SONGS_SCHEMA,
    "song_extra": SONG_EXTRA_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a job's table as Parquet; the committed folder carries Spark's success marker."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of ``job`` and read it back.

    What follows is planned on the written table, however long the plan behind it,
    and starts from it again when an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Sizes and modification times of the files or folders ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        parts.append(f"{fs.getContentSummary(hpath).getLength()}:{fs.getFileStatus(hpath).getModificationTime()}")
    return ",".join(parts)


CSV_FILE_ROWS = 1_000_000

# CSV options that keep text exactly as stored: quotes are escaped by doubling,
# and leading or trailing blanks (a one-space fill value, for one) survive.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header row; an empty field is null, a quoted empty field an empty text.

    Fields may hold line breaks, so a file is read by one task: keep files small
    (``csv_sink`` does).  Without a schema, types are inferred, which costs an extra
    pass and should be kept to exploration.
    """
    # The reader would take both kinds of empty field for null, so the quoted kind
    # gets a name that no text can hold by chance.
    empty = uuid.uuid4().hex
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", emptyValue=empty)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*[F.when(F.col(f"`{f.name}`") == empty, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header so that ``csv_scan`` returns every value unchanged."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)
