"""Categorical codes: by first appearance, by sorted order, and their dictionaries.

A dictionary is a table ``(column_name, code, value)`` with values as text;
it can be written, read back and applied to new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ranking import add_exact_position
from encore.operators.stats import unpivot_columns

# Values of one column that may be sent to every task.
BROADCAST_BYTES = 32 << 20


def first_places(df: DataFrame, cols: list[str], order_col: str) -> DataFrame:
    """(column_name, value, first): the smallest ``order_col`` each non-null value occurs at."""
    long = unpivot_columns(df, cols, ids=[order_col]).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.min(order_col).alias("first"))


def number_values(places: DataFrame) -> DataFrame:
    """Dictionary with codes 1, 2, ... per column in order of ``first``, ties by value.

    The exact position is taken over sorted ranges, so a column with millions of
    distinct values is never ranked in one task.
    """
    ranked = add_exact_position(places, "first", by=["column_name"], out="_pos", tiebreak=["value"])
    return ranked.select("column_name", (F.col("_pos") + 1).cast("int").alias("code"), "value")


def first_seen_dictionary(df: DataFrame, cols: list[str], order_col: str) -> DataFrame:
    """Codes 1, 2, ... per column in order of each value's first ``order_col``; no row for null."""
    return number_values(first_places(df, cols, order_col))


def sorted_dictionary(df: DataFrame, cols: list[str], start: int = 0) -> DataFrame:
    """Codes from ``start`` per column in code-point order of the distinct non-null values.

    Meant for categorical columns: the distinct values of one column are ranked
    in one task, which is fine for a vocabulary of thousands, not for ids.
    """
    long = unpivot_columns(df, cols).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return long.select("column_name", (F.row_number().over(w) - 1 + start).cast("int").alias("code"),
                       "value")


def apply_dictionary(df: DataFrame, dictionary: DataFrame, codes: dict[str, str],
                     null_code: int | None = 0) -> DataFrame:
    """Add the code of each column of ``codes`` (column to new column): a value absent from
    the dictionary gets null, a null value gets ``null_code``.

    ``dictionary`` should be written or checkpointed, as it is read once per column.  Its size is
    measured first: columns with little text are broadcast, so the rows stay where they are; the
    others join by shuffle.  Those come last, when the rows hold short codes in place of the other texts.
    """
    columns = list(dict.fromkeys([*df.columns, *codes.values()]))
    size = dictionary.groupBy("column_name").agg(F.sum(F.octet_length("value") + 48).alias("bytes"))
    sizes = {r["column_name"]: r["bytes"] for r in size.where(F.col("column_name").isin(list(codes))).collect()}
    for col, out in sorted(codes.items(), key=lambda item: sizes.get(item[0], 0) > BROADCAST_BYTES):
        d = dictionary.where(F.col("column_name") == col).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
        if sizes.get(col, 0) <= BROADCAST_BYTES:
            d = F.broadcast(d)
        code = F.col("_code")
        if null_code is not None:
            code = F.when(F.col(col).isNull(), F.lit(null_code)).otherwise(code)
        df = df.join(d, on=F.col(col).cast("string") == F.col("_value"), how="left") \
               .withColumn(out, code.cast("int")).drop("_value", "_code")
    return df.select(*columns)


def decode(df: DataFrame, dictionary: DataFrame, code_col: str, column_name: str, out: str) -> DataFrame:
    """Map codes back to their text values."""
    d = dictionary.where(F.col("column_name") == column_name) \
                  .select(F.col("code").alias("_code"), F.col("value").alias(out))
    return df.join(d, on=df[code_col] == d["_code"], how="left").drop("_code")
