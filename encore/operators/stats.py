"""Aggregations: rates per group, value counts, top-k, per-key shares.

Per-row statistics of a key (rows per user, share of a song's plays from a
source) are computed as an aggregation joined back to the rows rather than as
a window: an aggregation combines partially on every map task, so a hot key
(one song holding a tenth of the log) reaches the shuffle as a handful of
partial counts instead of all its rows, and adaptive execution can split the
join's skewed partition or broadcast the aggregate when it turns out small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import rate


def label_rate_by(df: DataFrame, keys: list[str | Column], label: str = "target",
                  count_name: str = "plays", positives_name: str | None = "replays",
                  rate_name: str = "replay_rate", extra: list[Column] | None = None) -> DataFrame:
    """Rows, positive rows and their share per group; nulls form their own groups."""
    aggs = [F.count(F.lit(1)).alias(count_name),
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos")]
    aggs += list(extra or [])
    out = df.groupBy(*keys).agg(*aggs)
    out = out.withColumn(rate_name, rate(F.col("_pos"), F.col(count_name)))
    if positives_name:
        return out.withColumnRenamed("_pos", positives_name)
    return out.drop("_pos")


def unpivot_columns(df: DataFrame, cols: list[str], name_col: str = "column_name",
                    value_col: str = "value", ids: list[str] | None = None) -> DataFrame:
    """Long form of several columns (cast to string): one row per input row and column."""
    ids = list(ids or [])
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]) \
             .unpivot(ids, cols, name_col, value_col)


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k and a merge of
    ``k`` rows per partition, never a full sort.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_profiles(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per ``key``: its number of rows (``_total``), and for each column of ``values`` (``_profile``) how many of
    them have each of its values.

    Every column has a map of its own, with keys of its own type: a lookup takes as long as the map is, so it must not
    pass the values of other columns.  A map is as long as its column's vocabulary at most.
    """
    kinds = {v: rows.schema[v].dataType for v in values}
    common = "long" if all(isinstance(kind, T.IntegralType) for kind in kinds.values()) else "string"
    entries = [F.struct(F.lit(i).alias("_i"), F.col(v).cast(common).alias("_v")) for i, v in enumerate(values)]
    counts = rows.select(key, F.explode(F.array(*entries)).alias("_e")).groupBy(
        key, F.col("_e._i").alias("_i"), F.col("_e._v").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))

    def profile(i: int, kind: T.DataType) -> Column:
        own, known = F.col("_i") == i, F.col("_v").isNotNull()
        entry = F.when(own & known, F.struct(F.col("_v").cast(kind).alias("value"), "_n"))
        return F.struct(F.map_from_entries(F.collect_list(entry)).alias("rows"),
                        F.sum(F.when(own & ~known, F.col("_n"))).alias("nulls"))

    return counts.groupBy(key).agg(F.struct(*[profile(i, kinds[v]).alias(v) for i, v in enumerate(values)]).alias("_profile"),
                                   F.sum(F.when(F.col("_i") == 0, F.col("_n"))).alias("_total"))


def profile_share(value: str) -> Column:
    """Share of the rows behind a joined profile that have this row's ``value``; null if there are none."""
    found = F.when(F.col(value).isNull(), F.col(f"_profile.{value}.nulls")).otherwise(
        F.try_element_at(F.col(f"_profile.{value}.rows"), F.col(value)))
    return (found / F.col("_total")).cast("double")


def conditional_shares(df: DataFrame, key: str, values: list[str], prefix: str = "p",
                       sep: str = "_", wide_values: list[str] = (),
                       counted: DataFrame | None = None) -> DataFrame:
    """For each row and each column v in ``values``: the share of rows with this row's
    ``key`` that also have this row's value of v, named ``p_<v>_<key>``.

    Null is a value of its own (null matches null).  Columns with few distinct
    values (play contexts, languages) are counted in one aggregation over an
    unpivot and folded into one small profile per key, a map from value to
    count for each column, joined back once.  Columns listed in ``wide_values`` can
    hold thousands of values per key (artists of a heavy listener), where a map
    lookup per row would cost as much as the map is long; they are joined back
    on (key, value) instead, which also spreads a hot key over its values.

    Rows are counted in ``counted``, by default ``df`` itself.  When ``df`` already carries joins of
    its own, naming the written table behind it keeps those joins out of every count.
    """
    source = df if counted is None else counted
    narrow = [v for v in values if v not in wide_values]
    out = df
    if narrow:
        out = out.join(value_profiles(source, key, narrow), on=key, how="left")
    else:
        out = out.join(source.groupBy(key).agg(F.count(F.lit(1)).alias("_total")), on=key, how="left")
    for v in narrow:
        out = out.withColumn(f"{prefix}{sep}{v}{sep}{key}", profile_share(v))
    for v in wide_values:
        pair = source.groupBy(key, v).agg(F.count(F.lit(1)).alias("_pair_n")) \
                 .select(F.col(key).alias("_k"), F.col(v).alias("_v"), "_pair_n")
        out = out.join(pair, on=(out[key] == pair["_k"]) & out[v].eqNullSafe(pair["_v"]), how="left") \
                 .withColumn(f"{prefix}{sep}{v}{sep}{key}", (F.col("_pair_n") / F.col("_total")).cast("double")) \
                 .drop("_k", "_v", "_pair_n")
    return out.drop("_profile", "_total")


def group_mode(df: DataFrame, key: str, col: str, out: str = "mode") -> DataFrame:
    """Most frequent non-null ``col`` per non-null ``key``; the smallest value wins ties.

    ``mode`` combines partially per map task (a value-count map per group), so a
    large group is merged from partial maps rather than shipped whole.
    """
    return (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.mode(F.col(col), True).alias(out)))


def power_of_two_floor(c: Column) -> Column:
    """Largest power of two not above a positive integer."""
    # The length of the binary digits is exact, unlike a floating-point log2,
    # and powers of two are exact doubles.
    return F.pow(F.lit(2), F.length(F.bin(c)) - 1).cast("long")
