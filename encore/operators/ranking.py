"""Exact positions and running totals over a whole table without funnelling it through one task.

A window with an ordering but no partition moves every row to one task.  Here the table is sorted
over all tasks instead: each task holds one range of the order, counts its rows, and the counts of
the ranges before it give the offset of its own.  There are as many ranges as the sort has tasks,
however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the row's place within its task in this many low bits.
_PLACE_BITS = 33


def sorted_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` in ``order``, with the number of each row's sorted range (``_range``) and its place in there (``_at``).

    Checkpointed, because sorting again could cut the ranges elsewhere.
    """
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    return placed.withColumn("_range", F.shiftright("_at", _PLACE_BITS)) \
                 .withColumn("_at", F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))


def add_exact_position(df: DataFrame, order_col: str, by: list[str] | None = None,
                       out: str = "position", tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group,
    ordered by ``order_col`` and then ``tiebreak``.

    Rows equal in every ordering column get distinct but arbitrary positions.
    ``by`` is meant for few groups (labels, column names): the offset table has
    at most one row per group and one per range, and is broadcast.
    """
    by = list(by or [])
    placed = sorted_ranges(df, [*by, order_col, *(tiebreak or [])])
    # A group's rows stand side by side, so within a range only its first place matters.
    parts = placed.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_by_{c}") for c in by],
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    same = F.col("_range") == F.col("_r")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return placed.join(F.broadcast(offsets), on=same) \
                 .select(*df.columns, (F.col("_offset") + F.col("_at")).cast("long").alias(out))


def hash_key(seed: int, *cols: str | Column) -> Column:
    """A seeded 64-bit ordering key: a uniform, repeatable shuffle of the rows."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def add_prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str], prefix: str = "before_") -> DataFrame:
    """Add ``before_<c>``: the sum of ``c`` over rows with a strictly smaller ``order_col``.

    ``df`` must hold one row per distinct ``order_col`` value.
    """
    placed = sorted_ranges(df, [order_col])
    totals = placed.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0))
                                        .alias(f"_o_{c}") for c in sum_cols])
    inside = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    out = placed.join(F.broadcast(offsets), on="_range")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    return out.select(*df.columns, *[f"{prefix}{c}" for c in sum_cols])


def accumulate(ranges: DataFrame, by: list[str], columns: list[str], combine: Callable[[str], Column] = F.sum,
               join: Callable[[Column, Column], Column] = add) -> DataFrame:
    """Replace ``columns`` by what ``combine`` makes of them from the first row of the group ``by`` to this one.

    ``ranges`` come from :func:`sorted_ranges`, sorted by ``by`` first.  A large group fills many ranges: each range is
    combined on its own and starts from what the ranges before it came to, which ``join`` puts in front.
    Null is a value of ``by`` like any other.
    """
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*by, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ranges.groupBy(*by, "_range").agg(*[combine(c).alias(c) for c in columns])
    # Only a group that goes on from the range before has an earlier part: one row per range at most.
    before = parts.select(F.col("_range").alias("_r"), *[F.col(c).alias(f"_by_{c}") for c in by],
                          *[combine(c).over(earlier).alias(f"_before_{c}") for c in columns]) \
        .where(F.col(f"_before_{columns[0]}").isNotNull())
    same = F.col("_range") == F.col("_r")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return ranges.join(F.broadcast(before), same, "left").withColumns({
        c: join(combine(c).over(inside), F.coalesce(f"_before_{c}", F.lit(0))) for c in columns}).select(*ranges.columns)
