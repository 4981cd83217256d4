"""Exact-size sampling, stratified splits and folds that repeat for a seed.

Rows are put in a seeded pseudo-random order by a 64-bit hash of the seed and
the row id.  The top ``bits`` of the hash cut that order into buckets of
roughly equal size with no extra pass; one small aggregation counts rows per
bucket (and label), the driver works out the exact quotas from those counts,
and only the rows of the one bucket that straddles a quota's boundary are
ranked individually.  Copies of a record share its id and hash, and being
identical they are interchangeable, so the selected multiset is the same
whichever copy a tie keeps.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.ranking import add_exact_position, hash_key


def _hashed(df: DataFrame, seed: int, id_col: str, bits: int) -> DataFrame:
    h = hash_key(seed, id_col)
    return (df.withColumn("_h", h)
              .withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits).cast("int")))


def _bucket_counts(hashed: DataFrame, by: list[str]) -> dict[tuple, list[tuple[int, int]]]:
    """Per group, the (bucket, rows) pairs in bucket order; at most 2**bits per group."""
    rows = hashed.groupBy(*by, "_bucket").count().collect()
    out: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
    for r in rows:
        out[tuple(r[c] for c in by)].append((r["_bucket"], r["count"]))
    for key in out:
        out[key].sort()
    return out


def mark_first(df: DataFrame, quotas, by: list[str], seed: int,
               id_col: str = "row_id", out: str = "selected", bits: int = 16) -> DataFrame:
    """Add boolean ``out``: true for the first ``quotas[group]`` rows of each group
    in the seeded hash order, false for the rest.

    ``quotas`` is a dict, or a function from each group's row count to that dict,
    so sizes that depend on the counts need no separate counting pass.
    """
    spark = df.sparkSession
    hashed = _hashed(df, seed, id_col, bits)
    counts = _bucket_counts(hashed, by)
    if callable(quotas):
        quotas = quotas({g: sum(n for _, n in b) for g, b in counts.items()})
    plan = []
    for group, buckets in counts.items():
        need = quotas.get(group, 0)
        for bucket, n in buckets:
            take = max(0, min(n, need))
            plan.append((*group, bucket, take, n))
            need -= take
    schema = T.StructType(
        [T.StructField(c, hashed.schema[c].dataType) for c in by]
        + [T.StructField("_bucket", T.IntegerType()), T.StructField("_take", T.LongType()),
           T.StructField("_n", T.LongType())])
    plan_df = spark.createDataFrame(plan, schema)
    # The plan has one row per group and non-empty bucket: bounded by 2**bits per group.
    joined = hashed.join(F.broadcast(plan_df), on=by + ["_bucket"], how="inner")
    whole = joined.where((F.col("_take") == 0) | (F.col("_take") == F.col("_n"))) \
                  .withColumn(out, F.col("_take") > 0)
    w = Window.partitionBy(*by, "_bucket").orderBy("_h", id_col)
    partial = joined.where((F.col("_take") > 0) & (F.col("_take") < F.col("_n"))) \
                    .withColumn(out, F.row_number().over(w) <= F.col("_take"))
    return whole.unionByName(partial).select(*df.columns, out)


def sample_exact(df: DataFrame, n: int | Callable[[int], int], seed: int, id_col: str = "row_id", bits: int = 16) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly without replacement; fails if ``n`` exceeds the rows.

    ``n`` may also be a function from the row count to the sample's size.
    """
    def quota(totals: dict) -> dict:
        total = sum(totals.values())
        size = n(total) if callable(n) else n
        if not 0 <= size <= total:
            raise ValueError(f"cannot sample {size} rows from {total}")
        return {(0,): size}

    # Repeated deliveries share an id; numbered, each is drawn for itself.
    copy = F.row_number().over(Window.partitionBy(id_col).orderBy(id_col))
    numbered = df.withColumn("_all", F.lit(0)).withColumn("_draw", F.xxhash64(id_col, copy))
    marked = mark_first(numbered, quota, ["_all"], seed, "_draw", "_selected", bits)
    return marked.where("_selected").drop("_selected", "_all", "_draw")


def stratified_quotas(label_counts: dict, test_size: int) -> dict:
    """Largest-remainder quotas: each label gets floor(T * N_c / N), leftover places go
    to the largest fractional remainders, ties to the smaller label.  Integer arithmetic."""
    total = sum(label_counts.values())
    if total == 0:
        return {k: 0 for k in label_counts}
    base = {k: test_size * n // total for k, n in label_counts.items()}
    remainder = {k: test_size * n % total for k, n in label_counts.items()}
    left = test_size - sum(base.values())
    for k in sorted(label_counts, key=lambda k: (-remainder[k], k))[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str, test_fraction: float, seed: int,
                     id_col: str = "row_id", split_col: str = "split", bits: int = 16) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping the label mix: T = ceil(fraction * N) test rows,
    shared between labels by :func:`stratified_quotas`."""
    def quotas(totals: dict) -> dict:
        counts = {g[0]: n for g, n in totals.items()}
        test_size = math.ceil(round(test_fraction * sum(counts.values()), 9))
        return {(k,): q for k, q in stratified_quotas(counts, test_size).items()}

    marked = mark_first(df, quotas, [label], seed, id_col, "_test", bits)
    return marked.withColumn(split_col, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def holdout_split(df: DataFrame, holdout_fraction: float, seed: int, id_col: str = "row_id",
                  split_col: str = "split", bits: int = 16) -> DataFrame:
    """Unstratified split: the first ceil(fraction * N) rows in seeded order are 'holdout'."""
    def quota(totals: dict) -> dict:
        return {(0,): math.ceil(round(holdout_fraction * sum(totals.values()), 9))}

    marked = mark_first(df.withColumn("_all", F.lit(0)), quota, ["_all"], seed, id_col, "_hold", bits)
    return marked.withColumn(split_col, F.when(F.col("_hold"), "holdout").otherwise("train")) \
                 .drop("_hold", "_all")


def stratified_folds(df: DataFrame, label: str, k: int, order_col: str = "row_id",
                     fold_col: str = "fold") -> DataFrame:
    """Unshuffled stratified folds: within each label, rows in ``order_col`` order are cut
    into ``k`` contiguous groups whose sizes differ by at most one, larger groups first."""
    positioned = add_exact_position(df, order_col, by=[label], out="_pos")
    sizes = positioned.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    with_n = positioned.join(F.broadcast(sizes), on=label)
    n, p = F.col("_n"), F.col("_pos")
    base = F.floor(n / k)
    extra = n - base * k
    big = (base + 1) * extra
    fold = F.when(p < big, F.floor(p / (base + 1))).otherwise(
        extra + F.floor(F.try_divide(p - big, base)))
    return with_n.withColumn(fold_col, fold.cast("int")).select(*df.columns, fold_col)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; repeats for a seed
    over the same input files."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


