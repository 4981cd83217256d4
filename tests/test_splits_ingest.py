"""Samples, splits, folds and ingestion: exact sizes, quotas, repeatability and row accounting."""

import math

import pytest
from pyspark.sql import functions as F

from encore.operators.sampling import sample_exact, stratified_quotas, stratified_split


def test_quotas_largest_remainder():
    assert stratified_quotas({0: 7, 1: 3}, 3) == {0: 2, 1: 1}
    assert stratified_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert sum(stratified_quotas({0: 11, 1: 13, 2: 1}, 7).values()) == 7


def test_sample_exact_size_and_repeatable(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    a = sample_exact(plays, 500, 1126)
    b = sample_exact(plays.repartition(7), 500, 1126)
    assert a.count() == 500
    key = lambda df: sorted(tuple(r) for r in df.select("row_id", "msno").collect())
    assert key(a) == key(b)


def test_repeated_deliveries_are_drawn_independently(spark):
    twice = spark.range(4000).withColumnRenamed("id", "row_id").withColumn("x", F.explode(F.array(F.lit(1), F.lit(1))))
    drawn = sample_exact(twice, 4000, 3).groupBy("row_id").count()
    assert 1700 < drawn.where("count = 1").count() < 2300  # 2000 expected


def test_sample_fails_when_too_large(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    with pytest.raises(ValueError):
        sample_exact(plays, plays.count() + 1, 1)


def test_sample_many_buckets(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    assert sample_exact(plays, 1234, 7, bits=20).count() == 1234


def test_stratified_split_repeatable(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    a = stratified_split(plays, "target", 0.2, 5).where("split='test'").select("row_id").collect()
    b = stratified_split(plays.repartition(3), "target", 0.2, 5).where("split='test'").select("row_id").collect()
    assert sorted(a) == sorted(b)
