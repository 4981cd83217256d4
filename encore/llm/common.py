"""Helpers the corpus operators share: table access, stage tables, size-checked broadcasts."""

from __future__ import annotations

import string
import sys
import types
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BROADCAST_BYTES = 32 << 20
TEXT_BATCH_BYTES = 4 << 20


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of shared storage and read it back.

    Later steps then start from files every executor can read, so a lost executor never
    repeats the work before them, and the planner knows the table's size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_text_batches(spark: SparkSession, size: int = TEXT_BATCH_BYTES) -> Iterator[None]:
    """Hand texts to Python in batches of about ``size`` bytes in what runs within the block.

    A text longer than that is a batch of its own.  Executors hold a batch several times over, in the JVM and in
    Python, and their processes keep much of the memory that the largest one took.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(size))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join if its measured size is at most ``limit`` bytes.

    ``row_bytes`` estimates one row.  A larger table is returned as it is and joins by shuffle.
    """
    cost = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = df.agg(F.sum(cost.cast("double"))).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone (null stays null)."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_key(text: Column) -> Column:
    """Hash that tells apart rows which share a document id but not their text."""
    return F.xxhash64(text)


def worker_object(key: str, make: Callable[[], Any]) -> Any:
    """Object ``key`` of this Python process, made on first use and kept between tasks.

    Functions shipped to executors get fresh module globals in every task, so what is costly to
    build again is kept in a module of its own, which lives as long as the process.
    """
    kept = sys.modules.setdefault("_encore_worker_objects", types.ModuleType("_encore_worker_objects")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]
