"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import datetime as dt
import time

import duckdb
import pytest

from encore.session import build_session

TABLES = ["plays", "members", "songs", "song_extra"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="encore-tests-")
    session = build_session("local[4]", "encore-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def root(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


os.environ["TZ"] = "UTC"
time.tzset()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df_rows, columns=None):
    """Order-insensitive multiset of rows with floats rounded to six places."""
    out = []
    for r in df_rows:
        vals = list(r) if columns is None else [r[c] for c in columns]
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same(spark_df, sql: str, root: str):
    """The Spark result equals the DuckDB result of ``sql`` over the same tables."""
    con = duck(root)
    expected = con.execute(sql).fetchall()
    got = spark_df.collect()
    cols = spark_df.columns
    assert len(got) == len(expected), (len(got), len(expected))
    assert rows_of(got, cols) == rows_of(expected)
