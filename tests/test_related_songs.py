"""Related songs, republished songs and drifting inputs against plain SQL and by hand."""

import itertools
import random

import pytest

from encore.operators.components import connected_components
from encore.plans import drift, reference_sql
from tests.conftest import assert_same


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == {**dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 130), 100)}


def test_drift_matches_sql(spark, root):
    assert_same(drift.play_drift_by_month(spark, root), reference_sql("play_drift_by_month"), root)


def test_drift_of_equal_and_of_unrelated_months(spark):
    rows = [("c", None, "x", 3), ("c", None, None, 1), ("c", "2026-05-01", "x", 6), ("c", "2026-05-01", None, 2), ("c", "2026-06-01", "new", 5)]
    counts = spark.createDataFrame(rows, "column_name string, month string, value string, n long")
    assert {r["month"]: (r["plays"], r["unseen_share"], r["distance"]) for r in drift.drift(counts).collect()} == {
        "2026-05-01": (8, 0.0, 0.0), "2026-06-01": (5, 1.0, 1.0)}
