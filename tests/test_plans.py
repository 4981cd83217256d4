"""Plan checks: report jobs stay inside the JVM, prune columns at the scan, and never window over
play-sized data without a partition."""

import re

import pytest

from encore.plans import  reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> int:
    """Number of top-level [...] groups in a plan node's text."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def global_windows_over_unbounded_input(plan: str) -> list[str]:
    """Windows with no partition whose input is not a top-k limit."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        node = line.split("Window ", 1)
        if len(node) == 2 and "+- Window" in line or line.lstrip().startswith("Window "):
            if _bracket_groups(node[1]) < 3:
                below = " ".join(lines[i + 1:i + 4])
                if "TakeOrderedAndProject" not in below and "Limit" not in below:
                    bad.append(line.strip())
    return bad


def test_global_window_detector(spark, small_root):
    plays = spark.read.parquet(f"{small_root}/plays.parquet")
    from pyspark.sql import Window, functions as F
    ranked = plays.withColumn("r", F.row_number().over(Window.orderBy("row_id")))
    assert global_windows_over_unbounded_input(_plan(ranked))


def test_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(reports.replay_rate_by_context(spark, small_root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "played_at" not in schema and "msno" not in schema


def test_conditional_shares_shuffle_plays_once_per_key(spark, small_root):
    plan = _plan(reports.context_conditional_probabilities(spark, small_root))
    assert "Window" not in plan
