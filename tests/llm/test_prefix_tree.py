"""The tree of shared openings against a plain Python tree over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from encore.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, ids=()):
    talks = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for conv, turns in talks.items():
        for k in range(len(turns) + 1):
            members[turns[:k]].append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(c for c in convs if talks[c] == node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
            sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def check(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, TURNS)
    everyone = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, everyone).collect())) == expected(rows, ids or ())


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_plain_tree(spark, seed):
    pick = random.Random(seed)
    rows = [(conv, turn, pick.choice(["user", None]), pick.choice(["a b", "c", "", None]), "x")
            for conv in range(40) for turn in range(pick.randrange(7))]
    pick.shuffle(rows)
    check(spark, rows, range(-2, 42))


def test_a_long_conversation_and_its_copies(spark):
    rows = [(conv, turn, "user", f"word {turn}", None) for conv in (5, 3, 9) for turn in range(60)]
    check(spark, rows + [(7, turn, "user", f"word {turn}" if turn < 30 else "other", None) for turn in range(45)])


def test_null_ids_and_turns_and_no_rows(spark):
    check(spark, [(None, 0, "user", "lost", None), (1, None, "user", "first", None), (1, 0, "user", "second", None),
                  (1, 0, "user", "second", None), (2, None, "user", "first", None)])
    check(spark, [])
    check(spark, [], [4])
