"""Tree of the openings that conversations share, with totals for every branch.

Conversations that begin with the same turns share a path from the root, so a node stands for one
opening and its subtree for all its continuations.  A node is named by the smallest conversation that
runs through it and by its depth; with that name, any ancestor of a node can be looked up in the list of
openings of its conversation.

Totals of subtrees come from a centroid decomposition.  In each step every piece of the forest is split
at its centroid, the lowest node that still has at least half of the piece's weight below it, where a
node weighs as many conversations as run through it.  The total of the piece's part below the centroid is due
to the nodes on the path from the centroid up to the top of the piece.  The parts go on as pieces of their own.
As a piece's weight halves each time, a conversation of a million turns takes twenty steps.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stage_table
from encore.operators.ranking import accumulate, sorted_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Conversation ids joined to one text before they are digested.
_IDS_AT_ONCE_BITS = 12
_WORD = r"[^\x20\x09-\x0D]+"


def number_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``depth``, the place of every turn in its conversation, from 1; ``order`` starts with null."""
    placed = sorted_ranges(turns.where("conv_id is not null"), ["conv_id", *order])
    return accumulate(placed.withColumn("depth", F.lit(1).cast("long")), ["conv_id"], ["depth"])


def _openings(turns: DataFrame) -> DataFrame:
    """Each conversation's openings: conv_id, depth, two digests of the turns up to there, words of the last."""
    texts = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    digests = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), *texts).alias("a"), F.xxhash64(F.lit(2), *texts).alias("b"),
                           F.regexp_count(texts[1], F.lit(_WORD)).cast("long").alias("words"))
    placed = number_turns(digests, ["turn", "a", "b"])
    # A digest of the turn and its place differs for every place, so joined by "exclusive or" none cancel out.
    placed = placed.withColumns({c: F.xxhash64("depth", c) for c in "ab"})
    return accumulate(placed, ["conv_id"], ["a", "b"], F.bit_xor, Column.bitwiseXOR).select(
        "conv_id", "depth", "a", "b", "words")


def _tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes, and the way from every conversation's last turn to the root.

    Nodes are (conv_id, depth, parent, n_convs, weight, words).  Ways are (conv_id, depth, node, parent),
    where ``node`` and ``parent`` are the conversations that name the nodes at this depth and above it.
    """
    root, n_convs = conversations.agg(F.min("conv_id"), F.count("*")).first()
    openings = stage_table(_openings(turns), "openings")
    ends = openings.groupBy("conv_id").agg(F.max("depth").alias("end"))
    shared = openings.join(ends, "conv_id").groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"),
        F.sum(F.col("end") - F.col("depth") + 1).alias("weight"), F.max("words").alias("most_words"))
    ways = stage_table(openings.join(shared, ["depth", "a", "b"]).select(
        "conv_id", "depth", "node", "n_convs", "weight", F.col("most_words").alias("words")), "ways")
    above = ways.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    ways = stage_table(ways.join(above, ["conv_id", "depth"], "left")
                       .withColumn("parent", F.coalesce("parent", F.lit(root).cast("long"))), "ways")
    top = conversations.sparkSession.createDataFrame(
        [(root, 0, None, n_convs, openings.count() + n_convs, 0)] if n_convs else [],
        "conv_id long, depth long, parent long, n_convs long, weight long, words long")
    nodes = ways.where("node = conv_id").select(top.columns).unionByName(top)
    at_root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("node"),
                                   F.lit(None).cast("long").alias("parent"))
    return nodes, ways.select(at_root.columns).unionByName(at_root)


def subtree_sums(nodes: DataFrame, ways: DataFrame, values: list[str]) -> DataFrame:
    """Sum of ``values`` over every node's subtree, itself included: conv_id, depth and the sums.

    ``nodes`` are (conv_id, depth, weight, values), with the weight of the node's whole subtree; ``ways`` is
    as in :func:`_tree`.
    """
    piece, centroid = ["top", "top_depth"], ["c_conv", "c_depth"]
    root = nodes.where("depth = 0").select("conv_id").first()
    if root is None:
        return nodes.select("conv_id", "depth", *values)
    state = nodes.select("conv_id", "depth", "weight", *values, F.lit(root[0]).cast("long").alias("top"),
                         F.lit(0).cast("long").alias("top_depth"))
    ways = stage_table(ways.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").select(
        F.col("conv_id").alias("w_conv"), F.col("depth").alias("w_depth"), "node", "parent"), "ways")
    steps = []
    while not state.isEmpty():
        totals = state.where("conv_id = top and depth = top_depth").select(*piece, F.col("weight").alias("total"))
        # Nodes with half the weight stand in one line, and the weight falls along it.  They are written before they
        # are grouped: a join that stands on its own can deal the rows of a large piece to many tasks.
        heavy = stage_table(state.join(totals, piece).where("2 * weight >= total").select(
            "weight", "conv_id", "depth", *piece), "heavy-nodes")
        split = heavy.groupBy(*piece).agg(
            F.min(F.struct("weight", "conv_id", "depth")).alias("c")).select(
            *piece, F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight"))
        # A deeper node is below the centroid if its own way leads through it; others are above if the centroid's does.
        deeper = F.col("depth") > F.col("c_depth")
        met = state.join(split, piece).withColumns({
            "w_conv": F.when(deeper, F.col("conv_id")).otherwise(F.col("c_conv")),
            "w_depth": F.when(deeper, F.col("c_depth") + 1).otherwise(F.col("depth"))}).join(ways, ["w_conv", "w_depth"])
        steps.append(stage_table(met.select(
            "conv_id", "depth", "weight", *values, *piece, *centroid, "c_weight",
            F.when(deeper & (F.col("parent") == F.col("c_conv")), F.col("node")).alias("below"),
            (~deeper & (F.col("node") == F.col("conv_id"))).alias("above")), "pieces"))
        state = steps[-1].where("conv_id != c_conv or depth != c_depth").select(
            "conv_id", "depth", F.when(F.col("above"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")).alias("weight"),
            *values, F.coalesce("below", "top").alias("top"),
            F.when(F.col("below").isNotNull(), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
    steps = reduce(DataFrame.unionByName, steps)
    totals = steps.where("below is not null or conv_id = c_conv and depth = c_depth").groupBy(*centroid).agg(
        *[F.sum(v).alias(v) for v in values])
    return steps.where("above").select("conv_id", "depth", *centroid).join(totals, centroid).groupBy("conv_id", "depth").agg(
        *[F.sum(v).alias(v) for v in values])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, from rows sorted by node and part."""
    node, state = None, None
    found: list[tuple[int, int, str]] = []
    for batch in batches:
        for row in batch.to_pylist():
            if node != (row["conv_id"], row["depth"]):
                if state:
                    found.append((*node, state.hexdigest()))
                node, state = (row["conv_id"], row["depth"]), sha256()
            else:
                state.update(b",")
            state.update(row["ids"].encode())
    if state:
        found.append((*node, state.hexdigest()))
    columns = list(zip(*found)) or [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                      pa.array(columns[2], pa.string())], ["conv_id", "depth", "ends_sha256"])


def _end_digests(ways: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    A digest takes its text in order.  So the ids are sorted and joined in parts by all tasks, and only the
    finished parts of a node pass through one task, a part at a time.
    """
    ends = ways.groupBy(F.col("conv_id").alias("member")).agg(F.max_by(F.struct("node", "depth"), "depth").alias("end")).select(
        F.col("end.node").alias("conv_id"), F.col("end.depth").alias("depth"), "member")
    placed = stage_table(ends.orderBy("conv_id", "depth", "member").withColumn("_at", F.monotonically_increasing_id()), "ends")
    parts = placed.groupBy("conv_id", "depth", F.shiftright("_at", _IDS_AT_ONCE_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("member")), ",").alias("ids"))
    return parts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").mapInArrow(
        _digest, "conv_id long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations, the empty one included.

    Takes ``turns`` (conv_id, turn, role, text) and, if some have no turns, the ids of all ``conversations``
    (conv_id); other columns are ignored.  Returns for every node

    - conv_id, the smallest conversation that begins with this opening; depth, its number of turns; and
      parent_conv_id, the conv_id of the opening without the last turn (null for the root);
    - n_convs, the conversations that begin with it; n_children, the openings with one more turn; and n_leaves,
      the openings in its subtree that nothing continues;
    - saved_tokens, the words that need no second reading if the turns of its subtree are read once each; and
      ends_sha256, a digest of the conversations that end here.

    Turns are taken by ``turn``, null first, equal ones in a fixed order of their texts; a null role or text is
    empty.  Rows without a conv_id belong to no conversation and are left out.  Without any conversation there
    is no row.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    everyone = turns if conversations is None else conversations.select(F.col("conv_id").cast("long"))
    everyone = stage_table(everyone.where("conv_id is not null").select("conv_id").distinct(), "conversations")
    nodes, ways = _tree(turns, everyone)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = stage_table(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")
    sums = subtree_sums(nodes, ways, ["n_leaves", "saved_tokens"])
    return (nodes.select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children")
            .join(sums, ["conv_id", "depth"]).join(_end_digests(ways), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
