"""Training conversations from trees of replies.

Messages that answer others form trees; each way from a first message to an unanswered one is a
conversation.  The ways are found by self-joins that double the distance they reach, so a thread of a
thousand replies takes ten joins.  Branches are ranked by score, and each is written with control
strings around its turns.  Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stage_table

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|`` gets a backslash between its two characters.

    Where backslashes are there already, one more is added, which makes the change reversible.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def branches(messages: DataFrame) -> DataFrame:
    """Every way from a root to a leaf.

    Takes ``messages`` (tree, node, parent, role, text, score); ``parent`` is null at a root and
    ``(tree, node)`` is unique.  Returns tree, leaf, rank and turns, the list of (role, text) from the
    root on.  Rank 1 is the branch of its tree with the highest sum of scores; ties go to the smaller
    leaf, and a null score counts 0.  Messages whose parent doesn't exist or that answer each other in
    a circle belong to no branch.
    """
    nodes = stage_table(messages.select(
        "tree", "node", "parent", F.struct(F.coalesce("role", F.lit("")).alias("role"),
                                           F.coalesce("text", F.lit("")).alias("text")).alias("turn"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    jumps = nodes.where("parent is not null").select("tree", F.col("node").alias("at"), F.col("parent").alias("to"))
    answered = jumps.select("tree", F.col("to").alias("node")).distinct()
    # (leaf, node, distance): which messages lie on the way up from a leaf, so far up to a distance.
    way = nodes.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    way, jumps, reach, longest = stage_table(way, "ways"), stage_table(jumps, "jumps"), 1, nodes.count()
    while reach <= longest and jumps.take(1):  # a way longer than there are messages runs in a circle
        further = way.join(jumps.withColumnRenamed("at", "node"), ["tree", "node"]).select(
            "tree", "leaf", F.col("to").alias("node"), (F.col("up") + reach).alias("up"))
        way = stage_table(way.unionByName(further), "ways")
        onward = jumps.select("tree", F.col("at").alias("node"), F.col("to").alias("at"))
        jumps = stage_table(onward.join(jumps, ["tree", "at"]).select("tree", F.col("node").alias("at"), "to"), "jumps")
        reach *= 2
    whole = way.join(nodes.select("tree", "node", "parent", "turn", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.sum("score").alias("score"), F.max(F.col("parent").isNull()).alias("rooted"),
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("place"), "turn"))).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    ranked = whole.where("rooted").select("tree", "leaf", rank.alias("rank"))
    return whole.join(ranked, ["tree", "leaf"]).select("tree", "leaf", "rank", F.transform("turns", lambda t: t.turn).alias("turns"))


def format_branches(found: DataFrame) -> DataFrame:
    """Write each branch as one conversation.

    Adds ``segments`` to ``found`` (turns): stretches of the formatted conversation in order, each
    with ``loss``, true for the text of an assistant's turn.  Joined, the segments are the conversation.
    """
    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(turn.role), F.lit("\n"))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)), part(escape(turn.text), turn.role == TRAINED_ROLE),
                       part(F.lit(f"{END}\n"), F.lit(False)))

    return found.withColumn("segments", F.flatten(F.transform("turns", pieces)))


def formatted_text(segments: str = "segments") -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def loss_mask(segments: str = "segments") -> Column:
    """The mask that goes with a formatted conversation: lengths of its stretches, and whether each counts for the loss."""
    return F.transform(segments, lambda s: F.struct(F.char_length(s.text).alias("chars"), s.loss.alias("loss")))


def parsed_turns(text: Column, mask: str = "mask") -> Column:
    """(role, text, loss) of every turn, read back from a formatted conversation and its mask.

    ``loss`` is the text if the mask covers exactly that, and otherwise empty.
    """
    def turn(part: Column, i: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 2 - len(END))
        covered = F.get(mask, 3 * i + 1)  # a turn's stretches are its head, its text and its end
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"),
                        F.when(covered.loss & (covered.chars == F.char_length(body)), unescape(body)).otherwise("").alias("loss"))

    parts = F.split(text, F.lit(r"<\|im_start\|>"))
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def format_threads(conversations: DataFrame) -> DataFrame:
    """Format plain conversations and check them by what can be read back.

    Takes ``conversations`` (conv_id, turn, role, text), where each row answers the one before; rows of
    one turn number are ordered by role and text.  Other columns are ignored, and a null text or role is
    empty.  Returns one row per conv_id: n_turns, turns_sha256 (of every role and text, each followed by
    a line break), loss_chars and loss_sha256 (of the unescaped text under the loss mask),
    formatted_chars, formatted, the conversation itself, and its mask.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = conversations.select(F.struct("conv_id").alias("tree"), "role", "text", place.alias("node")).withColumn(
        "parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))
    written = format_branches(branches(messages)).select("tree", formatted_text().alias("formatted"), loss_mask().alias("mask"))
    read = written.withColumn("read", parsed_turns(F.col("formatted"))).withColumn(
        "trained", F.array_join(F.transform("read", lambda t: t.loss), ""))
    said = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "tree.conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted", "mask")
