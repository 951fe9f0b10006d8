"""Share the common beginnings of conversations in one tree.

A node is a distinct sequence of first turns.  Sums over subtrees come from an
Euler tour: an arc enters each node and one leaves it, the tour's linked list
is ranked in parallel, and running sums at a node's two arcs differ by what its
subtree holds.  Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.lists import BLOCK, list_places, numbered, running_sums
from encore.plans.common import materialize


class PrefixTree(NamedTuple):
    """``nodes``, and the node that each conversation ends in (``ends``)."""

    nodes: DataFrame
    ends: DataFrame


def _beginnings(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """One row per turn: conversation, depth, hashes of all turns up to it (mark, other) and up to the one before."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    hashed = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("member"),
        F.col(order).alias("place"),
        F.xxhash64(*said).alias("first_hash"),
        F.xxhash64(F.lit(1), *reversed(said)).alias("second_hash"),
        F.length(said[1]).cast("bigint").alias("chars"),
    )
    along = Window.partitionBy("member").orderBy(F.asc_nulls_first("place"), "first_hash", "second_hash")
    deep = hashed.withColumn("depth", F.row_number().over(along).cast("bigint"))
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A turn's hashes contain its depth, so their running XOR stands for the whole sequence.
    own = deep.select(
        "member",
        "place",
        "first_hash",
        "second_hash",
        "chars",
        "depth",
        F.xxhash64("depth", "first_hash", "second_hash").alias("own_mark"),
        F.xxhash64("second_hash", "depth", "first_hash").alias("own_other"),
    )
    return own.select(
        "member",
        "depth",
        "chars",
        F.bit_xor("own_mark").over(so_far).alias("mark"),
        F.bit_xor("own_other").over(so_far).alias("other"),
        "own_mark",
        "own_other",
        F.lead("depth").over(along).isNull().alias("is_end"),
    )


def prefix_tree(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    conversations: DataFrame | None = None,
    block: int = BLOCK,
) -> PrefixTree:
    """The tree of all beginnings of conversations.

    ``nodes`` has conv_id, the smallest conversation that starts that way;
    depth, its number of turns (0: the root); parent_conv_id; n_convs; n_children;
    n_leaves, the childless nodes of its subtree, itself included; and
    saved_tokens, the characters that the subtree needn't repeat: for each node
    its last text's characters times all its conversations but one.  conv_id
    and depth tell nodes apart.  ``ends`` has one row per conversation: member,
    and conv_id and depth of its whole sequence.

    Conversations are integers; turns of a NULL one are left out.  Turns follow
    ``order``, NULL first, and where it repeats a hash of their content, so
    repeated rows are turns of their own.  A NULL role or text is empty.
    ``conversations`` names, in its one column, conversations that may have no
    turn; they end in the root.  Without any conversation there is no node.
    """
    steps = materialize(_beginnings(turns, conversation, order, role, text), "conversation-steps")
    members = steps.where("depth = 1").select("member")
    if conversations is not None:
        members = members.unionByName(conversations.toDF("member").where("member IS NOT NULL")).distinct()
    nothing = F.lit(0).cast("bigint")
    marks = [nothing.alias(c) for c in ("mark", "other", "parent_mark", "parent_other", "chars")]
    root = members.agg(F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), nothing.alias("depth")).where("n_convs > 0")
    below = steps.groupBy("depth", "mark", "other").agg(
        F.min("member").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("chars").alias("chars"),
        F.max(F.col("mark").bitwiseXOR(F.col("own_mark"))).alias("parent_mark"),
        F.max(F.col("other").bitwiseXOR(F.col("own_other"))).alias("parent_other"),
    )
    found = materialize(below.unionByName(root.select("*", *marks)), "tree-nodes")

    parents = found.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("mark").alias("parent_mark"),
        F.col("other").alias("parent_other"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    named = found.join(parents, ["depth", "parent_mark", "parent_other"], "left")
    # The root comes first, and a node's children stand next to each other.
    named = named.select("parent_conv_id", "depth", "conv_id", "n_convs", "chars")
    nodes = materialize(numbered(named, ["parent_conv_id", "depth", "conv_id"]), "tree-numbers")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count("*").alias("n_children")
    )
    nodes = materialize(nodes.join(children, ["conv_id", "depth"], "left"), "tree-families")

    places = list_places(_tour(nodes), block)
    entered = nodes.select(
        (2 * F.col("number")).alias("item"),
        F.col("first").isNull().cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    sums = ["n_leaves", "saved_tokens"]
    arcs = places.join(entered, "item", "left").select("item", "place", *[F.coalesce(c, F.lit(0)).alias(c) for c in sums])
    arcs = arcs.withColumns({f"own_{c}": F.col(c) for c in sums})
    # What lies between entering a node and leaving it, the node itself included.
    inside = lambda c: F.sum(F.when(F.col("item") % 2 == 1, F.col(c)).otherwise(F.col(f"own_{c}") - F.col(c))).alias(c)
    subtrees = running_sums(arcs, "place", sums, block).groupBy(F.shiftright("item", 1).alias("number")).agg(*map(inside, sums))
    whole = nodes.join(subtrees, "number").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *sums
    )

    last = steps.where("is_end").select("member", "depth", "mark", "other")
    ended = last.join(found.select("depth", "mark", "other", "conv_id"), ["depth", "mark", "other"]).select("member", "conv_id", "depth")
    if conversations is not None:
        turnless = members.join(last, "member", "left_anti").crossJoin(F.broadcast(root.select("conv_id", "depth")))
        ended = ended.unionByName(turnless.select("member", "conv_id", "depth"))
    return PrefixTree(whole, ended)


def _tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as a linked list: arc 2n enters node n, arc 2n + 1 leaves it."""
    enter, leave = 2 * F.col("number"), 2 * F.col("number") + 1
    down = nodes.select(enter.alias("item"), F.coalesce(2 * F.col("first"), leave).alias("next"), F.lit(None).cast("bigint").alias("up"))
    across = nodes.select(leave.alias("item"), F.when(F.col("depth") > 0, enter + 2).alias("next"), F.lit(None).cast("bigint").alias("up"))
    # After the last child comes its parent's end, not the next node.
    up = nodes.where("last IS NOT NULL").select((2 * F.col("last") + 1).alias("item"), F.lit(None).cast("bigint").alias("next"), leave.alias("up"))
    arcs = down.unionByName(across).unionByName(up)
    return arcs.groupBy("item").agg(F.coalesce(F.max("up"), F.max("next")).alias("next"))
