"""Prefix trie of conversations: which openings they share, and how many tokens sharing them saves.

A node of the trie is a distinct sequence of first turns.  Every conversation is laid out as rows of ``BLOCK``
columns, one turn each; a longer conversation continues in further rows that start from the node where the row before
ended.  One ROLLUP over the columns then aggregates all prefixes of all rows at once, whatever their length.

A turn is identified by 128 hashed bits of its place, role and text, and a node by the exclusive or of its turns, so
no text is compared or shuffled after the first step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import WORD
from quayside.llm.turns import in_order
from quayside.sinks.files import materialize

# Turns aggregated by one ROLLUP row: most conversations fit, and each column adds one grouping set.
BLOCK = 8
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
NODE = ["depth", "a", "b"]


def prefix_rows(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, start, t1..t8): one row per conversation and block of turns.

    ``start`` is the node (depth and two hashes) where the row begins; a turn holds two hashes and its word count.
    ``ids`` names conversations that may have no turns; those start and end at the root.
    """
    order = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = in_order(conversations.where("conv_id is not null")).select(
        "conv_id", "position", F.xxhash64("position", "role", "text").alias("a"),
        F.xxhash64(F.lit("second"), "position", "role", "text").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"))
    before = [F.bit_xor(h).over(order).bitwiseXOR(F.col(h)).alias(h) for h in ("a", "b")]
    turns = turns.withColumn("start", F.struct((F.col("position") - 1).alias("depth"), *before))
    place = (F.col("position") - 1) % BLOCK
    rows = turns.groupBy("conv_id", F.floor((F.col("position") - 1) / BLOCK).alias("block")).agg(
        F.min_by("start", "position").alias("start"),
        *[F.max(F.when(place == i, F.struct("a", "b", "words"))).alias(name) for i, name in enumerate(TURNS)]).drop("block")
    if ids is None:
        return rows
    none = F.lit(None).cast("struct<a: bigint, b: bigint, words: bigint>")
    zero = F.lit(0).cast("bigint")
    idle = ids.select("conv_id").where("conv_id is not null").distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
    return rows.unionByName(idle.select("conv_id", F.struct(zero.alias("depth"), zero.alias("a"), zero.alias("b"))
                                        .alias("start"), *[none.alias(name) for name in TURNS]))


def _after(turns: list[str], hash_name: str) -> Column:
    """The hash of the node reached from ``start`` by the given turns; missing ones change nothing."""
    return reduce(Column.bitwiseXOR, [F.coalesce(F.col(t)[hash_name], F.lit(0).cast("bigint")) for t in turns],
                  F.col("start")[hash_name])


def by_prefix(rows: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` (SQL) over the conversations that start with each node, with the node, its parent and last turn."""
    rolled = rows.sparkSession.sql(f"""
        SELECT start, {', '.join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, {aggregates}
        FROM {{rows}} GROUP BY start, ROLLUP ({', '.join(TURNS)})""", rows=rows)
    last = F.when(F.col("level") > 0, F.get(F.array(*TURNS), F.col("level") - 1))
    # A level beyond a conversation's end repeats its last node, and the root exists in first blocks alone.
    nodes = rolled.withColumn("last", last).where("last is not null or (level = 0 and start.depth = 0)")
    own = {h: _after(TURNS, h) for h in ("a", "b")}
    taken = [c for c in rolled.columns if c not in ("start", "level", *TURNS)]
    return nodes.select((F.col("start.depth") + F.col("level")).alias("depth"), own["a"].alias("a"), own["b"].alias("b"),
                        own["a"].bitwiseXOR(F.col("last.a")).alias("parent_a"),
                        own["b"].bitwiseXOR(F.col("last.b")).alias("parent_b"),
                        F.coalesce("last.words", F.lit(0).cast("bigint")).alias("words"), *taken)


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node where each conversation ends.

    Nodes: ``conv_id`` (the smallest conversation that starts with the node) and ``depth`` identify a node; with
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` below or at it, and
    ``saved_tokens``, the words that need no second computation when its subtree's prefixes are shared.
    Ends: ``conv_id``, ``node_conv_id`` and ``depth``.

    Rows without a ``conv_id`` belong to no conversation and are left out.  An empty table has no nodes.
    """
    rows = materialize(prefix_rows(conversations, ids), "prefix-rows")
    nodes = materialize(by_prefix(rows, "count(*) AS n_convs, min(conv_id) AS conv_id"), "prefix-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"),
                                               F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"])

    # A node's saving is booked on its smallest conversation.  Summed over the conversations below a node that
    # gives its subtree, plus what the nodes above booked on the same conversation, which is taken off again.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = materialize(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).withColumn(
        "saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0).cast("bigint"))), "prefix-nodes")
    booked = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"),
                                          F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"))
    below = by_prefix(rows.join(booked, "conv_id", "left"),
                      "coalesce(sum(saved), 0) AS saved_below, coalesce(sum(leaves), 0) AS n_leaves") \
        .select(*NODE, "saved_below", "n_leaves")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(below, NODE).join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"))
    reached = F.struct((F.col("start.depth") + sum(F.col(t).isNotNull().cast("bigint") for t in TURNS)).alias("depth"),
                       _after(TURNS, "a").alias("a"), _after(TURNS, "b").alias("b"))
    ends = rows.groupBy("conv_id").agg(F.max(reached).alias("end")).select("conv_id", "end.*") \
        .join(nodes.select(*NODE, F.col("conv_id").alias("node_conv_id")), NODE) \
        .select("conv_id", "node_conv_id", "depth")
    return whole, ends
