"""Prefix trie of conversations: which openings conversations share, and what caching them saves.

A node stands for the first ``d`` turns that one or more conversations have in common. It is named by
two 64-bit checksums, each combining the hashes of all these turns with their places, so the node
above it follows by taking the last turn out again. Totals over subtrees come from
``forest_totals.subtree_totals``.

Defined results: turns are ordered by ``turn``, NULL first, and turns of equal number by a hash of
their content. A NULL role or text counts as empty. Repeated rows are turns of their own. Rows without a
``conv_id`` are left out. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.forest_totals import BLOCK, subtree_totals
from tickerlake.operators.numbering import number_rows
from tickerlake.session import saved

WORD = r"[^\x20\x09-\x0D]+"
# Turns of a conversation, or ids in a digest, that are handled together.
STRETCH = 10_000


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id`` long, ``turn``, ``role``, ``text``).

    ``conversations`` lists each ``conv_id`` once, for those without turns, which belong to the root only.

    * ``conv_id``: the smallest member, a conversation that starts with the node's turns; ``depth``: their number;
    * ``parent_conv_id``: that of the node above, NULL for the root;
    * ``n_convs``, ``n_children``, ``n_leaves``: members, nodes right below, and nodes below (or this one) without any;
    * ``saved_words``: words that need not be processed again if each turn in the subtree is processed once;
    * ``ends_sha256``: digest of the ids of the conversations that end here, ascending and joined by commas.
    """
    rows = saved(_prefixes(turns, conversations), "prefixes")
    name = ["a", "b", "depth"]
    nodes = rows.groupBy(*name).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        # Turns from here on, over all members: more than in all nodes right below.
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("mass"),
        *[F.first(c).alias(c) for c in ("words", "above_a", "above_b")],
    )
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    above = nodes.select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), (F.col("depth") + 1).alias("depth"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = saved(nodes.join(above, ["above_a", "above_b", "depth"], "left"), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    forest = nodes.select(
        "node", "parent", "mass",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_words"),
    )
    result = nodes.join(subtree_totals(forest, ["n_leaves", "saved_words"], block), "node")
    result = result.join(_end_digests(rows.where("depth = n_turns").select(*name, "conv_id")), name, "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """For each conversation and each number of its first turns: the name of this prefix and of the one before."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    words = F.when(F.col("text").isNull(), 0).otherwise(F.regexp_count("text", F.lit(WORD))).cast("long")
    content = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in ((1, "x"), (2, "y"))]
    # Texts stay behind: only their hashes are sorted and shuffled.
    known = turns.where("conv_id is not null").select("conv_id", "turn", words.alias("words"), *content)
    rows = number_rows(known, [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")], ["conv_id"], "depth")
    placed = {name: F.xxhash64("depth", name) for name in ("x", "y")}
    rows = rows.withColumns(placed).withColumn("stretch", F.expr(f"(depth - 1) div {STRETCH}"))

    # A very long conversation spreads over tasks by stretches.
    stretches = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "conv_id", "stretch", F.sum("n").over(whole).alias("n_turns"),
        *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"before_{c}") for c in ("x", "y")],
    )
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")

    def prefix(c: str) -> Column:
        return F.col(f"before_{c}").bitwiseXOR(F.bit_xor(c).over(so_far))

    rows = rows.join(stretches, ["conv_id", "stretch"]).withColumn("a", prefix("x")).withColumn("b", prefix("y"))
    above = [F.col(new).bitwiseXOR(F.col(own)).alias(f"above_{new}") for new, own in (("a", "x"), ("b", "y"))]
    rows = rows.select("conv_id", "depth", "n_turns", "words", "a", "b", *above)

    lengths = stretches.where("stretch = 0").select("conv_id", "n_turns")
    if conversations is not None:
        lengths = conversations.where("conv_id is not null").select("conv_id").distinct().join(lengths, "conv_id", "full")
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    roots = lengths.select(
        "conv_id", zero.alias("depth"), F.coalesce("n_turns", zero).alias("n_turns"), zero.alias("words"),
        zero.alias("a"), zero.alias("b"), none.alias("above_a"), none.alias("above_b"),
    )
    return rows.union(roots)


def _end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for each node. Ids are joined in short stretches first, which one task then reads in order."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    stretch = F.floor(F.col("conv_id") / STRETCH).alias("stretch")
    parts = ends.groupBy("a", "b", "depth", stretch).agg(ids.alias("ids"))
    parts = parts.repartition("a", "b", "depth").sortWithinPartitions("a", "b", "depth", "stretch")

    def digested(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, _, ids in batch.itertuples(index=False):
                if key == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "depth", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "depth", "ends_sha256"])

    return parts.mapInPandas(digested, "a long, b long, depth long, ends_sha256 string")
