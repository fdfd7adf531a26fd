"""Sums over all subtrees of a forest, whatever its depth and however many children a node has.

The forest is cut into pieces that fit a task, by the node's ``mass``: a bound on the nodes below it.
With ``mass`` divided by ``BLOCK``, a node and its parent share a piece if they have the same whole
quotient. Pieces of quotient 0 are complete subtrees of fewer than ``BLOCK`` nodes. All others are
paths of at most ``BLOCK`` nodes, because no two children can have their parent's quotient. These are
few. Seen as one node each, they form a much smaller forest, which is summed in the same way.

Within a piece the sums come from a centroid decomposition: each component is split at the node that
leaves no part heavier than half of it, and what lies at and below this node is added along the
path from there to the component's top. Long chains thus take no more rounds than bushy trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import saved

BLOCK = 10_000


def tops(up: np.ndarray) -> np.ndarray:
    """The end of each node's chain of links; ends link to themselves."""
    while True:
        further = up[up]
        if (further == up).all():
            return up
        up = further


def centroid_totals(parent: np.ndarray, mass: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (a row for each node) over each node and all nodes below it.

    ``parent`` holds indices, -1 for roots. ``mass`` exceeds the children's total mass at every node.
    """
    n = len(parent)
    totals, mass, open_ = values.copy(), mass.copy(), np.ones(n + 1, bool)
    open_[-1] = False
    nodes = np.arange(n)
    top = tops(np.where(parent < 0, nodes, parent))
    while len(nodes):
        heavy = nodes[2 * mass[nodes] >= mass[top[nodes]]]
        heavy = heavy[np.lexsort((mass[heavy], top[heavy]))]
        centroid = heavy[np.diff(top[heavy], prepend=-1) != 0]
        open_[centroid] = False
        nodes = nodes[open_[nodes]]
        up = np.arange(n)
        up[nodes] = np.where(open_[parent[nodes]], parent[nodes], nodes)
        top = tops(up)
        # Components that now hang below a centroid add their totals to it.
        component = np.zeros_like(values)
        np.add.at(component, top[nodes], values[nodes])
        hanging = nodes[top[nodes] == nodes]
        below = np.zeros_like(values)
        is_centroid = np.zeros(n + 1, bool)
        is_centroid[centroid] = True
        hanging = hanging[is_centroid[parent[hanging]]]
        np.add.at(below, parent[hanging], component[hanging])
        totals[centroid] += below[centroid]
        added, lost, at = values[centroid] + below[centroid], mass[centroid], parent[centroid]
        while True:
            inside = open_[at]
            if not inside.any():
                break
            added, lost, at = added[inside], lost[inside], at[inside]
            totals[at] += added
            mass[at] -= lost
            at = parent[at]
    return totals


def _piece_totals(rows: DataFrame, columns: Sequence[str], block: int) -> DataFrame:
    """``node`` and its sums within its piece. Several pieces share a task."""
    tasks = rows.count() // block + 1

    def summed(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("node")
        node, above, top = (found[c].to_numpy() for c in ("node", "above", "top"))
        at = np.searchsorted(node, above)
        # The top of a piece is its own link.
        parent = np.where(node == top, -1, at)
        out = pd.DataFrame(centroid_totals(parent, found["mass"].to_numpy(), found[list(columns)].to_numpy()), columns=columns)
        out.insert(0, "node", node)
        return out

    local = F.col("mass") - F.col("part") * block + 1
    rows = rows.select("node", "above", "top", local.alias("mass"), *columns, F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("task"))
    return rows.groupBy("task").applyInPandas(summed, ", ".join(f"`{c}` long" for c in ["node", *columns]))


def _find_tops(links: DataFrame) -> DataFrame:
    """``node`` and ``top``, the end of its chain of links (``node``, ``above``), in steps that double."""
    links = saved(links, "links")
    while links.where("above != node").limit(1).count():
        ends = links.select(F.col("node").alias("above"), F.col("above").alias("further"))
        longer = saved(links.join(ends, "above"), "links")
        links = longer.select("node", F.col("further").alias("above"))
        if not longer.where("further != above").limit(1).count():
            break
    return links.withColumnRenamed("above", "top")


def _handed_up(totals: DataFrame, piece_tops: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each node above pieces, the sum of these pieces' totals."""
    rows = totals.join(piece_tops.where("parent is not null").select("node", "parent"), "node")
    return rows.groupBy(F.col("parent").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in columns])


def _with_more(rows: DataFrame, more: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = rows.join(more, "node", "left")
    sums = {c: F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0)) for c in columns}
    return rows.withColumns(sums).drop(*more.columns[1:])


def subtree_totals(forest: DataFrame, columns: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``node`` and, for each of ``columns`` (long, without NULLs), its sum over the node and all nodes below it.

    ``forest`` has one row for each ``node`` (long), with its ``parent`` (NULL for roots) and its ``mass``,
    a long that exceeds the children's total mass by 1 at least, such as the number of nodes in the subtree.
    An empty forest gives an empty result.
    """
    part = F.expr(f"mass div {block}")
    rows = forest.select("node", "parent", "mass", *columns, part.alias("part"))
    parents = rows.select(F.col("node").alias("parent"), F.col("part").alias("parent_part"))
    above = F.when(F.col("part") == F.col("parent_part"), F.col("parent")).otherwise(F.col("node"))
    rows = saved(rows.join(parents, "parent", "left").withColumn("above", above).drop("parent_part"), "forest")
    rows = saved(rows.join(_find_tops(rows.select("node", "above")), "node"), "forest")
    light, heavy = rows.where("part = 0"), rows.where("part > 0")
    totals = saved(_piece_totals(light, columns, block), "subtree-totals")
    if heavy.isEmpty():
        return totals
    heavy = saved(_with_more(heavy, _handed_up(totals, light.where("node = top"), columns), columns), "forest")
    heavy_tops = heavy.where("node = top")
    above_tops = heavy.select(F.col("node").alias("parent"), F.col("top").alias("parent_top"))
    pieces = heavy.groupBy(F.col("top").alias("node")).agg(*[F.sum(c).alias(c) for c in columns])
    # A piece of quotient q stands above at most 2 q - 2 others.
    smaller = heavy_tops.select("node", "parent", (2 * F.col("part") - 1).alias("mass")).join(above_tops, "parent", "left")
    smaller = smaller.select("node", F.col("parent_top").alias("parent"), "mass").join(pieces, "node")
    piece_sums = subtree_totals(smaller, columns, block)
    heavy = _with_more(heavy, _handed_up(piece_sums, heavy_tops, columns), columns)
    return totals.union(_piece_totals(saved(heavy, "forest"), columns, block))
