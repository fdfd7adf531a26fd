"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import saved


# Tasks over which the neighbours of one node are dealt at most.
PARTS = 16


def _with_least(edges: DataFrame) -> DataFrame:
    """Adds ``m``, the smallest of ``a`` and all its neighbours ``b``.

    A node may have a large share of all edges, so its neighbours are dealt into parts, and each part gets ``m``.
    """
    edges = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = edges.groupBy("a", "part").agg(F.min("b").alias("m"))
    least = parts.groupBy("a").agg(F.min("m").alias("m"), F.collect_list("part").alias("parts"))
    least = least.select("a", F.least("a", "m").alias("m"), F.explode("parts").alias("part"))
    return edges.join(least, ["a", "part"]).select("a", "b", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for every id in ``edges`` (``a``, ``b``: long).

    Alternates two steps until nothing changes (Kiveris et al., "Connected Components in MapReduce
    and Beyond"): each node links its larger neighbours, then its smaller ones and itself, to the
    smallest node it knows. The number of rounds grows with the logarithm of the ids, also for long chains.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = F.col("m").alias("b")
        links = F.array(F.struct(F.col("b").alias("a"), least), F.struct("a", least))
        edges = saved(_with_least(larger).select(F.inline(links)).where("a != b").distinct(), "edges")
    leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
