"""Exact top-k inner-product search in impact-ordered postings.

Vectors hold quantised components, ``floor(scale * x)``. A component's size is
its impact. Within a block of vectors every component but zeros is a posting
(row, value) of its dimension. A segment holds one dimension's postings of one
impact level, and levels halve: 64 to 127, 32 to 63 and so on. Queries process the
segments score-at-a-time, from the highest level down: each posting adds to its
vector's score. What a vector can still gain or lose is bounded by the query's
length times the length of the vector's unprocessed rest. A query stops once
these bounds prove that only a few vectors can be among its top k, and those are
rescored exactly. Without such a proof it goes on to the last level. Scores are summed
in single precision, and the bounds allow for the rounding.

Blocks have a bounded number of vectors and of queries. Every block of vectors
meets every block of queries, and each query's best rows of all blocks are
merged.

Defined results: vectors that are NULL or hold a NULL, NaN or infinite component
take no part, nor do rows without an id. Shorter vectors count as padded with
zeros. Equal scores go to the smaller id. A query with fewer than k other
vectors gets all of them. A query meets every row but those with its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task compares.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
# Queries scored at once within a task.
BATCH = 256
# Postings of a segment at most, so that the scores it adds to fit into a processor's cache.
SEGMENT = 256


class ImpactIndex:
    """Postings of a block by descending impact; ``vectors`` is (n, dimensions) of integers."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        dimensions, rows = np.nonzero(self.vectors.T)
        values = self.vectors[rows, dimensions].astype(float)
        impact = np.frexp(values)[1]
        # For each level, its segments and the length of what each vector has below it.
        self.levels, squares = [], np.zeros(len(ids))
        for level in np.unique(impact):
            mine = np.flatnonzero(impact == level)
            segments = []
            for part in np.split(mine, np.flatnonzero(np.diff(dimensions[mine])) + 1):
                for cut in np.split(part, range(SEGMENT, len(part), SEGMENT)):
                    segments.append((dimensions[cut[0]], rows[cut], values[cut, None].astype(np.float32)))
            self.levels.append((segments, np.sqrt(squares)))
            squares = squares + np.bincount(rows[mine], values[mine] ** 2, len(ids))
        # A block of zeros has no postings, and all its scores are 0.
        self.levels = self.levels[::-1] or [([], squares)]
        # Each of the sum's terms is rounded by less than this share of the vector's length.
        self.rounding = np.sqrt(squares) * (self.vectors.shape[1] + 8) * np.finfo(np.float32).eps

    def search(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of its ``k`` best vectors but those whose id is its ``own``, best first."""
        found: list = [None] * len(queries)
        few = max(4 * k, len(self.ids) // 32)
        for start in range(0, len(queries), BATCH):
            open_ = np.arange(start, min(start + BATCH, len(queries)))
            scores = np.zeros((len(self.ids), len(open_)), np.float32)
            # Queries of length 1 have the same best vectors.
            weights = queries[open_].T.astype(float)
            weights = (weights / np.maximum(np.sqrt((weights**2).sum(axis=0)), 1)).astype(np.float32)
            for left, (segments, rest) in zip(range(len(self.levels))[::-1], self.levels):
                for dimension, rows, values in segments:
                    sums = scores.take(rows, axis=0)
                    sums += values * weights[dimension]
                    scores[rows] = sums
                still = []
                for column, (query, score) in enumerate(zip(open_, scores.T.astype(float, order="C"))):
                    possible = self._possible(score, rest + self.rounding, k, own[query])
                    if len(possible) <= few or not left:
                        found[query] = self._rescored(queries[query], possible, k)
                    else:
                        still.append(column)
                if not still:
                    break
                open_, scores, weights = open_[still], scores.take(still, axis=1), weights.take(still, axis=1)
        return found

    def _possible(self, score: np.ndarray, spread: np.ndarray, k: int, own: int) -> np.ndarray:
        """Vectors that can still be among the best ``k``."""
        lowest = score - spread
        mine = slice(*np.searchsorted(self.ids, [own, own + 1]))
        lowest[mine] = -np.inf
        sure = np.partition(lowest, -k)[-k] if k < len(lowest) else -np.inf
        possible = score + spread >= sure
        possible[mine] = False
        return np.flatnonzero(possible)

    def _rescored(self, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as long, or NULL for vectors that take no part."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    ``queries`` has the columns of ``vectors`` and may be any part of it.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"), whole_vector(F.col(vector_column), scale).alias("vector"))
        return rows.where("id is not null and vector is not null")

    rows, asked = prepared(vectors), prepared(queries)
    row_blocks = -(-rows.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def block(seed: int, blocks: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    rows = rows.withColumn("row_block", block(1, row_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", block(2, query_blocks)).withColumn("row_block", every(row_blocks))

    def searched(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for side in (left, right) for v in side["vector"]), default=0)
        index = ImpactIndex(left["id"].to_numpy(np.int64), _matrix(left["vector"], width))
        own = right["id"].to_numpy(np.int64)
        found = index.search(_matrix(right["vector"], width), k, own)
        none = [np.zeros(0, np.int64)]
        return pd.DataFrame(
            {
                "query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                "vec_id": np.concatenate([ids for ids, _ in found] or none),
                "score": np.concatenate([scores for _, scores in found] or none),
            }
        )

    key = ["row_block", "query_block"]
    best = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        searched, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
