"""Joins of rows with one value for each source, where one source may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sources whose values may be sent to every executor; beyond it, both sides are shuffled.
BROADCAST_SOURCES = 100_000


def join_by_source(rows: DataFrame, values: DataFrame, source_column: str) -> DataFrame:
    """Adds the columns of ``values`` (its ``source`` left out) to the rows of that source; NULL equals NULL."""
    few = values.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    values = values.withColumnRenamed("source", "__source")
    same = F.col(source_column).eqNullSafe(F.col("__source"))
    return rows.join(F.broadcast(values) if few else values, same).drop("__source")
