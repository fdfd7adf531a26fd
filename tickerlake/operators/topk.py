"""Top-k rows per group.

``row_number() <= k`` over a window is planned as a ``WindowGroupLimit`` on
both sides of the shuffle, so each map task forwards at most k rows per group
and a hot group is cut down before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[Column],
    k: int,
    position: str = "position",
    first: int = 1,
) -> DataFrame:
    """Rows numbered ``first``..``k`` within each group by ``order_by``."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return (
        df.withColumn(position, F.row_number().over(w))
        .where((F.col(position) >= first) & (F.col(position) <= k))
    )
