"""As-of join: for each row the last row of a history at or before a point in time.

Both sides are merged in order of time, and each row takes the last history row before it. A key is
not gathered in one task: time is cut into buckets, each (key, bucket) is ordered on its own, and the
last history row of the buckets before is carried over. So a key that holds a large share of all
rows spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: Column,
    time: str,
    carry: Sequence[str],
    name: str = "as_of",
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """``rows`` with ``name``: a struct of ``time`` and ``carry`` of the history row that applies, NULL if none does.

    It is the row of ``history`` with the same ``keys`` (NULL equals NULL) and the greatest ``time`` not after ``at``,
    a timestamp of ``rows``. Rows tied on ``time`` are decided by ``carry``, greatest first with NULL lowest.
    History rows without a ``time`` never apply, and rows whose ``at`` is NULL find none.
    """
    value = F.struct(time, *carry)
    found = history.where(F.col(time).isNotNull())
    found = found.select(*keys, F.col(time).cast("timestamp").alias("__at"), value.alias("__value"), F.lit(False).alias("__asks"))
    asking = rows.select(*keys, at.alias("__at"), F.struct(*rows.columns).alias("__row"), F.lit(True).alias("__asks"))
    events = found.unionByName(asking, allowMissingColumns=True)
    events = events.withColumn("__bucket", F.floor(F.unix_seconds("__at") / bucket_seconds))
    group = [*keys, "__bucket"]

    # The value starts with its time, so the greatest of the buckets before is the last one.
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy(*group).agg(F.max("__value").alias("__end"))
    ends = ends.select(*[F.col(c).alias(f"__end_{i}") for i, c in enumerate(group)], F.max("__end").over(earlier).alias("__carried"))

    before = Window.partitionBy(*group).orderBy("__at", "__asks", "__value").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("__near", F.last("__value", ignorenulls=True).over(before)).where("__asks")
    same = F.lit(True)
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"__end_{i}"))
    joined = events.join(ends, same, "left")
    applies = F.when(F.col("__at").isNotNull(), F.coalesce("__near", "__carried"))
    return joined.select(*[F.col("__row")[c].alias(c) for c in rows.columns], applies.alias(name))
