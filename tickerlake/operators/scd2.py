"""Type-2 slowly changing dimension over ordered observations.

A version starts where the tracked value changes; its validity runs from its
start to the next version's start (half-open, the open version ends in NULL).
The change test is applied before ``lead`` so intervals bridge skipped
observations. Both windows share one partitioning and ordering, so the plan
has a single shuffle on the entity key; per-entity histories are bounded by
the number of distinct dates, not by the raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _default_rule(prev: Column, cur: Column) -> Column:
    # Previous value NULL (which includes the first row), or both present and
    # different. A change to NULL starts nothing, and the row after a NULL
    # always starts a version, even at an equal value.
    return prev.isNull() | (prev.isNotNull() & cur.isNotNull() & (prev != cur))


def change_starts(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tracked: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Rows of ``df`` that start a new version of ``tracked`` per ``keys``.

    With ``null_safe=False`` a single tracked column follows the default rule
    (see ``_default_rule``); with ``null_safe=True`` NULL is an ordinary value and
    any difference, NULL included, starts a version. Several tracked columns
    are always compared NULL-safely as a tuple.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    prev = {c: f"__prev_{c}" for c in tracked}
    lagged = df.withColumn("__prev_order", F.lag(F.col(order_col)).over(w))
    for c, p in prev.items():
        lagged = lagged.withColumn(p, F.lag(F.col(c)).over(w))
    if len(tracked) == 1 and not null_safe:
        c = tracked[0]
        cond = _default_rule(F.col(prev[c]), F.col(c))
    else:
        same = F.lit(True)
        for c, p in prev.items():
            same = same & F.col(p).eqNullSafe(F.col(c))
        cond = F.col("__prev_order").isNull() | ~same
    helpers = ["__prev_order", *prev.values()]
    return lagged.where(cond).drop(*helpers)


def validity_intervals(
    starts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str = "is_current",
) -> DataFrame:
    """Adds ``valid_to`` (next start, NULL if none) and ``is_current``."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    nxt = F.lead(F.col(order_col)).over(w)
    return (
        starts.withColumn(valid_to, nxt)
        .withColumnRenamed(order_col, valid_from)
        .withColumn(is_current, F.col(valid_to).isNull())
    )


def scd2(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tracked: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Versions of ``tracked`` per ``keys`` with [valid_from, valid_to) intervals."""
    base = df.select(*keys, *tracked, order_col)
    starts = change_starts(base, keys, order_col, tracked, null_safe)
    out = validity_intervals(starts, keys, order_col)
    return out.select(*keys, *tracked, "valid_from", "valid_to", "is_current")
