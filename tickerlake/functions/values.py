"""Value normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass through.

    Spark orders NaN above every number and sums it as NaN, while the
    dashboard treats a NaN reading as missing.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def null_safe_equal_rows(left: list[Column], right: list[Column]) -> Column:
    """All pairs equal, NULL equal to NULL (Spark's <=> also makes NaN equal NaN)."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
