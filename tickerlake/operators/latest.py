"""Last row per key.

The winner of each group is ``max(struct(order..., rest...))``. Struct
comparison is field by field with NULL below every value, NaN above every
number and strings by code point, which is exactly the tie rule wanted. As an
aggregate it combines map-side: every partition reduces a hot key to one row
before the shuffle, so a key holding a third of the table costs no more
shuffle than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order_by`` then ``carry``.

    ``keys`` may be column names or named expressions (e.g. a derived date).
    ``carry`` lists the other output columns, which also break remaining ties
    in the given order. Output columns: keys, then ``order_by``, then ``carry``.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if carry is None:
        taken = {k for k in keys if isinstance(k, str)} | set(order_by)
        carry = [c for c in df.columns if c not in taken]
    fields = list(order_by) + [c for c in carry if c not in order_by]
    agg = df.groupBy(*key_cols).agg(F.max(F.struct(*fields)).alias(_WINNER))
    names = agg.columns[: len(key_cols)]
    return agg.select(*names, *[F.col(f"{_WINNER}.{f}").alias(f) for f in fields])
