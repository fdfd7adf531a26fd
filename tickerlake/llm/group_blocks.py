"""Comparing the rows of a group with one another, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Columns = dict[str, np.ndarray]


def compare_in_blocks(
    rows: DataFrame, compare: Callable[[Columns, bool], Columns], schema: str, block_rows: int
) -> DataFrame:
    """Brings every two rows of a group together once.

    ``rows`` has ``group``, ``id`` and ``blocks``, the number of blocks its group is dealt into.
    Each pair of blocks is one call ``compare(columns, across)`` with its rows in order of ``id``;
    ``across`` says that only rows of different ``block`` are to be compared. Small groups share a task.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, cast(blocks - 1 as int))")))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    tasks = rows.where("blocks = 1").count() // block_rows + 1
    shared = F.pmod(F.xxhash64("group"), F.lit(tasks))
    task = F.when(F.col("blocks") == 1, shared).otherwise(F.xxhash64("group", "low", "high"))

    def compared(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["group", "low", "high", "id"])
        columns = {name: found[name].to_numpy() for name in found.columns}
        key = np.stack([columns[name] for name in ("group", "low", "high")])
        starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
        results = [
            compare({name: c[a:b] for name, c in columns.items()}, key[1, a] != key[2, a])
            for a, b in zip(starts, np.append(starts[1:], len(found)))
        ]
        return pd.DataFrame({name: np.concatenate([r[name] for r in results]) for name in results[0]})

    return rows.drop("other").withColumn("task", task).groupBy("task").applyInPandas(compared, schema)
