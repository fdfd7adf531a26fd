"""Gap-free row numbers within groups, safe for groups of any size.

A ``row_number()`` window sends each group to one task, which fails for a group
that holds a large share of the table (one date's raw rows, one coin's whole
price series). ``number_rows`` never gathers a group:

1. range-partition on (group, order) so a big group spreads over many tasks,
   each holding a contiguous run of the global order; adaptive execution joins
   small neighbouring ranges;
2. sort within partitions and tag each row with its partition and a
   per-partition increasing id; save them so that both uses below see the same
   rows in the same places;
3. count rows per (partition, group) - at most #groups + #partitions rows -
   and prefix-sum those counts per group;
4. join the offsets back: position = offset + index within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import saved


def number_rows(
    df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Adds ``name`` (long) = 1..n within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` must be a total order for deterministic numbers; rows that
    tie on every sort key receive consecutive numbers in an unspecified order.
    """
    partition_by = list(partition_by)
    columns = df.columns
    sort_cols = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by)
    tagged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__blk", F.spark_partition_id())
        .withColumn("__row", F.monotonically_increasing_id())
    )
    tagged = saved(tagged, "numbering")
    blocks = tagged.groupBy("__blk", *partition_by).agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*partition_by).orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        F.col("__blk").alias("__b_blk"),
        *[F.col(c).alias(f"__b_{c}") for c in partition_by],
        "__first",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
    )
    cond = tagged["__blk"] == blocks["__b_blk"]
    for c in partition_by:
        cond = cond & tagged[c].eqNullSafe(blocks[f"__b_{c}"])
    numbered = tagged.join(blocks, cond, "inner").withColumn(
        name, F.col("__before") + F.col("__row") - F.col("__first") + 1
    )
    return numbered.select(*columns, name)
