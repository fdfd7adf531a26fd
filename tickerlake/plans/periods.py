"""Market report by week and month, put together from one saved summary for each date.

A summary holds the date's total market cap, a sketch of its coins (HyperLogLog) and a sketch of its
24-hour changes (KLL). Both sketches can be merged, so a report over many years reads a few kilobytes
a date and never the snapshots again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.values import nan_to_null
from tickerlake.schemas import FACT_COLUMNS
from tickerlake.session import saved
from tickerlake.sources.tables import Warehouse

SUMMARIES_TABLE = "date_summaries"
# Standard errors of about 0.8 % of the number of coins and 0.2 % of the changes' ranks.
COIN_SKETCH_BITS = 14
CHANGE_SKETCH_SIZE = 1000


def refresh_summaries(warehouse: Warehouse, fct: DataFrame) -> int:
    """Summarises the dates of the daily fact that are new or have changed; returns their number.

    A checksum over a date's rows, kept with its summary, tells whether it has changed.
    """
    fct = fct.where("full_date is not null").select(*FACT_COLUMNS)
    checksum = F.concat_ws(":", F.count(F.lit(1)), F.bit_xor(F.xxhash64(*FACT_COLUMNS)))
    found = fct.groupBy("full_date").agg(checksum.alias("checksum"))
    if warehouse.exists(SUMMARIES_TABLE):
        known = warehouse.read(SUMMARIES_TABLE).select("full_date", "checksum")
        gone = known.join(found, "full_date", "left_anti")
        if not gone.isEmpty():
            warehouse.replace(warehouse.read(SUMMARIES_TABLE).join(gone, "full_date", "left_anti"), SUMMARIES_TABLE, ["full_date"])
        found = found.join(known, ["full_date", "checksum"], "left_anti")
    changed = saved(found, "changed-dates")
    if changed.isEmpty():
        return 0
    summaries = fct.join(changed, "full_date").groupBy("full_date", "checksum").agg(
        F.coalesce(F.sum(nan_to_null("market_cap")), F.lit(0.0)).alias("market_cap"),
        F.hll_sketch_agg("coin_id", COIN_SKETCH_BITS).alias("coins"),
        F.kll_sketch_agg_double(nan_to_null("price_change_24h"), CHANGE_SKETCH_SIZE).alias("changes"),
    )
    return warehouse.put(summaries.hint("rebalance", "full_date"), SUMMARIES_TABLE, ["full_date"])


def market_report_by_period(warehouse: Warehouse) -> DataFrame:
    """Per calendar week (from Monday) and month: days, mean daily market cap, and estimates of coins and median change."""
    starts = [F.struct(F.lit(unit).alias("period"), F.trunc("full_date", unit).alias("period_start")) for unit in ("week", "month")]
    rows = warehouse.read(SUMMARIES_TABLE).select("*", F.inline(F.array(*starts)))
    merged = rows.groupBy("period", "period_start").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("market_cap").alias("average_market_cap"),
        F.hll_sketch_estimate(F.hll_union_agg("coins")).cast("double").alias("coins_estimate"),
        F.kll_merge_agg_double("changes").alias("changes"),
    )
    some = F.kll_sketch_get_n_double("changes") > 0
    median = F.when(some, F.kll_sketch_get_quantile_double("changes", F.lit(0.5)))
    return merged.withColumn("median_change", median).drop("changes")
