"""Checks of reported values, published values and the saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import day_start, utc_date
from tickerlake.functions.values import nan_to_null, null_safe_equal_rows
from tickerlake.operators.asof import as_of_join
from tickerlake.schemas import TIE_BREAK_COLUMNS
from tickerlake.sources.tables import Warehouse


def usable(c: str) -> Column:
    """The value is finite and above 0, so that changes can be computed from it."""
    return F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))


def reported_change_check(raw: DataFrame) -> DataFrame:
    """Each snapshot's reported 24-hour change next to the change since our own last price at least 24 hours older.

    Only usable prices are compared, so either change may be missing.
    """
    rows = raw.where(F.col("coin_id").isNotNull())
    prices = rows.where(usable("price_usd")).select("coin_id", "fetched_at", *TIE_BREAK_COLUMNS)
    at = F.col("fetched_at") - F.expr("INTERVAL 24 HOURS")
    rows = rows.select("coin_id", "fetched_at", "price_usd", nan_to_null("price_change_24h").alias("reported_change"))
    found = as_of_join(rows, prices, ["coin_id"], at, "fetched_at", TIE_BREAK_COLUMNS, "earlier")
    change = (F.col("price_usd") / F.col("earlier.price_usd") - 1) * 100
    return found.select(
        *rows.columns,
        F.col("earlier.fetched_at").alias("earlier_at"),
        F.col("earlier.price_usd").alias("earlier_price"),
        F.when(usable("price_usd"), change).alias("computed_change"),
    )


def restated_coin_days(landed_rows: DataFrame) -> DataFrame:
    """Coin-days whose closing price or rank differs from what was known when the day ended.

    ``landed_rows`` are raw rows with the ``landed_at`` of their response. The last row of a coin and day is
    chosen twice in one pass: from all rows, and from those that had landed by 00:00 UTC of the next day.
    """
    day = utc_date("fetched_at")
    row = F.struct("fetched_at", *TIE_BREAK_COLUMNS)
    in_time = F.col("landed_at") < day_start(F.date_add(day, 1))
    days = landed_rows.groupBy("coin_id", day.alias("full_date")).agg(
        F.max(row).alias("final"), F.max(F.when(in_time, row)).alias("published")
    )
    pairs = {"price": "price_usd", "rank": "market_cap_rank"}
    same = null_safe_equal_rows(*[[F.col(f"{side}.{c}") for c in pairs.values()] for side in ("published", "final")])
    return days.where(F.col("published").isNull() | ~same).select(
        "coin_id",
        "full_date",
        F.col("published").isNotNull().alias("was_published"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{name}") for name, c in pairs.items() for side in ("published", "final")],
    )


def model_quality_checks(warehouse: Warehouse) -> DataFrame:
    """How many keys or rows of the saved model break each rule: ``check_name``, ``violations``.

    A NULL coin is one coin, and NULL ranks are equal. Facts that no version of their coin's rank covers
    break ``history_rank``.
    """
    fct, dim_coin, history = (warehouse.read(t) for t in ("fct_prices", "dim_coin", "dim_coin_history"))

    def repeated(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")

    current = history.where("is_current").groupBy(F.col("coin_id").alias("coin")).agg(F.count(F.lit(1)).alias("n"))
    coins = fct.select("coin_id").distinct().join(current, F.col("coin_id").eqNullSafe(F.col("coin")), "left")

    # Each fact takes the last version that began by its date; no fact meets all versions of its coin.
    versions = history.withColumn("began", F.col("valid_from").cast("timestamp"))
    carried = ["valid_to", "market_cap_rank"]
    ranks = fct.select("coin_id", "full_date", "market_cap_rank")
    ranks = as_of_join(ranks, versions, ["coin_id"], F.col("full_date").cast("timestamp"), "began", carried, "version")
    covered = F.col("version").isNotNull() & (F.col("version.valid_to").isNull() | (F.col("full_date") < F.col("version.valid_to")))
    agrees = covered & F.col("market_cap_rank").eqNullSafe(F.col("version.market_cap_rank"))

    found = {
        "fact_key": repeated(fct, "coin_id", "full_date"),
        "fact_coin": fct.join(dim_coin.select("coin_id").distinct(), "coin_id", "left_anti"),
        "fact_date": fct.join(warehouse.read("dim_date").select("full_date").distinct(), "full_date", "left_anti"),
        "coin_key": repeated(dim_coin.where("coin_id is not null"), "coin_id"),
        "history_current": coins.where(F.coalesce("n", F.lit(0)) != 1),
        "history_rank": ranks.where(~agrees),
        "summary_key": repeated(warehouse.spark.table(warehouse.qualified("vw_daily_summary")), "coin_id"),
    }
    out = None
    for name, violations in found.items():
        counted = violations.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        out = counted if out is None else out.union(counted)
    return out
