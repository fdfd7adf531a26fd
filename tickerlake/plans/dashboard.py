"""Dashboard datasets as DataFrames.

The dashboard reads the raw table, not the model, so its totals and tables
are at raw grain: a coin fetched twice in a day counts twice. Daily-grain
variants read ``latest_per_day`` instead. Date slices are half-open timestamp
ranges, so the selected date reaches the Parquet scan as a pushed filter.
Ordered tables carry an explicit ``position``; numbering a whole date goes
through ``number_rows``, which spreads a large date over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import on_utc_date, utc_date
from tickerlake.functions.formatting import SCORECARD_LABEL, whole_dollars
from tickerlake.functions.values import nan_to_null
from tickerlake.operators.numbering import number_rows
from tickerlake.plans.model import with_snapshot_date
from tickerlake.schemas import RAW_COLUMNS


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def scan_history(raw: DataFrame, ordered: bool = False) -> DataFrame:
    """Every raw snapshot with its UTC ``snapshot_date``.

    ``ordered=True`` sorts by ``fetched_at``, as the dashboard reads it. That
    is a global range-partitioned sort, so request it only where the order is
    consumed.
    """
    history = with_snapshot_date(raw)
    return history.orderBy("fetched_at") if ordered else history


def latest_date(raw: DataFrame) -> DataFrame:
    """One row: the newest UTC snapshot date, NULL for an empty table."""
    return raw.agg(utc_date(F.max("fetched_at")).alias("latest_date"))


def latest_date_value(raw: DataFrame) -> _dt.date | None:
    """The newest snapshot date as a driver-side value (one scalar)."""
    return latest_date(raw).first()["latest_date"]


def available_dates(raw: DataFrame) -> DataFrame:
    """Distinct snapshot dates, ``position`` 1 for the newest.

    One row per calendar day, so the single-task window is bounded by the
    length of the history, not by the data volume.
    """
    dates = raw.select(utc_date("fetched_at").alias("snapshot_date")).distinct()
    w = Window.orderBy(F.col("snapshot_date").desc())
    return dates.select("snapshot_date", F.row_number().over(w).alias("position"))


def snapshot_on_date(raw: DataFrame, date: _dt.date | None = None) -> DataFrame:
    """All raw rows of ``date`` (default: the newest date), no deduplication."""
    if date is None:
        date = latest_date_value(raw)
        if date is None:
            return with_snapshot_date(raw.limit(0))
    return with_snapshot_date(raw.where(on_utc_date("fetched_at", date)))


def total_market_cap(raw: DataFrame) -> DataFrame:
    """Sum of raw ``market_cap`` per snapshot date; NULL/NaN skipped, 0 if none."""
    return raw.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(
        F.coalesce(F.sum(nan_to_null("market_cap")), F.lit(0.0)).alias("total_market_cap")
    )


def total_market_cap_daily(fct: DataFrame) -> DataFrame:
    """Sum of ``market_cap`` per date over the daily fact (one value per coin)."""
    return fct.groupBy("full_date").agg(
        F.coalesce(F.sum(nan_to_null("market_cap")), F.lit(0.0)).alias("total_market_cap_daily")
    )


def market_cap_scorecard(totals: DataFrame) -> DataFrame:
    """Labelled whole-dollar scorecard text per date from ``total_market_cap``."""
    return totals.select(
        "snapshot_date",
        F.concat(F.lit(SCORECARD_LABEL), F.date_format("snapshot_date", "yyyy-MM-dd")).alias("label"),
        whole_dollars("total_market_cap").alias("value"),
    )


def price_trend(raw: DataFrame) -> DataFrame:
    """Price series per coin name over every raw snapshot, numbered by ``seq``.

    A busy coin's series can hold a large share of the table, so numbering
    goes through ``number_rows``.
    """
    series = raw.select("coin_name", "fetched_at", "price_usd", "coin_id")
    numbered = number_rows(
        series,
        order_by=[_asc("fetched_at"), _asc("coin_id"), _asc("price_usd")],
        partition_by=["coin_name"],
        name="seq",
    )
    return numbered.select("coin_name", F.col("seq").cast("int").alias("seq"), "fetched_at", "price_usd")


def market_cap_by_coin(raw: DataFrame) -> DataFrame:
    """Raw-grain market cap per (snapshot date, coin name); NULL when none."""
    return raw.groupBy(utc_date("fetched_at").alias("snapshot_date"), "coin_name").agg(
        F.sum(nan_to_null("market_cap")).alias("market_cap")
    )


def market_cap_by_coin_daily(daily: DataFrame) -> DataFrame:
    """Daily-grain market cap per coin from ``latest_per_day``; NaN reported as NULL."""
    return daily.where(F.col("coin_id").isNotNull()).select(
        "full_date", "coin_id", "coin_name", nan_to_null("market_cap").alias("market_cap")
    )


def _position() -> Column:
    return F.col("position").cast("int").alias("position")


def rank_order() -> list[Column]:
    """Order of raw rows by rank, unranked last; the other columns decide ties."""
    ties = ["coin_id", "fetched_at", "coin_name", "symbol", "price_usd", "market_cap", "volume_24h", "price_change_24h"]
    return [_asc(c) for c in ["market_cap_rank", *ties]]


def snapshot_by_rank(snapshot: DataFrame) -> DataFrame:
    """A date slice ordered by rank, unranked last, numbered by ``position``."""
    return number_rows(snapshot.select(*RAW_COLUMNS), rank_order()).select(_position(), *RAW_COLUMNS)


def snapshot_by_market_cap(snapshot: DataFrame) -> DataFrame:
    """A date slice ordered by market cap, largest first, NULL and NaN last."""
    order = [nan_to_null("market_cap").desc_nulls_last()] + [
        _asc(c)
        for c in ["coin_id", "fetched_at", "coin_name", "symbol", "price_usd", "market_cap_rank", "volume_24h", "price_change_24h"]
    ]
    return number_rows(snapshot.select(*RAW_COLUMNS), order).select(_position(), *RAW_COLUMNS)


GAINERS_COLUMNS = ["coin_name", "symbol", "price_usd", "price_change_24h", "market_cap_rank"]
_GAINERS_TIES = ["coin_id", "fetched_at", "price_usd", "market_cap_rank", "coin_name", "symbol"]


def _gainers_input(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("price_change_24h", nan_to_null("price_change_24h"))


def gainers_losers(snapshot: DataFrame) -> DataFrame:
    """A date slice ordered by 24-hour change, biggest gain first, no limit."""
    order = [F.col("price_change_24h").desc_nulls_last()] + [_asc(c) for c in _GAINERS_TIES]
    numbered = number_rows(_gainers_input(snapshot), order)
    return numbered.select(_position(), *GAINERS_COLUMNS)


def gainers_losers_by_date(raw: DataFrame) -> DataFrame:
    """The gainers and losers table of every snapshot date, numbered per date."""
    order = [F.col("price_change_24h").desc_nulls_last()] + [_asc(c) for c in _GAINERS_TIES]
    numbered = number_rows(_gainers_input(with_snapshot_date(raw)), order, partition_by=["snapshot_date"])
    return numbered.select("snapshot_date", _position(), *GAINERS_COLUMNS)


def gainers_losers_daily(daily_slice: DataFrame) -> DataFrame:
    """Daily-grain gainers and losers: one row per coin of one date."""
    order = [F.col("price_change_24h").desc_nulls_last(), _asc("coin_id")]
    numbered = number_rows(_gainers_input(daily_slice), order)
    return numbered.select(
        _position(), "coin_id", "coin_name", "symbol", "price_usd", "price_change_24h", "market_cap_rank"
    )


def dashboard_datasets(raw: DataFrame, date: _dt.date | None = None) -> dict[str, DataFrame]:
    """Every dashboard dataset for ``date`` (default newest); empty dict for an empty table."""
    if raw.isEmpty():
        return {}
    history = scan_history(raw)
    snapshot = snapshot_on_date(raw, date)
    totals = total_market_cap(snapshot.select(*RAW_COLUMNS))
    return {
        "available_dates": available_dates(raw),
        "scorecard": market_cap_scorecard(totals),
        "price_trend": price_trend(history.select(*RAW_COLUMNS)),
        "market_cap_by_coin": market_cap_by_coin(snapshot.select(*RAW_COLUMNS)),
        "snapshot_by_market_cap": snapshot_by_market_cap(snapshot),
        "snapshot_by_rank": snapshot_by_rank(snapshot),
        "gainers_losers": gainers_losers(snapshot),
    }
