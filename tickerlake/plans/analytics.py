"""Rank and market analytics over the daily fact and the rank history.

All inputs are at daily grain (one row per coin per date), so per-coin
windows are bounded by the length of the history rather than by how often a
coin was fetched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import utc_date
from tickerlake.functions.values import nan_to_null
from tickerlake.operators.scd2 import scd2
from tickerlake.operators.topk import top_k_per_group
from tickerlake.plans.dashboard import total_market_cap_daily
from tickerlake.plans.model import latest_full_date, rank_movements
from tickerlake.schemas import TIE_BREAK_COLUMNS

# A rank version: its first date, its rank and the rank of the version before it.
VERSION_TYPE = "struct<since:date,rank:bigint,previous_rank:bigint>"


def current_ranks(history: DataFrame) -> DataFrame:
    """Each coin's open rank version: rank and the date it took effect."""
    return history.where(F.col("is_current")).select(
        "coin_id", "market_cap_rank", F.col("valid_from").alias("rank_since")
    )


def rank_as_of(history: DataFrame, as_of: _dt.date) -> DataFrame:
    """Each coin's rank version covering ``as_of`` (point-in-time lookup)."""
    d = F.lit(as_of)
    covering = (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    return history.where(covering).select(
        "coin_id", "market_cap_rank", F.col("valid_from").alias("rank_since")
    )


def coin_rank_summary(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Per coin: date range, days observed, rank versions, best and worst rank."""
    observed = (
        fct.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.count(F.lit(1)).alias("days_observed"),
            F.min("market_cap_rank").alias("best_rank"),
            F.max("market_cap_rank").alias("worst_rank"),
        )
    )
    versions = history.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("versions")
    )
    return observed.join(versions, "coin_id", "left").select(
        "coin_id",
        "first_date",
        "last_date",
        "days_observed",
        F.coalesce("versions", F.lit(0)).cast("bigint").alias("versions"),
        "best_rank",
        "worst_rank",
    )


def coin_attribute_history(daily: DataFrame) -> DataFrame:
    """Type-2 history of (coin_name, symbol) per coin from ``latest_per_day``."""
    return scd2(daily, keys=["coin_id"], order_col="full_date", tracked=["coin_name", "symbol"], null_safe=True)


def rank_moves_by_date(history: DataFrame) -> DataFrame:
    """Per date: versions started, new coins, moves up and moves down."""
    w = Window.partitionBy("coin_id").orderBy("valid_from")
    moves = rank_movements(history).where(F.col("coin_id").isNotNull()).withColumn(
        "is_first", F.lag("valid_from").over(w).isNull()
    )
    both = F.col("market_cap_rank").isNotNull() & F.col("previous_rank").isNotNull()
    return moves.groupBy(F.col("valid_from").alias("full_date")).agg(
        F.count(F.lit(1)).alias("versions_started"),
        F.count(F.when(F.col("is_first"), 1)).alias("new_coins"),
        F.count(F.when(both & (F.col("market_cap_rank") < F.col("previous_rank")), 1)).alias("moved_up"),
        F.count(F.when(both & (F.col("market_cap_rank") > F.col("previous_rank")), 1)).alias("moved_down"),
    )


def disappeared_coins(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Coins whose last fact date is before the newest date, with their open rank."""
    newest = latest_full_date(fct)
    last = fct.where(F.col("coin_id").isNotNull()).groupBy("coin_id").agg(F.max("full_date").alias("last_date"))
    gone = last.where(F.col("last_date") < newest)
    current = history.where(F.col("is_current")).select(
        "coin_id", F.col("market_cap_rank").alias("current_rank")
    )
    return gone.join(current, "coin_id", "left").select(
        "coin_id",
        "last_date",
        F.datediff(newest, F.col("last_date")).cast("int").alias("days_absent"),
        "current_rank",
    )


def coin_observation_gaps(fct: DataFrame) -> DataFrame:
    """Runs of missing calendar days between a coin's first and last fact date."""
    w = Window.partitionBy("coin_id").orderBy("full_date")
    steps = fct.where(F.col("coin_id").isNotNull()).select(
        "coin_id", "full_date", F.lag("full_date").over(w).alias("prev")
    )
    span = F.datediff("full_date", "prev")
    return steps.where(span > 1).select(
        "coin_id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("full_date", 1).alias("gap_end"),
        (span - 1).cast("int").alias("missing_days"),
    )


def coin_daily_returns(fct: DataFrame) -> DataFrame:
    """Close-to-close price return of each coin between consecutive fact dates.

    One row per fact row with non-NULL coin_id that has an earlier fact row:
    the previous date and close, the days between them (gaps are bridged, not
    filled) and ``return_pct`` = (close / previous close - 1) * 100, NULL when
    either close is NULL or NaN or the previous close is 0. Per-coin windows
    are bounded by the number of dates.
    """
    w = Window.partitionBy("coin_id").orderBy("full_date")
    close = nan_to_null("price_usd")
    steps = fct.where(F.col("coin_id").isNotNull()).select(
        "coin_id",
        "full_date",
        close.alias("close"),
        F.lag("full_date").over(w).alias("previous_date"),
        F.lag(close).over(w).alias("previous_close"),
    )
    ret = F.when(F.col("previous_close") != 0, (F.col("close") / F.col("previous_close") - 1) * 100)
    return steps.where(F.col("previous_date").isNotNull()).select(
        "coin_id",
        "full_date",
        "previous_date",
        F.datediff("full_date", "previous_date").alias("days_between"),
        "close",
        "previous_close",
        ret.alias("return_pct"),
    )


def market_breadth_by_date(fct: DataFrame) -> DataFrame:
    """Per date: coins advancing, declining, unchanged or unknown over 24 hours."""
    listed = F.col("coin_id").isNotNull()
    change = nan_to_null("price_change_24h")
    return fct.groupBy("full_date").agg(
        F.count(F.when(listed, 1)).alias("coins"),
        F.count(F.when(listed & (change > 0), 1)).alias("advancing"),
        F.count(F.when(listed & (change < 0), 1)).alias("declining"),
        F.count(F.when(listed & (change == 0), 1)).alias("unchanged"),
        F.count(F.when(listed & change.isNull(), 1)).alias("unknown"),
    )


def top_movers_by_date(fct: DataFrame, k: int = 5) -> DataFrame:
    """Per date, the k largest 24-hour gains and the k largest losses. Ties are broken by coin_id.

    Each side reads ``fct`` once, so a caller saves a fact that is costly to compute.
    """
    eligible = fct.where(F.col("coin_id").isNotNull() & nan_to_null("price_change_24h").isNotNull())
    change = F.col("price_change_24h")
    gainers = top_k_per_group(eligible, ["full_date"], [change.desc(), F.col("coin_id")], k)
    losers = top_k_per_group(eligible, ["full_date"], [change.asc(), F.col("coin_id")], k)
    both = gainers.withColumn("side", F.lit("gainer")).unionByName(losers.withColumn("side", F.lit("loser")))
    return both.select("full_date", "side", F.col("position").cast("int"), "coin_id", "price_change_24h")


def market_cap_share_by_coin(fct: DataFrame) -> DataFrame:
    """Each coin's share of its date's daily total market cap."""
    totals = total_market_cap_daily(fct)
    listed = fct.where(F.col("coin_id").isNotNull() & nan_to_null("market_cap").isNotNull())
    joined = listed.join(totals, "full_date", "inner")
    total = F.col("total_market_cap_daily")
    return joined.select(
        "full_date",
        "coin_id",
        "market_cap",
        F.when(total == 0, F.lit(None).cast("double")).otherwise(F.col("market_cap") / total).alias("share"),
    )


def price_candles(raw: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price of each coin and UTC date, over all snapshots that have a price.

    Of rows that share the first or the last fetch time, the daily fact's tie rule picks one, so the
    closing price is the fact's. All parts are aggregates that combine map-side.
    """
    priced = raw.where(F.col("coin_id").isNotNull() & nan_to_null("price_usd").isNotNull())
    # Ties are settled per fetch, so one short row stands for it. Columns after the price can't change the tie rule's price.
    tie_rule = TIE_BREAK_COLUMNS[: TIE_BREAK_COLUMNS.index("price_usd") + 1]
    fetches = priced.groupBy("coin_id", utc_date("fetched_at").alias("full_date"), "fetched_at").agg(
        F.max(F.struct(*tie_rule))["price_usd"].alias("price"),
        F.max("price_usd").alias("high"),
        F.min("price_usd").alias("low"),
    )
    timed = F.struct("fetched_at", "price")
    return fetches.groupBy("coin_id", "full_date").agg(
        F.min(timed)["price"].alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        F.max(timed)["price"].alias("close_price"),
        F.count("fetched_at").alias("fetches"),
    )


def _usable(c: str) -> Column:
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def market_index(fct: DataFrame) -> DataFrame:
    """Level of the whole market on each date, 100 on the first: total growth of the coins, weighted by market cap.

    A coin counts from its last usable date to the next, whatever lies between, so that coins which
    join, vanish or skip days don't move the index.
    """
    usable = fct.where(F.col("coin_id").isNotNull() & _usable("price_usd") & _usable("market_cap"))
    usable = usable.select("coin_id", "full_date", "price_usd", "market_cap")
    before = F.lag(F.struct("price_usd", "market_cap")).over(Window.partitionBy("coin_id").orderBy("full_date"))
    pairs = usable.withColumn("before", before).where(F.col("before").isNotNull())
    cap = F.col("before.market_cap")
    growth = F.sum(cap * F.col("price_usd") / F.col("before.price_usd")) / F.sum(cap)
    growth = pairs.groupBy("full_date").agg(F.count(F.lit(1)).alias("coins"), growth.alias("growth"))
    dates = fct.where(F.col("full_date").isNotNull()).select("full_date").distinct().join(growth, "full_date", "left")
    # One row for each calendar date, so one task can multiply them up.
    level = F.product(F.coalesce("growth", F.lit(1.0))).over(Window.orderBy("full_date"))
    return dates.select("full_date", F.coalesce("coins", F.lit(0)).alias("coins"), (100 * level).alias("index_level"))


def _price_changes(fct: DataFrame) -> DataFrame:
    """Each coin's usable prices with ``change``, in percent since its usable price before, however old."""
    prices = fct.where(F.col("coin_id").isNotNull() & _usable("price_usd")).select("coin_id", "full_date", "price_usd")
    before = F.lag("price_usd").over(Window.partitionBy("coin_id").orderBy("full_date"))
    return prices.withColumn("change", (F.col("price_usd") / before - 1) * 100)


def unusual_moves(fct: DataFrame, window: int = 30, factor: float = 3.0) -> DataFrame:
    """Days on which a price moved more than ``factor`` times as much as the coin's last ``window`` changes did.

    ``typical_change`` is the root of these changes' mean square. Coins with fewer changes are left out.
    """
    last = Window.partitionBy("coin_id").orderBy("full_date").rowsBetween(-window, -1)
    moves = _price_changes(fct).withColumns(
        {"typical_change": F.sqrt(F.avg(F.col("change") * F.col("change")).over(last)), "n": F.count("change").over(last)}
    )
    return moves.where((F.col("n") == window) & (F.abs("change") > factor * F.col("typical_change"))).drop("n")


def coin_risk_report(fct: DataFrame, index: DataFrame, least_changes: int = 30) -> DataFrame:
    """Per coin: how much its price swings, how it follows the market and its worst fall from an earlier high.

    ``index`` is the ``market_index`` of the same fact. ``market_beta`` relates the coin's changes to the market's
    between the same dates.
    """
    order = Window.partitionBy("coin_id").orderBy("full_date")
    # The index has one row for each calendar date.
    rows = _price_changes(fct).join(F.broadcast(index.select("full_date", "index_level")), "full_date")
    market = (F.col("index_level") / F.lag("index_level").over(order) - 1) * 100
    high = F.max("price_usd").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumns({"market": market, "fall": (1 - F.col("price_usd") / high) * 100})
    spread = F.var_samp("market")
    enough = F.count("change") >= least_changes
    return rows.groupBy("coin_id").agg(
        F.count("change").alias("changes"),
        F.when(enough, F.stddev_samp("change")).alias("volatility"),
        F.when(enough & (spread > 0), F.covar_samp("change", "market") / spread).alias("market_beta"),
        F.max("fall").alias("worst_fall"),
    )


def distinct_coins_per_date_approx(raw_dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct coins per snapshot date.

    Sketches merge map-side, so the shuffle carries one small sketch per
    date per task whatever the data volume.
    """
    return raw_dated.groupBy("snapshot_date").agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("coins_estimate")
    )


def price_change_quantiles_approx(fct: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of the daily 24-hour change.

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    about 1/accuracy of the group size.
    """
    change = nan_to_null("price_change_24h")
    q = F.percentile_approx(change, [0.1, 0.5, 0.9], accuracy)
    agg = fct.groupBy("full_date").agg(F.count(change).alias("n"), q.alias("q"))
    return agg.select(
        "full_date",
        "n",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def rank_versions_by_date(fct: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Fact rows with the rank version that covers them: ``version`` (since, rank, previous_rank).

    ``state`` holds the last row of each coin before those in ``fct``, as returned by this function,
    so a long history can be worked through in ranges of dates. Its rows are part of the result.
    A version start depends only on earlier rows: each date gets what was known on that date.
    """
    rows = fct.where(F.col("coin_id").isNotNull()).withColumn("known", F.lit(None).cast(VERSION_TYPE))
    if state is not None:
        rows = rows.unionByName(state.withColumnRenamed("version", "known"))
    by_coin = Window.partitionBy("coin_id").orderBy("full_date")
    earlier = by_coin.rowsBetween(Window.unboundedPreceding, -1)
    before, now = F.lag("market_cap_rank").over(by_coin), F.col("market_cap_rank")
    starts = F.col("known").isNull() & (before.isNull() | F.coalesce(before != now, F.lit(False)))
    # The rank of each version, wrapped so that a NULL rank is not skipped.
    opened = F.when(F.col("__starts"), F.struct(now.alias("rank"))).when(
        F.col("known").isNotNull(), F.struct(F.col("known.rank").alias("rank"))
    )
    started = F.struct(F.col("full_date").alias("since"), now.alias("rank"), F.col("__before.rank").alias("previous_rank"))
    return (
        rows.withColumn("__starts", starts)
        .withColumn("__before", F.last(opened, ignorenulls=True).over(earlier))
        .withColumn("version", F.when(F.col("__starts"), started.cast(VERSION_TYPE)).otherwise(F.col("known")))
        .withColumn("version", F.last("version", ignorenulls=True).over(by_coin.rowsBetween(Window.unboundedPreceding, 0)))
        .select(*fct.columns, "version")
    )


def daily_summary_history(versions: DataFrame, daily: DataFrame) -> DataFrame:
    """The one-row-per-coin summary as it looked on each date of ``versions`` (see ``rank_versions_by_date``).

    Names come from ``daily``, the coin's last raw row of that date.
    """
    names = daily.select("coin_id", "full_date", "coin_name", "symbol")
    return versions.join(names, ["coin_id", "full_date"], "left").select(
        F.col("full_date").alias("as_of_date"),
        "coin_id",
        "coin_name",
        "symbol",
        "price_usd",
        "market_cap",
        "market_cap_rank",
        "price_change_24h",
        F.col("version.since").alias("rank_changed_on"),
        "version.previous_rank",
    )
