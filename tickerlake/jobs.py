"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``price_snapshots``, ``market_responses``, ``snapshot_lines``,
``watchlist`` as ``<name>.parquet``) and returns its result as a DataFrame.

Jobs that write (ingest, refresh, merges, streams, exports) create a fresh
warehouse under the session's shared checkpoint folder for each run and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.plans import analytics, checks, commentary, dashboard, deliveries, ingest, model, periods, quality, refresh, upkeep
from tickerlake.schemas import FACT_COLUMNS, RAW_COLUMNS
from tickerlake.session import new_work_dir, saved
from tickerlake.sources import files
from tickerlake.sources.tables import Warehouse
from tickerlake.streaming import jobs as streaming
from tickerlake.streaming import sources as stream_sources

# Parameters of the registered jobs.
RANK_AS_OF = _dt.date(2024, 3, 31)
WATCHLIST_NAME = "core"
PER_PAGE = 100
PAGE = 1
LATE_THRESHOLD_SECONDS = 3600.0
TOP_MOVERS_K = 5
KEEP_DAYS = 90


def _prepare(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    return files.read_price_snapshots(spark, folder)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    """The last raw row of each coin and day, saved, for jobs that read it more than once."""
    return saved(model.latest_per_day(_raw(spark, folder)), "daily")


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder under the shared checkpoint folder."""
    root = new_work_dir(spark, purpose)
    namespace = f"tickerlake_{purpose.replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, root, namespace=namespace)


# -- model -------------------------------------------------------------------


def fct_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Replaces the saved fact, partitioned by date, and returns it read back."""
    wh = new_warehouse(spark, "fact")
    refresh.save_fact(wh, model.fct_prices(_raw(spark, folder)))
    return wh.read("fct_prices").select(*FACT_COLUMNS)


def _replaced(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Replaces a model table and returns it read back."""
    wh = new_warehouse(spark, table.replace("_", "-"))
    wh.replace(rows, table)
    return wh.read(table)


def latest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return model.latest_per_day(_raw(spark, folder))


def dim_coin(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "dim_coin", model.dim_coin(_raw(spark, folder)))


def dim_coin_latest(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_coin_latest(_raw(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "dim_date", model.dim_date(_raw(spark, folder)))


def dim_coin_history(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(spark, "dim_coin_history", model.dim_coin_history(model.fct_prices(_raw(spark, folder))))


def dim_coin_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return model.dim_coin_history(model.fct_prices(_raw(spark, folder)), null_safe=True)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the model, publishes the summary view over it and reads the view."""
    wh = new_warehouse(spark, "summary")
    refresh.refresh_model(wh, _raw(spark, folder))
    return spark.table(wh.qualified("vw_daily_summary"))


def daily_summary_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    daily = _daily(spark, folder)
    fct = daily.select(*FACT_COLUMNS)
    return model.daily_summary_rank_moves(fct, model.dim_coin_latest(daily), model.dim_coin_history(fct))


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    newest = dashboard.snapshot_on_date(_raw(spark, folder))
    return model.fct_prices(newest.select(*RAW_COLUMNS))


def latest_price_per_coin(spark: SparkSession, folder: str) -> DataFrame:
    return model.latest_per_coin(_raw(spark, folder))


def watchlist_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    summary = daily_summary_rank_moves(spark, folder)
    wl = files.read_watchlist(spark, folder).where(F.col("list_name") == WATCHLIST_NAME)
    slots = wl.groupBy("coin_id").agg(F.min("slot").alias("slot"))
    return summary.join(slots, "coin_id", "inner").select("slot", *summary.columns)


# -- rank analytics ------------------------------------------------------------


def rank_movements(spark: SparkSession, folder: str) -> DataFrame:
    return model.rank_movements(dim_coin_history(spark, folder))


def current_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.current_ranks(dim_coin_history(spark, folder))


def rank_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rank_as_of(dim_coin_history_null_safe(spark, folder), RANK_AS_OF)


def coin_rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    fct = _daily(spark, folder).select(*FACT_COLUMNS)
    return analytics.coin_rank_summary(fct, model.dim_coin_history(fct))


def coin_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.coin_attribute_history(model.latest_per_day(_raw(spark, folder)))


def rank_moves_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rank_moves_by_date(dim_coin_history(spark, folder))


def disappeared_coins(spark: SparkSession, folder: str) -> DataFrame:
    fct = _daily(spark, folder).select(*FACT_COLUMNS)
    return analytics.disappeared_coins(fct, model.dim_coin_history(fct))


def coin_observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.coin_observation_gaps(model.fct_prices(_raw(spark, folder)))


def coin_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.coin_daily_returns(model.fct_prices(_raw(spark, folder)))


def market_breadth_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_breadth_by_date(model.fct_prices(_raw(spark, folder)))


def top_movers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_movers_by_date(_daily(spark, folder), TOP_MOVERS_K)


def price_candles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_candles(_raw(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_index(_daily(spark, folder).select(*FACT_COLUMNS))


def unusual_moves(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unusual_moves(model.fct_prices(_raw(spark, folder)))


def coin_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    fct = _daily(spark, folder).select(*FACT_COLUMNS)
    return analytics.coin_risk_report(fct, analytics.market_index(fct))


def market_report_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Saves a summary of each date, then reports by week and month from the summaries."""
    wh = new_warehouse(spark, "periods")
    periods.refresh_summaries(wh, _daily(spark, folder).select(*FACT_COLUMNS))
    return periods.market_report_by_period(wh)


def market_cap_share_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.market_cap_share_by_coin(_daily(spark, folder))


def distinct_coins_per_date_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.distinct_coins_per_date_approx(model.with_snapshot_date(_raw(spark, folder)))


def price_change_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.price_change_quantiles_approx(model.fct_prices(_raw(spark, folder)))


# -- dashboard -----------------------------------------------------------------


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.scan_history(_raw(spark, folder))


def available_dates(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.available_dates(_raw(spark, folder))


def latest_date(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.latest_date(_raw(spark, folder))


def snapshot_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.snapshot_on_date(_raw(spark, folder))


def total_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.total_market_cap(_raw(spark, folder))


def total_market_cap_daily(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.total_market_cap_daily(model.fct_prices(_raw(spark, folder)))


def market_cap_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.market_cap_scorecard(dashboard.total_market_cap(_raw(spark, folder)))


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.price_trend(_raw(spark, folder))


def market_cap_by_coin(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.market_cap_by_coin(_raw(spark, folder))


def market_cap_by_coin_daily(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.market_cap_by_coin_daily(model.latest_per_day(_raw(spark, folder)))


def snapshot_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.snapshot_by_rank(dashboard.snapshot_on_date(_raw(spark, folder)))


def snapshot_by_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.snapshot_by_market_cap(dashboard.snapshot_on_date(_raw(spark, folder)))


def gainers_losers(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.gainers_losers(dashboard.snapshot_on_date(_raw(spark, folder)))


def gainers_losers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.gainers_losers_by_date(_raw(spark, folder))


def gainers_losers_daily(spark: SparkSession, folder: str) -> DataFrame:
    # Only the newest date's snapshots are read and aggregated.
    newest = dashboard.snapshot_on_date(_raw(spark, folder))
    return dashboard.gainers_losers_daily(model.latest_per_day(newest.select(*RAW_COLUMNS)))


def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of every dashboard dataset for the newest date, each as JSON: (dataset, row)."""
    out = spark.createDataFrame([], "dataset string, row string")
    for name, rows in dashboard.dashboard_datasets(_raw(spark, folder)).items():
        out = out.union(rows.select(F.lit(name), F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))
    return out


# -- data quality ----------------------------------------------------------------


def raw_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_duplicate_rows(_raw(spark, folder))


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_null_profile(_raw(spark, folder))


def coin_renames(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coin_renames(_raw(spark, folder))


def coin_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coin_name_collisions(_raw(spark, folder))


def symbol_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.symbol_collisions(_raw(spark, folder))


def fetch_time_ties(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fetch_time_ties(_raw(spark, folder))


def intraday_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.intraday_rank_changes(_raw(spark, folder))


def ingest_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_batch_stats(_raw(spark, folder))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    return quality.late_landings(files.read_market_responses(spark, folder), LATE_THRESHOLD_SECONDS)


def resent_loads(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    return quality.resent_loads(files.read_snapshot_lines(spark, folder))


def reported_change_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.reported_change_check(_raw(spark, folder))


def restated_coin_days(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    return checks.restated_coin_days(ingest.response_rows(files.read_market_responses(spark, folder)))


def model_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes the saved model from the landed snapshots and checks it."""
    wh = new_warehouse(spark, "checks")
    refresh.refresh_model(wh, _raw(spark, folder))
    return checks.model_quality_checks(wh)


def repair_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the landed snapshots as a raw table, removes its doubled rows and reports what that changed."""
    wh = new_warehouse(spark, "repair")
    refresh.append_snapshots(wh, _raw(spark, folder))
    return upkeep.repair_raw_history(wh)


def thin_raw_history(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the landed snapshots as a raw table, thins its old dates and returns what stays."""
    wh = new_warehouse(spark, "thin")
    refresh.append_snapshots(wh, _raw(spark, folder))
    upkeep.thin_raw_history(wh, KEEP_DAYS)
    return refresh.raw_table(wh)


def backfill_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the landed snapshots as a raw table, fills missing days from both feeds and returns the added rows."""
    wh = new_warehouse(spark, "missing-days")
    refresh.append_snapshots(wh, _raw(spark, folder))
    name = upkeep.backfill_missing_days(wh, files.read_market_responses(spark, folder), files.read_snapshot_lines(spark, folder))
    return wh.read(refresh.RAW_TABLE).where(F.col("loaded_by") == name).select(*RAW_COLUMNS)


# -- ingestion ---------------------------------------------------------------------


def filter_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.keep_watchlist(_raw(spark, folder), files.read_watchlist(spark, folder), WATCHLIST_NAME)


def top_by_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.top_by_market_cap(_raw(spark, folder), PER_PAGE, PAGE)


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    return ingest.rejected_responses(files.read_market_responses(spark, folder))


def rejected_loads(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    return ingest.rejected_loads(files.read_snapshot_lines(spark, folder))


def ingest_market_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests every landed response into a fresh raw table and returns the appended rows."""
    _prepare(spark)
    wh = new_warehouse(spark, "ingest")
    refresh.ingest_responses(wh, files.read_market_responses(spark, folder))
    return refresh.raw_table(wh)


def ingest_watchlist_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingests the watchlist coins' page of every accepted response into a fresh raw table."""
    _prepare(spark)
    wh = new_warehouse(spark, "ingest")
    rows = ingest.ingest_watchlist_responses(
        files.read_market_responses(spark, folder), files.read_watchlist(spark, folder), WATCHLIST_NAME, PER_PAGE, PAGE
    )
    refresh.append_snapshots(wh, rows)
    return refresh.raw_table(wh)


def load_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every valid load file into a fresh raw table and returns the appended rows."""
    _prepare(spark)
    wh = new_warehouse(spark, "load")
    refresh.load_lines(wh, files.read_snapshot_lines(spark, folder))
    return refresh.raw_table(wh)


def load_deliveries_once(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all landed responses and load files into a fresh raw table, each once, and returns the log."""
    _prepare(spark)
    wh = new_warehouse(spark, "deliveries")
    deliveries.load_deliveries(wh, files.read_market_responses(spark, folder), files.read_snapshot_lines(spark, folder))
    return wh.read(deliveries.DELIVERIES_TABLE).select(*deliveries.LOG_COLUMNS)


def export_snapshots_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the raw table as NDJSON text files and returns the written lines."""
    raw = _raw(spark, folder)
    out = new_work_dir(spark, "export") + "/snapshots_ndjson"
    ingest.snapshot_json_lines(raw).write.mode("overwrite").text(out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# -- model refresh -------------------------------------------------------------------


def refresh_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilds every model object from the raw table and reports row counts."""
    wh = new_warehouse(spark, "refresh")
    return refresh.counts_frame(wh, refresh.refresh_model(wh, _raw(spark, folder)))


def ingest_then_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled run: ingest landed responses, then refresh the model from the landed and the new snapshots."""
    wh = new_warehouse(spark, "scheduled")
    landed = _raw(spark, folder)
    refresh.ingest_responses(wh, files.read_market_responses(spark, folder))
    enlarged = landed.select(*RAW_COLUMNS).unionByName(refresh.raw_table(wh))
    return refresh.counts_frame(wh, refresh.refresh_model(wh, enlarged))


def daily_summary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the fact, then publishes the summary of every past date."""
    wh = new_warehouse(spark, "backfill")
    daily = _daily(spark, folder)
    refresh.save_fact(wh, daily.select(*FACT_COLUMNS))
    refresh.backfill_daily_summary(wh, daily)
    return wh.read("daily_summary_backfill").select(
        "as_of_date", "coin_id", "coin_name", "symbol", "price_usd", "market_cap",
        "market_cap_rank", "price_change_24h", "rank_changed_on", "previous_rank",
    )


# -- commentary ------------------------------------------------------------------------


def commentary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return commentary.commentary_prompts(_raw(spark, folder))


def commentary_prompts_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    return commentary.commentary_prompts_rank_moves(daily_summary_rank_moves(spark, folder))


def generate_commentary(spark: SparkSession, folder: str, generator=None) -> DataFrame:
    """Prompts with their generated commentary (NULL when no generator is configured)."""
    return commentary.generate_commentary(commentary_prompts(spark, folder), generator)


def append_commentary(spark: SparkSession, folder: str, generator=None) -> DataFrame:
    """Appends one commentary row per date to the commentary table; returns the table."""
    wh = new_warehouse(spark, "commentary")
    rows = commentary.commentary_rows(generate_commentary(spark, folder, generator))
    wh.append(rows, "ai_commentary")
    return wh.read("ai_commentary")


def daily_commentary(spark: SparkSession, folder: str, generator=None) -> DataFrame:
    """Entry point: prompts from the raw snapshots, commentary, appended to its table."""
    return append_commentary(spark, folder, generator)


# -- streaming ---------------------------------------------------------------------------


def incremental_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the landed responses into a fresh raw table and returns the appended rows."""
    _prepare(spark)
    wh = new_warehouse(spark, "stream-ingest")
    stream = stream_sources.stream_market_responses(spark, folder, "market_responses.parquet")
    streaming.ingest_responses_stream(stream, wh, f"{wh.root}/_checkpoint")
    return refresh.raw_table(wh)


def streaming_latest_per_day(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    wh = new_warehouse(spark, "stream-fact")
    stream = stream_sources.stream_price_snapshots(spark, folder, "price_snapshots.parquet")
    streaming.daily_fact_stream(stream, wh, f"{wh.root}/_checkpoint")
    return streaming.daily_fact(wh)


def streaming_total_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    wh = new_warehouse(spark, "stream-totals")
    stream = stream_sources.stream_price_snapshots(spark, folder, "price_snapshots.parquet")
    streaming.total_market_cap_stream(stream, wh, f"{wh.root}/_checkpoint")
    return streaming.total_market_cap(wh)


def streaming_dim_coin_history(spark: SparkSession, folder: str) -> DataFrame:
    _prepare(spark)
    wh = new_warehouse(spark, "stream-history")
    stream = stream_sources.stream_price_snapshots(spark, folder, "price_snapshots.parquet")
    streaming.rank_history_stream(stream, wh, f"{wh.root}/_checkpoint")
    return streaming.rank_history(wh)

