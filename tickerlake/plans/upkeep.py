"""Upkeep of the saved raw table: removing doubled rows, thinning old dates, filling missing days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.values import nan_to_null
from tickerlake.operators.latest import latest_per_key
from tickerlake.plans.ingest import ingest_market_responses, load_snapshot_lines
from tickerlake.plans.refresh import RAW_TABLE, append_load, dated, next_load
from tickerlake.schemas import RAW_COLUMNS
from tickerlake.session import saved
from tickerlake.sources.tables import Warehouse


def repair_raw_history(warehouse: Warehouse) -> DataFrame:
    """Keeps one of each set of equal rows in the raw table; returns what that changed, for each date.

    Only dates that hold copies are rewritten, so a second run rewrites nothing. Rows are equal if they agree
    in all nine columns, with NULL equal to NULL and NaN to NaN.
    """
    raw = warehouse.read(RAW_TABLE)
    cap = nan_to_null("market_cap")
    rows = raw.groupBy("snapshot_date", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    report = rows.groupBy("snapshot_date").agg(
        F.sum("n").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.coalesce(F.sum(cap * F.col("n")), F.lit(0.0)).alias("market_cap_before"),
        F.coalesce(F.sum(cap), F.lit(0.0)).alias("market_cap_after"),
    )
    report = saved(report, "repair-report")
    doubled = report.where("rows_before > rows_after").select("snapshot_date")
    if not doubled.isEmpty():
        touched = raw.join(doubled, "snapshot_date", "left_semi")
        warehouse.overwrite_partitions(touched.dropDuplicates(["snapshot_date", *RAW_COLUMNS]), RAW_TABLE)
    return report


def thin_raw_history(warehouse: Warehouse, keep_days: int = 90) -> int:
    """Cuts dates older than the newest ``keep_days`` down to what the model needs; returns the rows removed.

    Of each coin, name, symbol and old date the last row stays, by the daily fact's tie rule. Only dates that
    lose rows are rewritten, so a second run rewrites nothing.
    """
    raw = warehouse.read(RAW_TABLE)
    newest = raw.agg(F.max("snapshot_date")).first()[0]
    old = raw.where(F.col("snapshot_date") <= F.date_sub(F.lit(newest), keep_days))
    keys = ["snapshot_date", "coin_id", "coin_name", "symbol"]
    rest = [c for c in RAW_COLUMNS if c not in (*keys, "fetched_at")]
    kept = saved(latest_per_key(old, keys, ["fetched_at"], [*rest, "loaded_by"]), "thinned")
    sizes = old.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n"))
    after = kept.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("m"))
    thinner = saved(sizes.join(after, "snapshot_date").where("n > m"), "thinner-dates")
    removed = thinner.agg(F.coalesce(F.sum(F.col("n") - F.col("m")), F.lit(0))).first()[0]
    if removed:
        warehouse.overwrite_partitions(kept.join(thinner, "snapshot_date", "left_semi"), RAW_TABLE)
    return removed


def backfill_missing_days(warehouse: Warehouse, responses: DataFrame, lines: DataFrame) -> str:
    """Appends what both feeds hold for days on which a coin has no row in the raw table.

    Returns the name of the load, under which the added rows stand in ``loaded_by``. Equal rows are added once.
    A load that was stopped is completed by the next run, and a run without missing days adds nothing.
    """
    name = next_load(warehouse, "missing-days")
    found = dated(ingest_market_responses(responses).union(load_snapshot_lines(lines)))
    found = found.where("coin_id is not null and fetched_at is not null").distinct()
    # Rows that a stopped load left behind are written anew.
    held = warehouse.read(RAW_TABLE).where(F.col("loaded_by") != name).select("coin_id", "snapshot_date").distinct()
    missing = saved(found.join(held, ["coin_id", "snapshot_date"], "left_anti").select(*found.columns), "missing-days")
    append_load(warehouse, name, {RAW_TABLE: missing})
    return name
