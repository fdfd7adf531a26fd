"""Jobs that write the model: full refresh, ingest, incremental merges, backfill.

Tables live in a ``Warehouse``. The raw table is partitioned by
``snapshot_date`` and the fact by ``full_date``, so date slices prune
partitions and an incremental merge rewrites only the dates it touches.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import utc_date
from tickerlake.operators.latest import latest_per_key
from tickerlake.operators.scd2 import change_starts, validity_intervals
from tickerlake.plans import model
from tickerlake.plans.analytics import daily_summary_history, rank_versions_by_date
from tickerlake.plans.ingest import check_lines, classify_responses, load_snapshot_lines, rejected_loads, response_rows
from tickerlake.schemas import FACT_COLUMNS, HISTORY_COLUMNS, RAW_COLUMNS
from tickerlake.session import saved
from tickerlake.sources.tables import Warehouse

RAW_TABLE = "raw_snapshots"
LOADS_TABLE = "loads"
STARTED_TABLE = "loads_started"
# Small files of the list of loads that are merged into one.
LEDGER_FILES = 500
MODEL_OBJECTS = ["dim_coin", "dim_date", "fct_prices", "dim_coin_history", "vw_daily_summary"]


def raw_table(warehouse: Warehouse) -> DataFrame:
    """The saved raw snapshot table (nine columns)."""
    return warehouse.read(RAW_TABLE).select(*RAW_COLUMNS)


def _note(warehouse: Warehouse, table: str, load_id: str, rows: int | None = None) -> None:
    entry = warehouse.spark.range(1).select(F.lit(load_id).alias("load_id"), F.lit(rows).cast("long").alias("rows_appended"))
    warehouse.append(entry, table)
    notes = warehouse.read(table)
    if len(notes.inputFiles()) > LEDGER_FILES:
        warehouse.replace(notes.coalesce(1), table)


def _noted(warehouse: Warehouse, table: str, load_id: str) -> tuple | None:
    if not warehouse.exists(table):
        return None
    return warehouse.read(table).where(F.col("load_id") == load_id).select("rows_appended").first()


def append_load(warehouse: Warehouse, load_id: str | None, tables: dict[str, DataFrame]) -> int:
    """Appends rows to several tables once, as one named load; returns the rows of the first table.

    The load is noted in ``loads_started`` before the first write and in ``loads`` after the last. A load
    that is in ``loads`` is skipped. One that only started is repeated in place of what it left behind: its
    rows carry its name in ``loaded_by``. It must then hold all rows that it held before. A load without a
    name can't be repeated and takes a new one. Rows with a ``snapshot_date`` are partitioned by it.
    """
    again = False
    if load_id is None:
        load_id = uuid.uuid4().hex
    else:
        done = _noted(warehouse, LOADS_TABLE, load_id)
        if done:
            return done[0]
        again = _noted(warehouse, STARTED_TABLE, load_id) is not None
        if not again:
            _note(warehouse, STARTED_TABLE, load_id)
    counts = []
    for table, rows in tables.items():
        rows = rows.withColumn("loaded_by", F.lit(load_id))
        by_date = "snapshot_date" in rows.columns
        if by_date:
            # Rows are gathered by date, and Spark splits large dates: a backlog leaves no file per task and date.
            rows = rows.hint("rebalance", "snapshot_date")
        if again and warehouse.exists(table):
            rows = saved(rows, "repeated-load")
            counts.append(rows.count())
            others = warehouse.read(table).where(F.col("loaded_by") != load_id)
            if by_date:
                others = others.join(rows.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
                warehouse.overwrite_partitions(others.unionByName(rows), table)
            else:
                warehouse.replace(others.unionByName(rows), table)
        else:
            counts.append(warehouse.append(rows, table, ["snapshot_date"] if by_date else []))
    _note(warehouse, LOADS_TABLE, load_id, counts[0])
    return counts[0]


def next_load(warehouse: Warehouse, kind: str) -> str:
    """A name for the next load of this kind. It stays the same until that load is complete."""
    done = 0
    if warehouse.exists(LOADS_TABLE):
        done = warehouse.read(LOADS_TABLE).where(F.col("load_id").startswith(f"{kind}-")).count()
    return f"{kind}-{done}"


def dated(rows: DataFrame) -> DataFrame:
    """The raw columns and the UTC date that the raw table is partitioned by."""
    return rows.select(*RAW_COLUMNS, utc_date("fetched_at").alias("snapshot_date"))


def append_snapshots(warehouse: Warehouse, rows: DataFrame, load_id: str | None = None) -> int:
    """Appends raw rows (no deduplication) and records their number in ``loads``; returns that number.

    The table is partitioned by UTC snapshot date. A load repeated under its ``load_id`` adds nothing.
    """
    return append_load(warehouse, load_id, {RAW_TABLE: dated(rows)})


def ingest_responses(warehouse: Warehouse, responses: DataFrame, load_id: str | None = None) -> int:
    """Appends accepted responses' rows and records rejected ones; returns rows appended.

    Bodies are parsed and validated once for both writes; the classified
    batch is kept (memory, spilling to disk) only for the duration of the run.
    Repeating a ``load_id`` adds nothing.
    """
    classified = classify_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = classified.where(F.col("reason").isNotNull()).select("response_id", "landed_at", "http_status", "reason")
        rows = response_rows(responses, classified)
        return append_load(warehouse, load_id, {RAW_TABLE: dated(rows), "rejected_responses": rejected})
    finally:
        classified.unpersist()


def save_fact(warehouse: Warehouse, fct: DataFrame) -> int:
    """Replaces the fact, one folder per date. Rows are gathered by date; Spark splits large dates over tasks."""
    return warehouse.replace(fct.hint("rebalance", "full_date"), "fct_prices", partition_by=["full_date"])


def load_lines(warehouse: Warehouse, lines: DataFrame, load_id: str | None = None) -> int:
    """Appends every valid load's rows and records failed loads; returns rows appended.

    Lines are parsed and checked once for both writes. Repeating a ``load_id`` adds nothing.
    """
    checked = check_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = dated(load_snapshot_lines(lines, checked))
        return append_load(warehouse, load_id, {RAW_TABLE: rows, "rejected_loads": rejected_loads(lines, checked)})
    finally:
        checked.unpersist()


def refresh_model(warehouse: Warehouse, raw: DataFrame | None = None) -> dict[str, int]:
    """Rebuilds the star schema and rank history from the raw table; republishes the view.

    ``raw`` defaults to the warehouse's raw table. Returns the row count of
    every model object. The history is built from the fact as saved in this
    run, and the view reads the saved tables.
    """
    # One scan of the raw table; the rollup is saved and feeds all objects.
    rollup = saved(model.daily_rollup(raw_table(warehouse) if raw is None else raw), "rollup")
    counts = {
        "dim_coin": warehouse.replace(model.dim_coin(rollup), "dim_coin"),
        "dim_date": warehouse.replace(model.dim_date(rollup), "dim_date"),
        "fct_prices": save_fact(warehouse, model.fct_prices(rollup)),
    }
    fct = warehouse.read("fct_prices").select(*FACT_COLUMNS)
    counts["dim_coin_history"] = warehouse.replace(model.dim_coin_history(fct), "dim_coin_history")
    warehouse.publish_view("vw_daily_summary", model.DAILY_SUMMARY_VIEW_SQL)
    counts["vw_daily_summary"] = warehouse.spark.table(warehouse.qualified("vw_daily_summary")).count()
    return counts


def counts_frame(warehouse: Warehouse, counts: dict[str, int]) -> DataFrame:
    """Model object row counts as a DataFrame (table_name, row_count)."""
    rows = [(name, int(counts[name])) for name in MODEL_OBJECTS]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")


def merge_daily_fact(warehouse: Warehouse, batch: DataFrame) -> int:
    """Upserts the fact rows of every (coin, date) the batch touches.

    The batch must hold all raw rows of the keys it touches (load with an
    overlap at least as long as landings can be late). Only the dates in the
    batch are rewritten; other keys of those dates keep their saved rows.
    Merging the same batch again rewrites the same rows, so it changes
    nothing. Returns the number of rows written.
    """
    fresh = saved(model.fct_prices(batch), "fresh-fact")
    stored = warehouse.read("fct_prices").select(*FACT_COLUMNS)
    touched_dates = fresh.select("full_date").distinct()
    kept = stored.join(touched_dates, "full_date", "left_semi").join(
        fresh.select("coin_id", "full_date"),
        (stored["full_date"] == fresh["full_date"]) & stored["coin_id"].eqNullSafe(fresh["coin_id"]),
        "left_anti",
    )
    merged = kept.unionByName(fresh)
    return warehouse.overwrite_partitions(merged, "fct_prices")


def merge_rank_history(warehouse: Warehouse, new_fact: DataFrame) -> int:
    """Applies daily fact rows on or after their coin's earliest new date to the saved history.

    Per coin, versions starting on or after its first new date are dropped
    and rebuilt from the new rows and the saved fact rows of other dates since
    then, seeded with the coin's last saved fact row before that date so the change rule sees the right previous rank. The
    version open before it is closed at the first new start. Reapplying the
    same rows gives the same history. Returns the number of history rows.
    """
    saved_history = warehouse.read("dim_coin_history").select(*HISTORY_COLUMNS)
    saved_fact = warehouse.read("fct_prices").select(*FACT_COLUMNS)
    new_fact = saved(new_fact.select(*FACT_COLUMNS), "new-fact")
    since = new_fact.groupBy("coin_id").agg(F.min("full_date").alias("__since"))

    def null_safe_coin(left, right):
        return left["coin_id"].eqNullSafe(right["coin_id"])

    # Last saved fact row of each touched coin before its first new date.
    before = saved_fact.join(since, null_safe_coin(saved_fact, since)).where(
        saved_fact["full_date"] < F.col("__since")
    ).select(saved_fact["coin_id"], "full_date", "market_cap_rank")
    seed = latest_per_key(before, ["coin_id"], ["full_date"], ["market_cap_rank"]).withColumn("__seed", F.lit(True))
    rows = new_fact.select("coin_id", "full_date", "market_cap_rank", F.lit(False).alias("__seed"))
    same_day = null_safe_coin(saved_fact, new_fact) & (saved_fact["full_date"] == new_fact["full_date"])
    others = saved_fact.join(new_fact, same_day, "left_anti")
    others = others.join(since.withColumnRenamed("coin_id", "__coin"), F.col("coin_id").eqNullSafe(F.col("__coin")))
    others = others.where(F.col("full_date") >= F.col("__since"))
    rows = rows.unionByName(others.select("coin_id", "full_date", "market_cap_rank", F.lit(False).alias("__seed")))
    starts = change_starts(seed.unionByName(rows), ["coin_id"], "full_date", ["market_cap_rank"])
    new_versions = starts.where(~F.col("__seed")).select(
        "coin_id", "market_cap_rank", F.col("full_date").alias("__start")
    )
    kept = (
        saved_history.join(since, null_safe_coin(saved_history, since), "left")
        .where(F.col("__since").isNull() | (F.col("valid_from") < F.col("__since")))
        .select(saved_history["coin_id"], "market_cap_rank", F.col("valid_from").alias("__start"))
    )
    # valid_to and is_current are recomputed over each coin's combined versions.
    combined = kept.unionByName(new_versions)
    rebuilt = validity_intervals(combined, ["coin_id"], "__start").select(*HISTORY_COLUMNS)
    return warehouse.replace(saved(rebuilt, "rank-history"), "dim_coin_history")


def backfill_daily_summary(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    target: str = "daily_summary_backfill",
    dates_per_write: int = 90,
) -> int:
    """Publishes the one-row-per-coin summary for every date of the saved fact; returns rows written.

    Works through the dates in order, ``dates_per_write`` at a time, and writes each date as its own
    partition of ``target``. Each range starts from the last row of every coin, which the range before
    it saved in ``<target>_state``. A run after a stop goes on after the last published date.
    """
    state_table = f"{target}_state"
    fct = warehouse.read("fct_prices").select(*FACT_COLUMNS)
    daily = model.latest_per_day(raw if raw is not None else raw_table(warehouse))
    done = warehouse.read(target).agg(F.max("as_of_date")).first()[0] if warehouse.exists(target) else None
    dates = fct.select("full_date").distinct().where(F.col("full_date").isNotNull())
    if done is not None:
        dates = dates.where(F.col("full_date") > F.lit(done))
    # One entry for each calendar date.
    todo = sorted(row[0] for row in dates.collect())
    written = 0
    for first in range(0, len(todo), dates_per_write):
        part = todo[first : first + dates_per_write]
        in_part = F.col("full_date").between(F.lit(part[0]), F.lit(part[-1]))
        state = None
        if done is not None:
            state = warehouse.read(state_table).where(F.col("through") == F.lit(done)).drop("through")
        versions = saved(rank_versions_by_date(fct.where(in_part), state), "rank-versions")
        last = latest_per_key(versions, ["coin_id"], ["full_date"]).select(*versions.columns)
        # The state is written first: a published range always has one.
        warehouse.put(last.withColumn("through", F.lit(part[-1])), state_table, ["through"])
        summaries = daily_summary_history(versions.where(in_part), daily.where(in_part))
        written += warehouse.put(summaries.hint("rebalance", "as_of_date"), target, ["as_of_date"])
        done = part[-1]
    return written
