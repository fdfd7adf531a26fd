"""Incremental jobs driven by file streams.

* ``ingest_responses_stream``: accepted responses appended as raw rows,
  rejected ones recorded, each landing processed exactly once.
* ``daily_fact_stream``: the daily fact kept current as snapshots land; a
  late row updates the fact of its own date.
* ``total_market_cap_stream``: running raw-grain total per date (stateful
  aggregation in the checkpoint's state store).
* ``rank_history_stream``: the daily fact plus the type-2 rank history, whose
  state is kept for each coin, so late rows can split, merge or move versions.

Micro-batches are written through ``foreachBatch``. Every write replaces
what the same batch would produce (a load for each batch id, or the partitions
the batch touches recomputed from state that already includes the batch), so
replays after a failure are harmless.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import utc_date
from tickerlake.functions.values import nan_to_null
from tickerlake.operators.latest import latest_per_key
from tickerlake.plans.model import latest_per_day
from tickerlake.plans.refresh import ingest_responses
from tickerlake.schemas import FACT_COLUMNS, RAW_COLUMNS, TIE_BREAK_COLUMNS
from tickerlake.session import saved
from tickerlake.sources.tables import Warehouse
from tickerlake.streaming.rank_versions import CHANGE_SCHEMA, RankVersions

DAILY_STATE = "latest_per_day_state"
RANKS_TABLE = "daily_ranks_stream"
RANKS_SCHEMA = "coin_id string, day int, market_cap_rank long, reported_at long"
HISTORY_TABLE = "dim_coin_history_stream"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it made the checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def ingest_responses_stream(
    responses: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
):
    """Appends rows of accepted responses to the raw table and records rejected ones.

    Each micro-batch is a load named after the stream's id and the batch, so a replayed batch adds
    nothing. The id is kept in the checkpoint: with a new checkpoint, no earlier load is taken for a new one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_responses(warehouse, batch, f"stream-{_stream_id(batch.sparkSession, checkpoint)}-{batch_id}")

    return _run(responses.writeStream.foreachBatch(write), checkpoint, available_now)


def _merge_daily_state(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Folds a batch of raw rows into the saved ``latest_per_day`` state.

    The state keeps the whole winning row (fetch time, name, symbol), so the
    fold is the same max-by rule as the batch fact and is idempotent. Only
    the dates present in the batch are rewritten. Returns the batch's
    touched (coin_id, full_date) keys.
    """
    fresh = saved(latest_per_day(batch), "fresh-days")
    if not warehouse.exists(DAILY_STATE):
        warehouse.create_namespace()
        warehouse.replace(fresh, DAILY_STATE, partition_by=["full_date"])
        return fresh.select("coin_id", "full_date")
    stored = warehouse.read(DAILY_STATE).select(*RAW_COLUMNS, "full_date")
    dates = fresh.select("full_date").distinct()
    same_dates = stored.join(dates, "full_date", "left_semi").select(*RAW_COLUMNS, "full_date")
    merged = latest_per_key(
        same_dates.unionByName(fresh), ["coin_id", "full_date"], ["fetched_at"], TIE_BREAK_COLUMNS
    ).select(*RAW_COLUMNS, "full_date")
    warehouse.overwrite_partitions(merged, DAILY_STATE)
    return fresh.select("coin_id", "full_date")


def daily_fact(warehouse: Warehouse) -> DataFrame:
    """The daily fact maintained by ``daily_fact_stream``."""
    return warehouse.read(DAILY_STATE).select(*FACT_COLUMNS)


def daily_fact_stream(snapshots: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    """Keeps the daily fact current from a stream of raw snapshots."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge_daily_state(warehouse, batch.select(*RAW_COLUMNS))

    return _run(snapshots.writeStream.foreachBatch(write), checkpoint, available_now)


TOTALS_TABLE = "total_market_cap_stream"


def total_market_cap_stream(snapshots: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    """Running raw-grain total market cap per UTC date.

    The sum lives in the streaming state store (checkpointed with the
    offsets); each micro-batch emits the dates it updated, and those date
    partitions of the totals table are overwritten with the new values.
    """
    totals = snapshots.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(
        F.coalesce(F.sum(nan_to_null("market_cap")), F.lit(0.0)).alias("total_market_cap")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("total_market_cap", "snapshot_date")
        warehouse.put(rows, TOTALS_TABLE, ["snapshot_date"])

    query = totals.writeStream.outputMode("update").foreachBatch(write)
    return _run(query, checkpoint, available_now)


def total_market_cap(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(TOTALS_TABLE).select("snapshot_date", "total_market_cap")


def _report_daily_ranks(warehouse: Warehouse, batch: DataFrame) -> None:
    """Updates the daily state and appends the rank it now has for each coin and date of the batch."""
    touched = _merge_daily_state(warehouse, batch).withColumnsRenamed({"coin_id": "__coin", "full_date": "__date"})
    state = warehouse.read(DAILY_STATE)
    same = F.col("coin_id").eqNullSafe(F.col("__coin")) & F.col("full_date").eqNullSafe(F.col("__date"))
    ranks = state.join(touched, same, "left_semi").select(
        "coin_id", F.unix_date("full_date").alias("day"), "market_cap_rank", F.lit(time.time_ns()).alias("reported_at")
    )
    warehouse.append(ranks, RANKS_TABLE)


def rank_history_stream(snapshots: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    """Keeps the type-2 rank history current as snapshots stream in; returns its two streams.

    The first stream folds snapshots into the daily state, where each map task reduces a busy coin to
    a row for each date, and reports the ranks of the days it touched. The second holds each coin's ranks in its
    state store and appends the versions that changed. Both appends may be repeated after a stop: a repeated
    report says the same. With a new checkpoint, the history is derived anew from the saved reports.
    """
    spark = snapshots.sparkSession
    if not warehouse.exists(RANKS_TABLE):
        warehouse.replace(spark.createDataFrame([], RANKS_SCHEMA), RANKS_TABLE)
    if not (warehouse.exists(HISTORY_TABLE) and warehouse.file_exists(f"{checkpoint}/versions/metadata")):
        warehouse.replace(spark.createDataFrame([], CHANGE_SCHEMA), HISTORY_TABLE)

    def fold(batch: DataFrame, batch_id: int) -> None:
        _report_daily_ranks(warehouse, batch.select(*RAW_COLUMNS))

    def add(batch: DataFrame, batch_id: int) -> None:
        warehouse.append(batch, HISTORY_TABLE)

    days = _run(snapshots.writeStream.foreachBatch(fold), f"{checkpoint}/days", available_now)
    ranks = spark.readStream.schema(RANKS_SCHEMA).parquet(warehouse.version(RANKS_TABLE))
    changes = ranks.groupBy("coin_id").transformWithState(RankVersions(), CHANGE_SCHEMA, "update", "none")
    usual = spark.conf.get(STATE_STORE)
    # State of this kind needs the RocksDB store.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = changes.writeStream.outputMode("update").foreachBatch(add)
        return days, _run(query, f"{checkpoint}/versions", available_now)
    finally:
        spark.conf.set(STATE_STORE, usual)


def rank_history(warehouse: Warehouse) -> DataFrame:
    """The rank history maintained by ``rank_history_stream``: the last revision of each version."""
    last = latest_per_key(warehouse.read(HISTORY_TABLE), ["coin_id", "start_day"], ["revision"])
    return last.where(~F.col("removed")).select(
        "coin_id",
        "market_cap_rank",
        F.date_from_unix_date("start_day").alias("valid_from"),
        F.date_from_unix_date("end_day").alias("valid_to"),
        F.col("end_day").isNull().alias("is_current"),
    )
