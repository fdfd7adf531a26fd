"""Scheduled loading of both feeds: every landed response and load file goes into the raw table once.

The log ``deliveries`` holds one row for each delivery with its outcome:

* ``rejected``: it fails the validation of its feed;
* ``repeated``: it is valid, but a copy of a valid delivery that was loaded;
* ``loaded``: its rows were appended.

Responses are copies if their id, request time and body are equal, load files if all their lines are.
Both are compared by digests of 128 bits or more, which the log keeps for later runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.plans.ingest import check_lines, classify_responses, load_snapshot_lines, response_rows
from tickerlake.plans.quality import load_fingerprints
from tickerlake.plans.refresh import RAW_TABLE, append_load, dated, next_load
from tickerlake.schemas import RAW_COLUMNS
from tickerlake.session import saved
from tickerlake.sources.tables import Warehouse

DELIVERIES_TABLE = "deliveries"
LOG_COLUMNS = ["source", "delivery_id", "landed_at", "outcome", "rows_loaded"]
_KEY = ["source", "delivery_id", "landed_at"]


def _response_deliveries(classified: DataFrame) -> DataFrame:
    return classified.select(
        F.lit("response").alias("source"),
        F.col("response_id").alias("delivery_id"),
        "landed_at",
        "delivery_row",
        F.col("reason").isNull().alias("valid"),
        F.size("__elements").cast("long").alias("n_rows"),
        F.concat_ws(":", "response_id", F.unix_micros("requested_at"), F.sha2("body", 256)).alias("digest"),
    )


def _load_deliveries(lines: DataFrame, checked: DataFrame) -> DataFrame:
    counts = checked.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"), F.max("bad").alias("bad"))
    return load_fingerprints(lines).join(counts, "load_id", "left").select(
        F.lit("load").alias("source"),
        F.col("load_id").alias("delivery_id"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(0).cast("long").alias("delivery_row"),
        # A load of blank lines alone is valid and empty.
        (~F.coalesce("bad", F.lit(False))).alias("valid"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.concat_ws(":", "n", "h1", "h2").alias("digest"),
    )


def _judge(deliveries: DataFrame, log: DataFrame | None) -> DataFrame:
    """Adds ``outcome``, which is NULL for deliveries that an earlier run has logged."""
    order = F.struct("landed_at", "delivery_id", "delivery_row")
    known = F.lit(False)
    if log is not None:
        logged = log.select(*[F.col(c).alias(f"log_{c}") for c in _KEY], F.lit(True).alias("logged")).distinct()
        same = F.lit(True)
        for c in _KEY:
            same = same & F.col(c).eqNullSafe(F.col(f"log_{c}"))
        deliveries = deliveries.join(logged, same, "left").drop(*[f"log_{c}" for c in _KEY])
        loaded = log.where("outcome = 'loaded'").select("source", "digest", F.lit(True).alias("held")).distinct()
        deliveries = deliveries.join(loaded, ["source", "digest"], "left")
        known = F.col("logged").isNotNull()
    else:
        deliveries = deliveries.withColumn("held", F.lit(None).cast("boolean"))
    # The first of equal deliveries; an aggregate, so one that was sent very often needs no more room.
    first = deliveries.where(F.col("valid") & ~known).groupBy("source", "digest").agg(F.min(order).alias("first"))
    judged = deliveries.join(first, ["source", "digest"], "left")
    outcome = (
        F.when(known, F.lit(None))
        .when(~F.col("valid"), "rejected")
        .when(F.col("held").isNotNull() | (order != F.col("first")), "repeated")
        .otherwise("loaded")
    )
    rows = F.when(outcome == "loaded", F.col("n_rows")).otherwise(0)
    return judged.select(*_KEY, "delivery_row", "digest", "valid", outcome.alias("outcome"), rows.alias("rows_loaded"))


def load_deliveries(warehouse: Warehouse, responses: DataFrame, lines: DataFrame) -> int:
    """Appends the rows of all deliveries that the log does not know yet, and logs them; returns the rows appended.

    Both feeds may still hold what earlier runs have loaded. After a stop, even between writing rows and log,
    the next run completes the load that was under way; the feeds must still hold its deliveries.
    """
    name = next_load(warehouse, "deliveries")
    log = None
    if warehouse.exists(DELIVERIES_TABLE):
        log = warehouse.read(DELIVERIES_TABLE).where(F.col("loaded_by") != name)
    responses = responses.withColumn("delivery_row", F.monotonically_increasing_id())
    classified = classify_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    # One pass over the lines gives both the digests of whole loads, blank lines included, and the rows.
    lines = check_lines(lines, keep_blank=True).persist(StorageLevel.MEMORY_AND_DISK)
    checked = lines.where(~F.col("blank"))
    # One short row per delivery. Judging reads them twice, to find the first of each and to compare with it.
    deliveries = _response_deliveries(classified).union(_load_deliveries(lines, checked)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = saved(_judge(deliveries, log), "deliveries")
        new = judged.where("outcome is not null")
        if new.isEmpty():
            return 0
        # Saved, so the planner knows how few these usually are before it chooses how to join the parsed feeds with them.
        skipped = judged.where("valid and (outcome is null or outcome != 'loaded')")
        skipped = saved(skipped.select("source", "delivery_id", "delivery_row"), "skipped-deliveries")
        repeated = skipped.where("source = 'response'").select("delivery_row")
        rows = response_rows(responses, classified.join(repeated, "delivery_row", "left_anti")).select(*RAW_COLUMNS)
        resent = skipped.where("source = 'load'").select(F.col("delivery_id").alias("load_id"))
        rows = rows.union(load_snapshot_lines(lines, checked.join(resent, "load_id", "left_anti")))
        return append_load(warehouse, name, {RAW_TABLE: dated(rows), DELIVERIES_TABLE: new.select(*LOG_COLUMNS, "digest")})
    finally:
        deliveries.unpersist()
        classified.unpersist()
        lines.unpersist()
