"""Data-quality diagnostics of the raw snapshot table and the landings.

Duplicate detection groups on all nine columns; Spark's grouping treats NULL
as equal to NULL and normalises NaN, which is the equality wanted here. Each
diagnostic is an aggregation with map-side combine, so hot coins are reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import utc_date
from tickerlake.schemas import DOUBLE_COLUMNS, RAW_COLUMNS, TIE_BREAK_COLUMNS


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies``, the number of identical rows."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows appended more than once, with their number of copies."""
    return distinct_rows(raw).where(F.col("copies") > 1)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per snapshot date: rows, NULLs per column and NaN values."""
    nan_count = sum(F.coalesce(F.isnan(c).cast("int"), F.lit(0)) for c in DOUBLE_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [_count_if(F.col(c).isNull()).alias(f"null_{c}") for c in RAW_COLUMNS if c != "fetched_at"]
    aggs += [F.sum(nan_count).cast("bigint").alias("nan_values")]
    return raw.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(*aggs)


def _distinct_with_null(c: str) -> Column:
    # count(DISTINCT) skips NULL; NULL counts as one more value here.
    return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))


def coin_renames(raw: DataFrame) -> DataFrame:
    """Coins with more than one distinct (name, symbol) pair."""
    variants = raw.where(F.col("coin_id").isNotNull()).select("coin_id", "coin_name", "symbol").distinct()
    return (
        variants.groupBy("coin_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            _distinct_with_null("coin_name").cast("bigint").alias("names"),
            _distinct_with_null("symbol").cast("bigint").alias("symbols"),
        )
        .where(F.col("variants") > 1)
    )


def _shared_by_coins(raw: DataFrame, attribute: str) -> DataFrame:
    pairs = raw.where(F.col(attribute).isNotNull() & F.col("coin_id").isNotNull()).select(attribute, "coin_id").distinct()
    return (
        pairs.groupBy(attribute)
        .agg(F.count(F.lit(1)).alias("coin_ids"))
        .where(F.col("coin_ids") > 1)
    )


def coin_name_collisions(raw: DataFrame) -> DataFrame:
    """Display names carried by more than one coin id."""
    return _shared_by_coins(raw, "coin_name")


def symbol_collisions(raw: DataFrame) -> DataFrame:
    """Ticker symbols carried by more than one coin id."""
    return _shared_by_coins(raw, "symbol")


def fetch_time_ties(raw: DataFrame) -> DataFrame:
    """(coin, fetch time) pairs holding more than one distinct row."""
    rows = distinct_rows(raw.where(F.col("coin_id").isNotNull()))
    return (
        rows.groupBy("coin_id", "fetched_at")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def intraday_rank_changes(raw: DataFrame) -> DataFrame:
    """Coin-days with more than one distinct rank, with the day's closing rank.

    One scan: rows are first reduced per (coin, date, rank) to that rank's
    last row, then per (coin, date), where the count of non-NULL ranks, their
    bounds and the day's last row (the closing rank, as in the daily fact)
    come out of the same aggregation.
    """
    last = F.max(F.struct("fetched_at", *TIE_BREAK_COLUMNS))
    per_rank = (
        raw.where(F.col("coin_id").isNotNull())
        .groupBy("coin_id", utc_date("fetched_at").alias("full_date"), "market_cap_rank")
        .agg(last.alias("__last"))
    )
    per_day = per_rank.groupBy("coin_id", "full_date").agg(
        F.count("market_cap_rank").alias("distinct_ranks"),
        F.min("market_cap_rank").alias("min_rank"),
        F.max("market_cap_rank").alias("max_rank"),
        F.max("__last").alias("__last"),
    )
    return per_day.where(F.col("distinct_ranks") > 1).select(
        "coin_id",
        "full_date",
        "distinct_ranks",
        "min_rank",
        "max_rank",
        F.col("__last.market_cap_rank").alias("closing_rank"),
    )


def ingest_batch_stats(raw: DataFrame) -> DataFrame:
    """Per fetch: rows, distinct coins, unranked rows and repeated rows."""
    rows = distinct_rows(raw)
    return rows.groupBy("fetched_at").agg(
        utc_date(F.first("fetched_at")).alias("snapshot_date"),
        F.sum("copies").alias("row_count"),
        F.countDistinct("coin_id").alias("coin_count"),
        F.coalesce(F.sum(F.when(F.col("market_cap_rank").isNull(), F.col("copies"))), F.lit(0)).alias("null_rank_rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    ).select("fetched_at", "snapshot_date", "row_count", "coin_count", "null_rank_rows", "repeated_rows")


def late_landings(responses: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Landings more than ``threshold_seconds`` after their request."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return responses.select(
        "response_id", "requested_at", "landed_at", "http_status", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > threshold_seconds)


def load_fingerprints(lines: DataFrame) -> DataFrame:
    """Line count and two independent 64-bit hash sums over the (line_no, line) pairs of each load.

    The sums do not depend on order and are aggregated map-side, so no load is ever gathered.
    """
    pair = [F.col("line_no"), F.col("line")]
    h1 = F.xxhash64(*pair).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *pair).cast("decimal(38,0)")
    return lines.groupBy("load_id").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def resent_loads(lines: DataFrame) -> DataFrame:
    """Loads that repeat an earlier load line for line, with the original's id.

    Loads with equal fingerprints are candidates. They are then confirmed exactly by
    joining their lines to the candidate original's lines.
    """
    prints = load_fingerprints(lines)
    first = prints.groupBy("n", "h1", "h2").agg(F.min("load_id").alias("original_load_id"))
    candidates = prints.join(first, ["n", "h1", "h2"]).where(F.col("load_id") != F.col("original_load_id"))
    left = lines.join(candidates.select("load_id", "original_load_id", "n"), "load_id")
    right = lines.select(
        F.col("load_id").alias("original_load_id"), F.col("line_no").alias("o_no"), F.col("line").alias("o_line")
    )
    matched = left.join(
        right,
        (left["original_load_id"] == right["original_load_id"])
        & (left["line_no"] == right["o_no"])
        & (left["line"] == right["o_line"]),
    )
    confirmed = matched.groupBy("load_id", left["original_load_id"], "n").agg(F.count(F.lit(1)).alias("m"))
    return confirmed.where(F.col("m") == F.col("n")).select("load_id", "original_load_id")
