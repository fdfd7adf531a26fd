"""Readers for the landed tables, always under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*schema.fieldNames())


def read_price_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The raw snapshot table: one row per coin per fetch, nine columns."""
    return _read(spark, folder, "price_snapshots", schemas.RAW_SCHEMA)


def read_market_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed market API responses, one row per landed file."""
    return _read(spark, folder, "market_responses", schemas.MARKET_RESPONSES_SCHEMA)


def read_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of newline-delimited JSON load files."""
    return _read(spark, folder, "snapshot_lines", schemas.SNAPSHOT_LINES_SCHEMA)


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Configured coin lists."""
    return _read(spark, folder, "watchlist", schemas.WATCHLIST_SCHEMA)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files under ``path``, one row per file, as a responses table.

    Each file holds one response body. The file's path identifies the
    response, and its modification time stands for both the request and the
    landing time. Files that landed are taken as successful (status 200), so
    validation rests on the body. A file holds one response of bounded size,
    so reading it whole is safe.
    """
    from pyspark.sql import functions as F

    files_df = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return files_df.select(
        F.xxhash64("file_path").alias("response_id"),
        F.lit(None).cast("string").alias("collector"),
        F.col("modified_at").alias("requested_at"),
        F.col("modified_at").alias("landed_at"),
        F.lit(200).alias("http_status"),
        "body",
    )


def read_load_files(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited JSON load files under ``path`` as a lines table.

    One row per line: ``load_id`` (a hash of the file path), 1-based
    ``line_no`` and ``line``. A load file holds one fetch, so it is split
    into lines in one task.
    """
    from pyspark.sql import functions as F

    whole = spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.col("_metadata.file_path")).alias("load_id"),
        F.split(F.regexp_replace("value", r"\n$", ""), "\n").alias("lines"),
    )
    exploded = whole.select("load_id", F.posexplode("lines").alias("pos", "line"))
    return exploded.select("load_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
