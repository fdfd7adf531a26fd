"""Streaming readers of the landed tables.

A landing folder is read as a file stream; ``file_glob`` names the
file or folder of one table when several tables land in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob and not set(file_glob) & set("*?[{"):
        # A path with a pattern is listed anew for each batch, and finds a file or a folder of part files.
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(f"{folder}/{file_glob}" if file_glob else folder)


def stream_price_snapshots(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw snapshot landings as a stream."""
    return stream_parquet(spark, folder, schemas.RAW_SCHEMA, file_glob, max_files_per_trigger)


def stream_market_responses(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Market response landings as a stream."""
    return stream_parquet(spark, folder, schemas.MARKET_RESPONSES_SCHEMA, file_glob, max_files_per_trigger)
