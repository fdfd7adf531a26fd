"""Sharding by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked there. A row's
rank divided by its source's size places it between 0 and 1, and sorting all
rows by that place interleaves the sources evenly. Cutting the sorted rows into
runs of equal length gives shards that each hold the sources in the proportions
of the whole, with row counts at most one apart.

Defined results: a NULL source is a source of its own. Rows repeated in the
input are ranked one after the other. An empty table gives no rows. NULL texts
have no bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.source_joins import join_by_source
from tickerlake.operators.numbering import number_rows


def shard_rows(
    documents: DataFrame,
    shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Id, ``source``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot`` of each row.

    Shards count from 0, slots from 0 within each shard.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("key", F.xxhash64(F.lit(seed), "id", "text_crc32"))
    order = [F.col(c).asc_nulls_first() for c in ("key", "id", "text_crc32", "size")]
    ranked = number_rows(rows, order, ["source"], "rank")
    sizes = ranked.groupBy("source").agg(F.max("rank").alias("__n"))
    placed = join_by_source(ranked, sizes, "source").withColumn("place", (F.col("rank") - 0.5) / F.col("__n"))
    order = [F.col("place").asc(), F.col("source").asc_nulls_first(), F.col("rank").asc()]
    total = ranked.count()
    return (
        number_rows(placed.drop("__n"), order)
        # Row p (from 0) goes to shard p * shards / total, whose first row is shard * total / shards, rounded up.
        .withColumn("shard", F.expr(f"cast((position - 1) * {shards} div {max(1, total)} as int)"))
        .withColumn("slot", F.expr(f"position - 1 - (shard * {total}L + {shards - 1}) div {shards}"))
        .select(F.col("id").alias(id_column), "source", "size", "text_crc32", "shard", "slot")
    )
