"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture. Its repetition rate is the
number of rows it should have divided by the number it has. Each document is
repeated as often as a Poisson distribution with that mean says, inverted at a
number between 0 and 1 that a seeded hash of its id and text gives. Documents
of sources with too few rows thus come several times, those of sources with too
many come seldom, and a rerun repeats the same documents. The copies are then
shuffled over the whole output.

Defined results: a NULL source is a source of its own. Sources without a target
weight get none of the output. Rows repeated in the input are drawn together.
NULL ids and texts are ordinary values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.source_joins import join_by_source

def tempered_weights(documents: DataFrame, exponent: float = 0.5, source_column: str = "source") -> DataFrame:
    """Target weights by size to the power ``exponent``: small sources get more than their share."""
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.select("source", F.pow("n", F.lit(exponent)).alias("weight"))


def weights_frame(documents: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    return documents.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")


def repetition_rates(documents: DataFrame, weights: DataFrame, size: float = 1.0, source_column: str = "source") -> DataFrame:
    """``source``, its mean repetitions ``rate``, for an output of ``size`` times the input's rows."""
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    joined = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    rates = joined.select("s.source", "n", F.greatest("weight", F.lit(0.0)).alias("weight"))
    rows, everything = documents.count(), rates.agg(F.sum("weight")).first()[0]
    return rates.select("source", (F.col("weight") * (size * rows / (everything or 1.0)) / F.col("n")).alias("rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest k at which the Poisson distribution function with mean ``rate`` exceeds ``uniform``.

    The terms are summed as logarithms, so that large means do not underflow. The sum ends
    twelve standard deviations above the mean, beyond which no double below 1 lies.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0).alias("k"), F.lit(0.0).alias("log_term"), F.lit(0.0).alias("total"))

    def step(state: Column, k: Column) -> Column:
        log_term = F.when(k == 0, -rate).otherwise(state["log_term"] + F.log(rate) - F.log(k.cast("double")))
        total = state["total"] + F.exp(log_term)
        # k counts the values whose distribution function is not above the uniform number.
        return F.struct(
            (state["k"] + (total <= uniform).cast("int")).alias("k"), log_term.alias("log_term"), total.alias("total")
        )

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, step)["k"]).otherwise(0)


def hashed_uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that the seed and the columns' values decide."""
    # The high bits that a double holds exactly.
    high = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return high.cast("double") / F.lit(float(1 << 53))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    seed: int = 0,
    size: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """The mixture: every column of ``documents`` and ``__copy`` (from 0), in random order.

    ``weights`` has ``source`` and ``weight``; ``size`` is the output's expected rows as a multiple
    of the input's.
    """
    rates = repetition_rates(documents, weights, size, source_column)
    drawn = join_by_source(documents, rates.withColumnRenamed("rate", "__rate"), source_column)
    copies = poisson_count(F.col("__rate"), hashed_uniform(seed, id_column, text_column))
    drawn = drawn.withColumn("__copies", copies).where("__copies > 0")
    drawn = drawn.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    place = F.xxhash64(F.lit(seed + 1), F.col("__copy"), id_column, text_column)
    # Random places deal the rows to random partitions and order them there.
    drawn = drawn.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
    return drawn.select(*documents.columns, "__copy")
