"""Finds license notices: an exact set-similarity join of short text blocks with license phrases.

A block is a few consecutive words of a text. It meets a phrase when it holds at least ``threshold``
of the phrase's different words. Words are ordered by how often they occur in the whole corpus,
rarest first, and three filters leave few pairs to compare:

* prefix: a block and a phrase that share enough words share one among the first of each;
* length: a block with too few different words is out;
* position: from where the shared word stands, both must have enough words left.

Only words of the phrases can be shared, so each text is reduced to the places of these words before
anything is joined. All steps are Spark functions.

Defined results: a NULL text counts as empty. Texts without a notice have no labels and score 0.
Every row gives one row, repeated rows and NULL ids too. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.session import saved

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Runs of digits, lower-case letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def find_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.75,
    slack: int = 1,
    text_column: str = "text",
) -> DataFrame:
    """``documents`` with what the notices in each text say, in place of the text.

    ``phrases`` maps lower-case words, parted by spaces, to a label. A block for a phrase of n words is
    ``n + slack`` words long. The new columns replace columns of the same names:

    * ``n_words``;
    * ``places``: start (in words, from 0) and label of each place where a phrase stands word for word;
    * ``labels``: labels of these places and of all blocks that meet a phrase, sorted;
    * ``score``: the largest share of a phrase's words that a block holds, 0 if none meets its threshold.
    """
    new = ["n_words", "places", "labels", "score"]
    vocabulary = sorted({word for phrase in phrases for word in phrase.split(" ")})
    words = F.regexp_extract_all(F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER), F.lit(WORD), 0)
    others = [c for c in documents.columns if c not in (text_column, *new)]
    texts = documents.withColumn("words", words).select(F.struct(F.size("words").cast("long").alias("n_words"), *others).alias("row"), "words")
    hit = F.transform("words", lambda word, at: F.when(word.isin(vocabulary), F.struct(at.alias("at"), word.alias("word"))))
    texts = texts.select("row", F.filter(hit, F.isnotnull).alias("hits"))
    # The number of a row is fixed once it is written.
    texts = saved(texts.withColumn("id", F.monotonically_increasing_id()), "license-words")

    hits = texts.where(F.size("hits") > 0).select("id", F.inline("hits"))
    order = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    phrase_words = _phrase_words(documents.sparkSession, order, phrases, threshold)
    met = _meeting_blocks(_blocks(hits, order, phrases, slack), phrase_words, slack)
    found = met.groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct(F.col("at").cast("long").alias("start"), "label")))).alias("places"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    result = texts.drop("hits").join(found, "id", "left")
    return result.select(
        *[F.col("row")[c].alias(c) for c in [*others, "n_words"]],
        F.coalesce("places", F.expr("array()").cast(found.schema["places"].dataType)).alias("places"),
        F.coalesce("labels", F.expr("array()").cast("array<string>")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _rarest_first(word: Column, n: Column) -> Column:
    return F.struct(n.alias("n"), word.alias("word"))


def _blocks(hits: DataFrame, order: DataFrame, phrases: Mapping[str, str], slack: int) -> DataFrame:
    """One block from each hit on: ``at``, its ``hits`` in text order and its different ``words``, rarest first."""
    longest = max(len(phrase.split(" ")) for phrase in phrases) + slack
    ahead = Window.partitionBy("id").orderBy("at").rangeBetween(0, longest - 1)
    # The order has one row for each word of the phrases.
    ranked = hits.join(F.broadcast(order), "word")
    blocks = ranked.withColumn("hits", F.collect_list(F.struct("at", "word", "n")).over(ahead))
    words = F.array_sort(F.array_distinct(F.transform("hits", lambda h: _rarest_first(h["word"], h["n"]))))
    return blocks.select("id", "at", "hits", F.transform(words, lambda w: w["word"]).alias("words"))


def _phrase_words(spark: SparkSession, order: DataFrame, phrases: Mapping[str, str], threshold: float) -> DataFrame:
    """The phrases' different words with their ``place`` (from 1, rarest first), up to the end of the prefix."""
    rows = []
    for phrase, label in phrases.items():
        words = sorted(set(phrase.split(" ")))
        # Rounding errors must not lift a product such as 0.28 * 25 past a whole number.
        need = max(1, math.ceil(threshold * len(words) - 1e-9))
        values = {"label": label, "phrase": phrase.split(" "), "phrase_words": words, "size": len(words), "need": need}
        rows.append(F.struct(*[F.lit(value).alias(name) for name, value in values.items()]))
    table = spark.range(1).select(F.inline(F.array(*rows)))
    words = table.withColumn("word", F.explode("phrase_words")).join(order, "word", "left")
    by_rarity = Window.partitionBy("label", "phrase").orderBy(_rarest_first(F.col("word"), F.coalesce("n", F.lit(0))))
    return words.withColumn("place", F.row_number().over(by_rarity)).where("place <= size - need + 1").drop("n")


def _meeting_blocks(blocks: DataFrame, phrase_words: DataFrame, slack: int) -> DataFrame:
    """Blocks that meet a phrase: ``id``, ``at``, ``label``, ``share`` and whether the phrase stands there word for word."""
    size = F.size("words")
    shared = blocks.select("*", F.posexplode("words").alias("before", "word")).join(F.broadcast(phrase_words), "word")
    shared = shared.where((size >= F.col("need")) & (F.col("before") <= size - F.col("need")))
    left = F.least(size - F.col("before"), F.col("size") - F.col("place") + 1)
    # An earlier shared word is not counted by what is left, so at most place - 1 or before words come on top.
    shared = shared.where(left + F.least("before", F.col("place") - 1) >= F.col("need"))
    # A pair that shares several words of its prefixes is compared once.
    pairs = shared.dropDuplicates(["id", "at", "label", "phrase"])
    length = F.size("phrase")
    near = F.filter("hits", lambda h: h["at"] < F.col("at") + length + slack)
    common = F.size(F.array_intersect(F.transform(near, lambda h: h["word"]), "phrase_words"))
    start = F.slice("hits", F.lit(1), length)
    exact = (F.transform(start, lambda h: h["word"]) == F.col("phrase")) & (F.element_at(start, -1)["at"] == F.col("at") + length - 1)
    pairs = pairs.withColumn("common", common).where("common >= need")
    return pairs.select("id", "at", "label", (F.col("common") / F.col("size")).alias("share"), exact.alias("exact"))
