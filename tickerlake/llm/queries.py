"""Runnable text jobs over a folder of corpus tables, one function for each operator.

``folder`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Each job reads
its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.byte_bpe import default_rank_file, encode_documents
from tickerlake.llm.conversation_trie import build_trie
from tickerlake.llm.fingerprints import compare_texts
from tickerlake.llm.jaccard_join import join_similar
from tickerlake.llm.license_scan import find_licenses
from tickerlake.llm.mixing import mix_sources, tempered_weights
from tickerlake.llm.periodic_runs import RUN_FIELDS, add_runs
from tickerlake.llm.personal_data import KINDS, find_personal_data, fit_field
from tickerlake.llm.quality import score_quality, train_quality
from tickerlake.llm.sharding import shard_rows
from tickerlake.llm.toxicity import calibrate_thresholds, flag, score_toxicity, train_toxicity
from tickerlake.llm.url_filter import judge_urls
from tickerlake.llm.vector_search import search_top_k
from tickerlake.session import saved

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
QUALITY_LIMIT = 0.7
TOXICITY_LIMIT = 0.3
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, whose labels no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by the longest rule that fits its url."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to."""
    return encode_documents(_table(spark, folder, "documents"), default_rank_file(), keep_ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, 0 to 1."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = score_quality(documents.select("doc_id", "text"), train_quality(documents, labels.where(~held_out())))
    predicted = (F.col("score") >= QUALITY_LIMIT).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, 0 to 1; ``flagged`` applies the threshold of the document's language."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learned = labels.where(~held_out())
    # Thresholds are set on labelled texts that the network has not seen.
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("threshold")), F.lit(5)) == 0
    model = train_toxicity(documents, learned.where(~unseen))
    # Every text is scored once; what is joined afterwards are scores.
    scored = saved(score_toxicity(documents.select("doc_id", "lang", "text"), model), "toxicity")
    known = scored.join(learned.where(unseen).select("doc_id", "toxic"), "doc_id")
    predicted = (F.col("score") >= TOXICITY_LIMIT).cast("int").alias("predicted")
    flagged = flag(scored, calibrate_thresholds(known, TOXICITY_LIMIT), TOXICITY_LIMIT)
    return flagged.select("doc_id", held_out().alias("held_out"), "score", predicted, "flagged")


def edited_likeness(rows: DataFrame) -> DataFrame:
    """Fingerprints of each ``text`` and its ``edited`` form, and how like the text this form and the ``next`` text are."""
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
    found = compare_texts(rows, "text", ["edited", "next"])
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        F.col("text_fingerprint").alias("fingerprint"), "edited_fingerprint",
        F.col("edited_likeness").alias("near_edited"), F.col("next_likeness").alias("near_next"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the patterns' finds, and all spans."""
    documents = _table(spark, folder, "documents")
    found = find_personal_data(documents, fit_field(documents))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a mixture that favours small sources, by the square root of their size."""
    documents = _table(spark, folder, "documents")
    mixed = mix_sources(documents, tempered_weights(documents))
    return mixed.withColumnRenamed("__copy", "copy")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document and its number of links."""
    return join_similar(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors of every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return search_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for each document, such that every shard has the sources' proportions."""
    placed = shard_rows(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repetitions(documents: DataFrame) -> DataFrame:
    """The runs of each document: their number, the one with most repeats, and digests of all runs and of the text without them."""
    found = add_runs(documents.select("doc_id", "text"))
    # Of equally many repeats, the smallest start, then period, counts.
    ranked = F.transform(
        "runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("top", F.array_max(ranked)["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"top.{name}").alias(name) for name in RUN_FIELDS],
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document: where phrases stand word for word, and the labels of these and of similar blocks."""
    found = find_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places")["start"].alias("first_word"),
        F.array_max("places")["start"].alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def conversation_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of the conversations, with the tokens (words) that caching shared openings saves."""
    return build_trie(turns, conversations).withColumnRenamed("saved_words", "saved_tokens")
