"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the documents that the stage before it kept, with the columns of ``documents``,
and works on all of them. ``run`` writes every stage's result as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.byte_bpe import default_rank_file, encode_documents
from tickerlake.llm.jaccard_join import join_similar
from tickerlake.llm.mixing import mix_sources, tempered_weights
from tickerlake.llm.personal_data import fit_field, redact
from tickerlake.llm.quality import score_quality, train_quality
from tickerlake.llm.queries import QUALITY_LIMIT
from tickerlake.session import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_quality(docs, labels)
    scored = score_quality(docs, model, name="__score", keep_text=True)
    return scored.where(F.col("__score") >= QUALITY_LIMIT).drop("__score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates keeps the document with the smallest id.

    Documents without an id stay, as do rows that repeat the kept document's id.
    """
    others = join_similar(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    redacted = redact(docs, fit_field(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that small sources get more than their share. Copies keep their id."""
    return mix_sources(docs, tempered_weights(docs)).drop("__copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, default_rank_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("personal data", redact_personal_data),
    ("mixture", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
