"""Session settings and the shared work folder.

Jobs that materialise intermediate results (checkpoints, saved model tables,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor. Without that
setting they use a folder inside the warehouse, which is shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE coalesces small shuffles and splits skewed
# join partitions at run time; the session zone only affects how timestamps
# are displayed, since dates are computed in UTC explicitly.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str = "tickerlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or one inside the warehouse where it is unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    root = root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the shared checkpoint folder that no other run uses; writers create it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tickerlake-{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors, but it computes ``df``
    once instead of twice, and the planner knows the size of what it reads.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
