"""Small files that every executor reads from its own disk."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tickerlake.session import ensure_checkpoint_dir

CHUNK = 1 << 22


def publish_file(spark: SparkSession, purpose: str, content: bytes) -> str:
    """Writes ``content`` to the shared checkpoint folder and has Spark copy it to each executor.

    Returns the name under which ``SparkFiles.get`` finds the executor's copy.
    """
    name = f"{purpose}-{uuid.uuid4().hex}"
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        for start in range(0, len(content), CHUNK):
            out.write(bytearray(content[start : start + CHUNK]))
    finally:
        out.close()
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name
