"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.word_hashes import word_hashes
from tickerlake.session import saved

# Bytes of word hashes that a sample holds at most, eight for each word.
MAX_BYTES = 1 << 29
# Range of the hash that picks the sample.
SLOTS = 1 << 30


def collect_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_texts: int, lower_case: bool = False
) -> tuple[list[np.ndarray], list[int]]:
    """Word hashes and labels of about ``max_texts`` labelled texts, in an order that only their ids decide.

    Rows whose id or label is NULL are left out. With no more labelled rows than ``max_texts``,
    all are taken; otherwise a hash of the id picks them, so every run fits the same texts.
    The sample ends before the text with which it would hold more than ``MAX_BYTES``.
    """
    marks = labels.where(F.col(label_column).isin(0, 1) & F.col("doc_id").isNotNull())
    marks = marks.groupBy("doc_id").agg(F.max(label_column).alias("mark"))
    slot = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(SLOTS))
    share = min(1.0, max_texts / max(1, marks.count()))
    # The chosen ids are about max_texts at most, so they can go to every executor.
    marks = F.broadcast(marks.withColumn("slot", slot).where(F.col("slot") < int(share * SLOTS)))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(marks, "doc_id")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            words = [word_hashes(text.lower() if lower_case else text).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), batch.column("mark"), pa.array(words, pa.binary())], ["slot", "mark", "words"]
            )

    found = rows.select("slot", F.col("mark").cast("int").alias("mark"), "text").mapInArrow(
        hashed, "slot long, mark int, words binary"
    )
    found = saved(found, "sample")
    sizes = found.select("slot", F.length("words").alias("size")).toArrow()
    slots = sizes["slot"].to_numpy()
    order = np.argsort(slots, kind="stable")
    beyond = order[np.cumsum(sizes["size"].to_numpy()[order], dtype=np.int64) > MAX_BYTES]
    if len(beyond):
        found = found.where(F.col("slot") < int(slots[beyond[0]]))
    table = found.toArrow()
    order = np.lexsort((table["mark"].to_numpy(), table["slot"].to_numpy()))
    # The arrays share the table's memory.
    texts = [np.frombuffer(text.as_buffer(), np.uint64) for text in table["words"]]
    return [texts[i] for i in order], table["mark"].to_numpy()[order].tolist()
