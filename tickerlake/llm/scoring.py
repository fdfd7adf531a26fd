"""Scoring whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def add_score(
    documents: DataFrame, score: Callable[[str], float], text_column: str, name: str, keep_text: bool
) -> DataFrame:
    """All columns of ``documents`` and ``score(text)`` as ``name``; a NULL text scores as an empty one.

    A column of ``documents`` with this name is replaced.
    """
    position = documents.columns.index(text_column)
    rest = [i for i, column in enumerate(documents.columns) if column != name and (keep_text or i != position)]
    schema = StructType([*(documents.schema.fields[i] for i in rest), StructField(name, DoubleType())])

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(text.as_py() or "") for text in batch.column(position)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), scores], schema.names)

    return documents.mapInArrow(scored, schema)
