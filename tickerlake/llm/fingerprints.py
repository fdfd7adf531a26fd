"""Document fingerprints by locally consistent parsing.

A text's characters are grouped into short phrases, phrases into longer ones,
and so on. Where a phrase ends is decided by deterministic coin tossing, which
looks only at a few neighbouring symbols, and each phrase is named by a hash of
its content. Two texts that share a passage therefore share the names of the
phrases inside it, wherever the passage stands.

One level of parsing takes three steps:

1. A run of one repeated symbol becomes a single symbol.
2. Each symbol's label becomes the lowest bit in which it differs from its left
   neighbour, together with that bit's value. Neighbours keep different labels,
   and after ``TOSSES`` rounds labels are below eight.
3. A phrase starts at every label greater than both neighbours'.

A fingerprint samples the phrase names of each level: names are dealt into
``BINS`` bins, and each bin keeps eight bits of its smallest name.
``likeness`` estimates the share of phrases that two texts have in common, on
the highest level on which both have enough phrases.

Defined results: a NULL text counts as empty; empty texts are alike with
likeness 1, an empty and another text with 0. Equal texts have equal fingerprints, so
repeated rows do too. An empty table gives an empty result. Texts are parsed whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

LEVELS = 4
BINS = 64
TOSSES = 3
# Bins that both texts must fill for a level to be compared.
ENOUGH = 16
# Characters parsed at once; short texts are parsed together.
CHUNK = 100_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_ONE = np.uint64(1)
# Odd multipliers by position in a phrase; far more than a phrase has symbols.
_PLACES = np.random.default_rng(1).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + _ONE


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _SPREAD
    return (x ^ x >> _SHIFT) * _SPREAD


def _runs_joined(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = np.ones(len(symbols), bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    if len(at) == len(symbols):
        return symbols, owner
    length = np.diff(at, append=len(symbols)).astype(np.uint64)
    kept = symbols[at].astype(np.uint64)
    return np.where(length > 1, _mixed(kept + length * _SPREAD), kept), owner[at]


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    labels = symbols
    for _ in range(TOSSES):
        left = np.empty_like(labels)
        left[1:] = labels[:-1]
        left[first] = ~labels[first]
        left ^= labels
        lowest = left & -left
        bit = np.bitwise_count(lowest - lowest.dtype.type(1))
        labels = bit * np.uint8(2) + ((labels & lowest) != 0)
    return labels.view(np.int8)


def parse(symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups the symbols of each text into phrases; returns the phrases' names and texts.

    ``owner`` numbers the text of each symbol, in ascending order.
    """
    symbols, owner = _runs_joined(symbols, owner)
    edge = np.flatnonzero(owner[1:] != owner[:-1]) + 1
    first = np.concatenate([[0], edge])
    labels = _labels(symbols, first)
    left, right = np.full(len(labels), -1, np.int8), np.full(len(labels), -1, np.int8)
    left[1:], right[:-1] = labels[:-1], labels[1:]
    left[first] = -1
    right[edge - 1] = -1
    starts = (labels > left) & (labels > right)
    starts[first] = True
    at = np.flatnonzero(starts)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(at, append=len(symbols)))
    return _mixed(np.add.reduceat(_mixed(symbols) * _PLACES[place & 63], at)), owner[at]


def fingerprints(texts: Sequence[str]) -> np.ndarray:
    """One row of ``LEVELS * BINS`` bytes for each text; 0 marks an empty bin."""
    out = np.zeros((len(texts), LEVELS, BINS), np.uint8)
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHUNK or end == len(texts):
            _sample(texts[start:end], out[start:end])
            start, size = end, 0
    return out.reshape(len(texts), LEVELS * BINS)


def _sample(texts: Sequence[str], out: np.ndarray) -> None:
    raw = "".join(texts).encode("utf-32-le", "surrogatepass")
    symbols = np.frombuffer(raw, "<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in texts])
    if not len(symbols):
        return
    none = np.uint64(np.iinfo(np.uint64).max)
    for level in range(LEVELS):
        symbols, owner = parse(symbols, owner)
        least = np.full(len(texts) * BINS, none)
        np.minimum.at(least, owner * BINS + (symbols % np.uint64(BINS)).astype(np.int64), symbols)
        kept = (_mixed(least) % np.uint64(255)).astype(np.uint8) + np.uint8(1)
        out[:, level] = np.where(least == none, 0, kept).reshape(len(texts), BINS)


def likeness_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases of the fingerprints in each row of ``a`` and ``b``."""
    a, b = a.reshape(-1, LEVELS, BINS), b.reshape(-1, LEVELS, BINS)
    equal = ((a == b) & (a > 0)).sum(axis=2)
    either = ((a > 0) | (b > 0)).sum(axis=2)
    enough = np.minimum((a > 0).sum(axis=2), (b > 0).sum(axis=2)) >= ENOUGH
    level = np.where(enough.any(axis=1), LEVELS - 1 - enough[:, ::-1].argmax(axis=1), 0)
    row = np.arange(len(a))
    share = equal[row, level] / np.maximum(1, either[row, level])
    # One in 255 different names agrees by chance.
    share = np.maximum(0, (share - 1 / 255) / (1 - 1 / 255))
    return np.where((a == b).all(axis=(1, 2)), 1.0, share)


def add_fingerprint(documents: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """All columns of ``documents``, and the fingerprint of ``text_column`` in hexadecimal as ``name``.

    A column of ``documents`` with this name is replaced.
    """
    position = documents.columns.index(text_column)
    rest = [i for i, column in enumerate(documents.columns) if column != name]
    schema = StructType([*(documents.schema.fields[i] for i in rest), StructField(name, StringType())])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _hex(fingerprints([text or "" for text in batch.column(position).to_pylist()]))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in rest), found], schema.names)

    return documents.mapInArrow(added, schema)


def _hex(found: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in found], pa.string())


def compare_texts(rows: DataFrame, text_column: str, others: Sequence[str]) -> DataFrame:
    """Fingerprints of several texts of each row, and how like the first text the others are, in one step.

    Each text column gives way to its fingerprint ``<column>_fingerprint``, and each of ``others`` also to
    ``<column>_likeness``. Columns of ``rows`` with these names are replaced. A text that stands in several
    places of a batch is parsed once.
    """
    texts = [text_column, *others]
    new = [f"{name}_fingerprint" for name in texts] + [f"{name}_likeness" for name in others]
    places = [rows.columns.index(name) for name in texts]
    rest = [i for i, name in enumerate(rows.columns) if i not in places and name not in new]
    added = [StructField(name, StringType() if i < len(texts) else DoubleType()) for i, name in enumerate(new)]
    schema = StructType([*(rows.schema.fields[i] for i in rest), *added])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, int] = {}
            at = [[seen.setdefault(text or "", len(seen)) for text in batch.column(i).to_pylist()] for i in places]
            found = fingerprints(list(seen))
            likenesses = [pa.array(likeness_of(found[at[0]], found[other])) for other in at[1:]]
            columns = [*(batch.column(i) for i in rest), *(_hex(found[column]) for column in at), *likenesses]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(compared, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Likeness of two fingerprint columns, 0 to 1."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1) for x in (a, b)]
        return pd.Series(likeness_of(*rows))

    return compared(a, b)
