"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are equal, with the
smallest such period, and which no neighbouring word extends. Runs are found in a suffix array
with common prefix lengths, without building a suffix tree:

1. Suffixes are sorted by prefix doubling. The ranks of each doubling are kept, so any two places
   of a text can be compared over any length in a few look-ups.
2. Suffixes that share their first ``d`` words lie side by side. Where two of them start ``d``
   words apart and differ right after, a square (a phrase of ``d`` words, twice) ends there. For
   each such interval of the array only the suffixes outside its largest part are tried, at ``i + d``
   and ``i - d``.
3. Each square is moved to the left as long as it stays a square, which gives the run it ends.

Defined results: a NULL text counts as empty. Texts without runs and empty texts have an empty
list, and their words are all kept. Every row gives one row, repeated rows too. Texts are
searched whole; the memory needed grows with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

RUN_FIELDS = ["start", "length", "period"]
# Words searched at once; short texts are taken together.
CHUNK = 50_000


class SuffixArray:
    """Sorted suffixes of several texts. Suffixes of different texts never share a word."""

    def __init__(self, words: np.ndarray, owner: np.ndarray):
        """``words`` numbers the words, ``owner`` the texts in ascending order."""
        n = len(words)
        places = np.arange(n, dtype=np.int32)
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        self.starts = np.repeat(edges[:-1], np.diff(edges))
        ends = np.repeat(edges[1:], np.diff(edges))
        key = owner.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
        order = np.argsort(key, kind="stable").astype(np.int32)
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.full(n + 1, -1, np.int32)
        rank[order] = np.maximum.accumulate(np.where(new, places, 0))
        self.levels, width = [rank], 1
        while True:
            open_slots = np.flatnonzero(~(new & np.append(new[1:], True)))
            if not len(open_slots):
                break
            at = order[open_slots]
            follow = at.astype(np.int64) + width
            second = np.where(follow < ends[at], rank[np.minimum(follow, n)], -1)
            key = rank[at].astype(np.int64) * (n + 1) + second + 1
            by = np.argsort(key, kind="stable")
            order[open_slots] = at[by]
            # A group of equal suffixes keeps its slots, so its first slot starts a group again.
            new[open_slots] = np.diff(key[by], prepend=-1) != 0
            rank = rank.copy()
            rank[order[open_slots]] = np.maximum.accumulate(np.where(new, places, 0))[open_slots]
            self.levels.append(rank)
            width *= 2
        self.order, self.rank = order, rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and from ``b`` on, two places of one text."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            length += (self.levels[k][a + length] == self.levels[k][b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that end before ``a`` and before ``b``, with ``a`` before ``b`` in one text."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            to = a - length - (1 << k)
            inside = to >= self.starts[a]
            same = self.levels[k][np.where(inside, to, 0)] == self.levels[k][np.where(inside, to + b - a, 0)]
            length += (inside & same).astype(np.int64) << k
        return length


def _smaller_parts(depths: Sequence[int]) -> np.ndarray:
    """For each interval of suffixes with a common prefix, all its parts but the largest.

    ``depths[k]`` is the common length of the suffixes in slots ``k`` and ``k + 1``; the last is 0.
    Rows: first and end slot of the part, first and end slot of its interval, and common length.
    """
    found: list[int] = []
    opened: list[list[int]] = []
    for slot, depth in enumerate(depths, 1):
        first = slot - 1
        while opened and opened[-1][0] > depth:
            common, *bounds = opened.pop()
            first = bounds[0]
            bounds.append(slot)
            largest = max(range(len(bounds) - 1), key=lambda i: bounds[i + 1] - bounds[i]) if len(bounds) > 3 else int(
                bounds[2] - bounds[1] > bounds[1] - bounds[0]
            )
            for i in range(len(bounds) - 1):
                if i != largest:
                    found += bounds[i], bounds[i + 1], first, slot, common
        if opened and opened[-1][0] == depth:
            opened[-1].append(slot)
        elif depth:
            opened.append([depth, first, slot])
    return np.array(found, np.int64).reshape(-1, 5).T


def find_runs(words: np.ndarray, owner: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> np.ndarray:
    """Start (a place in ``words``), length and period of each run, ordered by start and period.

    Runs shorter than ``least_length`` words or ``least_repeats`` periods are left out.
    """
    n = len(words)
    if not n:
        return np.zeros((0, 3), np.int64)
    suffixes = SuffixArray(words, owner)
    order, rank = suffixes.order.astype(np.int64), suffixes.rank
    depths = np.append(suffixes.common(order[:-1], order[1:]), 0)
    low, high, first, end, depth = _smaller_parts(depths.tolist())
    sizes = high - low
    part = np.repeat(np.arange(len(sizes)), sizes)
    at = order[low[part] + np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    squares = []
    for step in (depth[part], -depth[part]):
        other = at + step
        slot = rank[np.where((other >= 0) & (other < n), other, n)]
        inside = (slot >= first[part]) & (slot < end[part]) & ~((slot >= low[part]) & (slot < high[part]))
        squares.append(np.stack([np.minimum(at, other)[inside], np.abs(step)[inside]]))
    start, period = np.unique(np.concatenate(squares, axis=1), axis=1)
    end = start + 2 * period
    start = start - suffixes.common_before(start, start + period)
    long_enough = end - start >= np.maximum(least_length, least_repeats * period)
    start, end, period = start[long_enough], end[long_enough], period[long_enough]
    # The same stretch also repeats with multiples of its period.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    runs = np.stack([start, end - start, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: Sequence[list[bytes]], least_length: int, least_repeats: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without repetitions, joined by spaces."""
    sizes = np.array([len(words) for words in texts])
    flat = np.empty(sizes.sum(), object)
    flat[:] = [word for words in texts for word in words]
    runs = find_runs(pd.factorize(flat)[0], np.repeat(np.arange(len(texts)), sizes), least_length, least_repeats)
    first = np.cumsum(sizes) - sizes
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(flat)))
    for i, words in enumerate(texts):
        own = runs[cuts[i] : cuts[i + 1]] - [first[i], 0, 0]
        if len(own):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield own, b" ".join(words)


def add_runs(
    documents: DataFrame,
    text_column: str = "text",
    runs: str = "runs",
    collapsed: str = "collapsed",
    least_length: int = 6,
    least_repeats: int = 4,
) -> DataFrame:
    """``documents`` with the list of runs in place of the text, and the text in which each run is said once.

    Words are parted by ASCII white space. ``runs`` is ordered by start (counted in words from 0) and period;
    ``collapsed`` drops every word that lies behind the first period of a run. A column of ``documents`` that has
    one of these two names is replaced.
    """
    position = documents.columns.index(text_column)
    rest = [i for i, name in enumerate(documents.columns) if i != position and name not in (runs, collapsed)]
    run_list = ArrayType(StructType([StructField(name, LongType()) for name in RUN_FIELDS]))
    new = [StructField(runs, run_list), StructField(collapsed, StringType())]
    schema = StructType([*(documents.schema.fields[i] for i in rest), *new])
    fields = [pa.field(name, pa.int64()) for name in RUN_FIELDS]

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = size = 0
            texts: list[list[bytes]] = []
            for end, text in enumerate(batch.column(position), 1):
                # Bytes are split at ASCII white space alone.
                texts.append(text.as_buffer().to_pybytes().split() if text.is_valid else [])
                size += len(texts[-1])
                if size >= CHUNK or end == len(batch):
                    found, short = zip(*_searched(texts, least_length, least_repeats))
                    bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                    columns = [pa.array(column, pa.int64()) for column in np.concatenate(found).T]
                    lists = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, fields=fields))
                    kept = [batch.column(i).slice(start, end - start) for i in rest]
                    texts_out = pa.array(short, pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([*kept, lists, texts_out], schema.names)
                    texts, start, size = [], end, 0

    return documents.mapInArrow(searched, schema)
