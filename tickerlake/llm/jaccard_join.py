"""N-gram Jaccard self-join with Bayesian candidate pruning.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.

1. Texts with equal shingle sets become one text with a number of copies.
2. Texts that agree on all MinHash values of some band are candidates.
3. Within a band's bucket, MinHash values are compared some at a time. After each
   step, pairs are dropped when the posterior probability that they reach the
   threshold, given the agreements so far, is below ``TOLERANCE``.
4. The pairs left connect texts into groups. Within a group, shared shingles are
   counted exactly.

No step emits the pairs of a group. Comparisons run over matrices in blocks of
bounded size and return, for each text, its number of links and the smallest text
it is connected with. Counting the links of n different but similar texts takes
time in proportion to n squared, spread over tasks; copies take none.

Defined results: words are lower-cased and separated by white space. A text of
one to four words has one shingle. NULL and empty texts have none and count as
copies of each other. Rows without an id are left out. Repeated rows count as
copies. Where rows with one id hold different texts, all have a row in the result,
with the links of one of these texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.group_blocks import Columns, compare_in_blocks
from tickerlake.llm.word_hashes import HALF, SPREAD, word_hashes
from tickerlake.session import saved

WORDS = 5
THRESHOLD = 0.8
# Two texts at the threshold miss all bands with a probability of 6 in 100,000.
BANDS, BAND_VALUES = 32, 6
# MinHash values compared before each pruning step.
STEP = 32
TOLERANCE = 1e-6
BLOCK_TEXTS = 1000
# Shingles of a block, for groups of long texts.
BLOCK_SHINGLES = 2_000_000
# Bits that mark which texts to compare exactly: 16 MB.
BITMAP_BITS = 1 << 27

_VALUES = BANDS * BAND_VALUES
_RANDOM = np.random.default_rng(5)
_FACTORS = (_RANDOM.integers(0, 1 << 31, (_VALUES, 1)) * 2 + 1).astype(np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_PLACES = _RANDOM.integers(0, 1 << 63, BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, (_VALUES, 1)).astype(np.uint32)


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted distinct hashes of the runs of ``WORDS`` words, from the hashes of all words."""
    n = max(1, len(words) - WORDS + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for part in range(min(WORDS, len(words))):
        total += words[part : part + n] * _PLACES[part]
    return np.unique((total ^ total >> HALF) * SPREAD)


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(_VALUES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low), 1024):
        least = np.minimum(least, (low[start : start + 1024] * _FACTORS + _OFFSETS).min(axis=1))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    values = least.astype(np.uint64).reshape(BANDS, BAND_VALUES) + np.arange(BANDS, dtype=np.uint64)[:, None]
    keys = ((values * SPREAD ^ HALF) * _BAND_PLACES).sum(axis=1)
    return ((keys ^ keys >> HALF) * SPREAD).view(np.int64)


@cache
def needed_agreements(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """The fewest agreements among ``compared`` values with which a pair stays.

    The prior of the similarity is uniform. One byte of each value is compared, which also
    agrees by chance once in 256.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    agree = similarity + (1 - similarity) / 256
    for count in range(compared + 1):
        logs = count * np.log(agree) + (compared - count) * np.log1p(-agree)
        weight = np.exp(logs - logs.max())
        if weight[similarity >= threshold].sum() >= tolerance * weight.sum():
            return count
    return compared


def likely_pairs(signatures: np.ndarray, block: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that survive every pruning step; with ``block``, only pairs of different blocks."""
    agree = np.zeros((len(signatures), len(signatures)), np.uint8)
    if len(signatures) < 64:
        agree += (signatures[:, None, :STEP] == signatures[:, :STEP]).sum(axis=2, dtype=np.uint8)
    else:
        for value in signatures[:, :STEP].T:
            agree += value[:, None] == value
    first = np.triu(agree >= needed_agreements(STEP), 1)
    if block is not None:
        first &= block[:, None] != block
    a, b = np.nonzero(first)
    count = agree[a, b].astype(int)
    for start in range(STEP, _VALUES, STEP):
        stop = min(start + STEP, _VALUES)
        count += (signatures[a, start:stop] == signatures[b, start:stop]).sum(axis=1)
        keep = count >= needed_agreements(stop)
        a, b, count = a[keep], b[keep], count[keep]
    return a, b


def smallest_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one it is connected with by the edges ``a``-``b``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def shared_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, value = owner[count[value] > 1], value[count[value] > 1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    if not len(owner):
        return common
    # Shingles found in the same sets count as one with a weight; copies share most of theirs.
    marks = np.random.default_rng(len(sets)).integers(0, 1 << 63, len(sets), np.uint64)
    pattern = np.zeros(len(count), np.uint64)
    np.add.at(pattern, value, marks[owner])
    used = np.flatnonzero(count > 1)
    _, example, weight = np.unique(pattern[used], return_index=True, return_counts=True)
    column = np.full(len(count), -1)
    column[used[example]] = np.arange(len(example))
    owner, column = owner[column[value] >= 0], column[value][column[value] >= 0]
    for start in range(0, len(weight), 4096):
        here = (column >= start) & (column < start + 4096)
        part = np.zeros((len(sets), min(4096, len(weight) - start)), np.float32)
        part[owner[here], column[here] - start] = 1
        common += (part * weight[start : start + 4096]) @ part.T
    return common


def connect_likely(bucket: Columns, across: bool) -> Columns:
    """Edges that connect the texts of a bucket as its likely pairs do."""
    ids = bucket["id"]
    signatures = np.frombuffer(b"".join(bucket["signature"]), np.uint8).reshape(len(ids), _VALUES)
    root = ids[smallest_connected(len(ids), *likely_pairs(signatures, bucket["block"] if across else None))]
    return {"a": ids[root != ids], "b": root[root != ids]}


def count_links(group: Columns, across: bool) -> Columns:
    """Each text's exact number of linked documents and the smallest text it is connected with."""
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    common, size = shared_shingles(sets).astype(float), np.array([len(s) for s in sets])
    linked = common * (1 + THRESHOLD) >= THRESHOLD * (size[:, None] + size) - 1e-6
    np.fill_diagonal(linked, False)
    if across:
        linked &= group["block"][:, None] != group["block"]
    ids = group["id"]
    root = ids[smallest_connected(len(ids), *np.nonzero(linked))]
    return {"id": ids, "root": root, "links": linked @ group["copies"], "blocks": group["blocks"]}


def _signed(rows: DataFrame) -> DataFrame:
    """For each row: digest and size of its shingle set, band keys, and a byte of each MinHash value."""

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, keys, signatures = [], [], [], []
            for text in batch.column(1):
                found = shingles(word_hashes(text.as_py().lower(), True))
                least = min_hashes(found)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                sizes.append(len(found))
                keys.append(band_keys(least) if len(found) else least[:0].astype(np.int64))
                signatures.append((least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes())
            columns = [
                batch.column(0),
                pa.array(digests, pa.binary()),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
                pa.array(signatures, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "size", "bands", "signature"])

    return rows.mapInArrow(signed, "id long, digest binary, size long, bands array<long>, signature binary")


def _shingles_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the rows whose id is in ``ids``, and of few others.

    A bitmap of fixed size, with a bit for each hashed id, goes to every task. So the texts of
    other rows are neither parsed nor shuffled. Two ids can share a bit; a join drops such rows.
    """

    def slot() -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(BITMAP_BITS))

    words = ids.select(slot().alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS >> 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            kept = batch.filter(pa.array(shared.value[slots >> 6] >> (slots & 63) & 1 == 1))
            sets = [shingles(word_hashes(text.as_py().lower(), True)).tobytes() for text in kept.column(1)]
            yield pa.RecordBatch.from_arrays([kept.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return rows.select("id", "text", slot().alias("slot")).mapInArrow(found, "id long, shingles binary")


def join_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id, ``class_id``, ``links`` and ``copy_of``.

    Documents connected by links have one ``class_id``, their smallest id. ``links`` counts the
    other documents similar to this one. ``copy_of`` is the smallest id with the same shingles.
    """
    rows = documents.where(F.col(id_column).isNotNull())
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    signed = saved(_signed(rows), "signatures")
    texts = signed.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ("size", "bands", "signature")],
    )
    texts = saved(texts, "texts")

    members = texts.select("id", F.explode("bands").alias("group"))
    buckets = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("ids")
    )
    # Bands in which the same texts meet need one comparison.
    buckets = buckets.where("n > 1").groupBy("n", "first", "ids").agg(F.min("group").alias("group"))
    buckets = buckets.select("group", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"))
    candidates = members.join(buckets, "group").join(texts.select("id", "signature"), "id")
    candidates = saved(candidates, "candidates")
    likely = compare_in_blocks(candidates, connect_likely, "a long, b long", BLOCK_TEXTS)
    groups = connected_components(likely).select("id", F.col("component").alias("group"))

    sized = groups.join(texts.select("id", "copies", "size"), "id")
    sized = saved(sized, "groups")
    blocks = sized.groupBy("group").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    similar = _shingles_of(rows, sized).dropDuplicates(["id"]).join(sized.join(blocks, "group").drop("size"), "id")
    similar = saved(similar, "similar")
    counted = compare_in_blocks(similar, count_links, "id long, root long, links long, blocks long", BLOCK_TEXTS)
    counted = saved(counted, "links")

    whole = counted.where("blocks = 1").select("id", F.col("root").alias("class_id"))
    parts = connected_components(counted.where("blocks > 1").select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = whole.union(parts)
    links = counted.groupBy("id").agg(F.sum("links").alias("more"))
    described = texts.select("digest", "id", "copies").join(classes, "id", "left").join(links, "id", "left")
    described = described.select(
        "digest",
        F.coalesce("class_id", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("links"),
        F.col("id").alias("copy_of"),
    )
    return signed.select(F.col("id").alias(id_column), "digest").join(described, "digest").drop("digest")
