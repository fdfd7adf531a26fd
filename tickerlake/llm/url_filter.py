"""URL filter over a memory-mapped, sorted array of rule digests.

A rule is a host followed by a path, such as ``example.net/en/``. It fits its
host and all subdomains when the url's path starts with the rule's path. The
rules' 64-bit xxhash digests are kept sorted in one file, next to the rules'
full strings. Spark derives the few rule strings that could fit a url (its host
suffixes joined with its path prefixes of the lengths that occur among the
rules) and their digests; tasks find these by vectorised binary search in the
mapped file and compare the full strings, so two strings with one digest are
never confused. The longest fitting rule decides.

Defined results: NULL urls and urls without ``://`` have an empty host and path
and fit no rule. A url that no rule fits gets ``allow``. Repeated rows each get
their row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.shared_files import publish_file

# Spark's xxhash64 function uses this seed.
SEED = 42
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(rule: str) -> int:
    return xxhash.xxh64_intdigest(rule.encode(), seed=SEED)


def pack_rules(rules: Mapping[str, str], digest=digest) -> bytes:
    """The index file: rule count, sorted digests, string offsets, verdicts (1: block), strings."""
    order = sorted((digest(rule), rule) for rule in rules)
    texts = [rule.encode() for _, rule in order]
    return b"".join(
        (
            np.array([len(order)], "<u8").tobytes(),
            np.array([key for key, _ in order], "<u8").tobytes(),
            np.cumsum([0, *map(len, texts)]).astype("<u8").tobytes(),
            np.array([rules[rule] == "block" for _, rule in order], "u1").tobytes(),
            *texts,
        )
    )


class RuleArray:
    """The mapped index file."""

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        n = int(data[:8].view("<u8")[0])
        self.keys = data[8 : 8 + 8 * n].view("<u8")
        self._ends = data[8 + 8 * n : 16 + 16 * n].view("<u8")
        self._block = data[16 + 16 * n : 16 + 17 * n]
        self._text = data[16 + 17 * n :]

    def find(self, keys: np.ndarray, text_at) -> Iterator[tuple[int, int]]:
        """(position in ``keys``, rule number) of each probe whose whole string is a rule."""
        first = np.searchsorted(self.keys, keys, "left")
        last = np.searchsorted(self.keys, keys, "right")
        for probe in np.flatnonzero(first < last):
            for rule in range(first[probe], last[probe]):
                if self.rule(rule) == text_at(int(probe)):
                    yield int(probe), rule

    def rule(self, number: int) -> str:
        return self._text[int(self._ends[number]) : int(self._ends[number + 1])].tobytes().decode()

    def verdict(self, number: int) -> str:
        return "block" if self._block[number] else "allow"


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Host, path, deciding rule (or NULL) and verdict of each url.

    ``rules`` maps rule strings to ``block`` or ``allow``.
    """
    name = publish_file(pages.sparkSession, "url-rules", pack_rules(rules))
    parts = [rule.partition("/") for rule in rules]
    depth = max((host.count(".") + 1 for host, _, _ in parts), default=0)
    lengths = sorted({len(slash + path) for _, slash, path in parts})

    url = F.coalesce(url_column, F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -k) for k in range(1, depth + 1)]))
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
    probes = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, p))))
    rows = rows.withColumn("probes", probes if rules else F.lit(None).cast("array<string>"))
    rows = rows.withColumn("probe_keys", F.transform("probes", lambda p: F.xxhash64(p)))
    id_type = rows.schema["id"].dataType.simpleString()

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleArray(SparkFiles.get(name))
        for batch in batches:
            probes = batch.column("probes")
            strings, keys = probes.flatten(), batch.column("probe_keys").flatten()
            owner = pc.list_parent_indices(probes).to_numpy()
            best: dict[int, tuple[int, str, int]] = {}
            for probe, number in index.find(keys.to_numpy().view("<u8"), lambda i: strings[i].as_py()):
                rule, row = index.rule(number), int(owner[probe])
                best[row] = max(best.get(row, (0, "", 0)), (len(rule), rule, number))
            found = [best.get(row) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array([x and x[1] for x in found], pa.string()),
                    pa.array([index.verdict(x[2]) if x else "allow" for x in found], pa.string()),
                ],
                ["id", "host", "path", "rule", "verdict"],
            )

    out = rows.mapInArrow(judged, f"id {id_type}, host string, path string, rule string, verdict string")
    return out.withColumnRenamed("id", id_column)
