"""Personal data: exact patterns, extended by a skip-chain conditional random field.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. They miss variants: a card number with one wrong digit, or the second
half of a phone number on its own. A conditional random field over the tokens
with a digit or ``@`` finds these. Its factors are

- the token's shape (``555-0123`` is ``999-9999``),
- neighbouring tokens,
- skip edges between tokens with the same letters and digits, however far apart, and between
  similar ones: those of 8 to 64 letters and digits that differ in one from the last token which shares
  one of their halves. Tokens of up to three letters and digits have no skip edges, as they repeat by chance.

What the patterns found is fixed, and loopy message passing carries it along the
edges, so that a repeated number has one label throughout a document. Each
kind of factor is fitted by its own label counts (piecewise training) in a
bounded sample of texts that the patterns label.

Defined results: a NULL text counts as empty and holds nothing. Positions count
code points, ends are exclusive. Texts are searched whole; every search is
linear in the text's length. Repeated rows each get their row.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# A match's start or end never lies inside a run of digits, so the guards and possessive
# repeats below change no match; they keep the search linear.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++")
NOT_ALNUM = re.compile(r"[\W_]+")
LETTERS = re.compile(r"[^\W\d_]+")
DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit fits: from the right, every second digit counts double, with 9 taken off above 9."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start, then in the order of ``KINDS``."""
    if not DIGIT_OR_AT.search(text):
        return []
    found = [("email", start, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found)


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def shape(token: str) -> str:
    """The token with 9 for each digit and a for each run of letters; a digest where that is long."""
    found = LETTERS.sub("a", DIGIT.sub("9", token))
    return found if len(found) <= 40 else hashlib.md5(found.encode("utf-8", "surrogatepass")).hexdigest()


def similar(a: str, b: str) -> bool:
    """Whether two keys of equal length differ in one character."""
    return sum(map(str.__ne__, a, b)) == 1


@dataclass
class Tokens:
    """The tokens with a digit or ``@``, their labels from the patterns (0: none) and the edges between them."""

    spans: list[tuple[int, int]]
    shapes: list[str]
    labels: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray


def tokens_of(text: str, spans: Sequence[Span]) -> Tokens:
    found = [m.span() for m in TOKEN.finditer(text)]
    labels = np.zeros(len(found), int)
    position = 0
    for kind, start, end in spans:
        while position < len(found) and found[position][1] <= start:
            position += 1
        for i in range(position, len(found)):
            if found[i][0] >= end:
                break
            labels[i] = labels[i] or KINDS.index(kind) + 1
    neighbours = [(i - 1, i) for i in range(1, len(found)) if text[found[i - 1][1] : found[i][0]].isspace()]
    seen: dict[str, tuple[int, int]] = {}
    halves: dict[tuple, tuple[int, str]] = {}
    repeats = []
    for i, (start, end) in enumerate(found):
        key = NOT_ALNUM.sub("", text[start:end]).lower()
        if len(key) > 3:
            first, last = seen.get(key, (i, i))
            # An edge to the previous and one to the first occurrence connect all of them closely.
            repeats += [(other, i) for other in {first, last} - {i}]
            seen[key] = (first, i)
            if first == i and 8 <= len(key) <= 64:
                # Keys that differ in one character share their first or their second half.
                half = len(key) // 2
                for part in ((len(key), key[:half]), (key[half:], len(key))):
                    other = halves.get(part)
                    if other and similar(other[1], key):
                        repeats.append((other[0], i))
                    halves[part] = (i, key)
    pairs = [np.array(x, int).reshape(-1, 2) for x in (neighbours, repeats)]
    return Tokens(found, [shape(text[a:b]) for a, b in found], labels, *pairs)


@dataclass
class SkipChainField:
    """Log factors: ``shapes`` by token shape, ``neighbours`` and ``repeats`` by the labels at an edge's ends."""

    shapes: dict[str, np.ndarray]
    neighbours: np.ndarray
    repeats: np.ndarray
    least: float = 0.9
    rounds: int = 10

    def more_spans(self, text: str, spans: Sequence[Span]) -> list[Span]:
        """Tokens outside ``spans`` that are personal data with a probability of ``least`` or more."""
        tokens = tokens_of(text, spans)
        none = np.array([0.0, *[-8.0] * len(KINDS)])
        free = tokens.labels == 0
        local = np.array([self.shapes.get(s, none) for s in tokens.shapes]).reshape(-1, len(none))
        if not (free & (local[:, 1:].max(axis=1) > -6)).any() and not free[tokens.repeats].any():
            return []
        local[~free] = -50.0
        local[~free, tokens.labels[~free]] = 0.0
        belief = self._beliefs(local, tokens)
        best = belief[:, 1:].argmax(axis=1) + 1
        sure = free & (belief[np.arange(len(best)), best] >= self.least)
        joined: list[list[int]] = []
        adjacent = {int(b) for _, b in tokens.neighbours}
        for i in np.flatnonzero(sure):
            start, end = tokens.spans[i]
            while not text[end - 1].isalnum():
                end -= 1
            while not (text[start].isalnum() or text[start] in "+("):
                start += 1
            if joined and joined[-1][3] == i - 1 and i in adjacent and joined[-1][0] == best[i]:
                joined[-1][2:] = [end, i]
            else:
                joined.append([best[i], start, end, i])
        return [(KINDS[kind - 1], start, end) for kind, start, end, _ in joined]

    def _beliefs(self, local: np.ndarray, tokens: Tokens) -> np.ndarray:
        """Each token's label probabilities after damped sum-product message passing."""
        edges = np.concatenate([tokens.neighbours, tokens.repeats])
        factor = np.repeat(
            np.stack([self.neighbours, self.repeats]), [len(tokens.neighbours), len(tokens.repeats)], axis=0
        )
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        factor = np.concatenate([factor, factor.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        message = np.zeros((len(source), local.shape[1]))
        total = local
        for _ in range(self.rounds if len(edges) else 0):
            into = (total[source] - message[back])[:, :, None] + factor
            top = into.max(axis=1)
            new = top + np.log(np.exp(into - top[:, None]).sum(axis=1))
            message = (message + new - new.max(axis=1, keepdims=True)) / 2
            total = local.copy()
            np.add.at(total, target, message)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _association(counts: Counter) -> np.ndarray:
    """How much likelier two labels meet at an edge than by chance, as a logarithm within 4."""
    n = len(KINDS) + 1
    table = np.full((n, n), 0.1)
    for (a, b), count in counts.items():
        table[a, b] += count
    table = table + table.T
    share = table / table.sum()
    return np.clip(np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0))), -4, 4)


def fit_field(documents: DataFrame, max_texts: int = 10_000, id_column: str = "doc_id", text_column: str = "text") -> SkipChainField:
    """Fits the factors on about ``max_texts`` texts, which a hash of their id picks."""
    slots = 1 << 30
    share = min(1.0, max_texts / max(1, documents.count()))
    slot = F.pmod(F.xxhash64(id_column, F.lit("field")), F.lit(slots))
    rows = documents.where(slot < F.lit(int(share * slots))).select(F.coalesce(text_column, F.lit("")).alias("text"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0).to_pylist():
                if DIGIT_OR_AT.search(text):
                    tokens = tokens_of(text, pattern_spans(text))
                    found.update(("", s, int(label)) for s, label in zip(tokens.shapes, tokens.labels))
                    pairs = tokens.labels[tokens.repeats]
                    # A repeat that the patterns miss does not show that its labels differ.
                    pairs = pairs[(pairs > 0).all(axis=1) | (pairs == 0).all(axis=1)]
                    found.update(("repeats", str(a), int(b)) for a, b in pairs)
                    found.update(("neighbours", str(a), int(b)) for a, b in tokens.labels[tokens.neighbours])
            factor, key, label = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(factor, pa.string()), pa.array(key, pa.string()), pa.array(label, pa.int32()), pa.array(found.values(), pa.int64())],
                ["factor", "key", "label", "n"],
            )

    counts = rows.mapInArrow(counted, "factor string, key string, label int, n long")
    by_shape: dict[str, np.ndarray] = {}
    edges: dict[str, Counter] = {"neighbours": Counter(), "repeats": Counter()}
    # The sample bounds the number of different shapes.
    for factor, key, label, n in counts.groupBy("factor", "key", "label").agg(F.sum("n")).collect():
        if factor:
            edges[factor][int(key), label] += n
        else:
            by_shape.setdefault(key, np.array([1.0, *[0.02] * len(KINDS)]))[label] += n
    shapes = {key: np.log(n / n.sum()) for key, n in by_shape.items() if n[1:].sum() > 1}
    return SkipChainField(shapes, *(_association(edges[name]) for name in ("neighbours", "repeats")))


def find_personal_data(
    documents: DataFrame, field: SkipChainField, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id, ``pattern_spans`` and ``spans`` (with those of the field) of each row, as arrays of (kind, start, end)."""
    shared = documents.sparkSession.sparkContext.broadcast(field)
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            base, every = [], []
            for text in batch.column(1):
                text = text.as_py()
                spans = pattern_spans(text)
                more = own.more_spans(text, spans) if DIGIT_OR_AT.search(text) else []
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                every.append([dict(zip(("kind", "start", "end"), s)) for s in in_order([*spans, *more])])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, kind), pa.array(every, kind)], ["id", "pattern_spans", "spans"]
            )

    spans = "array<struct<kind: string, start: int, end: int>>"
    out = rows.mapInArrow(searched, f"id {rows.schema['id'].dataType.simpleString()}, pattern_spans {spans}, spans {spans}")
    return out.withColumnRenamed("id", id_column)


def redacted(text: str, spans: Sequence[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans count as one, named by the first."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(documents: DataFrame, field: SkipChainField, text_column: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text_column`` replaced; a NULL text stays NULL."""
    shared = documents.sparkSession.sparkContext.broadcast(field)
    position = documents.columns.index(text_column)

    def replaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column(position).to_pylist()
            for i, text in enumerate(texts):
                if text and DIGIT_OR_AT.search(text):
                    spans = pattern_spans(text)
                    texts[i] = redacted(text, in_order([*spans, *own.more_spans(text, spans)]))
            columns = list(batch.columns)
            columns[position] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(replaced, documents.schema)
