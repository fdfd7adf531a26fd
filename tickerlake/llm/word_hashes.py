"""Words of a text as 64-bit hashes, computed over all of its characters at once."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np

# Odd constant of multiplicative hashing: 2**64 divided by the golden ratio.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)

_INVERSE = pow(int(SPREAD), -1, 1 << 64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``size``."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _kinds() -> np.ndarray:
    """For each code point 0 for white space, 1 for letters, digits and ``_``, and 2 for other marks."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.fromiter((0 if c.isspace() else 1 if c.isalnum() or c == "_" else 2 for c in points), np.uint8)


def word_hashes(text: str, only_spaces_part: bool = False) -> np.ndarray:
    """The hashes of the runs of letters and digits and of the runs of other marks, in order.

    With ``only_spaces_part``, only white space separates words. A word's hash is a polynomial
    of its characters: they are weighted by their place in the text, and the place of the word's
    first character is divided out.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.zeros(0, np.uint64)
    kind = _kinds()[codes]
    if only_spaces_part:
        kind = kind > 0
    start = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
    # Tables of few sizes serve all texts.
    size = max(1 << 16, 1 << (len(codes) - 1).bit_length())
    total = np.add.reduceat(codes * _powers(int(SPREAD), size)[: len(codes)], start) * _powers(_INVERSE, size)[start]
    total = total[kind[start] > 0]
    total = (total ^ total >> HALF) * SPREAD
    return total ^ total >> HALF


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` bits of the spread hashes."""
    return (hashes * SPREAD >> np.uint64(64 - bits)).astype(np.int64)
