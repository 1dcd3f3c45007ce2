"""Helpers the text operators share: words and hashes."""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
SHIFT = np.uint64(31)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` neighbours in ``codes``; none when there are fewer."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = (out ^ codes[k : k + count]) * GOLDEN
        out ^= out >> SHIFT
    out *= MIX
    return out ^ (out >> SHIFT)


def texts_of(column) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column; a null text is an empty one.

    ``bytes.split()`` cuts at space and U+0009 to U+000D only, and
    ``bytes.lower()`` changes A to Z only, which is how these operators
    define words and case.
    """
    return [text or b"" for text in column.cast("binary").to_pylist()]
