"""Arrow batches of text, cut into small parts, and their words as numbers.

Words are runs of characters other than space and U+0009 to U+000D, which is
what splitting UTF-8 bytes on white space gives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-spread bits, for hashes of sequences.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about `max_bytes` of text each (one row at least).

    Bounds the memory of a Python worker by its longest text, not by the
    number of rows that Spark happens to send at once.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in pairwise(cuts):
            yield batch.slice(a, b - a)


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8; none for null."""
    return text.encode().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that equal ones stay equal and others look random."""
    x = (x ^ (x >> np.uint64(31))) * _SPREAD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def hashed_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all rows in order, and the number of words of each row."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), object)
    at = 0
    for row in words:
        flat[at : at + len(row)] = row
        at += len(row)
    # Looking up equal words first would take longer than hashing each of them.
    return (pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)), counts


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive numbers, by its first position; empty if there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x100000001B3) + hashes[k : k + n]
    return mix(out)


def whole_windows(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions, in the joined rows, where a window of `size` lies within one row; and each window's row."""
    row = np.repeat(np.arange(len(counts)), counts)
    n = len(row) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    return at, row[at]
