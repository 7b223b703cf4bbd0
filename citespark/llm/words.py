"""Hashed words of many texts at once, for tasks that work on Arrow batches.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z.  Texts are laid end to end in one byte array, so the cost per text is a few
array operations however short the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20  # texts hashed together; a longer text is a chunk of its own

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.where(IS_WORD, np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93), np.uint64(0))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 65536)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values in each range [start, end), the same wherever the range lies."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """Words of several texts: hash, first and end byte of each, and the first
    word of each text (one more entry ends the last text).  ``data`` holds the
    lower-cased bytes, every text led by a line feed; text ``i`` starts at
    ``text_starts[i]``."""

    data: bytes
    text_starts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def hashed_words(texts: list[bytes | None]) -> Words:
    """Hash every word of UTF-8 ``texts``; a null text has no words."""
    texts = [t or b"" for t in texts]
    data = b"\n".join([b"", *texts, b""]).translate(LOWER)
    raw = np.frombuffer(data, np.uint8)
    text_starts = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    inside = IS_WORD[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    hashes = range_hashes(_VALUES[raw], starts, ends)
    return Words(data, text_starts[:-1], hashes, starts, ends, np.searchsorted(starts, text_starts))


def text_slices(texts: pa.Array, rows: int = 1 << 31) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into slices of bounded size and at most ``rows`` texts: first row and texts."""
    first = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).tolist()):
        if i > first and (size + length > CHUNK_BYTES or i - first == rows):
            yield first, texts.slice(first, i - first)
            first, size = i, 0
        size += length
    if first < len(texts):
        yield first, texts.slice(first)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """The slices of a column of texts as lists, one in memory at a time."""
    for first, part in text_slices(texts):
        yield first, part.cast(pa.large_binary()).to_pylist()
