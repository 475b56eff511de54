"""Vectorised splitting and hashing of words in Arrow text columns.

Texts are laid out in one byte buffer, each closed by a line feed, and split
with table look-ups, so the cost is a few array passes per byte instead of a
Python object per word.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Code points of ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE = (9, 10, 11, 12, 13, 32)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Block:
    """Words of consecutive texts.

    Word i is data[start[i]:end[i]], text t is data[offsets[t]:offsets[t + 1]]
    with its line feed and has words first[t]:first[t + 1].  ``raw`` is the
    data before lower-casing.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    raw: np.ndarray
    _hash: np.ndarray | None = None

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


class WordReader:
    """Splits texts into words at white space, or at everything but letters and digits.

    Bytes of non-ASCII characters count as letters.  ``lower`` lower-cases
    A-Z only.  One reader serves one task.
    """

    def __init__(self, lower: bool = True, letters_only: bool = False, block_bytes: int = 1 << 20):
        codes = np.arange(256)
        self.table = codes.astype(np.uint8)
        if lower:
            self.table[65:91] += 32
        self.separates = np.isin(codes, WHITE)
        if letters_only:
            word = (codes >= 128) | ((codes >= 48) & (codes < 58)) | ((codes >= 65) & (codes < 91)) | ((codes >= 97) & (codes < 123))
            self.separates = ~word
        self.value = mixed(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        self.block_bytes = block_bytes
        self.power = self.inverse = np.ones(0, np.uint64)

    def blocks(self, texts: pa.Array) -> Iterator[Block]:
        """Blocks of whole texts, each of about ``block_bytes`` (more if one text is longer)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        row = 0
        while row < len(texts):
            before = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, before + self.block_bytes, side="right")))
            yield self.block(texts.slice(row, upto - row), row)
            row = upto

    def block(self, texts: pa.Array, row: int = 0) -> Block:
        joined = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_string()) for x in ("", "\n")))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        raw = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        gap = self.separates[raw]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not gap[0]:
            edge = np.concatenate(([0], edge))
        start, end = edge[0::2], edge[1::2]
        return Block(row, self.table[raw], offsets, start, end, np.searchsorted(start, offsets), raw)

    def hashes(self, block: Block) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        if block._hash is None:
            block._hash = self.hashes_of(block.data, block.start, block.end)
        return block._hash

    def hashes_of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the slices data[start:end]."""
        if len(data) > len(self.power):
            size = max(len(data), self.block_bytes + 1)
            self.power = np.cumprod(np.full(size, 0x5851F42D4C957F2D, np.uint64))
            self.inverse = np.cumprod(np.full(size, pow(0x5851F42D4C957F2D, -1, 1 << 64), np.uint64))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.power[: len(data)], out=total[1:])
        return mixed((total[end] - total[start]) * self.inverse[np.minimum(start, len(data) - 1)] + (end - start).astype(np.uint64))


def shingles(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive words; those that cross texts are the caller's to drop."""
    if len(h) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(h) - n + 1, np.uint64)
    for k in range(n):
        out *= np.uint64(0x9FB21C651E98DF25)
        out += h[k : len(h) - n + 1 + k]
    return mixed(out)


def inside(first: np.ndarray, n: int) -> np.ndarray:
    """For each run of n words, whether it stays within one text."""
    total = int(first[-1])
    ok = np.ones(max(0, total - n + 1), bool)
    for k in range(1, n):
        cut = first[1:-1] - k
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok


def gathered(values: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The slices values[begin[i]:begin[i] + count[i]], one after another."""
    total = int(count.sum())
    where = np.arange(total, dtype=np.int64)
    where += np.repeat(begin - np.concatenate(([0], np.cumsum(count)[:-1])) if len(count) else begin, count)
    return values[where]


def after_solid(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether the character before it is surely no white space of any kind."""
    lead = np.concatenate((np.zeros(4, np.uint8), data))
    one, two, three, four = (lead[4 - k : 4 - k + len(data)] for k in (1, 2, 3, 4))
    return ((one > 32) & (one < 127)) | ((one >= 128) & (((two >= 0xC3) & (two < 0xE0)) | ((three >= 0xE4) & (three < 0xF0)) | (four >= 0xF0)))
