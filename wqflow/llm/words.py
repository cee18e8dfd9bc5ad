"""Words of whole texts as arrays: the shared first step of the operators that compare or score texts.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
A batch of texts is hashed at once with numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text, and texts, that are turned into arrays at a time; a longer text is taken alone.
CHUNK_BYTES, CHUNK_TEXTS = 1 << 20, 4096

#: Values that are summed up at a time to hash slices, so that long texts need no longer tables.
SUM_VALUES = 1 << 18


class Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, for hashing any slice of a sequence."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(SUM_VALUES - 1, x, np.uint64)]))
                              for x in (self.base, self.inverse))


BYTE_POWERS = Powers(0x9E3779B97F4A7C15)
WORD_POWERS = Powers(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: Powers) -> np.ndarray:
    """Hashes of ``values[start:end]`` for many slices, from one running sum; bytes count from 1."""
    sums, shift = np.zeros(len(start), np.uint64), np.ones(len(start), np.uint64)
    before = np.zeros(1, np.uint64)
    for low in range(0, len(values) + 1, SUM_VALUES):
        part = values[low:low + SUM_VALUES]
        if part.dtype == np.uint8:
            part = part.astype(np.uint64) + np.uint64(1)
        scale, back = (np.uint64(pow(x, low, 1 << 64)) for x in (powers.base, powers.inverse))
        total = np.concatenate([before, before + np.cumsum(part * powers.up[:len(part)]) * scale])
        before = total[-1:]
        whole = len(values) < SUM_VALUES
        ends, starts = (slice(None) if whole else np.flatnonzero((x >= low) & (x < low + SUM_VALUES)) for x in (end, start))
        sums[ends] += total[end[ends] - low]
        sums[starts] -= total[start[starts] - low]
        shift[starts] = powers.down[start[starts] - low] * back
    return mix(sums * shift)


class Words(NamedTuple):
    """The words of a batch of texts.  Text ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each text; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Split a batch of texts into words and hash them.

    ``lower`` first lower-cases A-Z; ``between`` marks the bytes that part words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes = slice_hashes(data, start, end, BYTE_POWERS)
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``size`` words that lies in one text."""
    start = np.arange(max(0, len(words.hashes) - size + 1))
    last = np.repeat(words.first[1:], words.counts())[:len(start)]
    start = start[start + size <= last]
    return start, slice_hashes(words.hashes, start, start + size, WORD_POWERS)


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                  limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece has few texts, within ``limit`` bytes together, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            to = min(to, at + CHUNK_TEXTS)
            yield batch.slice(at, to - at)
            at = to


def select_columns(df, *columns: str):
    """The named columns under their own names, whatever else the table holds."""
    return df.select(*(df[c] for c in columns))
