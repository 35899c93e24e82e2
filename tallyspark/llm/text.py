"""Texts of an Arrow column as bytes, words and 64-bit word hashes in numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**64, 256, np.uint64)
_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Block:
    """Adjacent rows: row i holds ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def release_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps Python workers for later stages, beside an executor's JVM, and both Arrow and the C
    library hold on to what their largest batch needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``most`` bytes; a longer text is a block of its
    own.  Null counts as empty.  Memory that the blocks took is released after the last one."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield Block(first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last
    release_memory()


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``word_bytes`` within each row, and how many words
    start before each row offset."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def powers(n: int) -> np.ndarray:
    """Powers 0 to n, at least, of the hash base modulo 2^64."""
    global _powers
    if len(_powers) <= n:
        size = (n // BLOCK_BYTES + 1) * BLOCK_BYTES + 1
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


class SpanHasher:
    """Hashes of any spans of a block: equal bytes have equal hashes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        self.power = powers(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(_BYTE_VALUES[data], self.power[:len(data)], out=self.sums[1:])
        np.cumsum(self.sums[1:], out=self.sums[1:])
        self.top = len(self.power) - 1
        self.scale = np.uint64(pow(_BASE, -self.top, 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.power[self.top - starts] * self.scale)
