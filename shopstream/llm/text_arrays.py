"""Texts of an Arrow column as numpy arrays: bytes, word positions and rolling hashes.

Texts are taken in blocks of a few megabytes, so the working arrays stay small however
many rows a batch holds; a single text longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Block:
    """Consecutive texts: row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's offsets; a null counts as empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks of about ``limit`` bytes."""
    data, offsets = utf8(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def words(block: Block, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and each text's range of word numbers."""
    inside = letters[block.data]
    edges = block.offsets[:-1][np.diff(block.offsets) > 0]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[block.offsets[1:][np.diff(block.offsets) > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


_powers = np.ones((2, 1), np.uint64)


def powers(length: int) -> np.ndarray:
    """The first powers of the hash base and of its inverse; the table grows to the longest use."""
    global _powers
    if _powers.shape[1] < length:
        factors = np.repeat(np.array([[_BASE], [_BASE_INVERSE]]), 1 << (length - 1).bit_length(), axis=1)
        factors[:, 0] = 1
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def rolling_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash modulo 2**64 of ``values[start:end]`` for every span.

    Equal spans have equal hashes wherever they stand.
    """
    power, inverse = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def word_hashes(block: Block, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z taken as a-z if ``fold_case``."""
    codes = _BYTE_CODES[LOWER] if fold_case else _BYTE_CODES
    return rolling_hash(codes[block.data], starts, ends)


def windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``length`` words inside one text, and that text's number."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return bounds[:-1][text] + within, text
