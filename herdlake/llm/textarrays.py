"""Words, lines and spans of Arrow text columns as numpy arrays.

Texts are handled as their UTF-8 bytes in blocks of about a megabyte, so a task's memory
stays small whatever its partition holds; a longer text is one block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
ANY_BUT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

#: The prime of the second sum in a span's hash, and its base.
PRIME = (1 << 31) - 1
PRIME_BASE = 1_220_703_125

_powers = tuple(np.ones(1, np.uint64) for _ in range(4))


class Block(NamedTuple):
    """Some rows of a text column: row i of the block is data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of words in a block, in order, with the row each lies in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's rows in blocks of whole texts; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield Block(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def split_words(block: Block, is_word: np.ndarray = ANY_BUT_SPACE) -> Words:
    """Longest runs of word bytes; a word never spans two rows."""
    inside = np.concatenate(([False], is_word[block.data], [False]))
    change = inside[1:] != inside[:-1]
    cut = np.unique(block.bounds[1:-1])
    cut = cut[inside[cut] & inside[cut + 1]] if len(block.data) else cut[:0]
    edges = np.flatnonzero(change)
    if len(cut):
        edges = np.sort(np.concatenate((edges, cut, cut)))
    start, end = edges[::2], edges[1::2]
    return Words(start, end, np.searchsorted(block.bounds, start, side="right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _folded(x: np.ndarray) -> np.ndarray:
    """Smaller values that are equal modulo ``PRIME``: twice folded, any is below 2**32."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


def _more_powers(size: int) -> None:
    global _powers
    powers = [np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64)))) for base in (BASE, pow(BASE, -1, 1 << 64))]
    for base in (PRIME_BASE, pow(PRIME_BASE, -1, PRIME)):
        part = np.ones(1, np.uint64)
        while len(part) <= size:
            part = np.concatenate((part, part * np.uint64(pow(base, len(part), PRIME)) % np.uint64(PRIME)))
        powers.append(part)
    _powers = tuple(powers)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span; equal spans hash alike anywhere.

    It mixes two sums of powers, one modulo 2**64 and one modulo a prime: for the first alone there
    are texts of two letters that hash alike whatever the base.
    """
    if len(_powers[0]) < len(values):
        _more_powers(max(len(values), 2 * BLOCK_BYTES))
    n, narrow = len(values), values.dtype == np.uint8
    values = values.astype(np.uint64) + np.uint64(1)
    total, rest = np.zeros(n + 1, np.uint64), np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers[0][:n], out=total[1:])
    small = values if narrow else _folded(_folded(values))
    np.cumsum(_folded(small * _powers[2][:n]), out=rest[1:])
    second = (rest[end] - rest[start]) % np.uint64(PRIME) * _powers[3][start] % np.uint64(PRIME)
    return mix((total[end] - total[start]) * _powers[1][start] + mix(second))


def word_hashes(block: Block, words: Words) -> np.ndarray:
    return span_hashes(block.data, words.start, words.end)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words lying in one row."""
    if len(hashes) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(rows[size - 1 :] == rows[: len(rows) - size + 1])
    return first, span_hashes(hashes, first, first + size)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = np.concatenate(([False], ordered[1:] == ordered[:-1], [False]))
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def covered(length: int, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Marks the positions below ``length`` that some span of ``size`` from ``first`` covers."""
    depth = np.bincount(first, minlength=length + 1) - np.bincount(first + size, minlength=length + 1)
    return np.cumsum(depth[:length]) > 0


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of values between neighbouring bounds, or within each (start, end) row of a two-column array."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    start, end = (bounds[:-1], bounds[1:]) if bounds.ndim == 1 else bounds.T
    return total[end] - total[start]
