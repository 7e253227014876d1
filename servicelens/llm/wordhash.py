"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes outside space and 0x09-0x0D, after lower-casing A-Z. The
functions work on the byte buffer of an Arrow string column, so their cost is a
few array passes over the text and no Python object is made for a word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds the arrays held at a time.
CHUNK_BYTES = 500_000
#: Odd multiplier of the positional byte hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}
#: Returns freed memory to the machine, where the C library has such a function.
_trim = getattr(ctypes.pythonapi, "malloc_trim", lambda _: 0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(multiplier: int, n: int) -> np.ndarray:
    """multiplier**0 .. multiplier**(n-1) modulo 2**64, kept for later calls."""
    table = _powers.get(multiplier)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES), multiplier, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[multiplier] = table
    return table[:n]


def text_chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `limit` bytes.

    Yields (first row, bytes, offsets): text i of the run is bytes[offsets[i]:offsets[i + 1]].
    Null texts count as empty. A text longer than the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        part = offsets[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last
        # Python workers live on between tasks, so what they no longer use goes back to the machine.
        _trim(0)
    pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start and end. A word also ends where its text does."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[1:-1][borders]
    ends[borders - 1] = inside[1:-1][borders - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case (A-Z) with one space between words, as bytes and offsets."""
    starts, _ = word_bounds(data, offsets)
    keep = ~_SPACE[data]
    first = np.searchsorted(starts, offsets[:-1])
    later = np.ones(len(starts), dtype=bool)
    later[first[first < len(starts)]] = False
    keep[starts[later] - 1] = True
    plain = _LOWER[data].astype(np.uint8)
    plain[_SPACE[data]] = 32
    return plain[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in text order, and for each text the index of its first word (one more at the end)."""
    starts, ends = word_bounds(data, offsets)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * _power_table(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(BASE_INVERSE, len(data) + 1)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of `width` words of each text.

    A text with fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    words, first = word_hashes(data, offsets)
    spread = [np.uint64(pow(BASE, 2 * k + 3, 2**64)) for k in range(width)]
    n = max(0, len(words) - width + 1)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        rolled += words[k : k + n] * spread[k]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = sum((int(w) * int(s) for w, s in zip(words[a:b], spread)), b - a) % 2**64
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
