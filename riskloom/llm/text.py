"""Words and shingles of whole text columns as 64-bit hashes.

Works on Arrow string columns in slices of about half a megabyte, so memory
stays flat whatever the batch size. A word is a run of bytes other than ASCII
white space (0x20, 0x09-0x0D); A-Z count as a-z and nothing else is changed.
Hashes depend on the bytes alone, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_LOW = 1 << 16


def random_words(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_codes() -> np.ndarray:
    codes = random_words(256, 11)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


BYTE_CODES = _byte_codes()
_BASE = random_words(1, 12)
_POWERS = np.multiply.accumulate(np.repeat(_BASE, _LOW))
_TERMS = random_words(64, 13)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for consecutive rows of about ``limit`` bytes.

    A null counts as an empty text; a row longer than ``limit`` is a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where words begin; no word crosses a row."""
    inside = BYTE_CODES[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    return np.flatnonzero(begins)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice in text order, and each row's offsets into them."""
    starts = word_starts(data, offsets)
    if not starts.size:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes = BYTE_CODES[data[starts[0]:]]
    at = starts - starts[0]
    place = np.arange(codes.size) - np.repeat(at, np.diff(np.append(at, codes.size)))
    codes = codes * _POWERS[place & (_LOW - 1)]
    if (far := int(place.max()) // _LOW) > 0:
        codes *= np.append(np.uint64(1), np.multiply.accumulate(np.repeat(_POWERS[-1:], far)))[place // _LOW]
    return mix(np.add.reduceat(codes, at)), np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    count = max(0, words.size - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += words[k:k + count] * _TERMS[k]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) for every row of a text column.

    A text with fewer than ``size`` words has one shingle, the whole sequence;
    a text without words has none.
    """
    for first, data, offsets in utf8_slices(column):
        words, bounds = hash_words(data, offsets)
        runs = hash_runs(words, size)
        for k in range(len(bounds) - 1):
            a, b = bounds[k], bounds[k + 1]
            if b - a >= size:
                yield first + k, np.unique(runs[a:b - size + 1])
            else:
                yield first + k, hash_runs(words[a:b], b - a) if b > a else np.empty(0, np.uint64)
