"""Word shingles of whole texts as arrays of 64-bit integers.

Texts arrive as Arrow string columns. Their UTF-8 bytes are hashed in place
with numpy, so no Python object is made per word. A *record* is the unit that
gets a set: a document, or a line of one. Words are runs of bytes other than
ASCII white space (0x20, 0x09-0x0D), with A-Z lower-cased. A record with fewer
than ``width`` words has its whole word sequence as its only shingle; a record
without words has an empty set. Shingle values are 48-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
ELEMENT_BITS = 48

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES[_SPACE] = 0
_PLACES = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    """Odd multipliers for the first ``n`` byte positions of a word."""
    steps = np.full(n, 0x9E3779B97F4A7C15 | 5, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(4096)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's start offset (one more than rows); nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``limit`` bytes: (first row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + 32768, rows)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def line_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Record offsets of single lines, and the row each line belongs to (an empty row has one line)."""
    breaks = np.flatnonzero(data == 10) + 1
    row_of_break = np.searchsorted(offsets, breaks - 1, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks])
    rows = np.concatenate([np.arange(len(offsets) - 1), row_of_break])
    order = np.lexsort((starts, rows))
    return np.append(starts[order], offsets[-1]), rows[order]


def word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each record (one more than records)."""
    global _POWERS
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    fresh = solid.copy()
    fresh[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    fresh[inner] = solid[inner]
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data), dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), lengths)
    longest = int(lengths.max())
    if longest > len(_POWERS):
        powers = _powers(longest)
        if longest <= 1 << 20:
            _POWERS = powers
    else:
        powers = _POWERS
    values = _BYTE_VALUES[data[starts[0]:]]
    values *= powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def record_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every record.

    Returns the elements of all records one after another, ascending within
    each record, and the offsets of the records in that array.
    """
    words, before = word_values(data, offsets)
    records = len(offsets) - 1
    counts = np.diff(before)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(records + 1, np.int64)
    sums = np.zeros(len(words), np.uint64)
    of = np.repeat(np.arange(records), counts)
    left = np.repeat(before[1:], counts) - np.arange(len(words))
    for j in range(width):
        part = words[j:] * _PLACES[j]
        part[left[:len(part)] <= j] = 0
        sums[:len(part)] += part
    keep = (left >= width) | (np.arange(len(words)) == before[:-1][of])
    elements = mix(sums[keep]) >> np.uint64(64 - ELEMENT_BITS)
    of = of[keep]
    shift = np.uint64(ELEMENT_BITS)
    parts, sizes, bound = [], np.zeros(records, np.int64), 1 << (64 - ELEMENT_BITS)
    for low in range(0, records, bound):
        a, b = np.searchsorted(of, [low, low + bound])
        keyed = np.sort(((of[a:b] - low).astype(np.uint64) << shift) | elements[a:b])
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])] if len(keyed) else keyed
        parts.append(keyed & np.uint64((1 << ELEMENT_BITS) - 1))
        found = np.bincount((keyed >> shift).astype(np.int64), minlength=min(bound, records - low))
        sizes[low:low + bound] = found[:records - low]
    return np.concatenate(parts), np.append(0, np.cumsum(sizes))


def fingerprints(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit value per record that depends on its set alone (0 for an empty set)."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = mix(np.add.reduceat(mix(elements + np.uint64(77)), offsets[full]))
    return out

