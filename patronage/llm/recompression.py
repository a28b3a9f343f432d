"""A run-length grammar of a sequence by recompression, and common extensions read from it.

The sequence is rewritten level by level until all its symbols differ. Odd
rewritings replace every block of one repeated symbol by a symbol for (symbol,
length); even ones deal the symbols to a left and a right half and replace
every left symbol with the right one after it. Whether two neighbours become
one depends on these two alone, so equal stretches are rewritten alike except
at their ends. A common extension therefore climbs while the symbols agree and
descends where they differ, with one comparison per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Level(NamedTuple):
    """One rewriting: the symbols before it, and how they make up those after it."""

    symbols: np.ndarray
    parent: np.ndarray  # the symbol after the rewriting that each one belongs to
    opens: np.ndarray   # whether it is the first part of that symbol
    span: np.ndarray    # how far two equal symbols can move on together
    first: np.ndarray   # first part of every symbol after the rewriting


def _names(left: np.ndarray, right: np.ndarray, first_free: int) -> tuple[np.ndarray, int]:
    """One new symbol per distinct pair."""
    pairs, name = np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)
    return (name + first_free).astype(np.int32), first_free + len(pairs)


def _level(symbols: np.ndarray, opens: np.ndarray, blocks: bool) -> Level:
    first = np.flatnonzero(opens).astype(np.int32)
    parent = np.cumsum(opens, dtype=np.int32) - 1
    if blocks:
        span = np.append(first[1:], np.int32(len(symbols)))[parent] - np.arange(len(symbols), dtype=np.int32)
    else:
        span = np.ones(len(symbols), np.int32)
    return Level(symbols, parent, opens, span, first)


def grammar(symbols: np.ndarray) -> list[Level]:
    """All rewritings of a sequence of integers from 0 up to its length."""
    symbols = symbols.astype(np.int32)
    free, levels, salt = int(symbols.max(initial=0)) + 1, [], 0
    while len(symbols) and np.bincount(symbols).max() > 1:
        opens = np.append(True, symbols[1:] != symbols[:-1])
        level = _level(symbols, opens, blocks=True)
        size, symbols = level.span[level.first], symbols[level.first]
        if (size > 1).any():
            symbols[size > 1], free = _names(symbols[size > 1], size[size > 1], free)
        levels.append(level)

        joins = np.zeros(len(symbols), bool)
        while len(symbols) > 1 and not joins.any():
            salt += 1
            half = (symbols.astype(np.uint32) * np.uint32(0x9E3779B1) ^ np.uint32(salt * 0x85EBCA6B & 0xFFFFFFFF))
            half = (half * np.uint32(0xC2B2AE35) >> np.uint32(16) & np.uint32(1)).astype(bool)
            up, down = ~half[:-1] & half[1:], half[:-1] & ~half[1:]
            joins[1:] = up if up.sum() >= down.sum() else down
        level = _level(symbols, ~joins, blocks=False)
        right = np.flatnonzero(joins)
        names, free = _names(symbols[right - 1], symbols[right], free)
        symbols = symbols[level.first]
        symbols[level.parent[right]] = names
        levels.append(level)
        # Names stay below a small multiple of the length, so that counting them stays cheap.
        if free > 4 * len(symbols) + 1024:
            _, symbols = np.unique(symbols, return_inverse=True)
            symbols, free = symbols.astype(np.int32), int(symbols.max(initial=0)) + 1
    return levels


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from right to left."""
    out = []
    for level in levels:
        n, above = len(level.symbols), len(level.first)
        last = np.append(level.first[1:], np.int32(n)) - 1
        blocks = level.span.max(initial=1) > 1
        back = np.arange(n, dtype=np.int32) - level.first[level.parent] + 1 if blocks else level.span
        out.append(Level(level.symbols[::-1], above - 1 - level.parent[::-1], np.append(level.opens[1:], True)[::-1],
                         back[::-1], n - 1 - last[::-1]))
    return out


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each place in ``a`` on equal those from the place in ``b`` on.

    The places of a pair differ, and a symbol that occurs once must follow
    both before the sequence ends.
    """
    start, query, waiting = a, np.arange(len(a)), []
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        step = np.where(same & ~(level.opens[a] & level.opens[b]), np.minimum(level.span[a], level.span[b]), 0)
        a, b = a + step, b + step
        climbs = same & level.opens[a] & level.opens[b]
        waiting.append((query[~climbs], a[~climbs], b[~climbs]))
        query, a, b = query[climbs], level.parent[a[climbs]], level.parent[b[climbs]]
    for level, (more, c, d) in zip(reversed(levels), reversed(waiting)):
        query, a, b = np.append(query, more), np.append(level.first[a], c), np.append(level.first[b], d)
        step = np.where(level.symbols[a] == level.symbols[b], np.minimum(level.span[a], level.span[b]), 0)
        a, b = a + step, b + step
    end = np.empty(len(start), np.int64)
    end[query] = a
    return end - start
