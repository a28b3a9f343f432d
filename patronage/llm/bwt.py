"""Burrows-Wheeler transforms of string collections, and their merge by interleave refinement.

A *shard* is a collection of short byte strings. Its transform lists, for all
suffixes in sorted order, the byte before each one. Merging does not sort
suffixes again: it starts with the shards one after another and refines that
interleaving. After pass h the suffixes are in order of their first h bytes,
and the passes also tell where neighbours differ within those bytes, which is
the common-prefix information that finds repeated intervals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Shard(NamedTuple):
    """Transform of a collection: preceding byte plus one (0 at a string's start), next rank, and suffix position."""
    before: np.ndarray
    step: np.ndarray
    position: np.ndarray


def transform(data: np.ndarray, starts: np.ndarray) -> Shard:
    """Transform of the strings that begin at ``starts`` in ``data``.

    Every string also has an empty suffix, at the position after its last
    byte in a copy of the data with one end mark per string.
    """
    lengths = np.diff(np.append(starts, len(data)))
    marked = np.zeros(len(data) + len(starts), np.uint8)
    begin = starts + np.arange(len(starts))
    inside = np.ones(len(marked), bool)
    inside[begin + lengths] = False
    marked[inside] = data + 1
    n = len(marked)
    padded = np.concatenate([marked, np.zeros(8, np.uint8)]).astype(np.uint64)
    end = np.repeat(begin + lengths, lengths + 1)
    key = np.zeros(n, np.uint64)
    for j in range(8):
        part = padded[j:n + j].copy()
        part[np.arange(n) + j >= end] = 0
        key = (key << np.uint64(8)) | part
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
    width, longest = 8, int(lengths.max(initial=0))
    while width <= longest and rank[order[-1]] < n - 1:
        ahead = np.arange(n) + width
        after = np.where(ahead <= end, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = (rank.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.append(0, key[order][1:] != key[order][:-1]))
        width *= 2
    rank[order] = np.arange(n)
    previous = order - 1
    head = np.zeros(n, bool)
    head[begin] = True
    first = head[order]
    before = np.where(first, 0, marked[previous])
    step = np.where(first, -1, rank[previous])
    return Shard(before.astype(np.uint8), step, order)


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all shards in order of their first ``depth`` bytes, and the interval each is in.

    A suffix is named by its place in the shards' joined position arrays.
    Suffixes share an interval if their first ``depth`` bytes are equal; a
    string's end equals nothing.
    """
    sizes = np.array([len(s.before) for s in shards])
    base = np.append(0, np.cumsum(sizes))[:-1]
    before = np.concatenate([s.before for s in shards])
    step = np.concatenate([s.step + b for s, b in zip(shards, base)]).astype(np.int32)
    # A shard's ends of strings come first in its order, one for each string.
    ends = np.concatenate([b + np.arange(np.count_nonzero(s.before == 0)) for s, b in zip(shards, base)]).astype(np.int32)
    woven = np.arange(len(before), dtype=np.int32)
    interval = np.zeros(len(before), np.int32)
    for _ in range(depth):
        symbol = before[woven]
        order = np.argsort(symbol, kind="stable")[len(ends):]
        symbol, old = symbol[order], interval[order]
        woven = np.concatenate([ends, step[woven[order]]])
        fresh = np.ones(len(woven), bool)
        fresh[len(ends) + 1:] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        interval = np.cumsum(fresh, dtype=np.int32)
    return woven, interval
