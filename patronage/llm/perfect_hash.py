"""Minimal perfect hashes of terms, in shards, with the terms stored for verification.

A term tries one place per level. It settles on the first level where no other
term of its shard wants the same place; that place's bit is set. The number of
set bits before it is the term's slot, so n terms have the slots 0 to n - 1. A
foreign term may reach some slot too, which the stored term there reveals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from patronage.llm.shingles import mix

LEVELS = 40


class Shard(NamedTuple):
    """Bits of all levels one after another, the number of each level's places, and the terms by slot."""

    sizes: list[int]
    bits: bytes
    terms: bytes  # joined by spaces


def term_hash(terms: pa.Array) -> np.ndarray:
    """A non-negative 63-bit hash of every binary or string value."""
    return (pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(1)).astype(np.int64)


def _place(hashes: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mix(hashes.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build_shard(terms: list[bytes], hashes: np.ndarray) -> Shard:
    """Settle distinct terms without white space."""
    rest, sizes, bits, slots = np.arange(len(terms)), [], [], []
    while len(rest) and len(sizes) < LEVELS:
        place = _place(hashes[rest], len(sizes), len(rest))
        alone = np.bincount(place, minlength=len(rest)) == 1
        settled = alone[place]
        slots.append(rest[settled][np.argsort(place[settled])])
        sizes.append(len(rest))
        bits.append(alone)
        rest = rest[~settled]
    # Terms with equal hashes never part; they take the last slots and are found by name.
    order = np.concatenate([*slots, rest]).astype(np.int64)
    return Shard(sizes, np.packbits(np.concatenate(bits)).tobytes(), b" ".join(terms[i] for i in order))


class TermSlots:
    """Slots of the terms of some of ``count`` shards; term ``h`` belongs to shard ``h % count``."""

    def __init__(self, count: int, shards: dict[int, Shard]):
        self.count, self.shards = count, sorted(shards)
        self.sizes = np.zeros((count, LEVELS), np.int64)
        self.at = np.zeros((count, LEVELS), np.int64)
        self.bases = [0]
        terms, bits, slots, self.unsettled, offset = [], [], [], {}, 0
        for number in self.shards:
            shard = shards[number]
            own, places = shard.terms.split(), sum(shard.sizes)
            bit = np.unpackbits(np.frombuffer(shard.bits, np.uint8), count=places).astype(bool)
            self.sizes[number, :len(shard.sizes)] = shard.sizes
            self.at[number, :len(shard.sizes)] = offset + np.append(0, np.cumsum(shard.sizes)[:-1])
            rank = np.cumsum(bit)
            slots.append(rank - 1 + self.bases[-1])
            self.unsettled |= {own[i]: self.bases[-1] + i for i in range(int(rank[-1]), len(own))}
            bits.append(bit)
            terms += own
            offset += places
            self.bases.append(self.bases[-1] + len(own))
        self.terms = pa.array(terms, pa.binary())
        self.bits, self.slots = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (bits, slots))

    def find(self, terms: pa.Array) -> np.ndarray:
        """Slot of every term, -1 for those that have none here."""
        hashes = term_hash(terms)
        shard, slot, rest = hashes % self.count, np.full(len(terms), -1), np.arange(len(terms))
        for level in range(LEVELS):
            rest = rest[self.sizes[shard[rest], level] > 0]
            if not len(rest):
                break
            place = self.at[shard[rest], level] + _place(hashes[rest], level, self.sizes[shard[rest], level])
            hit = self.bits[place]
            slot[rest[hit]] = self.slots[place[hit]]
            rest = rest[~hit]
        reached = np.flatnonzero(slot >= 0)
        right = pc.equal(self.terms.take(pa.array(slot[reached])), terms.take(pa.array(reached))).to_numpy(zero_copy_only=False)
        slot[reached[~right.astype(bool)]] = -1
        if self.unsettled:
            for i in np.flatnonzero(slot < 0):
                slot[i] = self.unsettled.get(terms[i].as_py(), -1)
        return slot
