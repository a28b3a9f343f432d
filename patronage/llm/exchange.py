"""Signatures in packed form, for shuffles of many of them.

A signature belongs to an owner (a document, or a class of equal sets). One
row holds all signatures of a run of owners that fall into one bucket: five or
six bytes per signature, the owner only once. Rows with one bucket meet in one
partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "bucket int, signatures binary, owners binary, counts binary, sizes binary"
NAMES = ["bucket", "signatures", "owners", "counts", "sizes"]


def planes(values: np.ndarray, width: int | None = None) -> bytes:
    """Bytes of an integer array, most alike bytes next to each other; ``width`` keeps the lowest ones only."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1)[:, :width].T).tobytes()


def from_planes(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    """The array that ``planes`` stored."""
    full = np.dtype(kind).itemsize
    stored = np.frombuffer(data, np.uint8).reshape(width or full, -1).T
    out = np.zeros((len(stored), full), np.uint8)
    out[:, :width or full] = stored
    return out.view(kind).ravel()


def pack(signature: np.ndarray, owner: np.ndarray, size: np.ndarray, buckets: int,
         by_owner: bool = False, hashed: bool = False) -> pa.RecordBatch:
    """Rows of signatures whose owners come one after another; ``size`` is a number that goes with the owner.

    Buckets follow the signature, or the owner if asked for. Signatures are
    48-bit values; of ``hashed`` ones, which use all 64 bits and are only
    compared within a bucket, the highest 40 bits travel.
    """
    key = owner.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20) if by_owner else signature
    bucket = (key % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, signature, owner, size = bucket[order], signature[order], owner[order], size[order]
    signature, width = (signature >> np.uint64(24), 5) if hashed else (signature, 6)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = []
    for s, o, n in zip(*(np.split(x, cuts) for x in (signature, owner, size))):
        first = np.flatnonzero(np.append(True, o[1:] != o[:-1]))
        counts = np.diff(np.append(first, len(o))).astype(np.uint32)
        rows.append((planes(s, width), planes(o[first]), planes(counts), planes(n[first].astype(np.uint32))))
    heads = bucket[np.append(0, cuts)]
    return pa.RecordBatch.from_arrays([pa.array(heads, pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*rows))],
                                      names=NAMES)


def unpack(batches: Iterable[pa.RecordBatch], owner_kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures, owners and sizes of all rows."""
    parts = []
    for batch in batches:
        for signatures, owners, counts, sizes in zip(*(batch.column(x).to_pylist() for x in NAMES[1:])):
            repeat = from_planes(counts, np.uint32).astype(np.int64)
            parts.append((from_planes(signatures, np.uint64, len(signatures) // int(repeat.sum())), np.repeat(from_planes(owners, owner_kind), repeat),
                          np.repeat(from_planes(sizes, np.uint32), repeat)))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, owner_kind), np.zeros(0, np.uint32)
    signature, owner, size = (np.concatenate(x) for x in zip(*parts))
    return signature, owner, size


def by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per owner with all its signatures (``id``, ``found``), from rows packed by owner."""
    signature, owner, _ = unpack(batches, np.int64)
    order = np.argsort(owner, kind="stable")
    signature, owner = signature[order], owner[order]
    cuts = np.flatnonzero(np.diff(owner)) + 1
    heads = owner[np.append(0, cuts)] if len(owner) else owner
    packed = [planes(x, 6) for x in np.split(signature, cuts)] if len(owner) else []
    for low in range(0, len(heads), 20_000):
        cut = slice(low, low + 20_000)
        yield pa.RecordBatch.from_arrays([pa.array(heads[cut]), pa.array(packed[cut], pa.binary())], names=["id", "found"])
