"""Removal of byte strings that an earlier document already has.

Every window of ``length`` bytes belongs to its *anchor*, the string of half
that length in it with the smallest hash. Equal windows have equal anchors.
First only the anchors' hashes are shuffled, to learn which occur in several
documents; everything else cannot repeat. The stretches of text that the
windows of a shared anchor cover are then brought together by anchor:

* stretches that are equal as a whole are settled at once: all but those of
  the smallest document are repeats;
* the rest, which share only part of their bytes (at the ends of repeated
  passages), form shards by origin. The shards' Burrows-Wheeler transforms
  are merged by interleave refinement; intervals of suffixes with a common
  prefix of ``length`` bytes are the repeated windows.

Anchors that very many documents have would bring all those documents' stretches
together in one task. They are told beforehand from a sample of the documents,
and their windows are compared one by one instead: by hash, after each run of
documents has settled its own repeats, so that no task depends on how many
documents share a passage. Which anchors the sample names has no effect on the result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from patronage.llm import bwt, exchange, shingles

FLUSH_ANCHORS = 1_000_000
FLUSH_STRETCHES = 100_000
SHARDS = 4
#: Anchors are looked for in runs of so many windows, whose places fit 24 bits.
RUN_WINDOWS = 1 << 23
FLUSH_WINDOWS = 1_000_000
#: An anchor is common if so many documents have it among one in so many.
COMMON_IN_SAMPLE = 32
SAMPLED_ONE_IN = 256
#: Stretches are dealt to at least so many buckets, to keep each small.
BUCKETS = 400
#: Stretches are merged in runs of about so many bytes. A merge reads its arrays in no order, once per
#: byte of the window length, so they should fit the processor's cache however large a bucket is.
MERGED_BYTES = 1 << 18


def string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the string of ``size`` bytes at every place (at least eight)."""
    two = data[:-1].astype(np.uint64) | (data[1:].astype(np.uint64) << np.uint64(8))
    four = two[:-2] | (two[2:] << np.uint64(16))
    eight = four[:-4] | (four[4:] << np.uint64(32))
    n = len(data) - size + 1
    out = np.zeros(n, np.uint64)
    # Blocks of eight bytes, the last one flush with the string's end.
    for k, at in enumerate([*range(0, size - 8, 8), size - 8]):
        out += eight[at:at + n] * shingles._PLACES[k]
    return shingles.mix(out)


def _lowest(grams: np.ndarray, span: int) -> np.ndarray:
    """Place of the smallest of every ``span`` adjacent hashes, of fewer than 2^24."""
    bits = np.uint64((1 << 24) - 1)
    low, width = (grams & ~bits) | np.arange(len(grams), dtype=np.uint64), 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    n = len(grams) - span + 1
    return (np.minimum(low[:n], low[span - width:span - width + n]) & bits).astype(np.int64)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hash, position, first and last window start of every anchor in a run of texts."""
    n = len(data)
    if n < length:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    half = length // 2
    grams = string_hashes(data, half)
    span = length - half + 1
    at = np.concatenate([_lowest(grams[low:low + RUN_WINDOWS + span - 1], span) + low
                         for low in range(0, n - length + 1, RUN_WINDOWS)])
    whole = np.zeros(n + 1, np.int32)
    ends = offsets[1:]
    np.add.at(whole, np.maximum(offsets[:-1], ends - length + 1), 1)
    np.add.at(whole, ends, -1)
    inside = np.cumsum(whole[:n - length + 1]) == 0
    edge = inside.copy()
    edge[1:] &= ~inside[:-1] | (at[1:] != at[:-1])
    first = np.flatnonzero(edge)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (at[1:] != at[:-1])
    last = np.flatnonzero(last)
    return grams[at[first]] & np.uint64((1 << 48) - 1), at[first], first, last


def stretches(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bytes of several stretches one after another."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return data[np.arange(len(shift)) + shift]


def stretch_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of each of several adjacent stretches (none is empty)."""
    begin = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(begin, lengths)
    powers = shingles._powers(int(lengths.max()))
    return shingles.mix(np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], begin))


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the keys (last one least), and where the first key changes in it."""
    order = np.lexsort(keys[::-1])
    first = keys[0][order]
    return order, np.append(True, first[1:] != first[:-1])[:len(first)]


def _later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which entries have an equal key in a smaller document."""
    order, fresh = _groups(keys, docs)
    least = docs[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    out = np.zeros(len(keys), bool)
    out[order] = docs[order] > least
    return out


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window of ``length`` bytes at every place, from those of its halves."""
    half, n = length // 2, len(data) - length + 1
    grams = string_hashes(data, half)
    # The last half is flush with the window's end, for odd lengths.
    return shingles.mix(grams[:n] + grams[half:half + n] * shingles._PLACES[0]
                        + grams[length - half:length - half + n] * shingles._PLACES[1])


def windows(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, stretch and place within it of every window of the stretches, given their first and last window."""
    lengths, counts = last - first + length, last - first + 1
    of = np.repeat(np.arange(len(first)), counts)
    place = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.cumsum(lengths) - lengths
    return window_hashes(stretches(data, first, lengths), length)[begin[of] + place], of, place


def common_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Hashes of the anchors that very many documents of ``texts`` (doc_id, text) have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in shingles.text_pieces(batch.column(0)):
                anchor, _, first, _ = anchors(data, offsets, length)
                of = np.searchsorted(offsets, first, "right").astype(np.uint64)
                once = np.unique(anchor | of << np.uint64(48)) & np.uint64((1 << 48) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64))], names=["anchor"])

    found = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED_ONE_IN)) == 0).select("text")
             .mapInArrow(run, "anchor long").groupBy("anchor").count()
             .where(F.col("count") >= COMMON_IN_SAMPLE).select("anchor"))
    return np.sort(found.toArrow().column(0).to_numpy()).view(np.uint64)


def _announce(length: int, buckets: int, common: np.ndarray):
    """Anchor hashes of every document, without the common ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in shingles.text_pieces(batch.column(1)):
                anchor, _, first, _ = anchors(data, offsets, length)
                if len(common):
                    rare = ~np.isin(anchor, common)
                    anchor, first = anchor[rare], first[rare]
                parts.append((anchor, ids[row + np.searchsorted(offsets, first, "right") - 1]))
                held += len(anchor)
                if held >= FLUSH_ANCHORS:
                    anchor, docs = (np.concatenate(x) for x in zip(*parts))
                    yield exchange.pack(anchor, docs, np.zeros(held, np.uint32), buckets)
                    parts, held = [], 0
        if held:
            anchor, docs = (np.concatenate(x) for x in zip(*parts))
            yield exchange.pack(anchor, docs, np.zeros(held, np.uint32), buckets)
    return run


def _share(buckets: int):
    """Anchor hashes that several documents have, packed by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, docs, _ = exchange.unpack(batches, np.int64)
        order = np.argsort(anchor)
        same = anchor[order][1:] == anchor[order][:-1]
        order = order[(np.append(False, same) | np.append(same, False))[:len(order)]]
        if not len(order):
            return
        anchor, docs = anchor[order], docs[order]
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        several = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        several = np.repeat(several, np.diff(np.append(starts, len(anchor))))
        anchor, docs = anchor[several], docs[several]
        order = np.argsort(docs, kind="stable")
        if len(order):
            yield exchange.pack(anchor[order], docs[order], np.zeros(len(order), np.uint32), buckets, by_owner=True)
    return run


def _pack(length: int, buckets: int, common: np.ndarray):
    """Shared anchors and their stretches, and windows of common anchors, packed by bucket.

    Repeats within a run of rows are settled here.
    """
    def settled(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        # These need no comparison, so any bucket will do.
        return _batch([(int(docs[0] % buckets), None, docs.tobytes(), starts.astype(np.int32).tobytes(),
                        lengths.astype(np.int32).tobytes(), None)])

    def flush_windows(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, docs, starts = (np.concatenate(x) for x in zip(*parts))
        late = _later(keys, docs)
        if late.any():
            yield settled(*_joined(docs[late], starts[late], length))
        keys, docs, starts = keys[~late], docs[~late], starts[~late]
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        yield _batch([(int(bucket[part[0]]), exchange.planes(keys[part]), exchange.planes(docs[part]),
                       exchange.planes(starts[part].astype(np.int32)), None, None)
                      for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)])

    def flush(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        anchor, docs, starts, lengths, data = (np.concatenate(x) for x in zip(*parts))
        late = _later(shingles.mix(stretch_hashes(data, lengths) + anchor), docs)
        begin = np.cumsum(lengths) - lengths
        squeeze = zstandard.ZstdCompressor(level=3)
        bucket = (anchor % np.uint64(buckets)).astype(np.int64)
        if late.any():
            yield settled(docs[late], starts[late], lengths[late])
        order = np.flatnonzero(~late)
        order = order[np.argsort(bucket[order], kind="stable")]
        rows = []
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            rows.append((int(bucket[part[0]]), exchange.planes(anchor[part]), exchange.planes(docs[part]),
                         exchange.planes(starts[part].astype(np.int32)), lengths[part].astype(np.int32).tobytes(),
                         squeeze.compress(stretches(data, begin[part], lengths[part]).tobytes())))
        yield _batch(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, single, waiting = [], 0, [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in shingles.text_pieces(batch.column(1)):
                anchor, _, first, last = anchors(data, offsets, length)
                of = np.searchsorted(offsets, first, "right") - 1
                spread = np.flatnonzero(np.isin(anchor, common)) if len(common) else []
                if len(spread):
                    keys, stretch, place = windows(data, first[spread], last[spread], length)
                    stretch = spread[stretch]
                    single.append((keys, ids[row + of[stretch]], first[stretch] - offsets[of[stretch]] + place))
                    waiting += len(keys)
                    if waiting >= FLUSH_WINDOWS:
                        yield from flush_windows(single)
                        single, waiting = [], 0
                lists = [np.zeros(0, np.uint64) if x is None else exchange.from_planes(x, np.uint64, 6)
                         for x in batch.column(2)[row:row + len(offsets) - 1].to_pylist()]
                known = np.concatenate(lists) | (np.repeat(np.arange(len(lists)), [len(x) for x in lists])
                                                 .astype(np.uint64) << np.uint64(48))
                keep = np.isin(anchor | (of.astype(np.uint64) << np.uint64(48)), known)
                anchor, first, last, of = anchor[keep], first[keep], last[keep], of[keep]
                if not len(anchor):
                    continue
                lengths = last - first + length
                parts.append((anchor, ids[row + of], first - offsets[of], lengths, stretches(data, first, lengths)))
                held += len(anchor)
                if held >= FLUSH_STRETCHES:
                    yield from flush(parts)
                    parts, held = [], 0
        if held:
            yield from flush(parts)
        if waiting:
            yield from flush_windows(single)
    return run


def _joined(docs: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges that windows cover; adjacent windows make one range, up to 2^15 of them."""
    fresh = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1))
    fresh[::1 << 15] = True
    heads = np.flatnonzero(fresh)
    return docs[heads], starts[heads], np.diff(np.append(heads, len(docs))) + length - 1


PACKED = "bucket int, anchors binary, docs binary, starts binary, lengths binary, data binary"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.binary() if i else pa.int32())
                                       for i, column in enumerate(zip(*rows))], names=names)


def _settle(length: int, buckets: int):
    """Repeated byte ranges (start, and length times 2^32), packed by document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, single, done = defaultdict(list), defaultdict(list), []
        for batch in batches:
            for row in batch.to_pylist():
                if row["anchors"] is None:
                    done.append((np.frombuffer(row["docs"], np.int64), np.frombuffer(row["starts"], np.int32),
                                 np.frombuffer(row["lengths"], np.int32)))
                else:
                    (single if row["data"] is None else held)[row["bucket"]].append(row)
        # Bucket by bucket, so that only one is unpacked at a time.
        for bucket in list(held):
            done += _compare([_unpack(row, i % SHARDS) for i, row in enumerate(held.pop(bucket))], length)
        for bucket in list(single):
            rows = single.pop(bucket)
            keys, docs, starts = (np.concatenate([exchange.from_planes(row[name], kind) for row in rows])
                                  for name, kind in (("anchors", np.uint64), ("docs", np.int64), ("starts", np.int32)))
            late = _later(keys, docs)
            done.append((docs[late], starts[late], np.full(np.count_nonzero(late), length)))
        if done:
            docs, starts, lengths = (np.concatenate(x).astype(np.int64) for x in zip(*done))
            order = np.argsort(docs, kind="stable")
            ranges = (starts | lengths << 32)[order].view(np.uint64)
            if len(order):
                yield exchange.pack(ranges, docs[order], np.zeros(len(order), np.uint32), buckets, by_owner=True)
    return run


def _unpack(row: dict, shard: int) -> tuple[np.ndarray, ...]:
    anchor = exchange.from_planes(row["anchors"], np.uint64)
    return (anchor, exchange.from_planes(row["docs"], np.int64), exchange.from_planes(row["starts"], np.int32),
            np.frombuffer(row["lengths"], np.int32),
            np.frombuffer(zstandard.ZstdDecompressor().decompress(row["data"]), np.uint8), np.full(len(anchor), shard))


def _compare(parts: list[tuple[np.ndarray, ...]], length: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    anchor, docs, starts, lengths, data, shard = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    lengths = lengths.astype(np.int64)
    begin = np.cumsum(lengths) - lengths
    # Only anchors of several documents matter.
    order, fresh = _groups(anchor, docs)
    group = np.cumsum(fresh) - 1
    low = docs[order][np.flatnonzero(fresh)]
    high = docs[order][np.append(np.flatnonzero(fresh)[1:], len(order)) - 1]
    keep = np.sort(order[(low != high)[group]])
    if not len(keep):
        return []
    anchor, docs, starts, shard = anchor[keep], docs[keep], starts[keep], shard[keep]
    data = stretches(data, begin[keep], lengths[keep])
    lengths = lengths[keep]
    content = shingles.mix(stretch_hashes(data, lengths) + anchor)
    late = _later(content, docs)
    found = [(docs[late], starts[late], lengths[late])]
    # One copy of each remaining stretch goes on; the others of the same document share its outcome.
    rest = np.flatnonzero(~late)
    _, one, copy_of = np.unique(content[rest], return_index=True, return_inverse=True)
    begin = np.cumsum(lengths) - lengths
    # A stretch that is the only one left of its anchor has nothing to be compared with.
    chosen = rest[one]
    _, place, counts = np.unique(anchor[chosen], return_inverse=True, return_counts=True)
    chosen = chosen[counts[place] > 1]
    if len(chosen) < 2:
        return found
    results = [_repeated(run, docs, lengths, begin, data, shard, length) for run in _runs(chosen, anchor, lengths)]
    owner, offset = (np.concatenate(x) for x in zip(*results))
    # Back to every copy of the stretch within its document.
    order = np.argsort(owner, kind="stable")
    owner, offset = owner[order], offset[order]
    copies = rest[np.isin(rest[one][copy_of], owner)]
    source = rest[one][copy_of][np.isin(rest[one][copy_of], owner)]
    a, b = np.searchsorted(owner, source), np.searchsorted(owner, source, "right")
    windows = stretches(offset, a, b - a)
    copies = np.repeat(copies, b - a)
    found.append((docs[copies], starts[copies] + windows, np.full(len(copies), length)))
    return found


def _runs(chosen: np.ndarray, anchor: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """The stretches in runs of about MERGED_BYTES, each with all stretches of its anchors."""
    chosen = chosen[np.argsort(anchor[chosen], kind="stable")]
    heads = np.append(0, np.flatnonzero(np.diff(anchor[chosen])) + 1)
    run = (np.cumsum(lengths[chosen]) - lengths[chosen])[heads] // MERGED_BYTES
    return np.split(chosen, heads[1:][run[1:] != run[:-1]])


def _repeated(chosen: np.ndarray, docs: np.ndarray, lengths: np.ndarray, begin: np.ndarray, data: np.ndarray,
              shard: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and place in it of every window that a chosen stretch of a smaller document has too."""
    # Only stretches with a window whose hash occurs again need to be merged.
    keys, of, _ = windows(data, begin[chosen], begin[chosen] + lengths[chosen] - length, length)
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    chosen = chosen[np.unique(of[order[np.append(again, again + 1)]])]
    if not len(chosen):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    transforms, owner, offset = [], [], []
    for k in range(SHARDS):
        mine = chosen[shard[chosen] == k]
        if len(mine):
            part = bwt.transform(stretches(data, begin[mine], lengths[mine]), np.cumsum(lengths[mine]) - lengths[mine])
            heads = np.cumsum(lengths[mine] + 1) - lengths[mine] - 1
            string = np.searchsorted(heads, part.position, "right") - 1
            transforms.append(part)
            owner.append(mine[string])
            offset.append(part.position - heads[string])
    woven, interval = bwt.merge(transforms, length)
    owner, offset = np.concatenate(owner)[woven], np.concatenate(offset)[woven]
    repeated = _later(interval, docs[owner])
    return owner[repeated], offset[repeated]


def drop_repeated_bytes(docs: DataFrame, length: int = 50, keep_text: bool = True) -> DataFrame:
    """``docs`` (doc_id, text) without the bytes that an earlier document has.

    A byte goes if it lies in a string of ``length`` bytes (16 or more) that also starts in
    a document with a smaller doc_id, judged on the input texts in UTF-8.
    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed),
    ``kept_sha256`` and, if asked for, ``kept`` (binary: a cut may split a
    character). Null texts are empty; texts shorter than ``length`` stay
    whole; rows without a doc_id are left out.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    common = common_anchors(texts, length)
    shared = (texts.mapInArrow(_announce(length, buckets, common), exchange.SCHEMA).repartition(buckets, "bucket")
              .mapInArrow(_share(buckets), exchange.SCHEMA).repartition(buckets, "bucket")
              .mapInArrow(exchange.by_owner, "id long, found binary"))
    # Documents may have common anchors only.
    known = texts.join(shared, F.col("doc_id") == F.col("id"), "left" if len(common) else "inner")
    ranges = (known.select("doc_id", "text", "found")
              .mapInArrow(_pack(length, max(BUCKETS, buckets), common), PACKED).repartition(buckets, "bucket")
              .mapInArrow(_settle(length, buckets), exchange.SCHEMA).repartition(buckets, "bucket")
              .mapInArrow(exchange.by_owner, "id long, found binary"))
    joined = texts.join(ranges, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "found")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return joined.mapInArrow(_cut(keep_text), schema + ", kept binary" * keep_text)


def _cut(keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            data, offsets = shingles.text_bytes(batch.column(1))
            rows = []
            for i, ranges in enumerate(batch.column(2).to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                removed = spans = 0
                if ranges:
                    found = exchange.from_planes(ranges, np.int64, 6)
                    begin = found & 0xFFFFFFFF
                    end = begin + (found >> 32)
                    gone = np.cumsum(np.bincount(begin, minlength=len(text) + 1)
                                     - np.bincount(end, minlength=len(text) + 1))[:-1] > 0
                    removed, spans = int(gone.sum()), int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    kept = text[~gone].tobytes()
                else:
                    kept = text.tobytes()
                rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest()) + (kept,) * keep_text)
            columns = [pa.array(x) for x in zip(*rows)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=names[:len(columns) + 1])
    return run
