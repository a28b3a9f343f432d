"""Exact Jaccard join of shingle sets, for any number of records.

A record is a document or a line of one. Records with equal sets form one
class, told by the set's fingerprint; one row per class takes part from then
on. The join runs in four steps:

1. ``survey`` reads the texts once: set size and fingerprint of every record,
   and how often shingles occur, counted in a table of fixed size that serves
   to put rare ones first.
2. A signature function (see ``near_duplicates`` and ``line_dedup``) gives
   every class signatures such that two sufficiently similar sets always have
   one in common. They are shuffled in packed form, by signature.
3. Classes that share a signature meet in the *cell* of the smallest of them.
   So a class enters a few cells, however many signatures it shares.
4. Each cell is compared exactly, all at once, as a product of 0/1 matrices.
   Cells beyond a fixed volume are cut into blocks that meet pairwise in
   different tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from patronage.llm import exchange, shingles
from patronage.session import stage_table

COUNTERS = 1 << 21
SLICES = 64
BLOCK_RECORDS = 1024
BLOCK_SHINGLES = 200_000
FLUSH_SIGNATURES = 1_000_000
#: Sets travel as 40 of the 48 bits of each shingle.
DROPPED_BITS = np.uint64(shingles.ELEMENT_BITS - 40)

#: sizes, elements, offsets and rarity of a run of records -> signature, record index and size of each signature
Signatures = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float], tuple[np.ndarray, np.ndarray]]


def _records(column: pa.Array, by_line: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, part (line number), elements and offsets of the records of a text column, piece by piece."""
    for first, data, offsets in shingles.text_pieces(column):
        if by_line:
            offsets, rows = shingles.line_starts(data, offsets)
            part = np.arange(len(rows)) - np.searchsorted(rows, rows)
        else:
            rows = np.arange(len(offsets) - 1)
            part = np.zeros(len(rows), np.int64)
        elements, bounds = shingles.record_sets(data, offsets)
        yield rows + first, part, elements, bounds


def survey(docs: DataFrame, by_line: bool) -> tuple[DataFrame, np.ndarray]:
    """Records of ``docs`` (doc_id, text) as ``doc_id, part, size, print``, and the rarity rank of shingles.

    Ranks are 0 to 255, from the logarithm of how many records hold a shingle
    with the same low hash bits. Records without words are included, with
    size 0 and fingerprint 0.
    """
    schema = "doc_id long, part int, size int, print long, slice int, counts binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            ids = batch.column(0)
            for rows, part, elements, bounds in _records(batch.column(1), by_line):
                counts += np.bincount((elements & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
                n = len(rows)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(rows)), pa.array(part, pa.int32()),
                    pa.array(np.diff(bounds), pa.int32()),
                    pa.array(shingles.fingerprints(elements, bounds).view(np.int64)),
                    pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                    names=["doc_id", "part", "size", "print", "slice", "counts"])
        # One small batch per slice; empty slices need none.
        for at, part in enumerate(np.split(counts.astype(np.uint32), SLICES)):
            if part.any():
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()),
                    pa.array([at], pa.int32()), pa.array([exchange.planes(part)], pa.binary())],
                    names=["doc_id", "part", "size", "print", "slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[at] = total.get(at, 0) + exchange.from_planes(data, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         names=["slice", "counts"])

    found = stage_table(docs.sparkSession, docs.select("doc_id", "text").where("doc_id is not null")
                        .mapInArrow(read, schema), "records")
    sums = (found.where("slice is not null").select("slice", "counts")
            .repartition(SLICES, "slice").mapInArrow(add, "slice int, counts binary").collect())
    counts = np.zeros(COUNTERS, np.int64)
    for row in sums:
        width = COUNTERS // SLICES
        counts[row.slice * width:(row.slice + 1) * width] = np.frombuffer(row.counts, np.int64)
    ranks = np.minimum(255, np.log2(counts + 1.0) * 6).astype(np.uint8)
    return found.where("slice is null").drop("slice", "counts"), ranks


def similar(docs: DataFrame, records: DataFrame, ranks: np.ndarray, signatures: Signatures,
            by_line: bool, threshold: float, earliest: bool = False) -> DataFrame:
    """Similar classes among ``records``, each named by its first record.

    Returns ``doc_id, part, other_id, other_part``. By default these are the
    links of a spanning forest: following them reaches exactly the records
    that all links reach. With ``earliest`` there is one row for every record
    that has a similar one before it, naming the first such one of a cell.

    ``docs`` is shuffled by ``doc_id`` with all its columns and rows, so a
    query that also joins it by ``doc_id`` shuffles the texts only once.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    packed = texts.select("text").mapInArrow(
        _packer(ranks, signatures, by_line, threshold, buckets),
        exchange.SCHEMA)
    members = stage_table(spark, packed.repartition(buckets, "bucket").mapInArrow(_meet(threshold, buckets), exchange.SCHEMA)
                          .repartition(buckets, "bucket").mapInArrow(_gather, "cell long, print long, size int"), "cells")
    blocks = members.groupBy("cell").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_RECORDS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    placed = (members.join(blocks, "cell").withColumn("i", block)
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("print", F.struct("cell", F.least("i", "j").alias("p"), F.greatest("i", "j").alias("q")).alias("to")))
    first = records.where("size > 0").groupBy("print").agg(F.min(F.struct("doc_id", "part")).alias("at"))
    wanted = placed.join(first, "print").groupBy("at.doc_id").agg(F.collect_list(F.struct("print", "to")).alias("wanted"))
    others = [docs[f"`{name}`"].alias(f"other_{i}") for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")]
    cells = (docs.join(wanted, docs["doc_id"] == wanted["doc_id"], "left")
             .select(docs["doc_id"], docs["text"], wanted["wanted"], *others)
             .mapInArrow(_sets(by_line), "cell long, p int, q int, doc_id long, part int, elements binary")
             .repartition("cell", "p", "q").sortWithinPartitions("cell", "p", "q", "doc_id", "part"))
    return cells.mapInArrow(_compare(threshold, earliest),
                            "doc_id long, part int, other_id long, other_part int").distinct()


def _packer(ranks: np.ndarray, signatures: Signatures, by_line: bool, threshold: float, buckets: int):
    """Signatures of every class, packed by bucket; a class is packed once per run of rows."""
    def pack(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return exchange.pack(*(np.concatenate(x) for x in zip(*parts)), buckets, hashed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, held = np.zeros(0, np.uint64), [], 0
        for batch in batches:
            for _, _, elements, bounds in _records(batch.column(0), by_line):
                prints, sizes = shingles.fingerprints(elements, bounds), np.diff(bounds)
                new, at = np.unique(prints, return_index=True)
                at = at[(sizes[at] > 0) & ~np.isin(new, seen, assume_unique=True)]
                if not len(at):
                    continue
                seen = np.union1d(seen, prints[at]) if len(seen) < 1 << 20 else prints[at]
                keep = np.zeros(len(sizes), bool)
                keep[at] = True
                elements, sizes, prints = elements[np.repeat(keep, sizes)], sizes[keep], prints[keep]
                signature, of = signatures(elements, sizes, ranks, threshold)
                parts.append((signature, prints[of], sizes[of].astype(np.uint32)))
                held += len(signature)
                if held >= FLUSH_SIGNATURES:
                    yield pack(parts)
                    parts, held = [], 0
        if held:
            yield pack(parts)
    return run


def _meet(threshold: float, buckets: int):
    """Classes that share a signature, as members of the cell of the smallest fingerprint among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature, prints, sizes = exchange.unpack(batches, np.uint64)
        if not len(signature):
            return
        order = np.argsort(signature)
        s = signature[order]
        same = s[1:] == s[:-1]
        shared = order[np.append(False, same) | np.append(same, False)]
        signature, prints, sizes = signature[shared], prints[shared], sizes[shared].astype(np.int64)
        # Length filter: within a signature, a gap in size wider than the threshold allows parts the group.
        order = np.lexsort((sizes, signature))
        signature, prints, sizes = signature[order], prints[order], sizes[order]
        fresh = np.append(True, (signature[1:] != signature[:-1]) | (sizes[:-1] < threshold * sizes[1:] - 1e-9))[:len(sizes)]
        group = np.cumsum(fresh)
        order = np.lexsort((prints, group))
        group, prints, sizes = group[order], prints[order], sizes[order]
        once = np.append(True, (group[1:] != group[:-1]) | (prints[1:] != prints[:-1]))[:len(sizes)]
        group, prints, sizes = group[once], prints[once], sizes[once]
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
        lengths = np.diff(np.append(starts, len(group)))
        cell = np.repeat(prints[starts], lengths) & np.uint64((1 << 48) - 1)
        several = np.repeat(lengths, lengths) > 1
        cell, prints, sizes = cell[several], prints[several], sizes[several]
        keep = _once(cell, prints)
        if len(keep):
            yield exchange.pack(cell[keep], prints[keep], sizes[keep], buckets)
    return run


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of cells, each once however many signatures brought them together."""
    cell, prints, sizes = exchange.unpack(batches, np.uint64)
    keep = _once(cell, prints)
    for low in range(0, len(keep), 100_000):
        cut = keep[low:low + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(cell[cut].view(np.int64)), pa.array(prints[cut].view(np.int64)),
                                          pa.array(sizes[cut], pa.int32())], names=["cell", "print", "size"])


def _once(cell: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Places of the distinct pairs, by fingerprint."""
    order = np.lexsort((cell, prints))
    cell, prints = cell[order], prints[order]
    return order[np.append(True, (cell[1:] != cell[:-1]) | (prints[1:] != prints[:-1]))[:len(order)]]


def _sets(by_line: bool):
    """Sets of the wanted records of each text, one row for every cell that they go to."""
    names = ["cell", "p", "q", "doc_id", "part", "elements"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select([0, 1, 2]).filter(batch.column(2).is_valid())
            ids = batch.column(0).to_pylist()
            wanted: list[dict[int, list[dict]]] = []
            for places in batch.column(2).to_pylist():
                wanted.append({})
                for place in places:
                    wanted[-1].setdefault(place["print"], []).append(place["to"])
            out, held = [], 0
            for rows, part, elements, bounds in _records(batch.column(1), by_line):
                prints = shingles.fingerprints(elements, bounds).view(np.int64).tolist()
                for i, row in enumerate(rows.tolist()):
                    # A record that a text repeats goes out once.
                    for to in wanted[row].pop(prints[i], ()):
                        out.append((to["cell"], to["p"], to["q"], ids[row], int(part[i]),
                                    exchange.planes(elements[bounds[i]:bounds[i + 1]] >> DROPPED_BITS, 5)))
                        held += len(out[-1][-1])
                if held > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names=names)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], names=names)
    return run


def runs_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[tuple]]:
    """Rows grouped by their first ``keys`` columns, from batches sorted by them."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and row[:keys] != held[0][:keys]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices over the elements that recur."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    of = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    recur = counts[place] > 1
    column = (np.cumsum(counts > 1) - 1)[place[recur]]
    of = of[recur]
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((len(sets), width), np.float32)
        held[of[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    return shared.astype(np.int64)


def _compare(threshold: float, earliest: bool):
    """Links within each cell or pair of blocks."""
    per_mille = round(threshold * 1000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int, int]] = []
        for rows in runs_of(batches, 3):
            if len(rows) < 2:
                continue
            sets = [exchange.from_planes(row[5], np.uint64, 5) for row in rows]
            sizes = np.array([len(x) for x in sets])
            shared = overlaps(sets)
            near = 1000 * shared >= per_mille * (sizes[:, None] + sizes[None, :] - shared)
            np.fill_diagonal(near, True)
            # Rows are in order of their first record: the first True of a row is its earliest neighbour.
            head = near.argmax(axis=1)
            while not earliest:
                closest = np.where(near, head[None, :], len(rows)).min(axis=1)
                if (closest == head).all():
                    break
                head = closest
            # A row given twice has the same records twice; they are no others of each other.
            found += [(*rows[i][3:5], *rows[k][3:5]) for i, k in enumerate(head.tolist()) if rows[k][3:5] != rows[i][3:5]]
            if len(found) > 50_000:
                yield _links(found)
                found = []
        if found:
            yield _links(found)
    return run


def _links(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    doc, part, other, other_part = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(part, pa.int32()),
                                       pa.array(other, pa.int64()), pa.array(other_part, pa.int32())],
                                      names=["doc_id", "part", "other_id", "other_part"])
